"""Reader for JSON Lines with an unknown schema.

Spark's built-in schema inference coerces mixed-type members to strings and doesn't report what it
found. Here each line is parsed once into a variant. The variants are exploded one nesting level at
a time into a distributed table of member paths, from which the schema is inferred. There is no
sampling, so even the rarest member is found.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    create_map,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    schema_of_variant,
    size,
    sort_array,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallyloom.functions.text import with_pushdown_barrier
from tallyloom.operators.joins import union_all
from tallyloom.sources.lines import read_text_files
from tallyloom.sources.scratch import checkpoint, scratch_table

MAX_TYPED_MEMBERS = 2_000
MAX_TYPED_DEPTH = 20

# Member type names, keyed by the first three letters of the ``schema_of_variant`` result.
_TYPES_BY_PREFIX = {
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "BOO": "boolean",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}
_SCALAR_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
    "null": StringType(),
}

Path = tuple[str | None, ...]


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON Lines files, with one typed column per top-level member."""
    return JsonLines(read_text_files(spark, folder)).table()


class JsonLines:
    """Parser for a ``line_text`` column. A valid line is exactly one well-formed JSON object.

    An object with duplicate keys is considered malformed.
    """

    def __init__(self, lines_df: DataFrame) -> None:
        # Spark ignores anything after a line's first JSON value. To detect trailing content, wrap
        # the line in an array with its own hash as a sentinel, which must be the second element.
        line = col("line_text")
        sentinel = xxhash64("line_text").cast("string")
        wrapped = try_parse_json(concat(lit("["), line, lit(',"'), sentinel, lit('"]')))
        is_object = btrim(line, lit(" \t\r\n")).startswith("{")
        is_valid = is_object & (try_variant_get("listed", "$[1]", "string") == sentinel)
        record = when(is_valid, variant_get("listed", "$[0]", "variant"))
        # Parquet may turn 1.0 into 1 within a variant; a checkpoint preserves the original value.
        self._parsed = checkpoint(
            lines_df.filter(line != "")
            .select(line, with_pushdown_barrier(wrapped).alias("listed"))
            .select(line, record.alias("record"))
            .withColumn("line_text", when(isnull("record"), line))
            .withColumn("line", monotonically_increasing_id())
        )

    def rejected(self) -> DataFrame:
        """Return the invalid non-empty lines, unchanged."""
        return self._parsed.select("line_text").dropna()

    def structure(self) -> DataFrame:
        """Return one row per ``member_path``, such as ``/credits/studio`` or ``/tags/*``.

        Each row has the narrowest type that fits all the path's non-null values, the count of
        those values, the count of lines containing any, and the distinct string count.
        """
        segments = transform(
            "path", lambda name: concat(lit("/"), coalesce(name, lit("*")))
        )
        return self._members.select(
            array_join(segments, "").alias("member_path"), "*"
        ).drop("path")

    def schema(self, max_members: int = MAX_TYPED_MEMBERS) -> DataType:
        """Infer the record schema: a struct, unless the whole record must remain a variant.

        Variant is the fallback wherever other types would lose data: mixed-type values, objects
        that are always empty or have keys differing only in case, and nesting levels beyond the
        first ``max_members`` paths or ``MAX_TYPED_DEPTH``. All-null members are typed as strings.
        """
        shallow_df = self._members.filter(size("path") <= MAX_TYPED_DEPTH)
        members = (
            shallow_df.orderBy(size("path"), "path").limit(max_members + 1).collect()
        )
        cutoff_depth = len(members[-1].path) if len(members) > max_members else None
        children = defaultdict(dict)
        for path, type_name, *_ in members:
            if len(path) != cutoff_depth:
                children[tuple(path[:-1])][path[-1]] = type_name

        def build_type(path: Path, type_name: str) -> DataType:
            child_types = {
                name: build_type((*path, name), child_type)
                for name, child_type in children[path].items()
            }
            if child_types and type_name == "array":
                return ArrayType(child_types[None])
            if (
                child_types
                and type_name == "object"
                and len({"", *map(str.casefold, child_types)}) > len(child_types)
            ):
                return StructType(
                    [StructField(*member) for member in child_types.items()]
                )
            return _SCALAR_TYPES.get(type_name, VariantType())

        return build_type((), "object")

    def table(self, max_members: int = MAX_TYPED_MEMBERS) -> DataFrame:
        """Return one row per valid line, with the columns of ``schema`` or a variant ``record``."""
        records_df = self._records.select("record")
        schema = self.schema(max_members)
        if isinstance(schema, VariantType):
            return records_df
        return records_df.select(inline(array(col("record").cast(schema))))

    @property
    def _records(self) -> DataFrame:
        return self._parsed.filter(isnotnull("record"))

    @cached_property
    def _members(self) -> DataFrame:
        """Statistics per ``path``, an array of keys in which null stands for any array element."""
        root_path = array().cast("array<string>").alias("path")
        parents_df = self._records.select(
            "line", root_path, lit(False).alias("listed"), "record"
        )
        level_dfs = []
        while not level_dfs or not parents_df.isEmpty():
            values = _explode_children(parents_df)
            level_dfs.append(scratch_table(_aggregate_path_stats(values)))
            parents_df = checkpoint(
                values.filter(col("kind").isin("array", "object")).drop("kind")
            )
        return union_all(level_dfs)


def _explode_children(parents_df: DataFrame) -> DataFrame:
    """Explode each ``record`` into its members or elements; ``listed`` flags those within arrays."""
    children_df = parents_df.sparkSession.tvf.variant_explode(col("record").outer())
    type_map = create_map(
        *(lit(name) for pair in _TYPES_BY_PREFIX.items() for name in pair)
    )
    return parents_df.lateralJoin(children_df).select(
        "line",
        array_append("path", col("key")).alias("path"),
        (col("listed") | isnull("key")).alias("listed"),
        col("value").alias("record"),
        try_element_at(type_map, left(schema_of_variant("value"), lit(3))).alias(
            "kind"
        ),
    )


def _aggregate_path_stats(values: DataFrame) -> DataFrame:
    """Compute the type and counts for each path.

    Outside arrays a line has at most one value per path, so a plain count avoids shuffling line IDs.
    """
    value_type = col("kind")
    in_array = col("listed")
    line_count = count(when(~in_array, value_type)) + _count_distinct_if(
        in_array & value_type.isNotNull(), col("line")
    )
    distinct_types = collect_set(value_type)
    member_type = (
        when(size(distinct_types) <= 1, coalesce(get(distinct_types, 0), lit("null")))
        .when(sort_array(distinct_types) == lit(["bigint", "double"]), "double")
        .otherwise("mixed")
    )
    return values.groupBy("path").agg(
        member_type.alias("member_type"),
        count(value_type).alias("value_count"),
        line_count.alias("line_count"),
        _count_distinct_if(value_type == "string", col("record").cast("string")).alias(
            "distinct_strings"
        ),
    )


def _count_distinct_if(condition: Column, value: Column) -> Column:
    return count_distinct(when(condition, value))
