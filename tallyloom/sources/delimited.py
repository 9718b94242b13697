"""Reader for delimited text files that each have their own header.

Spark's CSV reader applies one header to all files and maps columns by position, so a file with a
different column order is silently misread. Here the headers form a table with one row per file,
which is joined to the lines. Spark broadcasts that table when its stored size allows, and otherwise
uses a shuffle join that splits large files across tasks. No file has to fit in a single task, and
the file list is never collected to the driver.

A file's header is its first non-empty line. Column names are matched exactly. Empty lines, the
header and repeated headers are skipped, and empty fields are read as null.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import cached_property
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    transform,
    when,
)

from tallyloom.functions.fields import (
    TYPE_PATTERNS,
    field_text,
    split_fields,
    cast_strict,
    unquoted,
)
from tallyloom.functions.text import with_pushdown_barrier
from tallyloom.sources.lines import read_numbered_lines
from tallyloom.sources.scratch import scratch_table

MAX_COLUMNS = 10_000
LOADED, REFUSED = "loaded", "refused"

_TYPE_COUNT_COLUMNS = ("null_count", "number_count", "date_count", "other_count")


def read_delimited(
    spark: SparkSession,
    folder: str,
    separator: str,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a folder of delimited files with the columns in ``types``, or infer the full schema."""
    return DelimitedFiles(read_numbered_lines(spark, folder), separator).table(types)


class DelimitedFiles:
    """Parser for delimited files given as rows of ``file_name``, ``line_id`` and ``line_text``.

    A file is refused if its header can't be parsed, has duplicate column names or is missing a
    ``required`` column.
    """

    def __init__(
        self, lines_df: DataFrame, separator: str, required: Collection[str] = ()
    ) -> None:
        self._lines = lines_df.filter(col("line_text") != "")
        self._fields = split_fields(col("line_text"), separator)
        names = col("names")
        is_valid = size(
            array_distinct(concat(names, _string_array_literal(required)))
        ) == size(names)
        is_valid &= size(array_distinct(names)) == size(names)
        self._headers = scratch_table(
            self._lines.groupBy("file_name")
            .agg(min_by("line_text", "line_id").alias("line_text"))
            .withColumn("names", transform(self._fields, unquoted))
            .withColumn("width", when(names.isNotNull() & is_valid, size(names)))
            .withColumnRenamed("line_text", "header")
        )

    def statuses(self) -> DataFrame:
        """Return the status, loaded or refused, of each ``file_name`` that has a header."""
        status = when(isnull("width"), REFUSED).otherwise(LOADED)
        return self._headers.select("file_name", status.alias("file_status"), "header")

    def rejected(self) -> DataFrame:
        """Return all lines of refused files, and lines whose field count differs from the header."""
        width_matches = size(self._fields).eqNullSafe(col("width"))
        reason = when(isnull("width"), "refused file").when(
            ~width_matches, "field count"
        )
        joined_df = self._lines.join(self._headers, "file_name")
        return joined_df.select(
            "file_name", "line_text", reason.alias("reason")
        ).dropna()

    def texts(self, names: Collection[str]) -> DataFrame:
        """Return each record's ``file_name`` and a ``texts`` array of the named columns' strings.

        Columns missing from a file are null. Column positions are resolved once per file.
        """
        positions = transform(
            _string_array_literal(names), lambda name: array_position("names", name) - 1
        )
        records_df = self._records(
            self._headers.withColumn("places", positions.cast("array<int>"))
        )
        fields = (get("fields", col("places")[i]) for i in range(len(names)))
        return records_df.select(
            "file_name", array(*map(field_text, fields)).alias("texts")
        )

    def table(
        self, types: Mapping[str, str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Return the records with one typed column per entry in ``types``, inferred by default.

        A name that is empty or collides case-insensitively with an earlier one gets a numeric
        suffix.
        """
        types = self.inferred_types() if types is None else types
        source_cols = ["file_name"] if with_file or not types else []
        values = (
            cast_strict(col("texts")[i], type_name)
            for i, type_name in enumerate(types.values())
        )
        columns = map(
            Column.alias, values, _make_names_unique(types, taken=source_cols)
        )
        return self.texts(types).select(*columns, *source_cols)

    def inferred_types(self, max_columns: int = MAX_COLUMNS) -> dict[str, str]:
        """Infer each column's type, in header order. Raise if there are over ``max_columns``."""
        rows = (
            self._columns.orderBy("first_no", "column_name")
            .limit(max_columns + 1)
            .collect()
        )
        if len(rows) > max_columns:
            raise ValueError(
                f"The headers name over {max_columns} columns; do all files have one?"
            )
        return {row.column_name: row.column_type for row in rows}

    def profile(self) -> DataFrame:
        """Profile each file's columns: position, type, value counts by type, and numeric sum."""
        return self._tallies.join(self._columns, "column_name").select(
            "file_name",
            "column_name",
            "column_no",
            "column_type",
            *_TYPE_COUNT_COLUMNS,
            "number_total",
        )

    def _records(self, headers_df: DataFrame) -> DataFrame:
        return (
            self._lines.join(headers_df.filter(isnotnull("width")), "file_name")
            .filter(col("line_text") != col("header"))
            .withColumn("fields", with_pushdown_barrier(self._fields))
            .filter(size("fields") == col("width"))
        )

    @cached_property
    def _tallies(self) -> DataFrame:
        """Statistics per file and column, computed in a single pass with map-side aggregation."""
        text, keys = col("text"), ["file_name", "pos"]
        counts_df = (
            self._records(self._headers)
            .select("file_name", posexplode("fields"))
            .select(*keys, field_text(col("col")).alias("text"))
            .withColumns(
                {type_name: cast_strict(text, type_name) for type_name in TYPE_PATTERNS}
            )
            .groupBy(*keys)
            .agg(
                count_if(text.isNull()).alias("null_count"),
                F.count("double").alias("number_count"),
                F.count("date").alias("date_count"),
                (F.count(text) - F.count("double") - F.count("date")).alias(
                    "other_count"
                ),
                F.count("bigint").alias("integer_count"),
                F.sum("double").alias("number_total"),
            )
        )
        valid_headers_df = self._headers.filter(isnotnull("width"))
        return scratch_table(
            valid_headers_df.select(
                "file_name", posexplode("names").alias("pos", "column_name")
            )
            .join(counts_df, keys, "left")
            .fillna(0, [*_TYPE_COUNT_COLUMNS, "integer_count"])
            .withColumn("column_no", col("pos") + 1)
        )

    @property
    def _columns(self) -> DataFrame:
        """The narrowest type that fits all of each column's values, so no cast produces null."""
        n_integers, n_numbers, n_dates, n_others = map(
            F.sum, ("integer_count", *_TYPE_COUNT_COLUMNS[1:])
        )
        n_values = n_numbers + n_dates + n_others
        column_type = when(n_values == 0, "string")
        for type_name, n_matching in zip(
            TYPE_PATTERNS, (n_integers, n_numbers, n_dates)
        ):
            column_type = column_type.when(n_matching == n_values, type_name)
        return self._tallies.groupBy("column_name").agg(
            column_type.otherwise("string").alias("column_type"),
            F.min("column_no").alias("first_no"),
        )


def _string_array_literal(names: Iterable[str]) -> Column:
    return array(*map(lit, names)).cast("array<string>")


def _make_names_unique(names: Iterable[str], taken: Iterable[str]) -> Iterator[str]:
    used_names = {"", *taken}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        used_names.add(unique_name.casefold())
        yield unique_name
