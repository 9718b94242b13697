"""Parse JSON Lines metadata into one description per image."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallyloom.functions.text import with_pushdown_barrier, file_stem
from tallyloom.operators.joins import null_safe_join, prefilter
from tallyloom.operators.ordered import nulls_last

KEY_FIELD = "image_key"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def metadata_records(lines: DataFrame, key_member: str = KEY_FIELD) -> DataFrame:
    """Extract key, annotation and group from lines holding one JSON object with a string key."""
    valid_df = _parse_json_lines(lines, key_member).filter("usable")
    return valid_df.select("image_key", "annotation", "image_group")


def find_invalid_lines(lines: DataFrame, key_member: str = KEY_FIELD) -> DataFrame:
    """Return the non-empty lines that don't parse to a valid record."""
    parsed = _parse_json_lines(lines.filter(col("line_text") != ""), key_member)
    return parsed.filter(~col("usable")).select("line_text")


def parse_image_descriptions(
    lines: DataFrame, key_member: str = KEY_FIELD
) -> DataFrame:
    """Deduplicate records by image key, keeping the first ordered by annotation, then group."""
    sort_key = struct(*nulls_last("annotation"), *nulls_last("image_group"))
    return (
        metadata_records(lines, key_member)
        .groupBy("image_key")
        .agg(F.min(sort_key).alias("chosen"), count("*").alias("line_count"))
        .select("image_key", "chosen.annotation", "chosen.image_group", "line_count")
    )


def join_descriptions(images: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Inner join images to descriptions on file stem, adding the key, annotation and group."""
    keyed_images = images.withColumn("image_key", file_stem("origin"))
    return null_safe_join(keyed_images, descriptions.drop("line_count"), ["image_key"])


def prefilter_described_images(images: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Keep images with a description, plus a few false positives, without shuffling pixel data."""
    keyed_images = images.withColumn("image_key", file_stem("origin"))
    return prefilter(keyed_images, descriptions, "image_key").drop("image_key")


def _parse_json_lines(lines: DataFrame, key_member: str) -> DataFrame:
    """Parse each line into its fields and a ``usable`` validity flag.

    Spark ignores anything after a line's first JSON value. To detect trailing content, the line is
    wrapped in an array and followed by a sentinel, which is the second element only if nothing
    comes in between. The sentinel is the line's own hash, which the line can't contain.
    """
    sentinel = xxhash64("line_text").cast("string")
    json_array = concat(lit("["), "line_text", lit(',{"group":"'), sentinel, lit('"}]'))
    fields = {
        "annotation": StringType(),
        "group": StringType(),
        key_member: VariantType(),
    }
    schema = ArrayType(StructType([StructField(*field) for field in fields.items()]))
    parsed = from_json(json_array, schema, _STRICT_JSON_OPTIONS)
    record = get("values", 0)
    next_record = get("values", 1)
    has_key = schema_of_variant(record[key_member]).eqNullSafe("STRING")
    is_valid = has_key & next_record["group"].cast("string").eqNullSafe(sentinel)
    return lines.select(
        "line_text", with_pushdown_barrier(parsed).alias("values")
    ).select(
        "line_text",
        is_valid.alias("usable"),
        record[key_member].cast("string").alias("image_key"),
        record["annotation"].cast("string").alias("annotation"),
        record["group"].cast("string").alias("image_group"),
    )
