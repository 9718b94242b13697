"""Readers for line-oriented raw input, such as delimited sales files and JSON Lines image metadata.

The data folder stores each dataset either as a folder of text files, ``<name>/``, or packed into a
Parquet table with one row per line, ``<name>_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    monotonically_increasing_id,
    regexp_extract,
    sha1,
    struct,
    when,
)

from tallyloom.sources import filesystem
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.scratch import new_scratch_path, scratch_table
from tallyloom.sources.tables import read_table, table_path

SALES_DATASET = "game_sales"
IMAGE_METADATA_DATASET = "image_meta"


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``line_text`` row per line. Lines end in LF or CRLF; a lone CR is kept as text."""
    return _scan(spark, path).select(_line_text_column())


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines with a ``file_name`` relative to ``folder`` and a ``line_id`` in file order.

    The ID combines the block offset with the line's position in that block, so a large file can
    still be split across tasks.
    """
    metadata = col("_metadata")
    return _scan(spark, folder).select(
        filesystem.relative_file_path(spark, folder, metadata.file_path).alias(
            "file_name"
        ),
        struct(metadata.file_block_start, monotonically_increasing_id()).alias(
            "line_id"
        ),
        _line_text_column(),
    )


def read_file_lines(
    spark: SparkSession, data_dir: str, dataset: str, as_files: bool = False
) -> DataFrame:
    """Read a raw dataset's numbered lines. With ``as_files``, unpack a packed dataset first."""
    if filesystem.is_folder(spark, f"{data_dir}/{dataset}"):
        return read_numbered_lines(spark, f"{data_dir}/{dataset}")
    packed_df = _read_packed_table(
        spark, data_dir, dataset, ["file_name", "line_id", "line_text"]
    )
    return _round_trip_through_files(packed_df) if as_files else packed_df


def read_lines(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read a raw dataset's lines directly from its text files or packed table."""
    if filesystem.is_folder(spark, f"{data_dir}/{dataset}"):
        return read_text_files(spark, f"{data_dir}/{dataset}")
    return _read_packed_table(spark, data_dir, dataset, ["line_text"])


def resolve_text_folder(spark: SparkSession, data_dir: str, dataset: str) -> str:
    """Return the folder of a dataset's text files, unpacking them to shared storage if needed."""
    if filesystem.is_folder(spark, f"{data_dir}/{dataset}"):
        return f"{data_dir}/{dataset}"
    folder = new_scratch_path(spark, dataset)
    read_lines(spark, data_dir, dataset).write.text(folder)
    return folder


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def _line_text_column() -> Column:
    text = col("value")
    without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return without_cr.alias("line_text")


def _read_packed_table(
    spark: SparkSession, data_dir: str, dataset: str, columns: list[str]
) -> DataFrame:
    if (table := f"{dataset}_lines") in SCHEMAS:
        return read_table(spark, data_dir, table, columns).select(*columns)
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def _round_trip_through_files(packed_df: DataFrame) -> DataFrame:
    """Write the lines as ordered part files partitioned by file name hash, then read them back."""
    spark = packed_df.sparkSession
    sort_cols = ["file", "line_id"]
    folder = new_scratch_path(spark, "files")
    keyed_df = packed_df.withColumn("file", sha1("file_name"))
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df.select("file", "line_text").write.partitionBy("file").text(folder)
    file_hash, part_number = (
        regexp_extract("file_name", r"=(\w+)/part-(\d+)", group) for group in (1, 2)
    )
    line_id = struct(part_number.cast("long"), "line_id").alias("line_id")
    lines_df = read_numbered_lines(spark, folder).select(
        file_hash.alias("file"), line_id, "line_text"
    )
    file_names_df = scratch_table(keyed_df.select("file", "file_name").distinct())
    return lines_df.join(file_names_df, "file").select(packed_df.columns)
