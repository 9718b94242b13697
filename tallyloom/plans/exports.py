"""Schema-inferring loads of exports. ``name`` is a directory or the table ``<name>_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.exports import load_delimited_export, load_json_export
from tallyloom.sales.parsing import SEPARATOR
from tallyloom.sources import lines
from tallyloom.sources.scratch import new_scratch_path


def delimited_export_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = lines.SALES_DATASET,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Load delimited files, reading column names from headers and inferring types from values."""
    lines_df = lines.read_file_lines(spark, data_dir, name, as_files=True)
    return load_delimited_export(
        lines_df, output_dir or new_scratch_path(spark, "export"), separator
    )


def jsonl_export_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = lines.IMAGE_METADATA_DATASET,
) -> DataFrame:
    """Load all fields of JSON Lines files, including nested fields, and report the schema."""
    lines_df = lines.read_text_files(
        spark, lines.resolve_text_folder(spark, data_dir, name)
    )
    return load_json_export(lines_df, output_dir or new_scratch_path(spark, "export"))
