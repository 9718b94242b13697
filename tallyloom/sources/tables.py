"""Schema-validating readers for the Parquet tables in a data directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.schemas import enforce_schema
from tallyloom.sources.spelling import normalize_column_names


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def conform_to_schema(
    df: DataFrame, table: str, required: Collection[str] = ()
) -> DataFrame:
    """Conform ``df`` to the table's declared column names and types, or raise ``SchemaError``."""
    return enforce_schema(normalize_column_names(df, table), table, required)


def read_table(
    spark: SparkSession, data_dir: str, table: str, required: Collection[str] = ()
) -> DataFrame:
    """Read one of the declared tables, or raise ``SchemaError``.

    Jobs that write output list the columns they need in ``required`` to fail before any write.
    """
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table)), table, required
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the football event log, including duplicates."""
    return read_table(spark, data_dir, "match_events")


def read_match_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the match sheets, one nested row per match."""
    return read_table(spark, data_dir, "match_sheets")


def read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registered players, one row per player."""
    return read_table(spark, data_dir, "players")


def read_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded bitmaps, one row per image."""
    return read_table(spark, data_dir, "image_bitmaps")


def read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the one-minute sensor readings, including duplicates."""
    return read_table(spark, data_dir, "sensor_readings")
