"""Streaming readers for the input tables.

The existing backlog is processed in roughly ``batches`` micro-batches, or more if it is very large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.sources import filesystem
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.tables import conform_to_schema, read_table, table_path

MAX_TABLE_BATCH_BYTES = 2**38
# By default, Spark silently skips files modified more than a week before the newest one.
UNLIMITED_FILE_AGE = "36500d"


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, batches: int = 1
) -> DataFrame:
    """Stream Parquet files from a directory, conformed to the table's declared schema.

    Existing files are validated up front and may use any supported variant of the schema.
    """
    schema = (
        spark.read.parquet(folder).schema
        if filesystem.list_names(spark, folder)
        else None
    )
    return conform_to_schema(
        _read_parquet_stream(spark, folder, schema or SCHEMAS[table], batches), table
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    batches: int,
    replay_dir: str,
) -> DataFrame:
    """Stream the selected columns of a table in ``data_dir``.

    A table stored as a directory is streamed in place, so files added later are picked up.
    A single-file table is replayed by splitting it into smaller files in ``replay_dir``.
    The split runs once per file version; if the file changes, only new rows are appended.
    """
    path = table_path(data_dir, table)
    if filesystem.is_folder(spark, path):
        return read_folder_stream(spark, path, table, batches).select(*columns)
    df = read_table(spark, data_dir, table).select(*columns)
    versions_dir = f"{replay_dir}.versions"
    version = filesystem.fingerprint(spark, path)
    if version not in filesystem.list_names(spark, versions_dir):
        rows_per_file = max(1, math.ceil(df.count() / batches))
        if filesystem.list_names(spark, replay_dir):
            df = df.subtract(spark.read.schema(df.schema).parquet(replay_dir))
        df.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
            replay_dir
        )
        filesystem.create_text(spark, f"{versions_dir}/{version}", path)
    return _read_parquet_stream(spark, replay_dir, df.schema, batches)


def _read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, batches: int
) -> DataFrame:
    options = _build_source_options(spark, folder, batches, MAX_TABLE_BATCH_BYTES)
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def _build_source_options(
    spark: SparkSession, folder: str, batches: int, max_bytes: int
) -> dict[str, str]:
    """Build file source options, with 10% headroom per batch because batches read whole files."""
    backlog_bytes = filesystem.measure(spark, folder).bytes
    batch_bytes = (
        math.ceil(1.1 * backlog_bytes / batches)
        if backlog_bytes and batches > 1
        else max_bytes
    )
    return {
        "maxBytesPerTrigger": str(min(batch_bytes, max_bytes)),
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
