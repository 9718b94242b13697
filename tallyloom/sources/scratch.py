"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.filesystem import locate

_TEMP_TABLE_PATHS: ContextVar[dict[DataFrame, str]] = ContextVar("passing_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation in a plan that reads them repeatedly."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet and read them back to truncate lineage in an iterative job.

    A checkpoint inherits the optimizer's size estimate, and iterative joins compound its error.
    A Parquet table reports its actual size, so each iteration chooses its join strategies from
    accurate statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    scratch_df = spark.read.schema(rows.schema).parquet(path)
    _TEMP_TABLE_PATHS.get({})[scratch_df] = path
    return scratch_df


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the scratch tables this thread writes within the context and delete them on exit.

    Yields a function that retains a table by moving it to the enclosing scope.
    """
    scope_paths = {}
    parent_paths = _TEMP_TABLE_PATHS.get({})

    def retain(df: DataFrame) -> DataFrame:
        parent_paths[df] = scope_paths.pop(df)
        return df

    token = _TEMP_TABLE_PATHS.set(scope_paths)
    try:
        yield retain
    finally:
        _TEMP_TABLE_PATHS.reset(token)
        for path in scope_paths.values():
            fs, hadoop_path = locate(spark, path)
            fs.delete(hadoop_path, True)
