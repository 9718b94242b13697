"""Partitioning helpers for bounded task sizes and deterministic ordering of training data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import temporary_settings
from tallyloom.sources.scratch import checkpoint

ROWS_PER_PARTITION = 50_000
TASK_ROWS = 500_000


def task_count(spark: SparkSession, size: int) -> int:
    """Return the number of tasks for ``size`` rows: one if they fit, else at least one per core."""
    num_tasks = math.ceil(size / TASK_ROWS)
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def repartition_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition about ``size`` rows by key, targeting at most ``TASK_ROWS`` per partition.

    By default, Spark caps the task count at the session's shuffle partitions and coalesces them by
    compressed size, so the data each task sorts or groups would grow with the table.
    """
    num_tasks = task_count(rows.sparkSession, size)
    return (
        rows.repartition(num_tasks, *keys) if num_tasks > 1 else rows.repartition(*keys)
    )


def bounded_tasks(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """Return a context that sizes scans and shuffles of ``size`` rows to about ``TASK_ROWS`` per task.

    Unlike ``repartition_by_size``, this allows map-side deduplication. It only affects jobs that
    run inside the context, and a scan is never split finer than its files' row groups.
    """
    num_tasks = task_count(spark, size)
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return temporary_settings(spark, settings if num_tasks > 1 else {})


def checkpoint_deterministic(
    rows: DataFrame,
    key: Sequence[str],
    distinct_count: int,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Deduplicate by key and checkpoint, with partitioning and order determined only by the keys.

    MLlib draws random numbers per partition and row, so a seeded model is reproducible only if the
    layout is too; changing ``rows_per_partition`` affects the model just as changing the seed does.
    Partitioning and deduplication share one shuffle. The checkpoint lets training recover from
    executor loss.
    """
    partitioned_df = rows.repartition(distinct_count // rows_per_partition + 1, *key)
    return checkpoint(
        partitioned_df.dropDuplicates(list(key)).sortWithinPartitions(*key)
    )
