"""Ranking operators that avoid sorting a whole group in one task.

For top-N queries, each task keeps only its local top rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyloom.operators.joins import null_safe_join
from tallyloom.sources.scratch import checkpoint


def top_n(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order``, numbered from 1 in a leading ``pos`` column."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(count).select(position.alias("pos"), "*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str = "pos",
) -> DataFrame:
    """Return the first ``count`` rows per group by ``order``, numbered from 1 in column ``name``."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, position).filter(col(name) <= count)


def number_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort the rows by ``order`` and add a global 1-based row number as ``pos``.

    Rows are range-partitioned on the full sort key, so ties on its leading columns spread across
    tasks. Each partition is numbered locally, and the offsets are broadcast: one row per shuffle
    partition. Range boundaries are sampled, so a checkpoint gives both readers the same partitions.
    """
    ranged_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {"_range": spark_partition_id(), "pos": monotonically_increasing_id()}
    ranged_df = checkpoint(ranged_df.withColumns(id_cols))
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_range"))
    offsets = ranged_df.groupBy("_range").agg(
        (cumulative_count - F.max("pos")).alias("_offset")
    )
    joined_df = ranged_df.join(broadcast(offsets), "_range")
    return joined_df.withColumn("pos", col("pos") + col("_offset")).drop(
        "_range", "_offset"
    )


def rank_in_group(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[Column], name: str
) -> DataFrame:
    """Rank each group's rows as ``pos`` by ``metrics`` descending, breaking ties by column ``name``.

    If ``keys`` is empty, the rows are returned in rank order.
    """
    ranked_df = number_rows(df, [*keys, *map(desc, metrics), asc_nulls_last(name)])
    position = col("pos")
    if keys:
        group_offsets = ranked_df.groupBy(*keys).agg(
            (F.min("pos") - 1).alias("_before")
        )
        ranked_df = null_safe_join(ranked_df, group_offsets, keys)
        position = position - col("_before")
    return ranked_df.withColumn("pos", position.cast("int")).drop("_before")
