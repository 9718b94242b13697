"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

_JOIN_KEY = "_join_key"
_FILTER_SLOTS = 1 << 22


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal, as ``groupBy`` does.

    The keys are compared as a single struct. This also forces a separate shuffle on each side when
    ``right_df`` is an aggregate on the same keys, which Spark needs in order to split a hot key.
    The key columns come from ``left_df``, so right and full joins aren't supported.
    """
    join_key = struct(*keys)
    keyed_right_df = right_df.withColumn(_JOIN_KEY, join_key).drop(*keys)
    return (
        left_df.withColumn(_JOIN_KEY, join_key)
        .join(keyed_right_df, _JOIN_KEY, how)
        .drop(_JOIN_KEY)
    )


def prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` may occur in ``lookup_df``, without shuffling ``df``.

    Keys are hashed into about four million slots, which bounds the broadcast size for any
    ``lookup_df``. Hash collisions cause some false positives, so an exact join must follow.
    """
    slot = pmod(xxhash64(key), lit(_FILTER_SLOTS))
    slots_df = lookup_df.select(slot.alias(_JOIN_KEY)).distinct()
    return df.join(broadcast(slots_df), slot == col(_JOIN_KEY), "semi")


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (``None`` if there are none).

    Group sizes are counted eagerly, so ``df`` should be cheap to recompute.
    """
    oversized_df = (
        df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    )
    if oversized_df.isEmpty():
        return df, None
    return null_safe_join(df, oversized_df, keys, "anti"), null_safe_join(
        df, oversized_df, keys, "semi"
    )
