"""Exact distinct counts over a log with duplicate rows, without shuffling the full log.

Deduplicating first would shuffle every row. Instead, each id sets one bit in a 64-bit word, and
words are combined map-side with a bitwise OR. This removes duplicates, packs up to 64 consecutive
ids into one row, and collapses all rows that meet no condition into one row per group. A group's
words are distributed across all reducers, so hot keys need no extra skew handling.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    when,
)

WORD_COLUMN = "id_word"
_WORD_SHIFT = 6
_BIT_MASK = (1 << _WORD_SHIFT) - 1


def count_distinct_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the distinct ids per group that meet each named condition, or 0 if none do."""
    bitmaps_df = id_bitmaps(df, id_column, keys, conditions)
    return bitmaps_df.groupBy(*keys).agg(*bitmap_counts(conditions))


def id_bitmaps(
    df: DataFrame, id_column: str, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group and word, with a bitmap of matching ids for each condition."""
    flags = {name: col(name) for name in conditions}
    flagged_df = df.select(
        *keys, id_column, *(cond.alias(name) for name, cond in conditions.items())
    )
    row_id = col(id_column).cast("long")
    bit_offset = row_id.bitwiseAND(_BIT_MASK).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    word_index = when(
        reduce(operator.or_, flags.values()), shiftright(row_id, _WORD_SHIFT)
    )
    return flagged_df.groupBy(*keys, word_index.alias(WORD_COLUMN)).agg(
        *(
            bit_or(when(flag, bit).otherwise(0)).alias(name)
            for name, flag in flags.items()
        )
    )


def bitmap_counts(names: Iterable[str]) -> list[Column]:
    """Build aggregates that count the ids in the named bitmaps. Words must be unique per group."""
    return [F.sum(bit_count(name)).alias(name) for name in names]
