"""As-of join: match each row to the fact with the same key that is nearest in time, at any distance.

Instead of generating row-fact pairs, both tables are unioned into one timeline per key and the
previous or next fact is filled onto each row. Hot keys are range-partitioned. Each direction
therefore takes one shuffle of the two tables.

Time columns can be numbers, dates or timestamps, with distances in units, days or seconds
respectively. Null keys and null or non-finite times never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallyloom.functions.numeric import finite_or_null
from tallyloom.operators.joins import union_all
from tallyloom.operators.ordered import MAX_GROUP_ROWS, OrderedGroups
from tallyloom.sources.scratch import scratch_table

DIRECTIONS = ("backward", "forward", "nearest")

_SERIES = "_series"
_AT = "_at"
_TURN = "_turn"
_FACT = "_fact"


def as_of_join(
    df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    time: str,
    fact_time: str,
    direction: str = "backward",
    tolerance: float | None = None,
    strict: bool = False,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return each row once with the non-key columns of its matching fact, or nulls if unmatched.

    The match is the latest fact at or before the row's time (``backward``), the earliest at or
    after it (``forward``), or the closer of the two (``nearest``, preferring the earlier on a tie).
    ``tolerance`` is the maximum distance, and ``strict`` excludes exact time matches. Among facts
    with the same key and time, the one whose non-key columns sort first is used. Those column
    names must not collide with the columns of ``df``, which is read twice.
    """
    if direction not in DIRECTIONS:
        raise ValueError(
            f"The direction must be one of {DIRECTIONS}, not {direction!r}"
        )
    fact_cols = facts_df.drop(*keys).columns
    if collisions := sorted(
        {*map(str.lower, fact_cols)} & {*map(str.lower, df.columns)}
    ):
        raise ValueError(f"Both the rows and the facts have the columns {collisions}")

    left_df = _with_series_position(df, keys, time)
    fact = struct(_AT, *fact_cols).alias(_FACT)
    right_df = _with_series_position(facts_df, keys, fact_time).select(
        _SERIES, _AT, fact
    )
    right_df = right_df.filter(isnotnull(_AT))
    if direction == "nearest":
        left_df = scratch_table(
            _fill_closest_fact(left_df, right_df, "backward", strict, max_group_rows)
        )
        left_df = _fill_closest_fact(
            left_df, right_df, "forward", strict, max_group_rows
        )
        before = col("_backward")
        after = col("_forward")
        closest = coalesce(
            when(_distance(after) < _distance(before), after), before, after
        )
    else:
        left_df = _fill_closest_fact(
            left_df, right_df, direction, strict, max_group_rows
        )
        closest = col(f"_{direction}")
    is_match = isnotnull(_AT) if tolerance is None else _distance(closest) <= tolerance
    joined_df = left_df.withColumn(_FACT, when(is_match, closest))
    return joined_df.select(
        *df.columns, *(col(_FACT)[name].alias(name) for name in fact_cols)
    )


def _with_series_position(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Add the series key and numeric time position, which is null for rows that can't match."""
    has_keys = lit(True)
    for key in keys:
        has_keys &= isnotnull(key)
    series_key = struct(*keys) if keys else lit(0)
    return df.withColumns(
        {_SERIES: series_key, _AT: when(has_keys, _to_numeric(df, time))}
    )


def _to_numeric(df: DataFrame, name: str) -> Column:
    """Convert a time column to a number. Integers are cast to decimal to keep distances exact."""
    value = col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, IntegralType):
        return value.cast("decimal(19,0)")
    if isinstance(dtype, NumericType):
        return finite_or_null(name)
    if isinstance(dtype, DateType):
        return unix_date(value).cast("long")
    if isinstance(dtype, TimestampType):
        return (unix_micros(value).cast("decimal(19,0)") / 1_000_000).cast(
            "decimal(19,6)"
        )
    if isinstance(dtype, TimestampNTZType):
        return (value - lit("1970-01-01").cast(dtype)).cast("decimal(19,6)")
    raise ValueError(
        f"{name} is {dtype.simpleString()}, not a number, date or timestamp"
    )


def _fill_closest_fact(
    df: DataFrame,
    facts_df: DataFrame,
    direction: str,
    strict: bool,
    max_group_rows: int,
) -> DataFrame:
    """Add the closest fact in one direction as a ``_backward`` or ``_forward`` column.

    A backward lookup runs as a forward lookup on negated time, so both break ties the same way.
    """
    priorities = (df, 0), (facts_df, -1 if strict else 1)
    timeline_df = union_all(
        side.withColumn(_TURN, lit(priority)) for side, priority in priorities
    )
    time = col(_AT) if direction == "forward" else -col(_AT)
    order_by = [time, _TURN, _FACT]
    groups = OrderedGroups.balanced(
        timeline_df, [_SERIES], order_by, max_group_rows, keep_repeats=True
    )
    filled_df = groups.with_next(**{f"_{direction}": col(_FACT)}).to_frame()
    return filled_df.filter(col(_TURN) == 0).drop(_TURN, _FACT)


def _distance(fact: Column) -> Column:
    return F.abs(fact[_AT] - col(_AT))
