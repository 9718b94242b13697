"""Range joins between points in time and the intervals (spans) that contain them.

Spark evaluates a range condition as a filter over all pairs with equal keys, which is quadratic for
a key with many spans. This module instead buckets time into grid cells of 1, 16, 256, ... ticks. A
span is covered by at most 30 cells of each size and a point falls in one cell of each size, so the
two can be equi-joined on the cell. The cost scales with the input and output sizes, regardless of
the length, number or nesting of the spans, and a hot key is distributed across its cells.

Time columns can be numbers, dates or timestamps, with a tick of 1, a day or a second respectively.
A span contains the points with matching keys and ``start <= time < end``. A null end is unbounded.
A null key, time or start never matches, and NaN is treated as null. Both tables are read twice,
the first time to determine which cell sizes are needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    hour,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    minute,
    second,
    sequence,
    shiftright,
    struct,
    try_subtract,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallyloom.operators.joins import null_safe_join, union_all
from tallyloom.operators.layout import bounded_tasks
from tallyloom.operators.ordered import OrderedGroups
from tallyloom.sources.scratch import scratch_table

_STEP_BITS = 4
_LAST_SIBLING = (1 << _STEP_BITS) - 1
_SHIFT = "_shift"
_CELL = "_cell"
_FIRST = "_first"
_LAST = "_last"
_TIME = "_time"
_KIND, _OTHER = "_kind", "_other"
_STARTS, _ENDS, _POINT = range(3)

Keys = Sequence[str] | Mapping[str, str]


def interval_join(
    points_df: DataFrame,
    spans_df: DataFrame,
    keys: Keys,
    time: str,
    start: str,
    end: str,
) -> DataFrame:
    """Return one row for each pair of a point and a span that contains it.

    ``keys`` lists join keys common to both tables, or maps point key columns to span key columns.
    The result has the point columns followed by the non-key span columns; names must not collide.
    """
    spans_df, keys = _align_join_keys(spans_df, keys)
    span_cols = spans_df.drop(*keys).columns
    if collisions := sorted(
        {*map(str.lower, span_cols)} & {*map(str.lower, points_df.columns)}
    ):
        raise ValueError(f"Both the points and the spans have the columns {collisions}")
    grid = _IntervalGrid.of(points_df, spans_df, time, start, end)
    pairs_df = grid.locate(points_df, time).join(
        grid.tile(spans_df), [*keys, _SHIFT, _CELL]
    )
    return pairs_df.filter(_interval_contains(time, start, end)).select(
        *points_df.columns, *span_cols
    )


def sum_over_intervals(
    points_df: DataFrame,
    spans_df: DataFrame,
    keys: Keys,
    time: str,
    start: str,
    end: str,
    **values: Column,
) -> DataFrame:
    """Return each span with the sums of ``values`` over its points, or null if it contains none.

    No point-span pairs are generated, so overlapping spans add no cost. Integer sums are computed
    eagerly, as the difference between the running totals at a span's endpoints. Fractional values
    would lose precision that way, so they are pre-aggregated per cell instead.
    """
    aligned_df, key_cols = _align_join_keys(spans_df, keys)
    value_schema = points_df.select(
        *(value.alias(name) for name, value in values.items())
    ).schema
    column_pairs = [(time, start), (time, end), *zip(key_cols, key_cols)]
    if all(_is_integral(field.dataType) for field in value_schema) and all(
        _types_compatible(
            points_df.schema[point_col].dataType, aligned_df.schema[span_col].dataType
        )
        for point_col, span_col in column_pairs
    ):
        summed_df = _running_totals(
            points_df, aligned_df, key_cols, time, start, end, values
        )
        return summed_df.toDF(*spans_df.columns, *values)
    bounds_df = aligned_df.select(*key_cols, start, end).distinct()
    grid = _IntervalGrid.of(points_df, aligned_df, time, start, end)
    exact_time = when(col(_SHIFT) == 0, col(time)).alias(_TIME)
    totals_df = (
        grid.locate(points_df, time)
        .groupBy(*key_cols, _SHIFT, _CELL, exact_time)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .join(grid.tile(bounds_df), [*key_cols, _SHIFT, _CELL])
        .filter(isnull(_TIME) | _interval_contains(_TIME, start, end))
        .groupBy(*key_cols, start, end)
        .agg(*(F.sum(name).alias(name) for name in values))
    )
    return null_safe_join(aligned_df, totals_df, [*key_cols, start, end], "left").toDF(
        *spans_df.columns, *values
    )


def _running_totals(
    points_df: DataFrame,
    spans_df: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute each span's sums from running totals over a timeline of points and span endpoints."""
    event_type = col(_KIND)
    event_time = col(_TIME)
    other_bound = col(_OTHER)
    aliases = {name: f"_value_{i}" for i, name in enumerate(values)}
    point_events_df = points_df.filter(_to_tick(points_df, time).isNotNull()).select(
        *keys,
        col(time).alias(_TIME),
        lit(_POINT).alias(_KIND),
        *(values[name].alias(alias) for name, alias in aliases.items()),
    )
    endpoints = (
        struct(
            col(bound).alias(_TIME), lit(kind).alias(_KIND), col(opposite).alias(_OTHER)
        )
        for kind, bound, opposite in ((_STARTS, start, end), (_ENDS, end, start))
    )
    nonempty_df = spans_df.filter(
        _to_tick(spans_df, start).isNotNull() & _interval_contains(start, start, end)
    )
    timeline_df = union_all(
        [point_events_df, nonempty_df.select(*keys, inline(array(*endpoints)))]
    )
    for key in keys:
        timeline_df = timeline_df.filter(isnotnull(key))
    # Without join keys, use a constant key so that all spans share one timeline.
    group_keys = [*keys] or [_CELL]
    timeline_df = timeline_df if keys else timeline_df.withColumn(_CELL, lit(0))
    groups = OrderedGroups.balanced(
        timeline_df,
        group_keys,
        [event_time.isNull(), event_time, event_type],
        keep_repeats=True,
    )
    # Use decimals because a running total can overflow even when no span's sum does.
    increments = {
        f"{alias}_sum": zeroifnull(alias).cast("decimal(19,0)")
        for alias in aliases.values()
    }
    increments |= {
        f"{alias}_count": isnotnull(alias).cast("int") for alias in aliases.values()
    }

    def span_delta(name: str) -> Column:
        at_start, at_end = (
            F.max(when(event_type == kind, col(name))) for kind in (_STARTS, _ENDS)
        )
        return (at_end - at_start).cast("long")

    sums = (
        when(span_delta(f"{a}_count") > 0, span_delta(f"{a}_sum")).alias(n)
        for n, a in aliases.items()
    )
    totals_df = (
        groups.with_running_totals(**increments)
        .to_frame()
        .filter(event_type != _POINT)
        .groupBy(
            *keys,
            when(event_type == _STARTS, event_time).otherwise(other_bound).alias(start),
            when(event_type == _ENDS, event_time).otherwise(other_bound).alias(end),
        )
        .agg(*sums)
    )
    with bounded_tasks(spans_df.sparkSession, groups.size):
        return scratch_table(
            null_safe_join(spans_df, totals_df, [*keys, start, end], "left")
        )


def _is_integral(dtype: DataType) -> bool:
    return isinstance(dtype, IntegralType)


def _types_compatible(left: DataType, right: DataType) -> bool:
    return left == right or (_is_integral(left) and _is_integral(right))


@dataclass(frozen=True)
class _IntervalGrid:
    """A multi-level time grid: each span's first and last tick, and the cell sizes as bit shifts."""

    first: Column
    last: Column
    shifts: range

    @classmethod
    def of(
        cls, points_df: DataFrame, spans_df: DataFrame, time: str, start: str, end: str
    ) -> _IntervalGrid:
        """Build the grid for the given points and spans.

        Spans are clipped to the points' time range, so open or distant ends need no larger cells.
        """
        tick = _to_tick(points_df, time)
        start_tick = _to_tick(spans_df, start)
        end_tick = _to_tick(spans_df, end)
        tick_bounds = points_df.agg(F.min(tick), F.max(tick)).first()
        min_tick, max_tick = (lit(bound).cast("long") for bound in tick_bounds)
        if isinstance(spans_df.schema[end].dataType, (IntegralType, DateType)):
            end_tick = coalesce(try_subtract(end_tick, lit(1)), end_tick)
        first = when(start_tick.isNotNull(), greatest(start_tick, min_tick))
        last = least(end_tick, max_tick)
        max_length = (
            spans_df.agg(F.max(last.cast("decimal(20,0)") - first)).first()[0] or 0
        )
        return cls(
            first, last, range(0, max(int(max_length), 1).bit_length(), _STEP_BITS)
        )

    def locate(self, points_df: DataFrame, time: str) -> DataFrame:
        """Explode each point into one row per cell size, with the cell that contains it."""
        tick = _to_tick(points_df, time)
        exploded_df = points_df.filter(tick.isNotNull()).withColumn(
            _SHIFT, explode(lit([*self.shifts]))
        )
        return exploded_df.withColumn(_CELL, _cell_index(tick))

    def tile(self, spans_df: DataFrame) -> DataFrame:
        """Explode each span into cells that cover each of its ticks exactly once.

        At each size, these are the cells between the two endpoint cells that share a parent cell
        with an endpoint. The endpoint ticks themselves are covered by cells of the smallest size.
        """
        left = _cell_index(col(_FIRST))
        right = _cell_index(col(_LAST))
        inset = (col(_SHIFT) > 0).cast("int")
        low, high = left + inset, right - inset
        left_cells = _cell_range(low, left.bitwiseOR(_LAST_SIBLING))
        edge_cells = concat(
            left_cells, _cell_range(right.bitwiseAND(~_LAST_SIBLING), high)
        )
        are_siblings = shiftright(left, _STEP_BITS) == shiftright(right, _STEP_BITS)
        return (
            spans_df.withColumns({_FIRST: self.first, _LAST: self.last})
            .filter(col(_FIRST) <= col(_LAST))
            .withColumn(_SHIFT, explode(lit([*self.shifts])))
            .withColumn(
                _CELL,
                explode(
                    when(are_siblings, _cell_range(low, high)).otherwise(edge_cells)
                ),
            )
        )


def _align_join_keys(spans_df: DataFrame, keys: Keys) -> tuple[DataFrame, list[str]]:
    if isinstance(keys, Mapping):
        spans_df = spans_df.withColumnsRenamed(
            {span_key: point_key for point_key, span_key in keys.items()}
        )
    return spans_df, list(keys)


def _to_tick(df: DataFrame, name: str) -> Column:
    value = col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, IntegralType):
        return value.cast("long")
    if isinstance(dtype, NumericType):
        return when(~isnan(value), floor(value.cast("double")))
    if isinstance(dtype, DateType):
        return unix_date(value).cast("long")
    if isinstance(dtype, TimestampType):
        return unix_seconds(value)
    if isinstance(dtype, TimestampNTZType):
        days = unix_date(value.cast("date")).cast("long")
        return 60 * (60 * (24 * days + hour(value)) + minute(value)) + second(value)
    raise ValueError(
        f"{name} is {dtype.simpleString()}, not a number, date or timestamp"
    )


def _cell_index(tick: Column) -> Column:
    return call_function("shiftright", tick, col(_SHIFT))


def _cell_range(low: Column, high: Column) -> Column:
    return when(low <= high, sequence(low, high)).otherwise(array())


def _interval_contains(time: str, start: str, end: str) -> Column:
    return (col(start) <= col(time)) & (isnull(end) | (col(time) < col(end)))
