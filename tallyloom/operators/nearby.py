"""Two-sided time window operations on series that may be too large for one task.

Each series is partitioned into time slices. A slice also gets overlap rows from just beyond its
boundaries, so every row it owns has a complete window and the result doesn't depend on the slicing.
Times must be integers and unique within a series, so the slice length bounds a slice's row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, pmod, sequence, struct, when
from pyspark.sql.types import LongType, StructType

from tallyloom.functions.numeric import floor_div
from tallyloom.operators.tasks import register_pickle_by_value, solve_per_group

register_pickle_by_value(__name__)

SLICE_LENGTH = 1 << 18

_SLICE, _OWN = "_slice", "_own"
_MAX_CELLS_PER_BATCH = 1 << 20
_LOCAL_STATS_SCHEMA = (
    StructType()
    .add("count", LongType())
    .add("median", "double")
    .add("deviation", "double")
)


def with_nearest(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    reach: int,
    slice_length: int = SLICE_LENGTH,
) -> DataFrame:
    """Add the previous and next non-null value of each column in ``values``, using one shuffle.

    ``<name>_before`` and ``<name>_after`` hold the ``time`` and ``value`` of the nearest earlier
    and later row in which that column isn't null. They are null if there is none within ``reach``.
    """
    sliced_df = _assign_slices(rows, time, reach, slice_length)
    row_time = col(time)
    lookups = {}
    for side, order in (("before", row_time.asc()), ("after", row_time.desc())):
        window = Window.partitionBy(*keys, _SLICE).orderBy(order)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        for name in values:
            entry = struct(row_time.alias("time"), col(name).alias("value"))
            lookups[f"{name}_{side}"] = F.last(when(isnotnull(name), entry), True).over(
                window
            )
    in_range = {
        name: when(F.abs(col(name).time - row_time) <= reach, col(name))
        for name in lookups
    }
    return (
        sliced_df.withColumns(lookups)
        .filter(_OWN)
        .withColumns(in_range)
        .drop(_SLICE, _OWN)
    )


def with_local_medians(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    reach: int,
    slice_length: int = SLICE_LENGTH,
) -> DataFrame:
    """Return each row's keys, time and ``values``, with centred rolling statistics for each value.

    The window covers the column's finite values within ``reach`` of the row's time, including the
    current row. ``<name>_local`` holds their ``count``, ``median`` and median absolute
    ``deviation``. It is null where the row's value isn't finite.
    """
    output_types = {name: rows.schema[name].dataType for name in (time, *values)}
    output_types |= {f"{name}_local": _LOCAL_STATS_SCHEMA for name in values}
    sliced_df = _assign_slices(
        rows.select(*keys, time, *values), time, reach, slice_length
    )
    summarise = partial(_summarise_slice, time=time, values=values, reach=reach)
    return solve_per_group(sliced_df, [*keys, _SLICE], summarise, **output_types).drop(
        _SLICE
    )


def _assign_slices(rows: DataFrame, time: str, reach: int, length: int) -> DataFrame:
    if not 0 <= reach <= length:
        raise ValueError(
            f"The reach must be from 0 to the slice length {length}, not {reach}"
        )
    slice_id = floor_div(col(time), length)
    offset = pmod(time, length)
    first = slice_id - (offset < reach).cast("int")
    last = slice_id + (offset + reach >= length).cast("int")
    exploded_df = rows.withColumn(_SLICE, explode(sequence(first, last)))
    return exploded_df.withColumn(_OWN, col(_SLICE) == slice_id)


def _summarise_slice(
    rows: pa.Table, time: str, values: Sequence[str], reach: int
) -> dict[str, pa.ChunkedArray]:
    rows = rows.sort_by(time)
    columns = {name: rows[name] for name in (time, *values)}
    for name in values:
        series = rows[name].to_numpy()
        is_finite = np.isfinite(series)
        stats = np.zeros((3, len(series)))
        stats[:, is_finite] = _rolling_medians(
            rows[time].to_numpy()[is_finite], series[is_finite], reach
        )
        stats_struct = pa.StructArray.from_arrays(
            list(stats), _LOCAL_STATS_SCHEMA.names, mask=pa.array(~is_finite)
        )
        columns[f"{name}_local"] = pa.chunked_array([stats_struct])
    return {name: column.filter(rows[_OWN]) for name, column in columns.items()}


def _rolling_medians(times: np.ndarray, values: np.ndarray, reach: int) -> np.ndarray:
    """Compute rolling counts, medians and MADs, with each window as a NaN-padded matrix row."""
    times = times - times[:1]
    starts = np.searchsorted(times, times - reach)
    counts = np.searchsorted(times, times + reach, "right") - starts
    stats = np.tile(counts.astype(float), (3, 1))
    offsets = np.arange(counts.max(initial=1))
    batch_size = max(1, _MAX_CELLS_PER_BATCH // len(offsets))
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(times), batch_size)
    ):
        windows = values.take(starts[batch, None] + offsets, mode="clip")
        windows[offsets >= counts[batch, None]] = np.nan
        stats[1, batch] = medians = _row_medians(windows, counts[batch])
        stats[2, batch] = _row_medians(
            np.abs(windows - medians[:, None]), counts[batch]
        )
    return stats


def _row_medians(windows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sorted_windows = np.sort(windows, axis=1)
    row_idx = np.arange(len(windows))
    return (
        sorted_windows[row_idx, (counts - 1) // 2] / 2
        + sorted_windows[row_idx, counts // 2] / 2
    )
