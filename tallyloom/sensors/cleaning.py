"""Gap interpolation and outlier detection for sensor time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tallyloom.functions.numeric import finite_or_null
from tallyloom.operators.nearby import SLICE_LENGTH, with_local_medians, with_nearest
from tallyloom.sensors.readings import MEASURES, READING_KEY, deduplicate_readings

MAX_GAP_SECONDS = 3600
OUTLIER_WINDOW_SECONDS = 900
MIN_NEIGHBOURS = 5
MAX_SCALED_MADS = 5.0
# Converts the median absolute deviation (MAD) to a standard deviation for normal distributions.
_MAD_SCALE_FACTOR = 1.4826


def interpolate_gaps(
    readings: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    slice_seconds: int = SLICE_LENGTH,
) -> DataFrame:
    """Deduplicate readings and fill missing values by linear interpolation.

    Null, NaN and infinite values count as missing. Each is interpolated between the site's previous
    and next finite values of that measure if they are at most ``max_gap_seconds`` apart, and is
    null otherwise. ``filled_values`` and ``missing_values`` count each outcome per row.
    """
    finite_df = readings.select(
        *READING_KEY, *(finite_or_null(name).alias(name) for name in MEASURES)
    )
    with_neighbours = with_nearest(
        deduplicate_readings(finite_df),
        ["site_id"],
        "unix_time",
        MEASURES,
        max_gap_seconds,
        slice_seconds,
    )
    null_count = sum(isnull(name).cast("int") for name in MEASURES)
    filled_cols = (
        coalesce(name, _interpolate_linear(name, max_gap_seconds)).alias(name)
        for name in MEASURES
    )
    return with_neighbours.select(
        *READING_KEY, *filled_cols, null_count.alias("filled_values")
    ).withColumns(
        {
            "filled_values": col("filled_values") - null_count,
            "missing_values": null_count,
        }
    )


def flag_outliers(
    readings: DataFrame,
    reach: int = OUTLIER_WINDOW_SECONDS,
    max_scaled_mads: float = MAX_SCALED_MADS,
    slice_seconds: int = SLICE_LENGTH,
) -> DataFrame:
    """Deduplicate readings, set outlier values to null and record them in ``outliers``.

    Uses a Hampel filter whose window is the site's finite values of the measure within ``reach``
    seconds. A value is an outlier if its window has at least five values and a nonzero MAD, and it
    is more than ``max_scaled_mads`` scaled MADs from the window median. Other values are unchanged.
    """

    def detect_outlier(name: str) -> Column:
        window_stats = col(f"{name}_local")
        scaled_mad = _MAD_SCALE_FACTOR * window_stats["deviation"]
        exceeds_threshold = (
            F.abs(col(name) - window_stats["median"]) > max_scaled_mads * scaled_mad
        )
        details = struct(
            lit(name).alias("measure"),
            col(name).alias("measured_value"),
            window_stats["count"].alias("neighbours"),
            window_stats["median"].alias("local_median"),
            scaled_mad.alias("local_spread"),
        )
        return when(
            (window_stats["count"] >= MIN_NEIGHBOURS)
            & (scaled_mad > 0)
            & exceeds_threshold,
            details,
        )

    deduplicated = deduplicate_readings(readings.select(*READING_KEY, *MEASURES))
    with_stats = with_local_medians(
        deduplicated, ["site_id"], "unix_time", MEASURES, reach, slice_seconds
    )
    return with_stats.select(
        *READING_KEY,
        *(
            when(detect_outlier(name).isNull(), col(name)).alias(name)
            for name in MEASURES
        ),
        array_compact(array(*map(detect_outlier, MEASURES))).alias("outliers"),
    )


def _interpolate_linear(name: str, max_gap_seconds: int) -> Column:
    before = col(f"{name}_before")
    after = col(f"{name}_after")
    gap = after.time - before.time
    weight = (col("unix_time") - before.time) / gap
    # A weighted average avoids overflow from subtracting the endpoints. Rounding can push it
    # slightly outside their range, so clamp the result.
    interpolated = (1 - weight) * before.value + weight * after.value
    lower_bound = least(before.value, after.value)
    upper_bound = greatest(before.value, after.value)
    return when(
        gap <= max_gap_seconds, least(greatest(interpolated, lower_bound), upper_bound)
    )
