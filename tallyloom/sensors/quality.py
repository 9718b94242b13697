"""Data quality checks for missing values and gaps in sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, format_string, lit, when, year

from tallyloom.functions.numeric import all_finite
from tallyloom.operators.ordered import OrderedGroups
from tallyloom.sensors.readings import (
    FEATURE_SETS,
    MEASURES,
    READING_KEY,
    READING_INTERVAL_SECONDS,
    DEFAULT_TIMEZONE,
    count_distinct_readings,
    deduplicate_readings,
    with_calendar_columns,
)

_DAY_SECONDS = 86_400


def profile_missing_values(
    readings: DataFrame, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Count the readings missing each measure and feature set, per site and local month."""
    required_cols = {measure: (measure,) for measure in MEASURES} | FEATURE_SETS
    missing_conditions = {
        name: ~all_finite(cols) for name, cols in required_cols.items()
    }
    calendar_df = with_calendar_columns(readings, timezone).withColumn(
        "year", year("local_time")
    )
    monthly_counts = count_distinct_readings(
        calendar_df, ["year", "month"], {"readings": lit(True), **missing_conditions}
    )
    monthly_counts = monthly_counts.withColumn(
        "year_month", format_string("%04d-%02d", "year", "month")
    )
    unpivoted = monthly_counts.unpivot(
        ["site_id", "year_month", "readings"], list(required_cols), "subject", "missing"
    )
    return unpivoted.select("site_id", "year_month", "subject", "readings", "missing")


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps where a site's consecutive complete readings are more than a minute apart.

    Sorting is partitioned by site and day, so each sort has at most 86,400 rows for any site size.
    """
    is_complete = col("complete")
    unix_time = col("unix_time")
    flagged = deduplicate_readings(
        readings.select(*READING_KEY, all_finite(MEASURES).alias("complete"))
    )
    with_last_time = (
        OrderedGroups.sliced(
            flagged, ["site_id"], ["unix_time"], by=floor(unix_time / _DAY_SECONDS)
        )
        .with_previous(last_time=when(is_complete, unix_time))
        .to_frame()
    )
    is_contiguous = is_complete & (
        unix_time - col("last_time") <= READING_INTERVAL_SECONDS
    )
    candidate_gaps = (
        with_last_time.filter(~is_contiguous)
        .groupBy("site_id", "last_time")
        .agg(
            F.max(when(is_complete, unix_time)).alias("next_time"),
            count_if(~is_complete).alias("incomplete_readings"),
        )
    )
    gap_seconds = col("next_time") - col("last_time") - READING_INTERVAL_SECONDS
    return candidate_gaps.filter(gap_seconds > 0).select(
        "site_id",
        "last_time",
        "next_time",
        gap_seconds.alias("gap_seconds"),
        "incomplete_readings",
    )
