"""Measures, feature sets, deduplication and local calendar columns for sensor readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    dayofmonth,
    hour,
    inline,
    isnotnull,
    lit,
    month,
    pmod,
    shiftleft,
    struct,
    weekday,
    when,
)

from tallyloom.functions.localtime import local_time
from tallyloom.functions.numeric import all_finite
from tallyloom.operators.counting import count_distinct_ids
from tallyloom.operators.repeats import drop_repeats

DEFAULT_TIMEZONE = "Europe/Helsinki"
READING_KEY = ("site_id", "unix_time")
READING_INTERVAL_SECONDS = 60

WEATHER_MEASURES = ("temperature", "humidity", "wind_speed")
POWER_MEASURES = ("power_tenants", "power_maintenance", "power_solar_panels")
MEASURES = (*WEATHER_MEASURES, *POWER_MEASURES, "electricity_price")
FEATURE_SETS = {"weather": WEATHER_MEASURES, "power": POWER_MEASURES, "all": MEASURES}


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by site and timestamp. Supports batch and streaming DataFrames."""
    return drop_repeats(readings, READING_KEY)


def with_calendar_columns(
    readings: DataFrame, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Add ``local_time`` and its ``month``, ``day``, ``hour`` and ``weekday`` (Monday is 0)."""
    extractors = {"month": month, "day": dayofmonth, "hour": hour, "weekday": weekday}
    local_df = readings.withColumn("local_time", local_time("unix_time", timezone))
    return local_df.withColumns(
        {name: extract("local_time") for name, extract in extractors.items()}
    )


def deduplicate_with_calendar(
    readings: DataFrame, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Deduplicate readings and add local calendar columns."""
    return with_calendar_columns(deduplicate_readings(readings), timezone)


def count_distinct_readings(
    readings: DataFrame, group_keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the distinct readings that satisfy each condition, per site and group.

    A reading's ID is its epoch minute, with the remaining seconds packed into the high bits. An
    hour of readings then fits in one bitmap, which avoids shuffling the individual rows.
    """
    seconds = pmod("unix_time", READING_INTERVAL_SECONDS)
    epoch_minute = call_function(
        "div", col("unix_time") - seconds, lit(READING_INTERVAL_SECONDS)
    )
    with_ids = readings.withColumn("reading_id", epoch_minute + shiftleft(seconds, 56))
    return count_distinct_ids(
        with_ids, "reading_id", ["site_id", *group_keys], conditions
    )


def build_feature_rows(
    readings: DataFrame, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return one row per reading and feature set where all of the set's measures are finite."""
    feature_structs = (
        struct(
            lit(name).alias("feature_set"),
            when(all_finite(measures), array(*measures)).alias("features"),
        )
        for name, measures in FEATURE_SETS.items()
    )
    return (
        deduplicate_with_calendar(readings, timezone)
        .select("*", inline(array(*feature_structs)))
        .filter(isnotnull("features"))
        .withColumnsRenamed({"month": "local_month", "hour": "local_hour"})
        .select(
            "feature_set",
            *READING_KEY,
            "local_time",
            "local_month",
            "local_hour",
            "features",
        )
    )
