"""A backtest of day-ahead power forecasts: every day is forecast from the days before it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, dayofyear, hour, pmod, sin, weekday

from tallyloom.functions.localtime import local_time
from tallyloom.functions.numeric import is_finite
from tallyloom.operators.joins import null_safe_join
from tallyloom.operators.point_in_time import with_rolling_forecast
from tallyloom.sensors.profiles import HOUR_SECONDS
from tallyloom.sensors.readings import (
    READING_KEY,
    DEFAULT_TIMEZONE,
    deduplicate_readings,
)
from tallyloom.sources.scratch import scratch_table

RIDGE_PENALTY = 1.0

_WORKING_DAYS_PER_WEEK = 5
_DAYS_PER_YEAR = 365.25


def backtest(
    readings: DataFrame,
    measure: str = "power_tenants",
    zone: str = DEFAULT_TIMEZONE,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Each site's hourly mean of a measure as ``actual``, beside a ``baseline`` and a ``forecast``.

    The baseline is the mean of the site's hours on earlier local dates. The forecast is a ridge
    regression on those hours, of the daily and yearly cycles and of working days. Both are null on
    a site's first date. Their mean absolute errors at the site are repeated on its rows.
    """
    time = col("unix_time")
    hours = scratch_table(
        deduplicate_readings(
            readings.filter(is_finite(measure)).select(*READING_KEY, measure)
        )
        .groupBy("site_id", (time - pmod(time, HOUR_SECONDS)).alias("hour_start"))
        .agg(avg(measure).alias("actual"))
        .withColumn("clock", local_time("hour_start", zone))
    )
    inputs = _build_seasonal_features(col("clock"))
    dated = hours.withColumns({"local_date": col("clock").cast("date"), **inputs})
    fitted = with_rolling_forecast(
        dated, ["site_id"], "local_date", [*inputs], "actual", penalty
    )
    estimates = ("baseline", "forecast")
    scored = scratch_table(
        fitted.withColumnRenamed("earlier_mean", "baseline").select(
            "site_id", "hour_start", "local_date", "actual", *estimates
        )
    )
    errors = (
        avg(F.abs(col(own) - col("actual"))).alias(f"{own}_mae") for own in estimates
    )
    return null_safe_join(scored, scored.groupBy("site_id").agg(*errors), ["site_id"])


def _build_seasonal_features(clock: Column) -> dict[str, Column]:
    """Two harmonics of the day, the same again for working days alone, and one of the year."""

    def wave(name: str, turns: Column) -> dict[str, Column]:
        return {
            f"{name}_{shape.__name__}": shape(2 * math.pi * turns)
            for shape in (sin, cos)
        }

    working = (weekday(clock) < _WORKING_DAYS_PER_WEEK).cast("double")
    daily = wave("day", hour(clock) / 24) | wave("half_day", hour(clock) / 12)
    at_work = {f"working_{name}": working * value for name, value in daily.items()}
    return {
        "working": working,
        **daily,
        **at_work,
        **wave("year", dayofyear(clock) / _DAYS_PER_YEAR),
    }
