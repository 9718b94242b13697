"""Detect electricity price spikes and measure the buildings' demand response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from tallyloom.functions.numeric import (
    all_finite,
    finite_or_null,
    floor_div,
    sum_or_zero,
)
from tallyloom.operators.intervals import sum_over_intervals
from tallyloom.operators.ordered import OrderedGroups
from tallyloom.sensors.readings import POWER_MEASURES, READING_KEY, deduplicate_readings
from tallyloom.sources.scratch import scratch_table

SPIKE_PRICE_THRESHOLD = 100.0
WEEK_SECONDS = 604_800


def compute_spike_response(
    readings: DataFrame,
    threshold: float = SPIKE_PRICE_THRESHOLD,
    baseline_seconds: int = WEEK_SECONDS,
) -> DataFrame:
    """Return each site's price spikes with mean grid power during the spike and just before it.

    A spike is a maximal run of priced readings above ``threshold`` and ends at the next priced
    reading, so the last one may be open-ended. A reading counts towards every baseline window that
    contains it, without being joined to each window.
    """
    grid_power = (
        col("power_tenants") + col("power_maintenance") - col("power_solar_panels")
    )
    watts = when(all_finite(POWER_MEASURES), grid_power)
    price = finite_or_null("electricity_price")
    series = readings.select(*READING_KEY, price.alias("price"), watts.alias("watts"))
    series = scratch_table(deduplicate_readings(series))
    spikes = scratch_table(_detect_spikes(series.drop("watts").dropna(), threshold))

    spike_start = col("start_time")
    periods = {
        "spike": (spike_start, col("end_time")),
        "baseline": (spike_start - baseline_seconds, spike_start),
    }
    intervals = (
        struct(lit(name).alias("period"), start.alias("opens"), end.alias("closes"))
        for name, (start, end) in periods.items()
    )
    totals = sum_over_intervals(
        series.filter(isnotnull("watts")),
        spikes.select("*", inline(array(*intervals))),
        ["site_id"],
        *("unix_time", "opens", "closes"),
        readings=lit(1),
        total=col("watts"),
    )

    def aggregate_period(period: str) -> tuple[Column, Column]:
        reading_count = when(col("period") == period, col("readings"))
        mean_watts = F.max(col("total") / reading_count)
        return sum_or_zero(reading_count).alias(f"{period}_readings"), mean_watts.alias(
            f"{period}_watts"
        )

    return totals.groupBy(*spikes.columns).agg(
        *aggregate_period("spike"), *aggregate_period("baseline")
    )


def _detect_spikes(prices: DataFrame, threshold: float) -> DataFrame:
    """Group each spike's readings and its closing reading by the preceding non-spike timestamp."""
    unix_time = col("unix_time")
    is_high = col("price") > threshold
    return (
        OrderedGroups.sliced(
            prices, ["site_id"], ["unix_time"], by=floor_div(unix_time, WEEK_SECONDS)
        )
        .with_previous(last_calm=when(~is_high, unix_time), was_high=is_high)
        .to_frame()
        .filter(is_high | col("was_high"))
        .groupBy("site_id", "last_calm")
        .agg(
            F.min(unix_time).alias("start_time"),
            F.max(when(~is_high, unix_time)).alias("end_time"),
            F.max("price").alias("peak_price"),
        )
        .drop("last_calm")
    )
