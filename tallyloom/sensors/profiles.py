"""Summary statistics for sensor measures: time profiles, quantiles, correlations and energy."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.numeric import all_finite, finite_or_null
from tallyloom.sensors.readings import (
    MEASURES,
    POWER_MEASURES,
    DEFAULT_TIMEZONE,
    deduplicate_with_calendar,
    deduplicate_readings,
)

HOUR_SECONDS = 3600
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_WATT_MINUTES_PER_KWH = 60_000
_KWH_PER_MWH = 1000


def compute_month_hour_profile(
    readings: DataFrame, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute the mean, minimum and maximum of each measure by local month and hour of day."""
    aggregations = {"mean_value": avg, "min_value": F.min, "max_value": F.max}
    return _aggregate_per_measure(readings, timezone, ["month", "hour"], aggregations)


def compute_monthly_quantiles(
    readings: DataFrame, timezone: str = DEFAULT_TIMEZONE, accuracy: int = 2000
) -> DataFrame:
    """Estimate each measure's quantiles by local month, with rank error <= 1 / ``accuracy``."""

    def estimate_quantiles(value: Column) -> Column:
        return percentile_approx(value, list(QUANTILES.values()), accuracy)

    return (
        _aggregate_per_measure(
            readings, timezone, ["month"], {"estimates": estimate_quantiles}
        )
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def compute_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each measure pair over readings where both are finite."""
    pairs = list(combinations(sorted(MEASURES), 2))
    pair_structs = (
        struct(
            lit(pair_id).alias("pair"), col(first).alias("a"), col(second).alias("b")
        )
        for pair_id, (first, second) in enumerate(pairs)
    )
    a, b = col("a"), col("b")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    # Spark's built-in ``corr`` raises on a constant measure in ANSI mode.
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    correlations = (
        deduplicate_readings(readings)
        .select(inline(array(*pair_structs)))
        .filter(all_finite([a, b]))
        .groupBy("pair")
        .agg(
            count("*").alias("readings"), when(both_vary, clamped).alias("correlation")
        )
    )
    pair_names = readings.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit([list(pair) for pair in pairs])).alias("pair", "names")
    )
    return pair_names.join(correlations, "pair", "left").select(
        col("names")[0].alias("measure_a"),
        col("names")[1].alias("measure_b"),
        coalesce("readings", lit(0)).alias("readings"),
        "correlation",
    )


def compute_daily_energy_cost(
    readings: DataFrame, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Sum energy use, solar yield and net cost per site and local day, without filling gaps."""
    used_kwh = (col("power_tenants") + col("power_maintenance")) / _WATT_MINUTES_PER_KWH
    solar_kwh = col("power_solar_panels") / _WATT_MINUTES_PER_KWH
    net_cost = (used_kwh - solar_kwh) * col("electricity_price") / _KWH_PER_MWH
    return (
        deduplicate_with_calendar(
            readings.filter(all_finite([*POWER_MEASURES, "electricity_price"])),
            timezone,
        )
        .groupBy("site_id", col("local_time").cast("date").alias("local_date"))
        .agg(
            count("*").alias("readings"),
            F.sum(used_kwh).alias("used_kwh"),
            F.sum(solar_kwh).alias("solar_kwh"),
            F.sum(net_cost).alias("net_cost_eur"),
        )
    )


def aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate readings by site and hour. Supports batch and streaming DataFrames."""
    unix_time = col("unix_time")
    return (
        deduplicate_readings(readings)
        .groupBy(
            "site_id", (unix_time - pmod(unix_time, HOUR_SECONDS)).alias("hour_start")
        )
        .agg(
            count("*").alias("readings"),
            count_if(all_finite(MEASURES)).alias("complete_readings"),
            avg(finite_or_null("temperature")).alias("mean_temperature"),
            avg(finite_or_null("power_tenants")).alias("mean_power_tenants"),
            F.max(finite_or_null("power_solar_panels")).alias("max_power_solar_panels"),
        )
    )


def _aggregate_per_measure(
    readings: DataFrame,
    timezone: str,
    calendar_fields: Sequence[str],
    aggregations: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Aggregate all measures in wide format first, then unpivot to one row per measure."""

    def build_summary(measure: str) -> Column:
        value = finite_or_null(measure)
        agg_cols = (agg_fn(value).alias(name) for name, agg_fn in aggregations.items())
        return struct(
            lit(measure).alias("measure"), count(value).alias("readings"), *agg_cols
        )

    key_aliases = {field: f"local_{field}" for field in calendar_fields}
    return (
        deduplicate_with_calendar(readings, timezone)
        .withColumnsRenamed(key_aliases)
        .groupBy(*key_aliases.values())
        .agg(array(*map(build_summary, MEASURES)).alias("summaries"))
        .select(*key_aliases.values(), inline("summaries"))
        .filter(col("readings") > 0)
    )
