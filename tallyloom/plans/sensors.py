"""Profiling and data quality queries for building sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline, try_divide

from tallyloom.functions.localtime import local_time
from tallyloom.functions.numeric import all_finite, finite_or_null
from tallyloom.sensors import cleaning, prices, profiles, quality
from tallyloom.sensors.readings import (
    MEASURES,
    POWER_MEASURES,
    READING_KEY,
    DEFAULT_TIMEZONE,
    deduplicate_readings,
)
from tallyloom.sources.scratch import new_scratch_path, scratch_table
from tallyloom.sources.store import write_tables
from tallyloom.sources.tables import read_sensor_readings


def sensor_missing_profile(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Count the readings missing each measure and feature set, per site and month."""
    return quality.profile_missing_values(read_sensor_readings(spark, data_dir), zone)


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time intervals in which a site has no complete reading."""
    return quality.find_gaps(read_sensor_readings(spark, data_dir))


def sensor_series_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_gap: int = cleaning.MAX_GAP_SECONDS,
) -> DataFrame:
    """Fill short gaps by linear interpolation and write the repaired readings."""
    repaired = cleaning.interpolate_gaps(read_sensor_readings(spark, data_dir), max_gap)
    return write_tables(
        output_dir or new_scratch_path(spark, "sensors"), repaired=repaired
    )[0]


def sensor_outlier_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reach: int = cleaning.OUTLIER_WINDOW_SECONDS,
    max_spreads: float = cleaning.MAX_SCALED_MADS,
) -> DataFrame:
    """Quarantine outliers relative to the rolling median and write the screened readings."""
    readings = read_sensor_readings(spark, data_dir)
    flagged = scratch_table(cleaning.flag_outliers(readings, reach, max_spreads))
    return write_tables(
        output_dir or new_scratch_path(spark, "sensors"),
        quarantine=flagged.select(*READING_KEY, inline("outliers")),
        screened=flagged.drop("outliers"),
    )[0]


def price_spike_response(
    spark: SparkSession,
    data_dir: str,
    threshold: float = prices.SPIKE_PRICE_THRESHOLD,
    baseline_seconds: int = prices.WEEK_SECONDS,
) -> DataFrame:
    """Compare a site's grid power during each price spike with the preceding baseline window."""
    return prices.compute_spike_response(
        read_sensor_readings(spark, data_dir), threshold, baseline_seconds
    )


def sensor_month_hour_profile(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute the mean, min and max of each measure by local month and hour of day."""
    return profiles.compute_month_hour_profile(
        read_sensor_readings(spark, data_dir), zone
    )


def sensor_daily_energy_cost(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute daily energy consumption, solar yield and net cost per site."""
    return profiles.compute_daily_energy_cost(
        read_sensor_readings(spark, data_dir), zone
    )


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of measures."""
    return profiles.compute_correlations(read_sensor_readings(spark, data_dir))


def approx_sensor_quantiles(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentiles of each measure per month."""
    return profiles.compute_monthly_quantiles(
        read_sensor_readings(spark, data_dir), zone
    )


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings that have finite values for all seven measures."""
    return deduplicate_readings(
        read_sensor_readings(spark, data_dir).filter(all_finite(MEASURES))
    )


def power_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watts consumed, watts drawn from the grid and solar percentage per reading."""
    used_watts = col("power_tenants") + col("power_maintenance")
    solar_watts = col("power_solar_panels")
    return deduplicate_readings(
        read_sensor_readings(spark, data_dir).filter(all_finite(POWER_MEASURES))
    ).select(
        *READING_KEY,
        used_watts.alias("used_watts"),
        (used_watts - solar_watts).alias("grid_watts"),
        try_divide(100 * solar_watts, used_watts).alias("solar_pct"),
    )


def site_coverage(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the local timestamps of each site's first and last readings."""
    by_site = read_sensor_readings(spark, data_dir).groupBy("site_id")
    return by_site.agg(
        local_time(F.min("unix_time"), zone).alias("first_reading"),
        local_time(F.max("unix_time"), zone).alias("last_reading"),
    )


def sensor_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics over all deduplicated readings."""
    temperature = finite_or_null("temperature")
    return deduplicate_readings(read_sensor_readings(spark, data_dir)).agg(
        count("*").alias("readings"),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
        avg(finite_or_null("electricity_price")).alias("mean_price"),
        F.sum(finite_or_null("power_solar_panels")).alias("solar_watt_minutes"),
    )
