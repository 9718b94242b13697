"""Tests for gap interpolation and outlier detection across time slice boundaries."""

import math
import re

import pytest
from pyspark.sql.functions import count, inline, lit, spark_partition_id

from tallyloom.operators.nearby import SLICE_LENGTH, with_nearest
from tallyloom.plans import sensors
from tallyloom.plans.sensors_sql import SENSOR_OUTLIER_SCREEN, SENSOR_SERIES_REPAIR
from tallyloom.sensors.cleaning import interpolate_gaps, flag_outliers
from tallyloom.sensors.readings import READING_KEY
from tallyloom.sources.tables import read_sensor_readings
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_df, reading


def test_interpolation_matches_hand_computed_values(spark):
    boundary = SLICE_LENGTH
    raw_and_expected = {
        -60: (None, None),
        boundary - 3599: (10.0, 10.0),
        boundary - 2699: (math.nan, 20.0),
        boundary: (-math.inf, 50 - 40 / 3600),
        boundary + 1: (50.0, 50.0),
        boundary + 2: (None, None),
        boundary + 3602: (-1.5e308, -1.5e308),
        boundary + 3662: (None, 0.0),
        boundary + 3722: (1.5e308, 1.5e308),
        boundary + 3723: (math.inf, None),
    }
    rows = [reading(time, humidity=raw) for time, (raw, _) in raw_and_expected.items()]
    other_site = reading(boundary + 3, site_id=2)
    repaired = interpolate_gaps(
        make_df(spark, "sensor_readings", [*rows, other_site, *rows[::-1]])
    )
    actual = repaired.filter("site_id = 1").select(
        "unix_time", "humidity", *repaired.columns[-2:]
    )
    expected = [
        (time, value, int(value is not None and value != raw), int(value is None))
        for time, (raw, value) in raw_and_expected.items()
    ]
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("slice_seconds", [3600, 5003])
def test_interpolation_is_independent_of_slice_length(
    spark, hostile_dir, slice_seconds
):
    repaired = interpolate_gaps(
        read_sensor_readings(spark, hostile_dir), slice_seconds=slice_seconds
    )
    assert_matches_sql(repaired, SENSOR_SERIES_REPAIR, hostile_dir)


def test_interpolation_is_idempotent(spark, hostile_dir):
    repaired = sensors.sensor_series_repair(spark, hostile_dir)
    assert not repaired.filter("filled_values > 0 AND missing_values > 0").isEmpty()
    assert (
        interpolate_gaps(repaired)
        .exceptAll(repaired.withColumn("filled_values", lit(0)))
        .isEmpty()
    )


def test_single_series_is_distributed_across_all_tasks_in_one_shuffle(
    spark, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    series = spark.range(40_000).selectExpr(
        "1 AS site", "id", "nullif(id % 4, 1) AS a", "id AS b"
    )
    nearest = with_nearest(
        series, ["site"], "id", ["a", "b"], reach=1, slice_length=100
    )
    task_counts = (
        nearest.groupBy(spark_partition_id())
        .agg(count("*"), count("a_after"))
        .collect()
    )
    assert (
        len(task_counts) == 8
        and max(row_count for _, row_count, _ in task_counts) < 8000
    )
    assert sum(non_null_count for *_, non_null_count in task_counts) == 29_999
    nearest.explain()
    assert len(re.findall(r"\bExchange", capsys.readouterr().out)) == 1


def test_outliers_are_independent_of_slice_length(spark, sample_dir):
    flagged = flag_outliers(read_sensor_readings(spark, sample_dir), slice_seconds=1000)
    outliers = flagged.select(*READING_KEY, inline("outliers"))
    assert_matches_sql(outliers, SENSOR_OUTLIER_SCREEN, sample_dir)
