"""Tests for forecasts: deterministic columns, out-of-sample accuracy and no lookahead leakage."""

import datetime
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyloom.football.outcomes import forecast_outcomes, build_form_features
from tallyloom.football.results import match_results
from tallyloom.functions.localtime import local_time
from tallyloom.operators.point_in_time import join_prior_totals, with_rolling_forecast
from tallyloom.plans import forecasts
from tallyloom.plans.forecasts_sql import HOURLY_POWER_BASELINES, MATCH_FORM
from tallyloom.sensors.forecasts import backtest
from tallyloom.sensors.readings import DEFAULT_TIMEZONE
from tallyloom.sources.tables import (
    read_events,
    read_sensor_readings,
    read_match_sheets,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import goal, make_match_sheet, write_tables

DATA_DIR_FIXTURES = ["sample_dir", "hostile_dir", "empty_dir"]
PROBABILITY_COLUMNS = ["p_home", "p_draw", "p_away"]


@pytest.mark.parametrize("max_group_rows", [5, 100_000])
def test_prior_totals_match_brute_force(spark, max_group_rows):
    rng = random.Random(0)

    def make_random_rows():
        keys = ["hot", "hot", "hot", "cold", None]
        times = [*range(60), None]
        return [
            (rng.choice(keys), rng.choice(times), rng.choice([n, None]))
            for n in range(150)
        ]

    def expected_total(key, time):
        valid_facts = [
            (ts, n)
            for fact_key, ts, n in fact_rows
            if fact_key == key and None not in (ts, n, time)
        ]
        prior_values = [n for ts, n in valid_facts if ts < time]
        return sum(prior_values) if prior_values else None

    query_rows = make_random_rows()
    fact_rows = make_random_rows()
    dfs = (
        spark.createDataFrame(rows, "key string, time int, n int")
        for rows in (query_rows, fact_rows)
    )
    result_df = join_prior_totals(*dfs, ["key"], "time", max_group_rows, total=col("n"))
    assert_same_rows(
        result_df.collect(), [(*row, expected_total(*row[:2])) for row in query_rows]
    )


@pytest.mark.parametrize("max_group_rows", [5, 100_000])
def test_rolling_forecast_matches_per_period_ridge_fit(spark, max_group_rows):
    rng, expected = random.Random(0), []
    rows = [
        (int(n % 9 == 0), rng.randrange(30), rng.random(), 1.0, rng.gauss(5, 2))
        for n in range(200)
    ]
    for row in rows:
        history = np.array(
            [
                (1, *other[2:])
                for other in rows
                if other[0] == row[0] and other[1] < row[1]
            ]
        )
        if not len(history):
            expected.append((*row, None, None))
            continue
        augmented = np.vstack([history, math.sqrt(3) * np.eye(4)[1:3]])
        coefficients = np.linalg.lstsq(augmented[:, :3], augmented[:, 3])[0]
        expected.append(
            (*row, float(history[:, 3].mean()), float(coefficients @ (1, *row[2:4])))
        )
    df = spark.createDataFrame(
        rows, "key int, day int, x double, same double, y double"
    )
    result_df = with_rolling_forecast(
        df, ["key"], "day", ["x", "same"], "y", 3.0, max_group_rows
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_power_backtest_matches_sql_and_beats_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = forecasts.power_forecast_backtest(spark, data_dir)
    assert_matches_sql(
        result_df.select(result_df.columns[:5]), HOURLY_POWER_BASELINES, data_dir
    )
    hourly = result_df.toPandas()
    assert (np.isfinite(hourly.forecast) == hourly.baseline.notna()).all()
    errors = hourly[["baseline", "forecast"]].sub(hourly.actual, axis=0).abs()
    site_mae = errors.groupby(hourly.site_id).transform("mean")
    np.testing.assert_allclose(hourly[["baseline_mae", "forecast_mae"]], site_mae)
    if tables == "sample_dir":
        assert errors.forecast.sum() < 0.5 * errors.baseline.sum()


def test_power_forecast_has_no_lookahead_leakage(spark, sample_dir):
    def collect_forecasts(readings_df):
        return backtest(readings_df)[
            "local_date", "site_id", "hour_start", "forecast"
        ].collect()

    readings_df = read_sensor_readings(spark, sample_dir)
    original = collect_forecasts(readings_df)
    cutoff = sorted(original)[len(original) // 2].local_date
    factor = when(
        local_time("unix_time", DEFAULT_TIMEZONE).cast("date") >= cutoff, 1e30
    ).otherwise(1)
    perturbed = collect_forecasts(
        readings_df.withColumn("power_tenants", factor * col("power_tenants"))
    )
    assert_same_rows(
        *(
            [row for row in rows if row.local_date <= cutoff]
            for rows in (original, perturbed)
        )
    )
    assert max(row.forecast or 0 for row in perturbed) > 1e30


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_outcome_forecast_matches_sql_and_beats_class_priors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = forecasts.match_outcome_forecast(spark, data_dir)
    assert_matches_sql(result_df.drop(*PROBABILITY_COLUMNS), MATCH_FORM, data_dir)
    if tables == "hostile_dir":
        result_df = forecasts.match_outcome_forecast(
            spark, data_dir, test_from="2018-01-06"
        )
    matches = result_df.collect()
    assert all(min(row[-3:]) >= 0 and math.isclose(sum(row[-3:]), 1) for row in matches)
    if tables == "sample_dir":
        train_counts = Counter(row.outcome for row in matches if not row.is_test)
        test_rows = [row for row in matches if row.is_test]
        baseline_log_loss = -sum(
            math.log(train_counts[row.outcome] / train_counts.total())
            for row in test_rows
        )
        assert (
            -sum(math.log(row[f"p_{row.outcome}"]) for row in test_rows)
            < 0.97 * baseline_log_loss
        )


def test_outcome_forecast_has_no_lookahead_leakage(spark, sample_dir):
    sheets_df = read_match_sheets(spark, sample_dir)
    results_df = match_results(read_events(spark, sample_dir))
    cutoff = (
        sheets_df.where("match_date > '2018-03-01'").agg(F.min("match_date")).first()[0]
    )
    future_match_ids = [
        row.match_id for row in sheets_df.where(col("match_date") >= cutoff).collect()
    ]
    inflated_away_goals = when(col("match_id").isin(future_match_ids), 50).otherwise(
        col("away_goals")
    )
    original, perturbed = (
        forecast_outcomes(build_form_features(df, sheets_df)).drop("outcome").collect()
        for df in (results_df, results_df.withColumn("away_goals", inflated_away_goals))
    )
    assert_same_rows(
        *(
            [row for row in rows if row.match_date <= cutoff]
            for rows in (original, perturbed)
        )
    )
    assert (
        abs(sum(row.p_home for row in original) - sum(row.p_home for row in perturbed))
        > 1
    )


def test_outcome_forecast_handles_single_class_or_empty_training_set(spark, tmp_path):
    dates = [
        datetime.date(2017, 12, 31),
        datetime.date(2018, 1, 1),
        datetime.date(2018, 1, 1),
    ]
    sheets = [
        make_match_sheet(match_id, None, None, match_date=date)
        for match_id, date in enumerate(dates)
    ]
    events = [
        goal(0, match_id=0),
        goal(1, match_id=1, event_team="B"),
        goal(2, match_id=2),
    ]
    data_dir = write_tables(tmp_path, match_events=events, match_sheets=sheets)
    actual = (
        forecasts.match_outcome_forecast(spark, data_dir).orderBy("match_id").collect()
    )
    assert [row[6:] for row in actual] == [
        ("home", None, None, False, 1.0, 0.0, 0.0),
        ("away", 1.0, -1.0, True, 1.0, 0.0, 0.0),
        ("home", 1.0, -1.0, True, 1.0, 0.0, 0.0),
    ]
    untrained_df = forecasts.match_outcome_forecast(
        spark, data_dir, test_from="2000-01-01"
    )
    assert (
        untrained_df.select(PROBABILITY_COLUMNS).collect() == [(None, None, None)] * 3
    )
