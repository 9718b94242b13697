"""Forecast queries that use only data available at prediction time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.football import odds, outcomes
from tallyloom.football.results import SCORE_COLUMNS, match_results
from tallyloom.functions.holdout import SEED
from tallyloom.sensors import forecasts
from tallyloom.sensors.readings import READING_KEY, DEFAULT_TIMEZONE
from tallyloom.sources.tables import read_match_sheets, read_table


def power_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    measure: str = "power_tenants",
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Backtest each site's hourly power forecast day by day against a naive baseline."""
    readings_df = read_table(
        spark, data_dir, "sensor_readings", [*READING_KEY, measure]
    )
    return forecasts.backtest(readings_df, measure, zone)


def match_outcome_forecast(
    spark: SparkSession, data_dir: str, test_from: str = outcomes.TEST_START_DATE
) -> DataFrame:
    """Return both teams' pre-match form and the home win, draw and away win probabilities."""
    results_df = match_results(
        read_table(spark, data_dir, "match_events", SCORE_COLUMNS)
    )
    sheets_df = read_table(spark, data_dir, "match_sheets", ["match_id", "match_date"])
    return outcomes.forecast_outcomes(
        outcomes.build_form_features(results_df, sheets_df), test_from
    )


def season_title_odds(
    spark: SparkSession,
    data_dir: str,
    runs: int = odds.NUM_SIMULATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Simulate each team's final points and odds of finishing first or last from mid-season."""
    results_df = match_results(
        read_table(spark, data_dir, "match_events", SCORE_COLUMNS)
    )
    return odds.simulate_title_odds(
        results_df, read_match_sheets(spark, data_dir), runs, seed
    )
