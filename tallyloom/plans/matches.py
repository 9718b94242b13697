"""Queries for match-level listings and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    col,
    count_if,
    format_string,
    when,
)

from tallyloom.football.results import LEAGUE_KEYS, MATCH_KEYS, unpivot_sides
from tallyloom.football.standings import match_points
from tallyloom.functions import events as event
from tallyloom.functions.sheets import SIDES, team_name
from tallyloom.operators.ranking import top_n
from tallyloom.plans.defaults import COMPETITION, SEASON
from tallyloom.plans.league import match_results
from tallyloom.plans.players import match_lengths
from tallyloom.sources.tables import read_events, read_match_sheets


def fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule: the date, status, teams and coaches from every match sheet."""
    return read_match_sheets(spark, data_dir).select(
        *("match_id", *LEAGUE_KEYS, "game_week", "match_date", "match_status"),
        *(team_name(side).alias(f"{side}_team") for side in SIDES),
        *(
            col(f"{side}_team_data.coach_id").alias(f"{side}_coach_id")
            for side in SIDES
        ),
    )


def fixture_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled match's status and length; the length is null if it has no events."""
    fixtures_df = read_match_sheets(spark, data_dir).select(
        "match_id", *LEAGUE_KEYS, "match_status"
    )
    return fixtures_df.join(match_lengths(spark, data_dir), "match_id", "left")


def league_match_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum match length per competition and season."""
    by_league = fixture_lengths(spark, data_dir).groupBy(*LEAGUE_KEYS)
    return by_league.agg(
        F.count("match_length").alias("timed_matches"),
        avg("match_length").alias("mean_length"),
        F.max("match_length").alias("max_length"),
    )


def half_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each half's length in minutes, rounded up, and its absolute deviation from 45.

    A large deviation suggests a truncated event log.
    """
    minutes = ceil(F.max("event_time") / 60)
    timed_events_df = read_events(spark, data_dir).filter(event.has_valid_time())
    return timed_events_df.groupBy("match_id", "event_period").agg(
        minutes.alias("minutes"),
        F.abs(minutes - event.HALF_MINUTES).alias("minutes_off"),
    )


def league_results(
    spark: SparkSession,
    data_dir: str,
    competition: str = COMPETITION,
    season: str = SEASON,
) -> DataFrame:
    """Return the match results for one competition and season."""
    league_filter = (col("competition") == competition) & (col("season") == season)
    return match_results(spark, data_dir).filter(league_filter)


def scorelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results formatted for display, with scores such as ``2-1``."""
    return match_results(spark, data_dir).select(
        col("competition").alias("league"),
        "season",
        col("home_team").alias("home"),
        format_string("%d-%d", "home_goals", "away_goals").alias("score"),
        col("away_team").alias("away"),
        "match_id",
    )


def match_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's outcome (``home``, ``draw`` or ``away``) and winner, if any."""
    goal_diff = col("home_goals") - col("away_goals")
    outcome = when(goal_diff > 0, "home").when(goal_diff < 0, "away").otherwise("draw")
    winner = when(goal_diff > 0, col("home_team")).when(goal_diff < 0, col("away_team"))
    results_df = match_results(spark, data_dir)
    return results_df.select(
        *MATCH_KEYS, outcome.alias("outcome"), winner.alias("winner")
    )


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count home wins, draws and away wins per competition and season."""
    goal_diff = col("home_goals") - col("away_goals")
    by_league = match_results(spark, data_dir).groupBy(*LEAGUE_KEYS)
    return by_league.agg(
        count_if(goal_diff > 0).alias("home_wins"),
        count_if(goal_diff == 0).alias("draws"),
        count_if(goal_diff < 0).alias("away_wins"),
    )


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the results into one row per team and match, with the points earned."""
    return unpivot_sides(match_results(spark, data_dir)).select(
        *(
            "match_id",
            *LEAGUE_KEYS,
            "venue",
            "team",
            "opponent",
            "goals_scored",
            "goals_conceded",
        ),
        match_points().alias("points"),
    )


def highest_scoring_matches(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the matches with the most goals."""
    total_goals = col("home_goals") + col("away_goals")
    sort_order = [total_goals.desc(), *map(asc_nulls_last, MATCH_KEYS)]
    return top_n(match_results(spark, data_dir), sort_order, count)
