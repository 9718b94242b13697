"""Queries for results, standings and league tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from tallyloom.football import passing, ratings, results, sequences, standings
from tallyloom.jobs import deliveries, publish
from tallyloom.jobs.season import run_season
from tallyloom.plans.defaults import COMPETITION, SEASON
from tallyloom.sources import filesystem
from tallyloom.sources.scratch import checkpoint, new_scratch_path
from tallyloom.sources.tables import read_events, read_match_sheets, table_path


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's score, deduplicating goals and crediting own goals to the opponent."""
    return results.match_results(read_events(spark, data_dir))


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals: matches, goalless matches, most goals in a match and total goals."""
    return results.summarize_matches(match_results(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's games, wins, draws, losses, goals and points by competition and season."""
    return standings.season_standings(match_results(spark, data_dir))


def season_summary(
    spark: SparkSession, data_dir: str, threshold: int = 70
) -> DataFrame:
    """Return standings control totals, including the number of teams above a points threshold."""
    return standings.summarize_standings(season_standings(spark, data_dir), threshold)


def league_table(
    spark: SparkSession,
    data_dir: str,
    competition: str = COMPETITION,
    season: str = SEASON,
) -> DataFrame:
    """Build the final league table for one competition and season directly from the event log."""
    return standings.league_table(
        season_standings(spark, data_dir), competition, season
    )


def best_teams(
    spark: SparkSession, data_dir: str, season: str = SEASON, count: int = 2
) -> DataFrame:
    """Return each competition's top teams by points per game, with their pass success ratio."""
    events_df = read_events(spark, data_dir).filter(col("season") == season)
    match_stats_df = checkpoint(results.match_tallies(events_df))
    pass_ratios_df = passing.compute_team_pass_ratio(
        passing.match_passes(match_stats_df)
    )
    return standings.best_teams(
        standings.season_standings(match_stats_df), pass_ratios_df, season, count
    )


def team_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-game averages by team and season, so leagues of different sizes are comparable."""
    return (
        season_standings(spark, data_dir)
        .withColumn("goal_difference", results.goal_difference())
        .select(
            *(*results.LEAGUE_KEYS, "team", "games", "goal_difference"),
            (col("points") / col("games")).alias("points_per_game"),
            (col("goal_difference") / col("games")).alias("margin_per_game"),
        )
    )


def team_seasons_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all team seasons by points per game, then goal difference per game, descending."""
    tiebreakers = map(asc_nulls_last, ("team", *results.LEAGUE_KEYS))
    return checkpoint(team_averages(spark, data_dir)).orderBy(
        desc("points_per_game"), desc("margin_per_game"), *tiebreakers
    )


def teams_above_points(
    spark: SparkSession, data_dir: str, threshold: int = 70
) -> DataFrame:
    """Return the teams with more than ``threshold`` points in a season."""
    above_threshold_df = season_standings(spark, data_dir).filter(
        col("points") > threshold
    )
    return above_threshold_df.select(*results.LEAGUE_KEYS, "team", "games", "points")


def standings_by_game_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of every league table after each game week."""
    sheets_df = read_match_sheets(spark, data_dir)
    return standings.standings_by_game_week(match_results(spark, data_dir), sheets_df)


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away results and passing statistics per season."""
    return standings.home_away_splits(
        results.match_tallies(read_events(spark, data_dir))
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for every pair of teams that have played each other."""
    return results.compute_head_to_head(match_results(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and winless streaks across seasons."""
    return standings.compute_team_streaks(
        match_results(spark, data_dir), read_match_sheets(spark, data_dir)
    )


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score after every goal and flag each match's deciding goal."""
    return sequences.running_score(read_events(spark, data_dir))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team ratings over all seasons, adjusted for opponent strength."""
    return ratings.team_strength_ratings(match_results(spark, data_dir))


def league_tables_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Publish all league tables, or overwrite those of one season, and read them back."""
    output_dir = output_dir or new_scratch_path(spark, "published")
    return publish.publish_league_tables(
        read_events(spark, data_dir), output_dir, season
    )


def match_results_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2018-01-01",
) -> DataFrame:
    """Write results for events delivered before ``cutoff``, then upsert the remaining events."""
    output_dir = output_dir or new_scratch_path(spark, "results")
    events_df = read_events(spark, data_dir)
    is_before_cutoff = (col("delivery_date") < lit(cutoff).cast("date")).eqNullSafe(
        True
    )
    source_version = filesystem.fingerprint(spark, table_path(data_dir, "match_events"))
    deliveries.merge_delivery(
        events_df.filter(is_before_cutoff), 1, output_dir, f"{cutoff} {source_version}"
    )
    deliveries.merge_delivery(
        events_df.filter(~is_before_cutoff), 2, output_dir, f"{cutoff} {source_version}"
    )
    return deliveries.read_stored_results(spark, output_dir)


def football_season_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    competition: str = COMPETITION,
    season: str = SEASON,
) -> DataFrame:
    """Write the nine football tables, resuming any interrupted run, and return control totals."""
    output_dir = output_dir or new_scratch_path(spark, "season")
    return run_season(spark, data_dir, output_dir, competition, season)
