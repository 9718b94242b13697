"""Passing and possession queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.football import lineups, passing, ratings, results, sequences, threat
from tallyloom.operators.layout import bounded_tasks
from tallyloom.plans.defaults import SEASON
from tallyloom.sources.scratch import new_scratch_path, scratch_table
from tallyloom.sources.store import write_tables
from tallyloom.sources.tables import (
    read_events,
    read_players,
    read_match_sheets,
    read_table,
)


def match_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempted and successful passes per team and match."""
    return passing.match_passes(
        results.count_match_passes(read_events(spark, data_dir))
    )


def pass_summary(
    spark: SparkSession, data_dir: str, total: int = 700, successful: int = 600
) -> DataFrame:
    """Count the team-match rows above each of the ``total`` and ``successful`` pass thresholds."""
    return passing.summarize_passes(match_passes(spark, data_dir), total, successful)


def team_pass_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-match pass success percentage by team and season."""
    return passing.compute_team_pass_ratio(match_passes(spark, data_dir))


def worst_passing_teams(
    spark: SparkSession, data_dir: str, season: str = SEASON
) -> DataFrame:
    """Return the team with the lowest mean pass success rate per competition for a season."""
    return passing.worst_passing_teams(match_passes(spark, data_dir), season)


def league_pass_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the teams' per-match pass success percentages by competition and season."""
    ratio = passing.mean_pass_ratio().alias("pass_success_ratio")
    return match_passes(spark, data_dir).groupBy(*results.LEAGUE_KEYS).agg(ratio)


def passing_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by descending pass success rate within each competition and season."""
    return passing.rank_teams_by_passing(match_passes(spark, data_dir))


def player_pass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass counts and mean pass success rate per player and season."""
    return passing.compute_player_pass_accuracy(
        read_events(spark, data_dir), read_players(spark, data_dir)
    )


def on_pitch_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count team and opponent passes made while each player was on the pitch."""
    return lineups.compute_on_pitch_passing(
        read_events(spark, data_dir), read_match_sheets(spark, data_dir)
    )


def pass_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passes between pitch zones by competition and season."""
    return passing.compute_pass_zone_flows(read_events(spark, data_dir))


def possession_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each half's runs of consecutive same-team events with their length, passes and shots."""
    return sequences.possession_runs(read_events(spark, data_dir))


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes for each passer-receiver pair, per team and season."""
    return sequences.pass_network(read_events(spark, data_dir))


def pass_network_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each player's PageRank in their team's pass network."""
    return ratings.pass_network_rank(pass_network(spark, data_dir), damping)


def player_threat_added(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: int = threat.GRID_SIZE,
) -> DataFrame:
    """Compute the expected threat added by each player's passes and write ``zone_values``."""
    events = read_table(spark, data_dir, "match_events", threat.EVENT_COLUMNS)
    with bounded_tasks(spark, events.count()):
        action_counts = scratch_table(threat.count_zone_actions(events, grid))
    output_dir = output_dir or new_scratch_path(spark, "threat")
    [zone_values] = write_tables(
        output_dir, zone_values=threat.compute_zone_values(action_counts, grid)
    )
    return threat.threat_added(action_counts, zone_values)
