"""Squad selection queries: starters, bench players and substitutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit

from tallyloom.football import incidents, lineups, spells, stints, workload
from tallyloom.plans.players import (
    goal_timeline,
    match_lengths,
    player_minutes,
    roster_entries,
)
from tallyloom.sources.scratch import scratch_table
from tallyloom.sources.tables import read_events, read_match_sheets


def substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per substitution, dropping slots where both player IDs are null."""
    slots = lineups.extract_substitutions(read_match_sheets(spark, data_dir))
    return slots.dropna(how="all", subset=["player_in", "player_out"])


def pitch_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each starter's or substitute's entry minute and the player they replaced, if any."""
    starters = roster_entries(spark, data_dir).filter(col("entry_kind") == "lineup")
    starter_entries = starters.select(
        "match_id",
        col("player_team").alias("team"),
        "player_id",
        lit(0).alias("minute"),
        lit(None).cast("long").alias("replaced_id"),
    )
    substitute_entries = substitutions(spark, data_dir).filter(isnotnull("player_in"))
    return starter_entries.union(
        substitute_entries.select(
            "match_id", "team", "player_in", "sub_minute", "player_out"
        )
    )


def match_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ordered timeline of goals and substitutions for each match."""
    return incidents.build_match_incidents(
        read_events(spark, data_dir), read_match_sheets(spark, data_dir)
    )


def goals_after_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals for and against a team from each of its substitutions to the end of the match."""
    events = read_events(spark, data_dir)
    match_sheets = read_match_sheets(spark, data_dir)
    return incidents.count_goals_after_substitutions(events, match_sheets)


def beaten_goalkeepers(
    spark: SparkSession,
    data_dir: str,
    max_seconds: float = incidents.MAX_KEEPER_DELAY_SECONDS,
) -> DataFrame:
    """Left-join each goal to the conceding goalkeeper's nearest event within ``max_seconds``."""
    return incidents.join_goalkeeper_events(read_events(spark, data_dir), max_seconds)


def lineup_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each match into intervals with unchanged lineups and count the goals in each."""
    timeline = goal_timeline(spark, data_dir)
    lengths = match_lengths(spark, data_dir)
    return stints.build_lineup_stints(
        timeline, read_match_sheets(spark, data_dir), lengths
    )


def lineup_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minutes and goals by season, team and on-pitch lineup."""
    return stints.compute_lineup_plus_minus(lineup_stints(spark, data_dir))


def player_workload(
    spark: SparkSession, data_dir: str, days: int = workload.RECENT_DAYS
) -> DataFrame:
    """Compute each player's rest days, recent matches and recent minutes before each appearance."""
    minutes = player_minutes(spark, data_dir)
    return workload.player_workload(minutes, read_match_sheets(spark, data_dir), days)


def selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starting lineup and bench selections by season, team and player."""
    entry_kind = col("entry_kind")
    selections = roster_entries(spark, data_dir).filter(
        entry_kind.isin("lineup", "bench")
    )
    return selections.groupBy("season", "player_team", "player_id").agg(
        count_if(entry_kind == "lineup").alias("in_lineup"),
        count_if(entry_kind == "bench").alias("on_bench"),
    )


def player_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last season each player appears on each team's roster."""
    grouped = roster_entries(spark, data_dir).groupBy("player_id", "player_team")
    return grouped.agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season")
    )


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's club spells with counts of all events and events for other teams."""
    match_sheets = read_match_sheets(spark, data_dir)
    club_spells = scratch_table(spells.build_club_spells(match_sheets))
    return spells.with_spell_event_counts(
        club_spells, read_events(spark, data_dir), match_sheets
    )
