"""Goal timelines, top scorers and player plus-minus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    lit,
    struct,
    when,
)

from tallyloom.football.lineups import (
    last_second_half_event_time,
    match_length,
    player_minutes,
    players_on_pitch,
)
from tallyloom.football.register import with_player_details
from tallyloom.football.results import LEAGUE_KEYS, count_events
from tallyloom.functions import events as event
from tallyloom.functions.numeric import sum_or_zero
from tallyloom.operators.joins import null_safe_join


def filter_goal_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return goal events with their scoring team and match minute, without deduplicating."""
    return events.filter(event.is_home_goal().isNotNull()).select(
        "event_id",
        "match_id",
        *extra_cols,
        _scoring_team(),
        event.is_own_goal().alias("own_goal"),
        event.match_minute().alias("goal_minute"),
    )


def build_goal_timeline(events: DataFrame) -> DataFrame:
    """Return deduplicated goals with their scoring team and match minute."""
    return filter_goal_events(events, *LEAGUE_KEYS).distinct()


def count_goals_per_minute(timeline: DataFrame) -> DataFrame:
    """Count ``goals`` per match, team and minute, keeping each group's minimum event id.

    All goals in a group are attributed to the same players, so pre-aggregating limits the rows
    joined to each match sheet regardless of how many goals the match has.
    """
    return timeline.groupBy("match_id", "scoring_team", "goal_minute").agg(
        F.min("event_id").alias("event_id"), count("*").alias("goals")
    )


def attribute_goals_to_players(goals: DataFrame, sheets: DataFrame) -> DataFrame:
    """Expand each goal row to one row per player on the pitch, and add ``plus_minus``.

    The value is 1 for the scoring team, -1 for the conceding team, and null if either team name is
    null.
    """
    is_scoring_team = col("player_team") == col("scoring_team")
    on_pitch = players_on_pitch(goals.drop(*LEAGUE_KEYS), sheets, "goal_minute")
    return on_pitch.withColumn(
        "plus_minus", when(is_scoring_team, 1).when(~is_scoring_team, -1)
    )


def goal_plus_minus(timeline: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return one plus-minus row per goal and player on the pitch."""
    return attribute_goals_to_players(timeline, sheets).select(
        "event_id",
        "player_id",
        "match_id",
        "season",
        "player_team",
        "goal_minute",
        "plus_minus",
    )


def compute_season_plus_minus(timeline: DataFrame, sheets: DataFrame) -> DataFrame:
    """Aggregate goals for, goals against and plus-minus per player and season."""
    sign, goals = col("plus_minus"), col("goals")
    return (
        attribute_goals_to_players(count_goals_per_minute(timeline), sheets)
        .filter(sign.isNotNull())
        .groupBy("season", "player_id")
        .agg(
            sum_or_zero(when(sign > 0, goals)).alias("goals_for"),
            sum_or_zero(when(sign < 0, goals)).alias("goals_against"),
            F.sum(sign * goals).alias("plus_minus"),
        )
    )


def top_plus_minus(
    totals: DataFrame, players: DataFrame, season: str, threshold: int = 65
) -> DataFrame:
    """Return the registered players whose plus-minus in ``season`` exceeds ``threshold``."""
    leaders = totals.filter((col("season") == season) & (col("plus_minus") > threshold))
    return with_player_details(leaders, players, "inner").select(
        "player_id", "player", "birth_area", "player_role", "plus_minus"
    )


def summarize_match_scoring(events: DataFrame) -> DataFrame:
    """Return each match's length and a ``scoring`` array of goal counts per team and minute."""
    goal = struct(
        "event_id", _scoring_team(), event.match_minute().alias("goal_minute")
    )
    entry = when(col("goals") > 0, struct("scoring_team", "goal_minute", "goals"))
    return (
        events.groupBy(
            "match_id", when(event.is_home_goal().isNotNull(), goal).alias("goal")
        )
        .agg(last_second_half_event_time().alias("last"))
        .groupBy("match_id", "goal.scoring_team", "goal.goal_minute")
        .agg(F.max("last").alias("last"), count("goal").alias("goals"))
        .groupBy("match_id")
        .agg(match_length(F.max("last")), collect_list(entry).alias("scoring"))
    )


def player_season_stats(
    events: DataFrame, sheets: DataFrame, players: DataFrame
) -> DataFrame:
    """Aggregate match sheet listings, appearances, minutes and plus-minus per player and season."""

    def add_goals(acc: Column, entry: Column) -> Column:
        not_subbed_off = ~col("went_off") | (entry.goal_minute < col("end_minute"))
        on_pitch = (col("start_minute") <= entry.goal_minute) & not_subbed_off
        is_own_team = entry.scoring_team == col("player_team")
        sign = (
            when(on_pitch & is_own_team, 1)
            .when(on_pitch & ~is_own_team, -1)
            .otherwise(0)
        )
        return acc + sign * entry.goals

    keys = ["season", "player_id"]
    plus_minus = col("plus_minus")
    totals = (
        player_minutes(sheets, summarize_match_scoring(events))
        .groupBy(*keys)
        .agg(
            count("*").alias("listed"),
            count("start_minute").alias("appearances"),
            sum_or_zero("minutes").alias("minutes"),
            sum_or_zero(aggregate("scoring", lit(0).cast("long"), add_goals)).alias(
                "plus_minus"
            ),
        )
    )
    return with_player_details(totals, players, "left").select(
        *keys,
        *("player", "player_role", "listed", "appearances", "minutes"),
        plus_minus.alias("plus_minus"),
        when(col("minutes") > 0, 90 * plus_minus / col("minutes")).alias(
            "plus_minus_per_90"
        ),
    )


def rank_top_scorers(events: DataFrame, players: DataFrame, max_rank: int) -> DataFrame:
    """Return the scorers ranked up to ``max_rank`` per competition and season; ties share a rank.

    Ranks are computed over distinct goal counts to avoid sorting all of a league's scorers in one
    window partition.
    """
    scorer_id = col("event_player_id")
    goals = events.filter(
        event.is_goal() & ~event.is_own_goal() & event.is_identified(scorer_id)
    )
    goal_counts = count_events(
        goals.withColumn("player_id", scorer_id),
        [*LEAGUE_KEYS, "player_id"],
        goals=lit(True),
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*LEAGUE_KEYS).orderBy(desc("goals"))
    )
    top_goal_counts = (
        goal_counts.groupBy(*LEAGUE_KEYS, "goals")
        .count()
        .withColumn("place", (running_count - col("count") + 1).cast("int"))
        .filter(col("place") <= max_rank)
    )
    leaders = null_safe_join(goal_counts, top_goal_counts, [*LEAGUE_KEYS, "goals"])
    return with_player_details(leaders, players, "left").select(
        *LEAGUE_KEYS, "player_id", "player", "goals", "place"
    )


def _scoring_team() -> Column:
    team = when(event.is_home_goal(), col("home_team")).otherwise(col("away_team"))
    return team.alias("scoring_team")
