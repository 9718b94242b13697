"""Goals combined with substitutions and goalkeeper events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tallyloom.football.goals import filter_goal_events, count_goals_per_minute
from tallyloom.football.lineups import extract_substitutions
from tallyloom.functions import events as event
from tallyloom.functions.numeric import sum_or_zero
from tallyloom.operators.as_of import as_of_join
from tallyloom.operators.joins import union_all
from tallyloom.operators.ordered import OrderedGroups, nulls_last
from tallyloom.sources.scratch import checkpoint, scratch_table

MAX_KEEPER_DELAY_SECONDS = 10.0


def build_match_incidents(events: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return each match's goals and substitutions, numbered in minute order with nulls last.

    A substitution takes effect at the start of its minute, so it sorts before that minute's goals.
    Home substitutions sort before away substitutions.
    """
    goals = filter_goal_events(
        events, "event_player_id", "event_period", "event_time"
    ).select(
        *("match_id", "event_period", "event_time", "event_id"),
        when(col("own_goal"), "own_goal").otherwise("goal").alias("incident"),
        col("goal_minute").alias("match_minute"),
        col("scoring_team").alias("team"),
        col("event_player_id").alias("player_id"),
    )
    subs = (
        extract_substitutions(sheets)
        .withColumnsRenamed({"sub_minute": "match_minute", "player_in": "player_id"})
        .withColumn("incident", lit("substitution"))
    )
    order_by = [
        *nulls_last("match_minute"),
        *(isnull("side"), col("side") != "home", "slot"),
        *(*nulls_last("event_period"), *nulls_last("event_time"), "event_id"),
    ]
    timelines = OrderedGroups.balanced(
        checkpoint(union_all([goals, subs])), ["match_id"], order_by
    )
    numbered = timelines.with_running_totals(incident_no=lit(1)).to_frame()
    return numbered.select(
        "match_id",
        col("incident_no").cast("int"),
        *(
            "incident",
            "match_minute",
            "team",
            "player_id",
            "player_out",
            "side",
            "slot",
        ),
        "event_id",
    )


def count_goals_after_substitutions(events: DataFrame, sheets: DataFrame) -> DataFrame:
    """Count the goals for and against the team in or after the minute of each substitution.

    Both counts are null if the substitution's team or minute is null.
    """
    subs = extract_substitutions(sheets)
    goals_per_minute = count_goals_per_minute(filter_goal_events(events).distinct())
    goals_after = when(col("goal_minute") >= col("sub_minute"), col("goals"))
    is_own_team = col("scoring_team") == col("team")
    is_valid = isnotnull("team") & isnotnull("sub_minute")
    return (
        subs.join(goals_per_minute, "match_id", "left")
        .groupBy(*subs.columns)
        .agg(
            when(is_valid, sum_or_zero(when(is_own_team, goals_after))).alias(
                "goals_for"
            ),
            when(is_valid, sum_or_zero(when(~is_own_team, goals_after))).alias(
                "goals_against"
            ),
        )
    )


def join_goalkeeper_events(
    events: DataFrame, max_seconds: float = MAX_KEEPER_DELAY_SECONDS
) -> DataFrame:
    """Join each distinct goal to its goalkeeper event, with the time offset in ``seconds_later``.

    The log has no key linking the two, so an as-of join picks the conceding team's nearest
    goal-conceded event in the same period, within ``max_seconds``. Ties go to the earlier event,
    then to the smaller id.
    """
    is_goal = event.is_home_goal().isNotNull()
    keys = ["match_id", "event_period", "conceding_team"]
    opponent = when(event.is_home_goal(), col("away_team")).otherwise(col("home_team"))
    conceding_team = when(is_goal, opponent).otherwise(col("event_team"))
    candidates = scratch_table(
        events.filter(is_goal | event.is_keeper_conceded_event())
        .withColumns({"is_goal": is_goal, "conceding_team": conceding_team})
        .select("is_goal", *keys, "event_time", "event_id", "event_player_id")
        .distinct()
    )
    keeper_events = candidates.filter(~col("is_goal")).drop("is_goal")
    keeper_events = keeper_events.toDF(
        *keys, "keeper_time", "keeper_event_id", "keeper_id"
    )
    joined = as_of_join(
        candidates.filter("is_goal"),
        keeper_events,
        keys,
        "event_time",
        "keeper_time",
        "nearest",
        max_seconds,
    )
    return joined.select(
        *("event_id", "match_id", "conceding_team", "keeper_event_id", "keeper_id"),
        (col("keeper_time") - col("event_time")).alias("seconds_later"),
    )
