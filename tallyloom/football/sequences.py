"""Metrics that depend on event order: possession runs, pass networks and the running score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from tallyloom.functions import events as event
from tallyloom.operators.layout import repartition_by_size
from tallyloom.operators.ordered import MAX_GROUP_ROWS, OrderedGroups, nulls_last
from tallyloom.sources.scratch import checkpoint

_HALF_KEYS = ("match_id", "event_period")
_EVENT_ORDER_COLUMNS = ("event_time", "event_id")


def possession_runs(
    events: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Sessionize each half into runs of consecutive events by the same team."""
    type_flags = [event.is_pass().alias("is_pass"), event.is_shot().alias("is_shot")]
    is_run_start = ~col("team").eqNullSafe(col("previous_team"))
    return (
        _group_events_by_half(events, type_flags, max_group_rows)
        .with_previous(previous_team=col("team"))
        .with_running_totals(run_no=is_run_start.cast("int"))
        .to_frame()
        .groupBy(*_HALF_KEYS, col("run_no").cast("int").alias("run_no"), "team")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("events"),
            count_if("is_pass").alias("passes"),
            count_if("is_shot").alias("shots"),
        )
    )


def pass_network(events: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Count the passes for each passer and receiver pair, per season and team.

    The receiver of an accurate pass is the team-mate who acts in the very next event.
    """
    extra_columns = [
        col("season"),
        col("event_player_id").alias("player_id"),
        (event.is_pass() & event.is_accurate()).alias("completed_pass"),
    ]
    action = struct("season", "team", "player_id", "completed_pass")
    halves = _group_events_by_half(events, extra_columns, max_group_rows)
    lagged = halves.with_previous(before=action).to_frame()
    passer = col("before.player_id")
    receiver = col("player_id")
    edges = (
        lagged.filter(
            col("before.completed_pass") & (col("before.team") == col("team"))
        )
        .filter(
            event.is_identified(passer)
            & event.is_identified(receiver)
            & (passer != receiver)
        )
        .select(
            "before.season",
            "team",
            passer.alias("passer_id"),
            receiver.alias("receiver_id"),
        )
    )
    grouped = repartition_by_size(edges, halves.size, *edges.columns).groupBy(
        *edges.columns
    )
    return grouped.agg(count("*").alias("passes"))


def running_score(events: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Compute the score after each goal.

    ``is_decider`` flags the goal that puts the winner one above the loser's final score.
    """
    flagged = events.select(
        *_HALF_KEYS, *_EVENT_ORDER_COLUMNS, event.is_home_goal().alias("for_home")
    )
    goals = checkpoint(flagged.filter(isnotnull("for_home")))
    order_by = [*nulls_last("event_period"), *nulls_last("event_time"), "event_id"]
    is_home_goal = col("for_home")
    home_goal = is_home_goal.cast("int")
    away_goal = (~is_home_goal).cast("int")
    scores = (
        OrderedGroups.balanced(goals, ["match_id"], order_by, max_group_rows)
        .with_running_totals(home_goals=home_goal, away_goals=away_goal)
        .with_totals(home_final=home_goal, away_final=away_goal)
        .to_frame()
    )
    lead_over_final = when(
        is_home_goal, col("home_goals") - col("away_final")
    ).otherwise(col("away_goals") - col("home_final"))
    return scores.select(
        "event_id",
        "match_id",
        (col("home_goals") + col("away_goals")).cast("int").alias("goal_no"),
        "home_goals",
        "away_goals",
        (lead_over_final == 1).alias("is_decider"),
    )


def _group_events_by_half(
    events: DataFrame, extra_columns: list[Column], max_group_rows: int
) -> OrderedGroups:
    """Return the distinct events with a valid time and a team, ordered within each half."""
    valid_events = events.filter(event.has_valid_time() & isnotnull("event_team"))
    projected = valid_events.select(
        *_HALF_KEYS,
        *_EVENT_ORDER_COLUMNS,
        col("event_team").alias("team"),
        *extra_columns,
    )
    return OrderedGroups.balanced(
        projected, _HALF_KEYS, _EVENT_ORDER_COLUMNS, max_group_rows
    )
