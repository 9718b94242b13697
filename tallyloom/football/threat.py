"""Expected threat (xT) per pitch zone, and the threat each player adds by passing.

Play is modelled as an absorbing Markov chain: from each zone, the ball is scored, passed to a zone
or lost, with transition probabilities estimated from the season's event log. A zone's value is the
probability that play from it ends in a goal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyloom.functions import events as event
from tallyloom.functions.numeric import floor_div, sum_or_zero
from tallyloom.operators.absorption import FAILURE, SUCCESS, absorption_probabilities
from tallyloom.operators.counting import count_distinct_ids
from tallyloom.operators.joins import null_safe_join
from tallyloom.operators.layout import repartition_by_size

GRID_SIZE = 10
EVENT_COLUMNS = (
    *("event_id", "season", "event_type", "event_player_id"),
    *("tags", "start_position", "end_position"),
)


def count_zone_actions(events: DataFrame, grid_size: int = GRID_SIZE) -> DataFrame:
    """Count each player's transitions from a ``source`` zone to a ``target``, as ``weight``.

    The pitch has ``grid_size`` zones per axis. An action is a pass or shot that starts on the
    pitch. Its target is the end zone of an accurate pass, ``SUCCESS`` for a goal, or ``FAILURE``.
    """
    is_scoring_shot = event.is_shot() & event.is_goal() & ~event.is_own_goal()
    is_completed_pass = event.is_pass() & event.is_accurate()
    target = when(is_scoring_shot, SUCCESS).when(
        is_completed_pass, _zone_id("end_position", grid_size)
    )
    is_action = (event.is_pass() | event.is_shot()) & event.is_inside_pitch(
        "start_position"
    )
    actions = events.filter(is_action).select(
        "event_id",
        "season",
        col("event_player_id").alias("player_id"),
        _zone_id("start_position", grid_size).alias("source"),
        coalesce(target, lit(FAILURE)).alias("target"),
    )
    return count_distinct_ids(
        actions, "event_id", actions.columns[1:], {"weight": lit(True)}
    )


def compute_zone_values(actions: DataFrame, grid_size: int = GRID_SIZE) -> DataFrame:
    """Compute each zone's ``actions``, ``goals``, ``moves`` and ``value`` per season with actions."""
    weight = col("weight")
    target = col("target")
    zone = col("state")
    conditions = {
        "actions": lit(True),
        "goals": target == SUCCESS,
        "moves": target >= 0,
    }
    counts = actions.groupBy("season", col("source").alias("state")).agg(
        *(
            sum_or_zero(when(condition, weight)).alias(name)
            for name, condition in conditions.items()
        )
    )
    probabilities = absorption_probabilities(actions, ["season"], grid_size * grid_size)
    return null_safe_join(probabilities, counts, ["season", "state"], "left").select(
        "season",
        zone.alias("zone"),
        floor_div(zone, grid_size).cast("int").alias("zone_x"),
        (zone % grid_size).alias("zone_y"),
        *(zeroifnull(name).alias(name) for name in conditions),
        col("chance").alias("value"),
    )


def threat_added(actions: DataFrame, zone_values: DataFrame) -> DataFrame:
    """Sum each identified player's ``moves`` and the threat they added, per season.

    Triggers a count of ``actions``. The grid size bounds the rows per player, so there are no hot
    keys.
    """
    endpoints = (
        struct(col(zone_col).alias("zone"), (sign * col("weight")).alias("arrivals"))
        for zone_col, sign in (("source", -1), ("target", 1))
    )
    moves = actions.filter((col("target") >= 0) & event.is_identified(col("player_id")))
    moves = repartition_by_size(moves, actions.count(), "season", "player_id")
    flows = moves.select("season", "player_id", inline(array(*endpoints)))
    signed_weight = col("arrivals")
    return (
        null_safe_join(
            flows, zone_values.select("season", "zone", "value"), ["season", "zone"]
        )
        .groupBy("season", "player_id")
        .agg(
            F.sum(greatest(signed_weight, lit(0))).alias("moves"),
            F.sum(signed_weight * col("value")).alias("threat_added"),
        )
    )


def _zone_id(position_col: str, grid_size: int) -> Column:
    x, y = (
        least(
            floor_div(col(f"{position_col}.{axis}") * grid_size, event.PITCH_SIZE),
            lit(grid_size - 1),
        )
        for axis in "xy"
    )
    return when(event.is_inside_pitch(position_col), grid_size * x + y).cast("int")
