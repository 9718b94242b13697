"""Column expressions for the event log: tags, goals, passes and the match clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    floor,
    least,
    lit,
    try_add,
    when,
)

from tallyloom.functions.numeric import is_finite

FIRST_HALF = "1H"
SECOND_HALF = "2H"
HALF_MINUTES = 45
PITCH_SIZE = 100
UNIDENTIFIED_PLAYER_ID = 0


def has_tag(tag: str) -> Column:
    """Return whether the event has this exact tag. Never null."""
    return coalesce(array_contains("tags", tag), lit(False))


def is_pass() -> Column:
    """Return whether the event is an attempted pass."""
    return col("event_type") == "Pass"


def is_shot() -> Column:
    """Return whether the event is a shot."""
    return col("event_type") == "Shot"


def is_accurate() -> Column:
    """Return whether the action succeeded."""
    return has_tag("Accurate")


def is_own_goal() -> Column:
    """Return whether the player scored against their own team."""
    return has_tag("Own goal")


def is_goal() -> Column:
    """Return whether this is the scorer's event for a goal, including own goals.

    The conceding goalkeeper's event is also tagged ``Goal``, but not ``Accurate``.
    """
    return is_own_goal() | (has_tag("Goal") & is_accurate())


def is_keeper_conceded_event() -> Column:
    """Return whether this is the goalkeeper's event for a conceded goal."""
    return (col("event_type") == "Save attempt") & has_tag("Goal") & ~is_goal()


def is_by_side(side: str) -> Column:
    """Return whether the event belongs to the given side, ``home`` or ``away``."""
    return col("event_team") == col(f"{side}_team")


def is_home_goal() -> Column:
    """Return true for a home goal, false for an away goal and null otherwise."""
    by_home_side = when(is_by_side("home"), True).when(is_by_side("away"), False)
    return when(is_goal(), by_home_side != is_own_goal())


def is_identified(player_id: Column) -> Column:
    """Return whether the ID refers to a known player."""
    return player_id != UNIDENTIFIED_PLAYER_ID


def is_regular_time() -> Column:
    """Return whether the event occurred in the first or second half."""
    return col("event_period").isin(FIRST_HALF, SECOND_HALF)


def has_valid_time() -> Column:
    """Return whether the event is in regular time and has a finite ``event_time``."""
    return is_regular_time() & is_finite("event_time")


def match_minute() -> Column:
    """Return whole minutes since kick-off, as used by substitutions, or null if the time is invalid.

    First-half added time is capped at minute 44, so it sorts before half-time substitutions.
    """
    period_minute = floor(col("event_time") / 60)
    first_half_minute = least(period_minute, lit(HALF_MINUTES - 1))
    second_half_minute = try_add(period_minute, lit(HALF_MINUTES))
    minute = when(col("event_period") == FIRST_HALF, first_half_minute).otherwise(
        second_half_minute
    )
    return when(has_valid_time(), minute)


def is_inside_pitch(position_col: str) -> Column:
    """Return whether both coordinates are in range, or null if that depends on a null coordinate."""
    x_in_range, y_in_range = (
        col(f"{position_col}.{axis}").between(0, PITCH_SIZE) for axis in "xy"
    )
    return x_in_range & y_in_range
