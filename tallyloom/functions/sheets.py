"""Column expressions for looking up players in a match sheet.

A sheet is a single row, so these expressions need no explode or aggregation. ``roster_columns``
extracts the nested structs once, so per-player and per-event lookups only search small numeric
arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    reverse,
    sort_array,
    struct,
    when,
)

SIDES = ("home", "away")
SUBSTITUTION_SLOTS = 3


def team_name(side: str) -> Column:
    """Return the team name for the given side."""
    return col(f"{side}_team_data.team")


def listed(side: str, field: str) -> Column:
    """Return the player IDs in a side's ``lineup`` or ``bench``, or an empty array if null."""
    return coalesce(f"{side}_team_data.{field}", array())


def squad(side: str) -> Column:
    """Return the player IDs in a side's lineup and on its bench."""
    return concat(listed(side, "lineup"), listed(side, "bench"))


def substitution_slot_paths(*sides: str) -> list[str]:
    """Return the column paths of the substitution structs for the given sides."""
    slot_numbers = range(1, SUBSTITUTION_SLOTS + 1)
    return [
        f"{side}_team_data.substitution{number}"
        for side in sides
        for number in slot_numbers
    ]


def roster_columns() -> dict[str, Column]:
    """Flatten a sheet into roster columns. ID arrays may contain duplicates and nulls.

    The substitution arrays cover both sides and exclude substitutions with a null minute.
    ``entrants`` and ``entry_minutes`` are parallel arrays in ascending minute order, and
    ``leavers`` and ``exit_minutes`` are parallel arrays in descending minute order.
    """
    substitutions = (
        struct(
            *(f"{slot}.{field}" for field in ("sub_minute", "player_in", "player_out"))
        )
        for slot in substitution_slot_paths(*SIDES)
    )
    sorted_subs = sort_array(
        F.filter(array(*substitutions), lambda sub: sub["sub_minute"].isNotNull())
    )
    starters = concat(*(listed(side, "lineup") for side in SIDES))
    sub_minutes = sorted_subs["sub_minute"].cast("array<long>")
    return {
        "teams": array(*map(team_name, SIDES)),
        "home_ids": _side_player_ids("home"),
        "away_ids": _side_player_ids("away"),
        "starters": starters,
        "fielded": array_union(starters, sorted_subs["player_in"]),
        "entrants": sorted_subs["player_in"],
        "entry_minutes": sub_minutes,
        "leavers": reverse(sorted_subs["player_out"]),
        "exit_minutes": reverse(sub_minutes),
    }


def is_on_roster(player_id: Column) -> Column:
    """Return true if the player is on either side's roster."""
    return array_contains("home_ids", player_id) | array_contains("away_ids", player_id)


def get_player_team(player_id: Column) -> Column:
    """Return the team of a player on the roster, preferring the home team if both list them."""
    return get("teams", when(array_contains("home_ids", player_id), 0).otherwise(1))


def start_minute(player_id: Column) -> Column:
    """Return the player's first entry minute from the roster: 0 for starters, null if unused."""
    first_entry = get("entry_minutes", array_position("entrants", player_id) - 1)
    return least(when(array_contains("starters", player_id), 0), first_entry)


def off_minute(player_id: Column) -> Column:
    """Return the player's last exit minute from the roster, or null if never substituted off."""
    return get("exit_minutes", array_position("leavers", player_id) - 1)


def last_change(minute: Column) -> Column:
    """Return the minute of the roster's latest kick-off or substitution at or before ``minute``."""
    change_minutes = array_append("entry_minutes", lit(0).cast("long"))
    return array_max(
        F.filter(change_minutes, lambda change_minute: change_minute <= minute)
    )


def _side_player_ids(side: str) -> Column:
    sub_player_paths = (
        f"{slot}.{field}"
        for slot in substitution_slot_paths(side)
        for field in ("player_in", "player_out")
    )
    return concat(squad(side), array(*sub_player_paths))
