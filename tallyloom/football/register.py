"""Player details lookup and approximate counts of active players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tallyloom.football.results import LEAGUE_KEYS
from tallyloom.functions.events import is_identified
from tallyloom.operators.joins import union_all


def build_player_directory(players: DataFrame) -> DataFrame:
    """Return each player's full name, birth area and role. The name is null if either part is."""
    full_name = concat("first_name", lit(" "), "last_name")
    return players.select(
        "player_id", full_name.alias("player"), "birth_area", "player_role"
    )


def with_player_details(totals: DataFrame, players: DataFrame, how: str) -> DataFrame:
    """Join player details onto per-player totals; an inner join drops unregistered ids."""
    return totals.join(build_player_directory(players), "player_id", how)


def estimate_active_players(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct player count per competition and season, per season and overall.

    The event log is scanned once into HyperLogLog sketches of ``2 ** precision`` registers, with a
    typical error below 1%. Coarser grains are rolled up by merging the finest-grain sketches.
    """
    player_id = col("event_player_id")
    sketches = (
        events.filter(is_identified(player_id))
        .groupBy(*LEAGUE_KEYS)
        .agg(hll_sketch_agg(player_id, precision).alias("sketch"))
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("players")
    grains = {"competition_season": LEAGUE_KEYS, "season": ("season",), "all": ()}
    estimates = union_all(
        sketches.groupBy(*keys).agg(lit(grain).alias("grain"), estimate)
        for grain, keys in grains.items()
    )
    return estimates.select("grain", *LEAGUE_KEYS, "players")
