"""Passing volume and accuracy by team, player and pitch zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
)

from tallyloom.football.register import with_player_details
from tallyloom.football.results import LEAGUE_KEYS, unpivot_sides, count_events
from tallyloom.functions import events as event
from tallyloom.operators.ranking import rank_in_group, top_n_per_group

ZONE_BANDS = 4
# Round ratios before comparing them, so floating-point summation order never breaks a tie.
_COMPARISON_DECIMALS = 9


def mean_pass_ratio() -> Column:
    """Return an aggregate for the unweighted mean of per-match pass success percentages.

    Matches with no passes are ignored.
    """
    return avg(try_divide(100 * col("successful_passes"), "total_passes"))


def match_passes(match_counts: DataFrame) -> DataFrame:
    """Return attempted and successful passes per team for each match with at least one pass."""
    is_duplicate_side = (col("venue") == "away") & col("team").eqNullSafe(
        col("opponent")
    )
    return (
        unpivot_sides(match_counts.filter(col("passes") > 0))
        .filter(~is_duplicate_side)
        .groupBy("match_id", *LEAGUE_KEYS, "team")
        .agg(
            *(F.sum(name).alias(name) for name in ("total_passes", "successful_passes"))
        )
    )


def summarize_passes(
    passes: DataFrame, total_threshold: int = 700, successful_threshold: int = 600
) -> DataFrame:
    """Return one row with the number of team-match records and how many exceed each threshold."""
    return passes.agg(
        count("*").alias("team_matches"),
        count_if(col("total_passes") > total_threshold).alias(
            f"over_{total_threshold}_passes"
        ),
        count_if(col("successful_passes") > successful_threshold).alias(
            f"over_{successful_threshold}_successful"
        ),
    )


def compute_team_pass_ratio(passes: DataFrame, decimals: int = 2) -> DataFrame:
    """Compute the mean per-match pass success percentage for each team and season."""
    ratio = F.round(mean_pass_ratio(), decimals).alias("pass_success_ratio")
    return passes.groupBy(*LEAGUE_KEYS, "team").agg(ratio)


def worst_passing_teams(passes: DataFrame, season: str) -> DataFrame:
    """Return the team with the lowest mean pass success per competition, in ascending order."""
    order_by = ["pass_success_ratio", "team"]
    season_passes = passes.filter((col("season") == season) & (col("total_passes") > 0))
    return (
        top_n_per_group(
            compute_team_pass_ratio(season_passes, _COMPARISON_DECIMALS),
            ["competition"],
            order_by,
            1,
        )
        .orderBy(*order_by, asc_nulls_last("competition"))
        .select(
            "competition",
            "team",
            F.round("pass_success_ratio", 2).alias("pass_success_ratio"),
        )
    )


def rank_teams_by_passing(passes: DataFrame) -> DataFrame:
    """Rank teams with passes within their league (``pos``) by rounded success ratio, then name."""
    ratios = compute_team_pass_ratio(passes.filter(col("total_passes") > 0))
    return rank_in_group(ratios, LEAGUE_KEYS, [col("pass_success_ratio")], "team")


def compute_player_pass_accuracy(events: DataFrame, players: DataFrame) -> DataFrame:
    """Compute pass counts and mean per-match success for each player and season.

    Unidentified players are included.
    """
    passes = events.filter(event.is_pass()).withColumnRenamed(
        "event_player_id", "player_id"
    )
    per_match = count_events(
        passes,
        ["season", "player_id", "match_id"],
        total_passes=lit(True),
        successful_passes=event.is_accurate(),
    )
    agg_exprs = {
        "matches": count("*"),
        "passes": F.sum("total_passes"),
        "successful_passes": F.sum("successful_passes"),
        "pass_success_ratio": mean_pass_ratio(),
    }
    per_season = per_match.groupBy("season", "player_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return with_player_details(per_season, players, "left").select(
        "season", "player_id", "player", "player_role", *agg_exprs
    )


def compute_pass_zone_flows(events: DataFrame) -> DataFrame:
    """Count passes between the 16 pitch zones, with their mean advance towards the goal."""
    is_in_bounds = event.is_inside_pitch("start_position") & event.is_inside_pitch(
        "end_position"
    )
    passes = events.filter(event.is_pass() & is_in_bounds).select(
        "event_id",
        *LEAGUE_KEYS,
        _zone_id("start_position").alias("from_zone"),
        _zone_id("end_position").alias("to_zone"),
        event.is_accurate().alias("successful"),
        (col("end_position.x") - col("start_position.x")).alias("advance"),
    )
    return (
        passes.distinct()
        .groupBy(*LEAGUE_KEYS, "from_zone", "to_zone")
        .agg(
            count("*").alias("passes"),
            count_if("successful").alias("successful_passes"),
            avg("advance").alias("mean_advance"),
        )
    )


def _zone_id(position_col: str) -> Column:
    band_width = event.PITCH_SIZE / ZONE_BANDS
    x_band, y_band = (
        least(floor(col(f"{position_col}.{axis}") / band_width), lit(ZONE_BANDS - 1))
        for axis in "xy"
    )
    return (ZONE_BANDS * x_band + y_band).cast("int")
