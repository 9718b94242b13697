"""Lineup stints (match intervals with no player changes) and plus-minus per lineup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    col,
    concat,
    count_distinct,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyloom.football.goals import count_goals_per_minute
from tallyloom.football.lineups import build_rosters
from tallyloom.functions import sheets as sheet
from tallyloom.operators.intervals import sum_over_intervals
from tallyloom.sources.scratch import scratch_table


def build_lineup_stints(
    timeline: DataFrame, sheets: DataFrame, match_lengths: DataFrame
) -> DataFrame:
    """Split each match that has a sheet and a length into stints at every player change.

    A stint covers the half-open interval ``[start_minute, end_minute)``. The first starts at 0 and
    the last is open-ended. ``minutes`` is clipped to the match length, so a match's stints sum to
    that length. Goals are assigned to a side by matching the team name against the sheet, with the
    home side taking precedence if both match. Goals with a negative or null minute, or by a team
    that is not on the sheet, are excluded.
    """
    teams = (sheet.team_name(side).alias(f"{side}_team") for side in sheet.SIDES)
    scoring_team = col("scoring_team")
    scoring_side = when(scoring_team == col("home_team"), "home").when(
        scoring_team == col("away_team"), "away"
    )
    goals = count_goals_per_minute(timeline).join(
        sheets.select("match_id", *teams), "match_id"
    )
    measures = {
        f"{side}_goals": when(col("side") == side, col("goals")) for side in sheet.SIDES
    }
    return sum_over_intervals(
        scratch_table(
            goals.select("match_id", "goal_minute", scoring_side.alias("side"), "goals")
        ),
        scratch_table(
            _split_into_stints(
                build_rosters(sheets).join(match_lengths.dropna(), "match_id")
            )
        ),
        ["match_id"],
        *("goal_minute", "start_minute", "end_minute"),
        **measures,
    ).fillna(0, list(measures))


def compute_lineup_plus_minus(stints: DataFrame) -> DataFrame:
    """Aggregate matches, minutes, goals and plus-minus per season, team and set of ``players``.

    Sides with a null team name or no players on the pitch are excluded.
    """
    side_structs = (
        struct(
            col(f"{own}_team").alias("team"),
            col(f"{own}_players").alias("players"),
            col(f"{own}_goals").alias("goals_for"),
            col(f"{other}_goals").alias("goals_against"),
        )
        for own, other in (sheet.SIDES, sheet.SIDES[::-1])
    )
    totals = (
        F.sum(name).alias(name) for name in ("minutes", "goals_for", "goals_against")
    )
    return (
        stints.select("match_id", "season", "minutes", inline(array(*side_structs)))
        .filter(isnotnull("team") & (size("players") > 0))
        .groupBy("season", "team", "players")
        .agg(count_distinct("match_id").alias("matches"), *totals)
        .withColumn("plus_minus", col("goals_for") - col("goals_against"))
    )


def _split_into_stints(rosters_with_length: DataFrame) -> DataFrame:
    """Explode each roster row into stints using its own small arrays, which avoids a shuffle."""
    start = col("start_minute")
    end = col("end_minute")
    boundaries = col("cuts")

    def player_interval(player_id: Column) -> Column:
        return struct(
            player_id.alias("player_id"),
            when(array_contains("home_ids", player_id), "home")
            .otherwise("away")
            .alias("side"),
            greatest(sheet.start_minute(player_id), lit(0)).alias("since"),
            sheet.off_minute(player_id).alias("until"),
        )

    def is_on_pitch(interval: Column, minute: Column) -> Column:
        return (interval.since <= minute) & (
            interval.until.isNull() | (minute < interval.until)
        )

    def players_on_pitch(side: str) -> Column:
        on_pitch = F.filter(
            "spells",
            lambda interval: (interval.side == side) & is_on_pitch(interval, start),
        )
        return sort_array(on_pitch.player_id).alias(f"{side}_players")

    intervals = transform(array_compact("fielded"), player_interval)
    change_minutes = array_compact(concat("spells.since", "spells.until"))
    return (
        rosters_with_length.withColumn(
            "spells",
            F.filter(intervals, lambda interval: is_on_pitch(interval, interval.since)),
        )
        .withColumn("cuts", sort_array(array_union(change_minutes, lit([0]))))
        # The array is never empty. An inner explode would push a non-empty filter down to the
        # scan, which would compute every boundary just to evaluate it.
        .select("*", posexplode_outer(boundaries).alias("place", "start_minute"))
        .withColumn("end_minute", get(boundaries, col("place") + 1))
        .select(
            *("match_id", "season", (col("place") + 1).alias("stint_no"), start, end),
            greatest(least(end, "match_length") - start, lit(0)).alias("minutes"),
            *(
                col("teams")[i].alias(f"{side}_team")
                for i, side in enumerate(sheet.SIDES)
            ),
            *map(players_on_pitch, sheet.SIDES),
        )
    )
