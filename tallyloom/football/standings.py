"""Season totals, league tables and form, computed from match results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyloom.football.passing import mean_pass_ratio
from tallyloom.football.results import (
    LEAGUE_KEYS,
    MATCH_KEYS,
    unpivot_sides,
    goal_difference,
)
from tallyloom.functions.numeric import sum_or_zero
from tallyloom.functions.text import format_signed
from tallyloom.operators.joins import null_safe_join, union_all
from tallyloom.operators.ordered import OrderedGroups, nulls_last
from tallyloom.operators.ranking import rank_in_group, top_n_per_group
from tallyloom.sources.scratch import checkpoint

WIN_POINTS = 3
DRAW_POINTS = 1


def match_points(
    win_points: int = WIN_POINTS, draw_points: int = DRAW_POINTS
) -> Column:
    """Return the points a side earns from one match."""
    margin = goal_difference()
    return when(margin > 0, win_points).when(margin == 0, draw_points).otherwise(0)


def season_standings(
    results: DataFrame, win_points: int = WIN_POINTS, draw_points: int = DRAW_POINTS
) -> DataFrame:
    """Aggregate each team's games, outcomes, goals and points per competition and season."""
    return (
        unpivot_sides(results)
        .groupBy(*LEAGUE_KEYS, "team")
        .agg(*_record_aggregates(win_points, draw_points))
    )


def summarize_standings(standings: DataFrame, threshold: int = 70) -> DataFrame:
    """Aggregate all standings into a single row of control totals."""
    return standings.agg(
        F.count("*").alias("team_seasons"),
        count_if(col("points") > threshold).alias(f"teams_above_{threshold}"),
        F.min("points").alias("lowest_points"),
        F.sum("points").alias("total_points"),
        F.sum("goals_scored").alias("total_scored"),
        F.sum("goals_conceded").alias("total_conceded"),
    )


def with_positions(
    standings: DataFrame, table: Sequence[str] = LEAGUE_KEYS
) -> DataFrame:
    """Add ``pos``, the rank in each table by points, goal difference, goals scored, then name."""
    return rank_in_group(standings, table, _ranking_columns(), "team")


def league_tables(
    standings: DataFrame, table: Sequence[str] = LEAGUE_KEYS
) -> DataFrame:
    """Rank the standings and select the standard league table columns."""
    return with_positions(standings, table).select(
        *LEAGUE_KEYS, "pos", "team", *_table_columns()
    )


def league_table(standings: DataFrame, competition: str, season: str) -> DataFrame:
    """Return the league table for one competition and season, ordered by position."""
    league_filter = (col("competition") == competition) & (col("season") == season)
    return league_tables(standings.filter(league_filter), table=())


def best_teams(
    standings: DataFrame, pass_ratios: DataFrame, season: str, count: int = 2
) -> DataFrame:
    """Return the top ``count`` teams by points per game in each competition of a season, best first.

    A team's position is the number of teams ranked at or above it, which avoids sorting a league.
    """
    avg_points = col("points") / col("games")
    in_season = col("season") == season
    sort_key = struct(*(-column for column in _ranking_columns()), *nulls_last("team"))
    teams = standings.filter(in_season).withColumn("standing", sort_key)
    top_teams = top_n_per_group(
        teams, ["competition"], [avg_points.desc(), "standing"], count, name="place"
    )
    league_sort_keys = teams.select("competition", col("standing").alias("rival"))
    ranked = (
        null_safe_join(top_teams, league_sort_keys, ["competition"])
        .groupBy(*standings.columns)
        .agg(count_if(col("rival") <= col("standing")).cast("int").alias("pos"))
    )
    return (
        null_safe_join(
            ranked, pass_ratios.filter(in_season), [*LEAGUE_KEYS, "team"], "left"
        )
        .orderBy(avg_points.desc(), "pos", asc_nulls_last("competition"))
        .select(
            "team",
            col("competition").alias("league"),
            "pos",
            *_table_columns(),
            F.round(avg_points, 2).alias("avg_points"),
            col("pass_success_ratio").alias("pass_ratio"),
        )
    )


def home_away_splits(match_stats: DataFrame) -> DataFrame:
    """Aggregate each team's results and mean pass success ratio by season and venue."""
    keys = [*LEAGUE_KEYS, "team", "venue"]
    return (
        unpivot_sides(match_stats)
        .groupBy(*keys)
        .agg(*_record_aggregates(), mean_pass_ratio().alias("pass_ratio"))
        .select(
            *keys, "games", "points", "goals_scored", "goals_conceded", "pass_ratio"
        )
    )


def standings_by_game_week(results: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compute every league table after each game week, including teams that did not play.

    Each team is joined to its league's weeks as a single array, which is exploded only after
    repartitioning by team.
    """
    team_keys = [*LEAGUE_KEYS, "team"]
    table_keys = [*LEAGUE_KEYS, "game_week"]
    team_matches = unpivot_sides(_with_sheet_field(results, sheets, "game_week"))
    weekly = checkpoint(
        team_matches.groupBy(*table_keys, "team").agg(*_record_aggregates())
    )
    league_weeks = weekly.groupBy(*LEAGUE_KEYS).agg(
        collect_set("game_week").alias("weeks")
    )
    week_spine = null_safe_join(
        weekly.select(*team_keys).distinct(), league_weeks, LEAGUE_KEYS
    )

    cumulative_window = Window.partitionBy(*team_keys).orderBy("game_week")
    sum_columns = ("games", "points", "goals_scored", "goals_conceded")
    running_totals = (
        union_all(
            [
                week_spine,
                weekly.withColumn("weeks", array("game_week")).drop("game_week"),
            ]
        )
        .repartition(*team_keys)
        .withColumn("game_week", explode("weeks"))
        .groupBy(*team_keys, "game_week")
        .agg(
            *(
                F.sum(sum_or_zero(name)).over(cumulative_window).alias(name)
                for name in sum_columns
            )
        )
    )
    goal_diff = goal_difference().alias("goal_difference")
    return with_positions(running_totals, table_keys).select(
        *table_keys, "team", "pos", "games", "points", goal_diff, "goals_scored"
    )


def compute_team_streaks(results: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and winless streaks over all dated matches.

    Uses gaps and islands: the running count of streak-breaking matches identifies each streak.
    """
    margin = col("margin")
    streak_conditions = {
        "winning": margin > 0,
        "unbeaten": margin >= 0,
        "winless": margin <= 0,
    }
    team_matches = checkpoint(
        unpivot_sides(_with_sheet_field(results, sheets, "match_date"))
        .filter(isnotnull("team"))
        .select(
            "team",
            "match_date",
            *MATCH_KEYS,
            "venue",
            goal_difference().alias("margin"),
        )
    )
    order_by = ["match_date", "match_id", "margin", *MATCH_KEYS[1:], "venue"]
    break_flags = {
        kind: (~condition).cast("int") for kind, condition in streak_conditions.items()
    }
    with_streak_ids = OrderedGroups.balanced(
        team_matches, ["team"], order_by
    ).with_running_totals(**break_flags)

    streak_structs = (
        struct(
            lit(kind).alias("kind"), col(kind).alias("run"), condition.alias("in_run")
        )
        for kind, condition in streak_conditions.items()
    )
    streaks = (
        with_streak_ids.to_frame()
        .select("team", inline(array(*streak_structs)))
        .groupBy("team", "kind", "run")
        .agg(F.count("*").alias("games"), count_if("in_run").alias("length"))
    )

    def value_for_kind(kind: str, name: str) -> Column:
        return when(col("kind") == kind, col(name))

    return streaks.groupBy("team").agg(
        F.sum(value_for_kind("winning", "games")).alias("games"),
        *(
            F.max(value_for_kind(kind, "length")).alias(f"longest_{kind}")
            for kind in streak_conditions
        ),
    )


def _ranking_columns() -> list[Column]:
    return [col("points"), goal_difference(), col("goals_scored")]


def _table_columns() -> list[Column]:
    return [
        col("games").alias("pld"),
        col("wins").alias("w"),
        col("draws").alias("d"),
        col("losses").alias("l"),
        col("goals_scored").alias("gf"),
        col("goals_conceded").alias("ga"),
        format_signed(goal_difference()).alias("gd"),
        col("points").alias("pts"),
    ]


def _record_aggregates(
    win_points: int = WIN_POINTS, draw_points: int = DRAW_POINTS
) -> list[Column]:
    margin = goal_difference()
    return [
        F.count("*").alias("games"),
        count_if(margin > 0).alias("wins"),
        count_if(margin == 0).alias("draws"),
        count_if(margin < 0).alias("losses"),
        F.sum("goals_scored").alias("goals_scored"),
        F.sum("goals_conceded").alias("goals_conceded"),
        F.sum(match_points(win_points, draw_points)).alias("points"),
    ]


def _with_sheet_field(results: DataFrame, sheets: DataFrame, field: str) -> DataFrame:
    """Join ``field`` from the match sheets, dropping results where it is missing or null."""
    return results.join(
        sheets.select("match_id", field).filter(isnotnull(field)), "match_id"
    )
