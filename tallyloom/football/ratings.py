"""Regression- and graph-based ratings and groupings of players and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    least,
    monotonically_increasing_id,
    signum,
    sqrt,
    struct,
    when,
)

from tallyloom.football.goals import attribute_goals_to_players, count_goals_per_minute
from tallyloom.football.results import unpivot_sides, goal_difference
from tallyloom.functions import sheets as sheet
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import null_safe_join
from tallyloom.operators.pagerank import MAX_TASK_EDGES, pagerank
from tallyloom.operators.ridge import fit_ridge
from tallyloom.sources.scratch import scratch_table


def compute_adjusted_plus_minus(
    timeline: DataFrame,
    sheets: DataFrame,
    penalty: float = 50.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute plus-minus adjusted for teammates and opponents, using per-season ridge regression.

    Each goal is an observation with target 1, modelled as the sum of the scoring side's player
    ratings minus the sum of the conceding side's.
    """
    keys = ["season", "player_id"]
    sign, goals = col("plus_minus"), col("goals")
    goal_counts = count_goals_per_minute(timeline).join(
        sheets.select("match_id", "round_id"), "match_id"
    )
    attributed = attribute_goals_to_players(goal_counts, sheets).filter(
        sign.isNotNull()
    )
    player_goals = scratch_table(
        attributed.select(*keys, "round_id", "event_id", goals, sign)
    )
    # Scaling an observation by sqrt(goals) weights its squared error by the goal count.
    design_matrix = player_goals.select(
        *keys,
        "round_id",
        col("event_id").alias("observation"),
        sqrt(goals).alias("target"),
        (sign * sqrt(goals)).alias("value"),
    )
    coefficients = fit_ridge(
        design_matrix, keys, penalty, tolerance, cluster=struct("season", "round_id")
    )
    ratings = coefficients.withColumnRenamed("coefficient", "rating")
    totals = player_goals.groupBy(*keys).agg(
        F.sum(goals).alias("goals_on_pitch"), F.sum(sign * goals).alias("plus_minus")
    )
    return null_safe_join(totals, ratings, keys)


def team_strength_ratings(results: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Compute Colley ratings over all matches between two different, non-null teams.

    Colley's method is equivalent to a ridge regression with penalty 2, centred on a rating of 0.5,
    where each win has a target rating difference of 0.5.
    """
    valid_results = results.filter(col("home_team") != col("away_team"))
    matches = scratch_table(
        valid_results.withColumn("observation", monotonically_increasing_id())
    )
    design_matrix = unpivot_sides(matches).select(
        "team",
        "observation",
        least("home_team", "away_team").alias("first_team"),
        (signum(col("home_goals") - col("away_goals")) / 2).alias("target"),
        when(col("venue") == "home", 1).otherwise(-1).alias("value"),
    )
    # Cluster by first_team, since every team in a round robin plays the one that sorts first.
    coefficients = fit_ridge(
        design_matrix, ["team"], 2.0, tolerance, cluster=col("first_team")
    )
    ratings = coefficients.select("team", (0.5 + col("coefficient")).alias("rating"))
    records = (
        unpivot_sides(matches)
        .groupBy("team")
        .agg(
            count("*").alias("games"),
            count_if(goal_difference() > 0).alias("wins"),
            count_if(goal_difference() < 0).alias("losses"),
        )
    )
    return records.join(ratings, "team")


def pass_network_rank(
    network: DataFrame, damping: float = 0.85, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute each player's PageRank in their team's pass network, per season."""
    edges = network.withColumnsRenamed(
        {"passer_id": "source", "receiver_id": "target", "passes": "weight"}
    )
    scores = pagerank(edges, ["season", "team"], damping, max_task_edges=max_task_edges)
    return scores.withColumnRenamed("node", "player_id")


def find_club_transfer_groups(sheets: DataFrame) -> DataFrame:
    """Find the connected components of clubs linked by players who started for more than one.

    Each of a player's clubs gets an edge only to the one that sorts first, which yields the same
    components as connecting every pair.
    """
    sides = [
        struct(
            sheet.team_name(side).alias("team"),
            sheet.listed(side, "lineup").alias("lineup"),
        )
        for side in sheet.SIDES
    ]
    starters = (
        sheets.select(inline(array(*sides)))
        .filter(isnotnull("team"))
        .select("team", explode_outer("lineup").alias("player_id"))
        .distinct()
    )
    first_clubs = starters.groupBy("player_id").agg(F.min("team").alias("first_club"))
    target_club = when(isnull("player_id"), col("team")).otherwise(col("first_club"))
    edges = null_safe_join(starters, first_clubs, ["player_id"]).select(
        col("team").alias("source"), target_club.alias("target")
    )
    clubs = connected_components(edges).withColumnRenamed("node", "team")
    groups = clubs.groupBy("component").agg(
        F.min("team").alias("group_team"), count("*").alias("group_size")
    )
    return null_safe_join(clubs, groups, ["component"]).drop("component")
