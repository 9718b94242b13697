"""Mid-season odds for each team, from a Monte Carlo simulation of the remaining fixtures.

Each fixture's random generator is seeded with its match id, so both sides get the same scores
whichever tasks simulate them, and reruns are reproducible. A league's sides are split into chunks
of bounded size, identified by the ``share`` column. A typical league fits in one chunk, which emits
only the counts of first- and last-place finishes. A chunk of a larger league emits its best and
worst team per run, and partial totals for any team whose fixtures span multiple chunks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType

from tallyloom.football.results import LEAGUE_KEYS, unpivot_sides, goal_difference
from tallyloom.football.standings import DRAW_POINTS, WIN_POINTS, match_points
from tallyloom.functions.holdout import SEED
from tallyloom.functions.numeric import sum_or_zero
from tallyloom.functions.sheets import SIDES, team_name
from tallyloom.operators.joins import null_safe_join, union_all
from tallyloom.operators.tasks import register_pickle_by_value, solve_per_group
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import scratch_table

register_pickle_by_value(__name__)

# This many runs keeps the standard error of each estimated probability below 0.008.
NUM_SIMULATIONS = 4_096
SIDES_PER_CHUNK = 1_024

_TEAM_KEYS = (*LEAGUE_KEYS, "team")
_RANKING_METRICS = ("points", "margin", "scored")


def simulate_title_odds(
    results: DataFrame,
    sheets: DataFrame,
    runs: int = NUM_SIMULATIONS,
    seed: int = SEED,
    sides_per_share: int = SIDES_PER_CHUNK,
) -> DataFrame:
    """Return each team's record, expected final points, and first- and last-place probabilities.

    A fixture counts as played if it has a result and is in the first half of its league's game
    weeks. For the rest, each side's goals are Poisson-distributed with mean
    ``(1 + scored + the opponent's conceded) / (1 + both teams' games)``. Teams are ranked by
    points, goal difference, goals scored and name.
    """
    sides = unpivot_sides(scratch_table(_build_fixtures(results, sheets)))
    teams = scratch_table(
        sides.groupBy(*_TEAM_KEYS).agg(
            count("goals_scored").alias("games"),
            F.sum(match_points()).alias("points"),
            count_if(isnull("goals_scored")).alias("games_left"),
            sum_or_zero(goal_difference()).alias("margin"),
            sum_or_zero("goals_scored").alias("scored"),
        )
    )
    output_types = dict.fromkeys(["run", "weight", *_RANKING_METRICS], LongType())
    simulated = scratch_table(
        solve_per_group(
            _assign_chunks(
                sides.filter(isnull("goals_scored")), teams, sides_per_share
            ),
            [*LEAGUE_KEYS, "share"],
            partial(_simulate_chunk, runs=runs, seed=seed),
            team=StringType(),
            **output_types,
        )
    )
    point_totals = simulated.filter(isnull("run")).withColumnRenamed(
        "points", "expected_points"
    )
    finishes = _find_first_and_last_teams(simulated.filter(isnotnull("run")))
    metric_cols = ("expected_points", "title_chance", "last_chance")
    means = ((sum_or_zero(name) / runs).alias(name) for name in metric_cols)
    odds = union_all([point_totals, finishes]).groupBy(*_TEAM_KEYS).agg(*means)
    return null_safe_join(teams.drop("margin", "scored"), odds, _TEAM_KEYS)


def _build_fixtures(results: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return all fixtures, with null goals for those that do not count as played."""
    goal_cols = [f"{side}_goals" for side in SIDES]
    scores = results.groupBy("match_id").agg(
        *(F.sum(name).alias(name) for name in goal_cols)
    )
    team_cols = (team_name(side).alias(f"{side}_team") for side in SIDES)
    fixtures = sheets.select("match_id", *LEAGUE_KEYS, "game_week", *team_cols).filter(
        isnotnull("game_week") & (col("home_team") != col("away_team"))
    )
    midpoints = fixtures.groupBy(*LEAGUE_KEYS).agg(
        (F.max("game_week") / 2).alias("half_way")
    )
    masked_goals = {
        name: when(col("game_week") <= col("half_way"), col(name)) for name in goal_cols
    }
    joined = null_safe_join(fixtures, midpoints, LEAGUE_KEYS).join(
        scores, "match_id", "left"
    )
    return joined.withColumns(masked_goals)


def _assign_chunks(
    unplayed_sides: DataFrame, teams: DataFrame, sides_per_share: int
) -> DataFrame:
    """Hash-partition each team's record row and unplayed fixture rows into chunks."""

    def expected_goals(attack: Column, defence: Column) -> Column:
        conceded = defence.scored - defence.margin
        return (1 + attack.scored + conceded) / (1 + attack.games + defence.games)

    def hash_bucket(key: str, row_count_col: str) -> Column:
        return pmod(xxhash64(key), ceil(col(row_count_col) / sides_per_share))

    for side in SIDES:
        record = struct("games", "games_left", "margin", "scored").alias(side)
        records = teams.select(*LEAGUE_KEYS, col("team").alias(f"{side}_team"), record)
        unplayed_sides = null_safe_join(
            unplayed_sides, records, [*LEAGUE_KEYS, f"{side}_team"]
        )
    home = col("home")
    away = col("away")
    is_home = col("venue") == "home"
    games = unplayed_sides.select(
        *(*_TEAM_KEYS, "match_id", "venue"),
        array(expected_goals(home, away), expected_goals(away, home)).alias("means"),
        when(is_home, home).otherwise(away).games_left.alias("games_left"),
    )
    team_rows = (col("games_left") + 1).alias("team_rows")
    league_sizes = teams.groupBy(*LEAGUE_KEYS).agg(
        F.sum(team_rows).alias("league_rows")
    )
    salt = hash_bucket("match_id", "team_rows")
    salted_key = when(col("team_rows") > sides_per_share, xxhash64("team", salt))
    return (
        null_safe_join(
            union_all([teams, games]).select("*", team_rows), league_sizes, LEAGUE_KEYS
        )
        .withColumn("share", coalesce(salted_key, hash_bucket("team", "league_rows")))
        .repartition(get_shuffle_partitions(teams.sparkSession), *LEAGUE_KEYS, "share")
    )


def _simulate_chunk(share: pa.Table, runs: int, seed: int) -> dict[str, pa.Array]:
    """Return metrics per ``team`` and ``run``; rows with a null run hold the sums over all runs."""
    rows = share.to_pylist()
    team_names = sorted({row["team"] for row in rows})
    team_to_idx = {name: idx for idx, name in enumerate(team_names)}
    totals = np.zeros((len(_RANKING_METRICS), len(team_names), runs), np.int64)
    seen_rows, expected_rows = np.zeros((2, len(team_names)), np.int64)
    for row in rows:
        idx = team_to_idx[row["team"]]
        totals[:, idx] += _simulate_row_metrics(row, runs, seed)
        seen_rows[idx], expected_rows[idx] = seen_rows[idx] + 1, row["team_rows"]

    complete_teams = np.flatnonzero(seen_rows == expected_rows)
    weights = np.ones(runs, np.int64)
    emit_mask = np.repeat((seen_rows < expected_rows)[:, None], runs, axis=1)
    if len(complete_teams):
        first_and_last = complete_teams[
            np.lexsort(-totals[::-1, complete_teams], axis=0)[[0, -1]]
        ]
        if len(rows) == rows[0]["league_rows"]:
            _, unique_idx, counts = np.unique(
                first_and_last, axis=1, return_index=True, return_counts=True
            )
            weights = np.bincount(unique_idx, counts, runs).astype(np.int64)
        emit_mask[first_and_last, np.arange(runs)] = weights > 0
    team_idx, run_idx = np.nonzero(emit_mask)
    metrics = np.concatenate([totals[:, team_idx, run_idx], totals.sum(axis=2)], axis=1)
    nulls = pa.nulls(len(team_names), pa.int64())
    return {
        "team": pa.array(team_names).take(
            np.append(team_idx, np.arange(len(team_names)))
        ),
        "run": pa.concat_arrays([pa.array(run_idx), nulls]),
        "weight": pa.concat_arrays([pa.array(weights[run_idx]), nulls]),
        **dict(zip(_RANKING_METRICS, metrics)),
    }


def _simulate_row_metrics(row: dict, runs: int, seed: int) -> np.ndarray:
    """Return the per-run contribution of a team record or unplayed fixture to the metrics."""
    if row["match_id"] is None:
        return np.array([[row[name]] for name in _RANKING_METRICS])
    rng = np.random.default_rng([seed, row["match_id"] % 2**64])
    goals = [rng.poisson(mean, runs) for mean in row["means"]]
    scored, conceded = goals if row["venue"] == "home" else goals[::-1]
    points = WIN_POINTS * (scored > conceded) + DRAW_POINTS * (scored == conceded)
    return np.array([points, scored - conceded, scored])


def _find_first_and_last_teams(candidates: DataFrame) -> DataFrame:
    """Return each run's first and last team, weighted by the number of runs it represents."""
    sort_key = struct(*(-col(name) for name in _RANKING_METRICS), "team")
    first_and_last = (
        candidates.groupBy(*_TEAM_KEYS, "run", "weight")
        .agg(*(F.sum(name).alias(name) for name in _RANKING_METRICS))
        .groupBy(*LEAGUE_KEYS, "run", "weight")
        .agg(array(F.min(sort_key).team, F.max(sort_key).team).alias("ends"))
        .select(*LEAGUE_KEYS, "weight", posexplode("ends").alias("is_last", "team"))
    )
    last_weight = col("weight") * col("is_last")
    return first_and_last.withColumns(
        {"title_chance": col("weight") - last_weight, "last_chance": last_weight}
    )
