"""Tests for zone values and threat added by passes, checked against value iteration from zero."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom.football.threat import EVENT_COLUMNS
from tallyloom.operators.absorption import solve_absorption
from tallyloom.plans import passes
from tests.compare import assert_same_rows
from tests.rows import goal


def solve_by_iteration(weights):
    """Return absorption probabilities after 2 ** 20 steps from zero towards the least solution."""
    normalized = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    transitions = normalized[:, :-2]
    probs = normalized[:, -2]
    for _ in range(20):
        transitions, probs = transitions @ transitions, probs + transitions @ probs
    return probs


def get_zone(position):
    if position and all(
        coord is not None and 0 <= coord <= 100 for coord in position.values()
    ):
        return 10 * min(position["x"] // 10, 9) + min(position["y"] // 10, 9)
    return None


def compute_threat_brute_force(events):
    season_weights = defaultdict(lambda: np.zeros((100, 102)))
    player_moves = defaultdict(Counter)
    for row in {row["event_id"]: row for row in events}.values():
        start, end = get_zone(row["start_position"]), get_zone(row["end_position"])
        event_type = row["event_type"]
        tags = set(row["tags"] or ())
        if start is None or event_type not in ("Pass", "Shot"):
            continue
        is_goal = (
            event_type == "Shot"
            and tags >= {"Goal", "Accurate"}
            and "Own goal" not in tags
        )
        is_move = event_type == "Pass" and "Accurate" in tags and end is not None
        season_weights[row["season"]][
            start, end if is_move else -2 if is_goal else -1
        ] += 1
        if is_move and row["event_player_id"]:
            player_moves[row["season"], row["event_player_id"]][start, end] += 1
    season_values = {
        season: solve_by_iteration(weights)
        for season, weights in season_weights.items()
    }
    for (season, player_id), move_counts in player_moves.items():
        values = season_values[season]
        gains = (
            count * (values[end] - values[start])
            for (start, end), count in move_counts.items()
        )
        yield season, player_id, move_counts.total(), float(sum(gains))


@pytest.mark.parametrize("seed", range(40))
def test_sparse_chains_with_closed_cycles_yield_least_solution(seed):
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 9, (12, 14)) * (rng.random((12, 14)) < 0.12)
    np.testing.assert_allclose(
        solve_absorption(weights), solve_by_iteration(weights), atol=1e-12
    )


def test_nearly_closed_cycle_is_numerically_stable():
    weights = np.array([[0, 10**15, 1, 0], [10**15, 0, 0, 3]])
    np.testing.assert_allclose(solve_absorption(weights), [0.25, 0.25], rtol=1e-12)


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir", "empty_dir"])
def test_player_threat_added_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = (
        pq.read_table(f"{data_dir}/match_events.parquet")
        .select(EVENT_COLUMNS)
        .to_pylist()
    )
    actual = passes.player_threat_added(spark, data_dir)
    assert [dtype for _, dtype in actual.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "double",
    ]
    assert_same_rows(actual.collect(), compute_threat_brute_force(events))
