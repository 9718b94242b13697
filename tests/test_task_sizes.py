"""Tests that larger tables are partitioned across more tasks without changing the results."""

import pytest

from tallyloom.operators import layout
from tallyloom.plans.catalog import all_queries
from tests.compare import assert_same_rows
from tests.workloads import measure_max_rows_per_task


@pytest.fixture
def assert_bounded(spark, small_dir, monkeypatch):
    """Assert that a query respects a reduced per-task row limit and returns the same rows."""

    def check_query(query_name, parts=4):
        def run_query():
            return all_queries()[query_name](spark, small_dir).collect()

        expected, baseline_rows_per_task = measure_max_rows_per_task(spark, run_query)
        monkeypatch.setattr(layout, "TASK_ROWS", baseline_rows_per_task // parts)
        actual, rows_per_task = measure_max_rows_per_task(spark, run_query)
        assert_same_rows(actual, expected)
        assert rows_per_task <= layout.TASK_ROWS

    return check_query


def test_possession_runs_respects_task_row_limit(assert_bounded):
    assert_bounded("possession_runs")


def test_pass_network_respects_task_row_limit(assert_bounded):
    assert_bounded("pass_network", parts=16)


def test_pass_network_rank_respects_task_row_limit(assert_bounded):
    assert_bounded("pass_network_rank", parts=16)


def test_player_threat_added_respects_task_row_limit(assert_bounded):
    assert_bounded("player_threat_added", parts=1.1)


@pytest.mark.parametrize("parts", [2, 20], ids=["whole teams", "hot teams"])
def test_player_pair_minutes_respects_task_row_limit(assert_bounded, parts):
    assert_bounded("player_pair_minutes", parts)
