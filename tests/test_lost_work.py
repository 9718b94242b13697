"""Tests that results are unchanged when running tasks fail and completed task output is lost."""

import pytest

from tallyloom.football import sequences
from tallyloom.plans.catalog import all_queries
from tallyloom.sources.tables import read_events
from tests.compare import assert_same_rows
from tests.faults import losing_work


def hot_possession_runs(spark, data_dir):
    return sequences.possession_runs(read_events(spark, data_dir), max_group_rows=40)


QUERIES = all_queries() | {"hot_possession_runs": hot_possession_runs}


@pytest.mark.parametrize(
    "name",
    [
        "hot_possession_runs",
        "team_strength_ratings",
        "match_results_upsert",
        "delimited_export_load",
        "jsonl_export_load",
        "player_club_spells",
        "player_workload",
        "image_folder_load",
        "ml_classify_weekend",
    ],
)
def test_recomputation_after_task_failures_gives_same_result(spark, hostile_dir, name):
    expected = QUERIES[name](spark, hostile_dir).collect()
    with losing_work(spark):
        actual = QUERIES[name](spark, hostile_dir).collect()
    assert_same_rows(actual, expected)
