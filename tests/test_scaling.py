"""Tests for the physical plan properties that determine how queries scale on a cluster."""

import re
from unittest import mock

import pytest

from tallyloom.football import goals, sequences
from tallyloom.plans import league_sql, passes_sql
from tallyloom.plans.catalog import all_queries
from tallyloom.sources.scratch import checkpoint
from tallyloom.sources.tables import read_events
from tests.compare import assert_matches_sql

TINY_SKEW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(query):
        (
            all_queries()[query](spark, sample_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("match_results", 1, 2),
        ("season_standings", 1, 3),
        ("match_passes", 1, 3),
        ("home_away_splits", 1, 3),
        ("possession_runs", 1, 1),
        ("pass_network", 1, 2),
        ("roster_entries", 1, 0),
        ("player_minutes", 2, 1),
        ("goal_plus_minus", 2, 1),
        ("publisher_year_ranking", 1, 3),
        ("image_pixels", 1, 0),
        ("ml_prepare", 1, 1),
    ],
)
def test_inputs_are_scanned_once_and_processed_in_jvm(plan_of, name, scans, shuffles):
    plan = plan_of(name)
    assert plan.count("FileScan") == scans
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas|SinglePartition", plan
    )


@pytest.fixture
def executed_plan(spark, sample_dir, plan_of):
    """Provide a function that returns a query's executed plan, including ranking checkpoint inputs."""

    def run_and_explain(name):
        with mock.patch(
            "tallyloom.operators.ranking.checkpoint", wraps=checkpoint
        ) as checkpoint_spy:
            result = all_queries()[name](spark, sample_dir)
        result.collect()
        dfs = [*(call.args[0] for call in checkpoint_spy.call_args_list), result]
        return "".join(plan_of(df).split("== Initial Plan ==")[0] for df in dfs)

    return run_and_explain


def test_league_table_uses_one_pruned_scan_and_few_shuffles(executed_plan):
    plan = executed_plan("league_table")
    (scan,) = (line for line in plan.splitlines() if "FileScan" in line)
    assert "EqualTo(competition,English Premier League)" in scan
    assert "EqualTo(season,2017-2018)" in scan
    assert "position" not in scan and "event_time" not in scan
    assert len(re.findall(r"\bExchange ", plan)) <= 6


def test_season_stats_scan_each_input_table_once(plan_of):
    assert plan_of("player_season_stats").count("FileScan") == 3


@pytest.mark.parametrize("name", ["image_top_colors", "images_top_by_color"])
def test_images_are_filtered_before_counting_pixels(plan_of, name):
    upstream_plan = plan_of(name).partition("MapInArrow")[2].partition("FileScan")[0]
    assert re.search("BroadcastHashJoin .*LeftSemi", upstream_plan)
    assert "Exchange" not in upstream_plan


@pytest.mark.parametrize("name", ["sensor_gaps", "approx_active_players"])
def test_plans_with_two_branches_share_one_scan(executed_plan, name):
    assert executed_plan(name).count("FileScan") == 1


@pytest.mark.parametrize("name", ["worst_passing_teams", "most_minutes_by_role"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_each_line_is_parsed_once(plan_of):
    assert plan_of("sales_by_year").count("from_csv") == 1
    assert plan_of("metadata_records").count("from_json") == 1


def test_pixels_are_not_shuffled(plan_of):
    assert "Exchange" not in plan_of("image_color_histogram")


@pytest.mark.parametrize(
    "query, sql",
    [
        (sequences.possession_runs, passes_sql.POSSESSION_RUNS),
        (sequences.pass_network, passes_sql.PASS_NETWORK),
        (sequences.running_score, league_sql.RUNNING_SCORE),
    ],
    ids=["possession", "network", "score"],
)
def test_splitting_skewed_match_preserves_results(spark, hostile_dir, query, sql):
    assert_matches_sql(
        query(read_events(spark, hostile_dir), max_group_rows=40), sql, hostile_dir
    )


@pytest.mark.parametrize(
    "name", ["best_teams", "standings_by_game_week", "ml_cyclic_metrics"]
)
def test_plans_with_many_branches_read_from_checkpoint(plan_of, name):
    assert "FileScan" not in plan_of(name)
