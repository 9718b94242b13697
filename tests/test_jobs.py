"""Tests for write jobs: stored output, crash safety and idempotency."""

import datetime
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from tallyloom.jobs import deliveries, publish, season
from tallyloom.plans import images, league
from tallyloom.sources.schemas import SchemaError
from tests.compare import assert_same_rows
from tests.faults import SimulatedCrash, crash_before_commit, crash_during_write
from tests.rows import make_arrow_table, event, make_df, goal, write_tables


def list_data_dirs(table_path):
    return set(table_path.glob("data-*"))


@contextmanager
def crash_at(table):
    with crash_before_commit(table), pytest.raises(SimulatedCrash):
        yield


def test_season_run_detects_modified_part_file_of_same_size(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", match_sheets=[], players=[])
    file_sizes = set()
    part_file = tmp_path / "data" / "match_events.parquet" / "part-0.parquet"
    part_file.parent.mkdir()
    for scoring_team, home_goals in [("A", 1), ("B", 0)]:
        pq.write_table(
            make_arrow_table("match_events", [goal(1, event_team=scoring_team)]),
            part_file,
        )
        file_sizes.add(part_file.stat().st_size)
        totals = league.football_season_run(
            spark, data_dir, f"{tmp_path}/out"
        ).collect()
        assert ("match_results", 1, home_goals) in totals
    assert len(file_sizes) == 1


def test_season_run_validates_all_input_schemas_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", match_events=[], match_sheets=[], players=[]
    )
    players_path = f"{data_dir}/players.parquet"
    pq.write_table(
        pq.read_table(players_path).drop_columns("player_role"), players_path
    )
    with pytest.raises(SchemaError, match="players.player_role is missing"):
        league.football_season_run(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_publishing_one_season_overwrites_only_its_partition(spark, tmp_path):
    def make_events(**fields):
        seasons = enumerate(["2016", "2017", None])
        rows = [goal(i, match_id=i, season=name, **fields) for i, name in seasons]
        return make_df(spark, "match_events", rows)

    original_files = publish.publish_league_tables(
        make_events(), str(tmp_path)
    ).inputFiles()
    republished_df = publish.publish_league_tables(
        make_events(event_team="B"), str(tmp_path), season="2017"
    )
    champions = republished_df.filter("pos = 1").select("season", "team").collect()
    assert_same_rows(champions, [("2016", "A"), ("2017", "B"), (None, "A")])
    changed_files = set(original_files) ^ set(republished_df.inputFiles())
    assert changed_files and all("/by_season=2017/" in path for path in changed_files)


@pytest.mark.parametrize("crash", [None, "ledger", "results"])
def test_deliveries_merge_events_exactly_once_despite_duplicates_and_crashes(
    spark, tmp_path, crash
):
    def merge(delivery_number, *rows):
        deliveries.merge_delivery(
            make_df(spark, "match_events", rows), delivery_number, str(tmp_path)
        )

    def read_results():
        results_df = deliveries.read_stored_results(spark, str(tmp_path))
        return sorted(
            results_df.select(
                "match_id", "events", "home_goals", "last_change"
            ).collect()
        )

    first_batch = [goal(1), goal(2, match_id=2, season="earlier")]
    second_batch = [goal(1), goal(3), event(4, match_id=3, season=None)]
    merge(1, *first_batch)
    if crash:
        with crash_during_write(crash), pytest.raises(SimulatedCrash):
            merge(2, *second_batch)
        assert read_results() == [(1, 1, 1, "inserted"), (2, 1, 1, "inserted")]
    for delivery_number, rows in [
        (2, second_batch),
        (2, second_batch),
        (1, first_batch),
    ]:
        merge(delivery_number, *rows)
        assert read_results() == [
            (1, 2, 2, "updated"),
            (2, 1, 1, "unchanged"),
            (3, 1, 0, "inserted"),
        ]


def test_repeated_upsert_adds_only_new_events_and_preserves_change_status(
    spark, tmp_path
):
    def upsert(*rows):
        data_dir = write_tables(tmp_path / "data", match_events=rows)
        stored_df = league.match_results_upsert(spark, data_dir, f"{tmp_path}/out")
        stored_rows = stored_df.select(
            "match_id", "home_goals", "last_change"
        ).collect()
        return sorted(stored_rows), set(stored_df.inputFiles())

    early_goal = goal(1, season="earlier", delivery_date=datetime.date(2017, 1, 1))
    initial_rows, initial_files = upsert(early_goal, goal(2, match_id=2))
    assert initial_rows == [(1, 1, "unchanged"), (2, 1, "inserted")]
    assert upsert(early_goal, goal(2, match_id=2)) == (initial_rows, initial_files)
    updated_rows, updated_files = upsert(
        early_goal, goal(2, match_id=2), goal(3, match_id=2)
    )
    assert updated_rows == [(1, 1, "unchanged"), (2, 2, "inserted")]
    assert all(
        "/by_season=2017-2018/" in path for path in initial_files ^ updated_files
    )


def test_failed_publish_is_not_visible_to_readers(spark, tmp_path):
    initial_df = publish.publish_league_tables(
        make_df(spark, "match_events", [goal(1)]), str(tmp_path)
    )
    for crash in (crash_during_write("league_tables"), crash_before_commit("editions")):
        with crash, pytest.raises(SimulatedCrash):
            publish.publish_league_tables(
                make_df(spark, "match_events", [event(1)]), str(tmp_path)
            )
    published_df = publish.read_published_league_tables(spark, str(tmp_path))
    assert_same_rows(published_df.collect(), initial_df.collect())


def test_republishing_season_without_events_removes_it(spark, tmp_path):
    rows = [goal(1, season="2016"), goal(2, match_id=2, season="2017")]
    publish.publish_league_tables(make_df(spark, "match_events", rows), str(tmp_path))
    remaining_df = make_df(spark, "match_events", rows[:1])
    published_df = publish.publish_league_tables(
        remaining_df, str(tmp_path), season="2017"
    )
    assert published_df.select("season").collect() == [("2016",)] * 2
