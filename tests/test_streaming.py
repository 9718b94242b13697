"""Tests for streaming queries that restart while late and duplicate rows keep arriving."""

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from unittest import mock
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql.functions import array_max, col

from tallyloom.football.results import EVENT_COLUMNS
from tallyloom.models import cases
from tallyloom.plans import streams
from tallyloom.sensors.readings import (
    READING_KEY,
    WEATHER_MEASURES,
    deduplicate_with_calendar,
)
from tallyloom.sources.png import resolve_png_folder
from tallyloom.sources.tables import read_sensor_readings
from tallyloom.streaming import feeds, football, sensors
from tallyloom.streaming.arrivals import FileArrivalLog
from tallyloom.streaming.images import keep_color_histograms
from tests.compare import assert_same_rows
from tests.faults import crash_during_write
from tests.rows import (
    make_arrow_table,
    event,
    goal,
    png,
    reading,
    make_match_sheet,
    side,
    write_tables,
)

SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a table's directory, then resume a stream until it has caught up.

    Each file's modification time is a year before the previous one's, to simulate late arrival.
    """

    def write_and_run(query, table, *rows):
        table_dir = tmp_path / "data" / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        path = table_dir / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(table, rows), path)
        mtime = time.time() - len(list(table_dir.iterdir())) * SECONDS_PER_YEAR
        os.utime(path, (mtime, mtime))
        return query(spark, f"{tmp_path}/data", f"{tmp_path}/out")

    return write_and_run


def test_scoreboard_deduplicates_events_across_restarts(deliver):
    def stream_scores(*rows):
        score_df = deliver(streams.stream_match_scores, "match_events", *rows)
        return sorted(
            score_df.select(
                "match_id", "home_goals", "away_goals", "home_passes"
            ).collect()
        )

    assert stream_scores(goal(1), event(2), event(2)) == [(1, 1, 0, 1)]
    late_events = [
        goal(1),
        event(2),
        goal(0, event_team="B"),
        event(3, match_id=2, event_type="Foul"),
    ]
    assert stream_scores(*late_events) == [(1, 1, 1, 1), (2, 0, 0, 0)]


def test_matches_with_same_id_keep_separate_names_and_counts(deliver):
    def stream_scores(*rows):
        score_df = deliver(streams.stream_match_scores, "match_events", *rows)
        return score_df.select(
            "competition", "season", "home_goals", "home_passes"
        ).collect()

    leagues = [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None)]
    leagues = [
        dict(competition=competition, season=season) for competition, season in leagues
    ]
    goals = [goal(n, **league) for n, league in enumerate(leagues)]
    null_teams_event = event(9, **leagues[-1], home_team=None, away_team=None)
    expected = [(*league.values(), 1, 0) for league in leagues] + [(None, None, 0, 0)]
    assert_same_rows(stream_scores(*goals, *goals, null_teams_event), expected)
    foul = event(11, event_type="Foul", **leagues[1])
    duplicate_id_goal = goal(2, match_id=2)
    updated_rows = stream_scores(
        event(10, **leagues[0]), foul, goals[3], duplicate_id_goal
    )
    assert_same_rows(updated_rows, [("x", None, 1, 1), *expected[1:]])


def test_scoreboard_shuffles_events_without_string_columns(spark, tmp_path):
    write_tables(tmp_path / "inbox", match_events=[event(1), goal(2)])
    events = feeds.read_folder_stream(spark, f"{tmp_path}/inbox", "match_events")
    with mock.patch.object(
        football, "drop_repeats", wraps=football.drop_repeats
    ) as dedup_spy:
        score_df = football.keep_scoreboard(events, f"{tmp_path}/out").finish()
    assert "string" not in dict(dedup_spy.call_args.args[0].dtypes).values()
    assert score_df.select("home_team", "home_goals", "home_passes").collect() == [
        ("A", 1, 1)
    ]


@pytest.mark.parametrize("crash", ["scores", "standings"])
def test_late_goals_update_standings_after_crash(deliver, crash):
    def stream_standings(*rows):
        standings = deliver(streams.stream_season_standings, "match_events", *rows)
        return sorted(standings.select("pos", "team", "games", "points").collect())

    assert stream_standings(goal(1)) == [(1, "A", 1, 3), (2, "B", 1, 0)]
    with crash_during_write(crash), pytest.raises(StreamingQueryException):
        stream_standings(goal(2, event_team="B"), goal(3, event_team="B"))
    assert stream_standings(goal(1)) == [(1, "B", 1, 3), (2, "A", 1, 0)]


def test_batch_writes_one_scores_file_per_season_across_leagues(deliver, tmp_path):
    goals = [goal(n, match_id=n, competition=f"league-{n}") for n in range(12)]
    assert (
        deliver(streams.stream_season_standings, "match_events", *goals).count() == 24
    )
    assert len(list(tmp_path.glob("out/scores/**/*.parquet"))) == 1


def test_leagues_with_null_or_empty_names_are_recomputed_from_all_matches(deliver):
    leagues = [("x", None), (None, None), ("", ""), (None, "x"), ("x", "x")]

    def make_league_goal(league, event_id, **fields):
        return goal(event_id, competition=league[0], season=league[1], **fields)

    wins = [make_league_goal(leagues[n % 5], n, match_id=n) for n in range(10)]
    deliver(streams.stream_season_standings, "match_events", *wins, *wins)
    equalisers = [
        make_league_goal(leagues[n], 10 + n, match_id=n, event_team="B")
        for n in range(3)
    ]
    standings = deliver(
        streams.stream_season_standings, "match_events", *equalisers, *wins
    )
    actual = standings.where("team = 'A'").select(
        "competition", "season", "pos", "games", "points"
    )
    expected = [
        (*league, 1, 2, points) for league, points in zip(leagues, [4, 4, 4, 6, 6])
    ]
    assert_same_rows(actual.collect(), expected)


def test_plus_minus_resumes_without_double_counting_goals(deliver, tmp_path):
    write_tables(
        tmp_path / "data",
        match_sheets=[make_match_sheet(1, side("A", [1]), side("B", [2]))],
    )
    deliver(streams.stream_player_plus_minus, "match_events", goal(1))
    next_batch = [goal(1), goal(2), goal(3, event_team="B"), goal(4, match_id=9)]
    totals = deliver(streams.stream_player_plus_minus, "match_events", *next_batch)
    assert_same_rows(totals.drop("season").collect(), [(1, 2, 1, 1), (2, 1, 2, -1)])


@pytest.mark.parametrize(
    "table, changed",
    [("match_scores", 1), ("season_standings", 2), ("player_plus_minus", 2)],
)
def test_late_goal_writes_only_changed_rows(deliver, tmp_path, table, changed):
    query = getattr(streams, f"stream_{table}")
    match_ids = range(12)
    sheets = [
        make_match_sheet(n, side("A", [64 * n]), side("B", [64 * n + 1]))
        for n in match_ids
    ]
    write_tables(tmp_path / "data", match_sheets=sheets)
    goals = [goal(n, match_id=n, competition=f"league-{n % 3}") for n in match_ids]
    initial_files = set(deliver(query, "match_events", *goals).inputFiles())
    updated_df = deliver(query, "match_events", {**goals[5], "event_id": 99})
    (new_file,) = set(updated_df.inputFiles()) ^ initial_files
    assert updated_df.sparkSession.read.parquet(unquote(new_file)).count() == changed


def test_batch_written_just_before_crash_is_not_applied_twice(deliver, tmp_path):
    write_tables(
        tmp_path / "data",
        match_sheets=[make_match_sheet(1, side("A", [1]), side("B", [2]))],
    )
    with crash_during_write("plus_minus", rows_written=2), pytest.raises(
        StreamingQueryException
    ):
        deliver(streams.stream_player_plus_minus, "match_events", goal(1))
    totals = deliver(streams.stream_player_plus_minus, "match_events", goal(1), goal(2))
    assert sorted(totals.select("player_id", "plus_minus").collect()) == [
        (1, 2),
        (2, -2),
    ]


def test_single_file_replay_is_idempotent_and_incremental(spark, tmp_path):
    replay_dir = f"{tmp_path}/replay"

    def run_replay():
        feeds.read_table_stream(
            spark, str(tmp_path), "match_events", ["event_id"], 2, replay_dir
        )
        return sorted(spark.read.parquet(replay_dir).collect())

    write_tables(tmp_path, match_events=[goal(1), goal(2)])
    assert run_replay() == run_replay() == [(1,), (2,)]
    write_tables(tmp_path, match_events=[goal(1), goal(2), goal(3)])
    assert run_replay() == [(1,), (2,), (3,)]


def test_reading_one_year_late_updates_hourly_aggregate(deliver):
    deliver(
        streams.stream_sensor_hourly,
        "sensor_readings",
        reading(0),
        reading(SECONDS_PER_YEAR),
    )
    late_readings = [reading(0), reading(60, temperature=3.0, humidity=None)]
    hourly_df = deliver(streams.stream_sensor_hourly, "sensor_readings", *late_readings)
    actual = hourly_df.select(
        "hour_start", "readings", "complete_readings", "mean_temperature"
    )
    assert_same_rows(actual.collect(), [(0, 2, 1, 2.0), (SECONDS_PER_YEAR, 1, 1, 1.0)])


def test_each_png_is_appended_once_and_corrupt_files_are_skipped(spark, tmp_path):
    image_dir = tmp_path / "images"
    image_dir.mkdir()
    files = {
        "red.png": png(b"\0\0\xff\xff", 1),
        "bad.png": b"?",
        "clear.png": png(bytes(8), 2),
    }
    for name, content in files.items():
        (image_dir / name).write_bytes(content)
        colors = streams.stream_image_colors(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(
        colors.collect(), [("red.png", "Red", 1), ("clear.png", "None", 2)]
    )


def test_streaming_predictions_match_saved_model(spark, small_dir, tmp_path):
    for _ in range(2):
        scored_df = streams.stream_month_scoring(spark, small_dir, str(tmp_path))
    readings = read_sensor_readings(spark, small_dir)
    model_path = sensors.get_or_train_month_model(readings, str(tmp_path))
    assert len(list(tmp_path.glob("models/forest-*"))) == 1
    features_df = cases.with_features(
        deduplicate_with_calendar(readings), WEATHER_MEASURES
    )
    expected = cases.apply_model(
        features_df, RandomForestClassificationModel.load(model_path)
    ).select(
        *READING_KEY,
        "month",
        col("day").isin(5, 10, 15, 20, 25, 30),
        col("prediction").cast("int"),
        array_max("probability"),
    )
    assert_same_rows(scored_df.collect(), expected.collect())
    pdf = scored_df.toPandas()
    assert (pdf.label == pdf.prediction).mean() >= 2 * pdf.label.value_counts(
        True
    ).max()


def test_backlog_is_processed_in_multiple_batches(spark, sample_dir, tmp_path):
    original_conf = spark.conf.getAll
    events = feeds.read_table_stream(
        spark, sample_dir, "match_events", EVENT_COLUMNS, 3, f"{tmp_path}/replay"
    )
    arrival_log = FileArrivalLog(
        resolve_png_folder(spark, sample_dir), f"{tmp_path}/arrivals"
    )
    arrival_log.search(batches=3)
    images = arrival_log.images()
    for start_stream, source in [
        (football.keep_scoreboard, events),
        (keep_color_histograms, images),
    ]:
        stream = start_stream(source, str(tmp_path))
        stream.finish()
        assert 3 <= len(stream.query.recentProgress) <= 4
    assert spark.conf.getAll == original_conf


def test_running_stream_picks_up_new_files(spark, tmp_path):
    (tmp_path / "images").mkdir()
    arrival_log = FileArrivalLog(
        resolve_png_folder(spark, str(tmp_path)), f"{tmp_path}/arrivals"
    )
    stream = keep_color_histograms(
        arrival_log.images(), f"{tmp_path}/out", every="100 milliseconds"
    )
    with ThreadPoolExecutor(1) as pool:
        polling_future = pool.submit(arrival_log.keep_searching, stream.query, 0.1)
        try:
            (tmp_path / "draft").write_bytes(png(bytes(4), 1))
            (tmp_path / "draft").rename(tmp_path / "images" / "new.png")
            deadline = time.monotonic() + 60
            while time.monotonic() < deadline and stream.read().isEmpty():
                time.sleep(0.2)
            assert stream.read().collect() == [("new.png", "None", 1)]
        finally:
            stream.query.stop()
        polling_future.result()


def test_stream_checkpoints_only_arrival_log_and_skips_deleted_files(spark, tmp_path):
    for i in range(40):
        (tmp_path / "images" / str(i % 4)).mkdir(parents=True, exist_ok=True)
        (tmp_path / "images" / str(i % 4) / f"{i}.png").write_bytes(png(bytes(4), 1))
    arrival_log = FileArrivalLog(
        resolve_png_folder(spark, str(tmp_path)), f"{tmp_path}/arrivals"
    )
    assert [arrival_log.search(max_batch_files=20), arrival_log.search()] == [40, 0]
    (tmp_path / "images" / "3" / "39.png").unlink()
    colors = keep_color_histograms(arrival_log.images(), f"{tmp_path}/out").finish()
    assert_same_rows(colors.collect(), [(f"{i}.png", "None", 1) for i in range(39)])
    source_logs = [
        file.read_text() for file in tmp_path.glob("out/*.progress/sources/0/[0-9]*")
    ]
    assert len(source_logs) == 2 and ".png" not in "".join(source_logs)


def test_scoring_writes_nothing_without_training_data(spark, empty_dir, tmp_path):
    assert streams.stream_month_scoring(spark, empty_dir, str(tmp_path)).isEmpty()
    assert not any(tmp_path.iterdir())
