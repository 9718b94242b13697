"""Streaming queries that process all available input and return their output table.

Rerunning a query with the same ``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.football.results import EVENT_COLUMNS
from tallyloom.sensors.readings import MEASURES, READING_KEY
from tallyloom.sources.png import resolve_png_folder
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.store import Store
from tallyloom.sources.tables import read_sensor_readings, read_match_sheets
from tallyloom.streaming import football, images, sensors
from tallyloom.streaming.arrivals import FileArrivalLog
from tallyloom.streaming.feeds import read_table_stream

BATCHES = 3


def stream_match_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count goals and passes per match, handling late, duplicate and out-of-order events."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    events = _read_event_stream(spark, data_dir, output_dir, batches)
    return football.keep_scoreboard(events, output_dir).finish()


def stream_season_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain ranked standings, updating them when a late-arriving goal changes a result."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    events = _read_event_stream(spark, data_dir, output_dir, batches)
    return football.start_standings_stream(events, output_dir).finish()


def stream_player_plus_minus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each player's season plus-minus from streaming goals and static match sheets."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    match_sheets = read_match_sheets(spark, data_dir)
    events = _read_event_stream(spark, data_dir, output_dir, batches)
    return football.start_plus_minus_stream(events, match_sheets, output_dir).finish()


def stream_sensor_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain hourly aggregates per site, updating them when late readings arrive."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    readings = _read_sensor_stream(spark, data_dir, output_dir, batches)
    return sensors.start_hourly_stats_stream(readings, output_dir).finish()


def stream_month_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Predict the month of each streamed reading using a persisted classifier."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    historical_readings = read_sensor_readings(spark, data_dir)
    model_path = sensors.get_or_train_month_model(historical_readings, output_dir)
    if model_path is None:
        # No training data yet. Nothing is persisted, so a later run will score these rows.
        return sensors.predict_months(historical_readings, None)
    readings = _read_sensor_stream(spark, data_dir, output_dir, batches)
    return sensors.start_month_scoring_stream(readings, model_path, output_dir).finish()


def stream_image_colors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Compute colour histograms for PNG files as they arrive in a folder.

    Hidden files are treated as partially written and are listed in the ``skipped`` table.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    folder = resolve_png_folder(
        spark, data_dir, unpack_to=f"{output_dir}/replay/images"
    )
    Store(spark, f"{output_dir}/skipped").write(folder.in_transit())
    arrival_log = FileArrivalLog(folder, f"{output_dir}/arrivals")
    arrival_log.search(batches)
    return images.keep_color_histograms(arrival_log.images(), output_dir).finish()


def _read_event_stream(
    spark: SparkSession, data_dir: str, output_dir: str, batches: int
) -> DataFrame:
    replay_dir = f"{output_dir}/replay/events"
    return read_table_stream(
        spark, data_dir, "match_events", EVENT_COLUMNS, batches, replay_dir
    )


def _read_sensor_stream(
    spark: SparkSession, data_dir: str, output_dir: str, batches: int
) -> DataFrame:
    columns = (*READING_KEY, *MEASURES)
    replay_dir = f"{output_dir}/replay/readings"
    return read_table_stream(
        spark, data_dir, "sensor_readings", columns, batches, replay_dir
    )
