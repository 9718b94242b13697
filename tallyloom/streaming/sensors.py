"""Streaming hourly aggregates and model predictions for sensor readings."""

from __future__ import annotations

import uuid

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, floor

from tallyloom.models import cases
from tallyloom.sensors.profiles import HOUR_SECONDS, aggregate_hourly
from tallyloom.sensors.readings import (
    READING_KEY,
    WEATHER_MEASURES,
    DEFAULT_TIMEZONE,
    deduplicate_with_calendar,
)
from tallyloom.sources import filesystem
from tallyloom.sources.changes import ChangeLog
from tallyloom.sources.folders import PartitionSpec
from tallyloom.streaming.sinks import LiveTable, append_stream, upsert_stream

_PARTITION_PERIOD_SECONDS = 28 * 24 * HOUR_SECONDS


def start_hourly_stats_stream(
    readings_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Upsert hourly aggregates per site into ``hourly``, updating them as late readings arrive.

    The table is partitioned by four-week period.
    """
    hourly_df = aggregate_hourly(readings_df)
    period = floor(col("hour_start") / _PARTITION_PERIOD_SECONDS)
    path = f"{output_dir}/hourly"
    keys = ["site_id", "hour_start"]
    return upsert_stream(
        hourly_df,
        ChangeLog.create(hourly_df, path, keys, PartitionSpec(period=period)),
        trigger_interval,
    )


def get_or_train_month_model(
    readings_df: DataFrame, output_dir: str, timezone: str = DEFAULT_TIMEZONE
) -> str | None:
    """Return the path of a saved random forest that predicts the month from weather features.

    The first call trains the model, holding out every fifth day. Later calls reuse it, so a
    restarted stream scores with the same model. Returns ``None`` if no model can be trained.
    """
    spark = readings_df.sparkSession
    models_dir = f"{output_dir}/models"
    pointer_path = f"{models_dir}/current"
    if "current" not in filesystem.list_names(spark, models_dir):
        spec = cases.forest_spec("month", "weather")
        train_df = cases.build_training_table(readings_df, timezone).filter(
            ~_is_test_day()
        )
        model = cases.fit(cases.examples(train_df, spec), spec)
        if model is None:
            return None
        model_name = f"forest-{uuid.uuid4().hex}"
        model.save(f"{models_dir}/{model_name}")
        filesystem.create_text(spark, pointer_path, model_name)
    return f"{models_dir}/{filesystem.read_text(spark, pointer_path)}"


def start_month_scoring_stream(
    readings_df: DataFrame,
    model_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
    timezone: str = DEFAULT_TIMEZONE,
) -> LiveTable:
    """Score new readings with the saved model and append the results to ``predictions``."""
    model = RandomForestClassificationModel.load(model_path)
    predictions_df = predict_months(readings_df, model, timezone)
    return append_stream(predictions_df, f"{output_dir}/predictions", trigger_interval)


def predict_months(
    readings_df: DataFrame, model: Model | None, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Predict the month and its probability for each distinct reading with weather features."""
    features_df = cases.with_features(
        deduplicate_with_calendar(readings_df, timezone), WEATHER_MEASURES
    )
    return cases.apply_model(features_df, model).select(
        *READING_KEY,
        col("month").alias("label"),
        _is_test_day().alias("is_test"),
        col("prediction").cast("int"),
        array_max("probability").alias("confidence"),
    )


def _is_test_day() -> Column:
    return col("day") % 5 == 0
