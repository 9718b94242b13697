"""Evaluation metrics for cyclic labels, such as month and hour."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from tallyloom.functions.numeric import finite_or_null, circular_distance, sum_or_zero
from tallyloom.models.cases import CYCLIC_TARGETS
from tallyloom.operators.joins import union_all
from tallyloom.sensors.readings import (
    READING_KEY,
    DEFAULT_TIMEZONE,
    count_distinct_readings,
    with_calendar_columns,
)
from tallyloom.sources.scratch import checkpoint

# Maps each baseline target to its predictor measure and bin width.
BASELINE_BINS = {"month": ("temperature", 2), "hour": ("power_tenants", 2000)}


def percent(condition: Column, weight: Column | int = 1) -> Column:
    """Return an aggregate for the weighted percentage of matching rows, rounded to two decimals."""
    return F.round(_weighted_mean(100 * condition.cast("long"), lit(weight)), 2)


def true_class_probability(predictions: DataFrame) -> Column:
    """Return the element of ``probability`` (an array or MLlib vector) at index ``label``."""
    probabilities = col("probability")
    if isinstance(predictions.schema["probability"].dataType, VectorUDT):
        probabilities = vector_to_array(probabilities)
    label_probability = coalesce(get(probabilities, col("label").cast("int")), lit(0.0))
    return when(isnotnull("probability"), label_probability)


def cyclic_scores(
    predictions: DataFrame, period: int | None, weight: str | None = None
) -> DataFrame:
    """Compute one row of metrics from ``label``, ``prediction`` and ``probability`` in one pass.

    Near-miss metrics use circular distance over ``period`` classes, and are null without a period.
    ``weight`` names a column holding the number of readings each row represents.
    """
    label = col("label")
    prediction = col("prediction")
    row_weight = lit(1) if weight is None else col(weight)
    distance = circular_distance(label, prediction, period) if period else lit(None)
    return predictions.agg(
        sum_or_zero(row_weight).alias("readings"),
        _weighted_mean((label == prediction).cast("long"), row_weight).alias(
            "accuracy"
        ),
        percent(label == prediction, row_weight).alias("pct_correct"),
        percent(distance <= 1, row_weight).alias("pct_within_1"),
        percent(distance <= 2, row_weight).alias("pct_within_2"),
        _weighted_mean(true_class_probability(predictions), row_weight).alias(
            "mean_true_probability"
        ),
    )


def baseline_predictions(
    readings: DataFrame, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Predict month and hour with a majority-class baseline, using one binned measure for each.

    A label's probability is its relative frequency in the bin, and the prediction is the bin's
    mode. Returns one row per ``target``, ``bin`` and ``label``, with its count in ``readings``.
    """
    bin_structs = (
        struct(
            lit(target).alias("target"),
            floor(finite_or_null(measure) / width).alias("bin"),
            col(target).alias("label"),
        )
        for target, (measure, width) in BASELINE_BINS.items()
    )
    binned = with_calendar_columns(readings, timezone).select(
        *READING_KEY, inline(array(*bin_structs))
    )
    group_cols = ["target", "bin", "label"]
    counts = (
        count_distinct_readings(
            binned.filter(isnotnull("bin")), group_cols, {"readings": lit(True)}
        )
        .groupBy(*group_cols)
        .agg(F.sum("readings").alias("readings"))
    )
    bin_window = Window.partitionBy("target", "bin")
    label_counts = map_from_entries(
        collect_list(struct("label", "readings")).over(bin_window)
    )
    majority_label = min_by("label", struct(-col("readings"), "label")).over(bin_window)
    classes = sequence(
        lit(0), lit(max(CYCLIC_TARGETS[target][-1] for target in BASELINE_BINS))
    )
    probabilities = transform(
        classes, lambda label: coalesce(col("by_label")[label], lit(0)) / col("in_bin")
    )
    return counts.withColumns(
        {
            "by_label": label_counts,
            "in_bin": F.sum("readings").over(bin_window),
            "prediction": majority_label,
        }
    ).select(
        "target",
        "bin",
        "label",
        "readings",
        "prediction",
        probabilities.alias("probability"),
    )


def baseline_scores(readings: DataFrame, timezone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Return the baseline's cyclic metrics, one row per target, as a benchmark for trained models."""
    predictions = checkpoint(baseline_predictions(readings, timezone))

    def score_target(target: str) -> DataFrame:
        target_predictions = predictions.filter(col("target") == target)
        scores = cyclic_scores(
            target_predictions, len(CYCLIC_TARGETS[target]), weight="readings"
        )
        return scores.select(lit(target).alias("target"), "*")

    return union_all(map(score_target, BASELINE_BINS))


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(value * weight), F.sum(weight))
