"""Hyperparameter tuning and feature importance for the random forests."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc

from tallyloom.models.cases import apply_model, examples, fit, forest_spec
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.sensors.readings import MEASURES
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import checkpoint

_MOST_FITS_AT_ONCE = 8
_TASKS_PER_CORE = 4


def tune_depth(
    table: DataFrame, depths: Sequence[int] = (2, 5, 8), num_folds: int = 3
) -> DataFrame:
    """Cross-validate the month forest's max depth, returning one row per depth and fold.

    Folds are grouped by day, because consecutive readings are so correlated that a row-level split
    would leak data and reward overfitting. ``is_best`` marks the depth with the highest mean
    accuracy, with ties going to the shallowest.

    The examples are prepared once for all trials. MLlib caches a copy of them for each running
    fit, so concurrency is limited to what is needed to keep the cores busy.
    """
    spark = table.sparkSession
    folds_df = table.withColumn("fold", col("day") % num_folds)
    examples_df = checkpoint(
        examples(folds_df, forest_spec("month", "all"))["fold", "label", "features"]
    )
    num_examples = examples_df.count()

    def evaluate_trial(trial: tuple[int, int]) -> tuple[int, int, float | None]:
        depth, fold = trial
        spec = forest_spec("month", "all", depth)
        is_validation = col("fold") == fold
        predictions = apply_model(
            examples_df.filter(is_validation),
            fit(examples_df.filter(~is_validation), spec),
        )
        is_correct = (col("prediction") == col("label")).cast("int")
        num_test, accuracy = predictions.agg(count("*"), avg(is_correct)).first()
        return num_examples - num_test, num_test, accuracy

    trials = list(product(sorted(depths, reverse=True), range(num_folds)))
    target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    concurrency = 1 + math.ceil(
        target_tasks / max(examples_df.rdd.getNumPartitions(), 1)
    )
    results = run_concurrently(
        spark, evaluate_trial, trials, min(concurrency, _MOST_FITS_AT_ONCE)
    )
    results_by_trial = dict(zip(trials, results))

    def mean_accuracy(depth: int) -> float:
        scores = [results_by_trial[depth, fold][-1] for fold in range(num_folds)]
        return fmean([score for score in scores if score is not None] or [0.0])

    best_depth = max(sorted(depths), key=mean_accuracy)
    return _to_dataframe(
        table,
        [
            (*trial, *results_by_trial[trial], trial[0] == best_depth)
            for trial in sorted(trials)
        ],
        max_depth="int",
        fold="int",
        train_rows="long",
        test_rows="long",
        accuracy="double",
        is_best="boolean",
    )


def feature_importance(
    table: DataFrame, targets: Sequence[str] = ("month", "hour")
) -> DataFrame:
    """Rank impurity-based feature importances per target, using a forest on all seven measures."""

    def compute_importances(target: str) -> list[tuple]:
        spec = forest_spec(target, "all")
        examples_df = examples(table, spec)
        model = fit(examples_df, spec)
        num_readings = examples_df.count()
        importances = (
            model.featureImportances.toArray().tolist()
            if model
            else [None] * len(MEASURES)
        )
        return [
            (target, name, num_readings, importance)
            for name, importance in zip(spec.features, importances)
        ]

    rows = [
        row
        for result in run_concurrently(table.sparkSession, compute_importances, targets)
        for row in result
    ]
    importances_df = _to_dataframe(
        table,
        rows,
        target="string",
        feature="string",
        readings="long",
        importance="double",
    )
    return top_n_per_group(
        importances_df, ["target"], [desc("importance"), "feature"], len(MEASURES)
    )


def _to_dataframe(
    table: DataFrame, rows: list[tuple], **column_types: str
) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return table.sparkSession.createDataFrame(
        pa.table(dict(zip(column_types, zip(*rows)))), schema
    )
