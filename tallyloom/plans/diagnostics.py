"""Diagnostics for a single sensor model: feature statistics and test set error analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.evaluation import (
    Evaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, col, count, inline, isnotnull, lit

from tallyloom.functions.numeric import circular_distance, sum_or_zero
from tallyloom.models import cases, metrics, regression
from tallyloom.sensors.readings import FEATURE_SETS, READING_KEY, deduplicate_readings
from tallyloom.sources.scratch import checkpoint
from tallyloom.sources.tables import read_sensor_readings


def feature_statistics(
    spark: SparkSession, data_dir: str, feature_set: str = "all"
) -> DataFrame:
    """Return the mean and standard deviation of each feature in the models' input vectors."""
    feature_names = FEATURE_SETS[feature_set]
    features_df = cases.with_features(
        deduplicate_readings(read_sensor_readings(spark, data_dir)), feature_names
    )
    summary = (
        Summarizer.metrics("mean", "std").summary(col("features")).alias("summary")
    )
    summary_df = features_df.groupBy(lit(feature_set).alias("feature_set")).agg(summary)
    feature_stats = arrays_zip(
        lit(list(feature_names)).alias("feature"),
        *(
            vector_to_array(col(f"summary.{name}")).alias(name)
            for name in ("mean", "std")
        ),
    )
    return summary_df.select("feature_set", inline(feature_stats))


def baseline_misses(
    spark: SparkSession, data_dir: str, target: str = "month"
) -> DataFrame:
    """Count readings by the circular distance between the single-feature baseline and the label."""
    predictions = metrics.baseline_predictions(read_sensor_readings(spark, data_dir))
    distance = circular_distance(
        col("label"), col("prediction"), len(cases.CYCLIC_TARGETS[target])
    )
    by_distance = predictions.filter(col("target") == target).groupBy(
        distance.alias("steps_off")
    )
    return by_distance.agg(F.sum("readings").alias("readings"))


def forest_accuracy(
    spark: SparkSession, data_dir: str, target: str = "month", feature_set: str = "all"
) -> DataFrame:
    """Return a random forest's accuracy, precision and F1 score from MLlib's evaluator."""
    predictions = _predict_test_rows(
        spark, data_dir, cases.forest_spec(target, feature_set)
    )
    confusion_matrix = checkpoint(predictions.groupBy("label", "prediction").count())
    metric_names = {
        "accuracy": "accuracy",
        "precision": "weightedPrecision",
        "f1": "f1",
    }
    evaluator = MulticlassClassificationEvaluator(weightCol="count")
    count_df = confusion_matrix.agg(sum_or_zero("count").alias("test_rows"))
    return count_df.withColumns(_evaluate(evaluator, confusion_matrix, metric_names))


def forest_hits_by_class(
    spark: SparkSession, data_dir: str, target: str = "month", feature_set: str = "all"
) -> DataFrame:
    """Return a random forest's test accuracy, as a percentage, for each true month or hour."""
    predictions = _predict_test_rows(
        spark, data_dir, cases.forest_spec(target, feature_set)
    )
    pct_correct = metrics.percent(col("label") == col("prediction")).alias(
        "pct_correct"
    )
    return predictions.groupBy("label").agg(count("*").alias("test_rows"), pct_correct)


def forest_true_probabilities(
    spark: SparkSession, data_dir: str, target: str = "month", feature_set: str = "all"
) -> DataFrame:
    """Return a random forest's predicted probability of the true class for each test reading."""
    predictions = _predict_test_rows(
        spark, data_dir, cases.forest_spec(target, feature_set)
    )
    probability = metrics.true_class_probability(predictions).alias("true_probability")
    return predictions.select(*READING_KEY, "label", probability)


def forest_confidence_by_class(
    spark: SparkSession, data_dir: str, target: str = "month", feature_set: str = "all"
) -> DataFrame:
    """Return a random forest's mean true-class probability for each month or hour."""
    by_label = forest_true_probabilities(spark, data_dir, target, feature_set).groupBy(
        "label"
    )
    return by_label.agg(avg("true_probability").alias("mean_true_probability"))


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power regression's MAE and RMSE from MLlib's evaluator."""
    predictions = _predict_test_rows(
        spark, data_dir, regression.power_regression_spec()
    )
    metric_cols = _evaluate(
        RegressionEvaluator(), predictions, {"mae": "mae", "rmse": "rmse"}
    )
    return predictions.agg(count("*").alias("test_rows")).withColumns(metric_cols)


def _predict_test_rows(
    spark: SparkSession, data_dir: str, case: cases.ModelSpec
) -> DataFrame:
    training_df = cases.build_training_table(read_sensor_readings(spark, data_dir))
    return cases.fit_and_predict(training_df, case).filter("is_test")


def _evaluate(
    evaluator: Evaluator, predictions: DataFrame, metric_names: Mapping[str, str]
) -> dict[str, Column]:
    """Return the evaluator's metrics as literal columns, or nulls if there are no predictions."""
    if predictions.filter(isnotnull("prediction")).isEmpty():
        return dict.fromkeys(metric_names, lit(None).cast("double"))
    return {
        name: lit(
            evaluator.evaluate(predictions, {evaluator.getParam("metricName"): metric})
        )
        for name, metric in metric_names.items()
    }
