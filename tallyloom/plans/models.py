"""Queries that train and evaluate models on the sensor readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tallyloom.functions.holdout import SEED, TEST_FRACTION, is_held_out
from tallyloom.models import experiments, forests, metrics, regression
from tallyloom.models.cases import MAX_DEPTH, NUM_TREES, ModelSpec, build_training_table
from tallyloom.operators.layout import ROWS_PER_PARTITION
from tallyloom.sensors.readings import (
    READING_KEY,
    DEFAULT_TIMEZONE,
    deduplicate_readings,
    build_feature_rows,
)
from tallyloom.sources.tables import read_sensor_readings


def ml_prepare(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Assemble features from each feature set's valid readings, with local month and hour labels."""
    return build_feature_rows(read_sensor_readings(spark, data_dir), zone)


def ml_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each reading to the train or test set, using the same split as the models."""
    readings_df = deduplicate_readings(read_sensor_readings(spark, data_dir))
    subset = when(is_held_out(READING_KEY, test_share, seed), "test").otherwise("train")
    return readings_df.select(*READING_KEY, subset.alias("subset"))


def ml_classify_month(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_TIMEZONE,
    max_depth: int = MAX_DEPTH,
    num_trees: int = NUM_TREES,
    seed: int = SEED,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Predict each reading's month from weather, power or all features."""
    forest_params = {"max_depth": max_depth, "num_trees": num_trees, "seed": seed}
    training_df = build_training_table(
        read_sensor_readings(spark, data_dir), zone, seed, rows_per_partition
    )
    return experiments.classify_by_feature_set(training_df, "month", **forest_params)


def ml_classify_hour(
    spark: SparkSession,
    data_dir: str,
    zone: str = DEFAULT_TIMEZONE,
    max_depth: int = MAX_DEPTH,
    num_trees: int = NUM_TREES,
    seed: int = SEED,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Predict each reading's hour of day from weather, power or all features."""
    forest_params = {"max_depth": max_depth, "num_trees": num_trees, "seed": seed}
    training_df = build_training_table(
        read_sensor_readings(spark, data_dir), zone, seed, rows_per_partition
    )
    return experiments.classify_by_feature_set(training_df, "hour", **forest_params)


def ml_classify_weekend(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Predict the probability that each reading falls on a weekend, given power use and hour."""
    return experiments.classify_weekend(_load_training_table(spark, data_dir, zone))


def ml_regress(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Predict tenant power use from temperature, humidity, month and price."""
    return regression.predict_power(_load_training_table(spark, data_dir, zone))


def ml_regress_by_site(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Fit a tenant power regression per site and return its coefficients and error."""
    return regression.power_models_by_site(read_sensor_readings(spark, data_dir), zone)


def ml_experiments(
    spark: SparkSession,
    data_dir: str,
    cases: Sequence[ModelSpec | str] | None = None,
    zone: str = DEFAULT_TIMEZONE,
    max_depth: int = MAX_DEPTH,
    num_trees: int = NUM_TREES,
    seed: int = SEED,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Evaluate six random forests and one regression, returning one row of test metrics each.

    Specify other models as TARGET:FEATURES, such as month:weather or weekday:humidity+hour.
    """
    forest_params = {"max_depth": max_depth, "num_trees": num_trees, "seed": seed}
    training_df = build_training_table(
        read_sensor_readings(spark, data_dir), zone, seed, rows_per_partition
    )
    cases = experiments.standard_specs(**forest_params) if cases is None else cases
    metrics_df = experiments.run_experiments(
        training_df, experiments.parse_specs(cases, **forest_params)
    )
    return metrics_df.drop("estimator")


def ml_custom_experiments(
    spark: SparkSession,
    data_dir: str,
    cases: Sequence[ModelSpec | str] | None = None,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Return test metrics for any features, target and estimator; defaults to three examples."""
    cases = (
        experiments.extra_specs() if cases is None else experiments.parse_specs(cases)
    )
    return experiments.run_experiments(
        _load_training_table(spark, data_dir, zone), cases
    )


def forest_near_misses(
    spark: SparkSession,
    data_dir: str,
    cases: Sequence[ModelSpec | str] = experiments.STANDARD_FORESTS,
    zone: str = DEFAULT_TIMEZONE,
    max_depth: int = MAX_DEPTH,
    num_trees: int = NUM_TREES,
    seed: int = SEED,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Count each random forest's test predictions within each cyclic distance of the label."""
    forest_params = {"max_depth": max_depth, "num_trees": num_trees, "seed": seed}
    training_df = build_training_table(
        read_sensor_readings(spark, data_dir), zone, seed, rows_per_partition
    )
    return experiments.count_near_misses(
        training_df, experiments.parse_specs(cases, **forest_params)
    )


def ml_cyclic_metrics(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Score exact matches and near misses of month and hour baselines using one binned feature."""
    return metrics.baseline_scores(read_sensor_readings(spark, data_dir), zone)


def ml_forest_tuning(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (2, 5, 8),
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Cross-validate the month random forest's accuracy by depth, with folds grouped by day."""
    return forests.tune_depth(_load_training_table(spark, data_dir, zone), depths)


def ml_feature_importance(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the feature importances of the month and hour random forests."""
    return forests.feature_importance(_load_training_table(spark, data_dir, zone))


def _load_training_table(spark: SparkSession, data_dir: str, zone: str) -> DataFrame:
    return build_training_table(read_sensor_readings(spark, data_dir), zone)
