"""Model specs (target, features and estimator) and helpers for training and prediction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import Regressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, FractionalType

from tallyloom.functions.holdout import SEED, is_held_out
from tallyloom.functions.numeric import all_finite, is_finite, sum_or_zero
from tallyloom.operators.layout import ROWS_PER_PARTITION, checkpoint_deterministic
from tallyloom.sensors.readings import (
    FEATURE_SETS,
    READING_KEY,
    DEFAULT_TIMEZONE,
    count_distinct_readings,
    with_calendar_columns,
)

# Cyclic calendar fields and their value ranges. Values are used directly as class indices.
CYCLIC_TARGETS = {"month": range(1, 13), "hour": range(24), "weekday": range(7)}
MAX_DEPTH = 5
NUM_TREES = 20
MAX_CLASSES = 1000


@dataclass(frozen=True)
class ModelSpec:
    """Spec for predicting ``target`` from ``features`` with any MLlib classifier or regressor.

    ``target`` is the name of the label column, or of the ``label`` expression if one is given.
    ``feature_set`` is the name used for the features in reports.
    """

    target: str
    feature_set: str
    features: Sequence[str]
    estimator: Estimator
    label: Column | None = None

    @property
    def outcome(self) -> Column:
        """The raw target expression, before label encoding."""
        return col(self.target) if self.label is None else self.label

    @property
    def is_regression(self) -> bool:
        """Whether the estimator is a regressor rather than a classifier."""
        return isinstance(self.estimator, Regressor)

    @property
    def ring(self) -> range | None:
        """The target's class values if it is cyclic, otherwise ``None``."""
        return (
            None
            if self.is_regression or self.label is not None
            else CYCLIC_TARGETS.get(self.target)
        )


def forest_spec(
    target: str,
    feature_set: str,
    max_depth: int = MAX_DEPTH,
    num_trees: int = NUM_TREES,
    seed: int = SEED,
) -> ModelSpec:
    """Build a random forest spec from a standard feature set or ``+``-separated column names."""
    forest = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed)
    features = FEATURE_SETS.get(feature_set) or feature_set.split("+")
    return ModelSpec(target, feature_set, features, forest)


def build_training_table(
    readings: DataFrame,
    timezone: str = DEFAULT_TIMEZONE,
    seed: int = SEED,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Deduplicate readings, add calendar columns and ``is_test``, and checkpoint for reuse across fits."""
    split_df = with_calendar_columns(readings, timezone).withColumn(
        "is_test", is_held_out(READING_KEY, seed=seed)
    )
    site_counts = count_distinct_readings(readings, [], {"readings": lit(True)})
    distinct_count = site_counts.agg(sum_or_zero("readings")).first()[0]
    return checkpoint_deterministic(
        split_df, READING_KEY, distinct_count, rows_per_partition
    )


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep rows whose features are all finite and assemble the ``features`` vector column."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(df.filter(all_finite(features)))


def is_usable(table: DataFrame, case: ModelSpec) -> Column:
    """Return a predicate for rows with valid features and label. Other columns are ignored."""
    is_fractional = isinstance(
        table.select(case.outcome).schema[0].dataType, FractionalType
    )
    has_label = is_finite(case.outcome) if is_fractional else case.outcome.isNotNull()
    return all_finite(case.features) & has_label


def examples(table: DataFrame, case: ModelSpec) -> DataFrame:
    """Return the spec's usable rows with a ``features`` vector and a numeric ``label``."""
    label = col("label")
    df = with_features(table.filter(is_usable(table, case)), case.features)
    df = df.withColumn("label", case.outcome)
    label_type = df.schema["label"].dataType
    if case.is_regression:
        return df
    if case.ring is None and label_type != BooleanType():
        indexer = StringIndexer(
            inputCol="name", outputCol="label", stringOrderType="alphabetAsc"
        )
        df = df.withColumn("name", label.cast("string")).drop("label")
        if df.select("name").distinct().limit(MAX_CLASSES + 1).count() > MAX_CLASSES:
            raise ValueError(
                f"{case.target} has over {MAX_CLASSES} classes; use a regressor"
            )
        return indexer.fit(df).transform(df)
    # Declare the class count so every class gets a probability, even if absent from the training data.
    label_metadata = {"type": "nominal", "num_vals": case.ring.stop if case.ring else 2}
    return df.withColumn("label", label.cast("int")).withMetadata(
        "label", {"ml_attr": label_metadata}
    )


def fit(train_df: DataFrame, case: ModelSpec) -> Model | None:
    """Fit the spec's estimator, or return ``None`` if the training data is empty."""
    return None if train_df.isEmpty() else case.estimator.copy().fit(train_df)


def apply_model(df: DataFrame, model: Model | None) -> DataFrame:
    """Add ``prediction`` and a ``probability`` array, each null if no model produces it."""
    if model is None:
        predictions = df.withColumn("prediction", lit(None).cast("double"))
    else:
        predictions = model.transform(df)
    if "probability" in predictions.columns:
        return predictions.withColumn(
            "probability", vector_to_array(col("probability"))
        )
    return predictions.withColumn("probability", lit(None).cast("array<double>"))


def fit_and_predict(table: DataFrame, case: ModelSpec) -> DataFrame:
    """Fit on the training split only and return predictions for all usable rows."""
    examples_df = examples(table, case)
    return apply_model(examples_df, fit(examples_df.filter(~col("is_test")), case))
