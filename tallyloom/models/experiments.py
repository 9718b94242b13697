"""Train multiple model specs concurrently and collect their predictions or metrics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    lit,
    posexplode,
    try_divide,
)

from tallyloom.functions.holdout import SEED
from tallyloom.functions.numeric import circular_distance
from tallyloom.models.cases import (
    ModelSpec,
    apply_model,
    examples,
    fit_and_predict,
    forest_spec,
    is_usable,
)
from tallyloom.models.metrics import cyclic_scores
from tallyloom.models.regression import mean_absolute_error, power_regression_spec
from tallyloom.operators.joins import union_all
from tallyloom.sensors.readings import (
    FEATURE_SETS,
    POWER_MEASURES,
    READING_KEY,
    WEATHER_MEASURES,
)
from tallyloom.session import Item, run_concurrently

STANDARD_FORESTS = tuple(
    f"{target}:{name}" for target in ("month", "hour") for name in FEATURE_SETS
)

_SATURDAY_INDEX = 5
_CLASSIFICATION_METRICS = (
    "accuracy",
    "pct_correct",
    "pct_within_1",
    "pct_within_2",
    "mean_true_probability",
)


def standard_specs(**forest_params: int) -> list[ModelSpec]:
    """Return month and hour forest specs for each feature set, plus the tenant power regression."""
    return [*parse_specs(STANDARD_FORESTS, **forest_params), power_regression_spec()]


def parse_specs(
    cases: Sequence[ModelSpec | str], **forest_params: int
) -> list[ModelSpec]:
    """Texts such as ``month:weather`` or ``weekday:humidity+hour`` become forests; cases stay."""

    def parse_spec(text: str) -> ModelSpec:
        target, _, features = text.partition(":")
        if not features:
            raise ValueError(f"Write a case as TARGET:FEATURES, not {text!r}")
        return forest_spec(target, features, **forest_params)

    return [parse_spec(spec) if isinstance(spec, str) else spec for spec in cases]


def weekend_spec() -> ModelSpec:
    """Build a decision tree spec that classifies weekend vs. weekday from power usage and hour."""
    tree = DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=5, seed=SEED)
    return ModelSpec(
        "weekend",
        "power_and_hour",
        (*POWER_MEASURES, "hour"),
        tree,
        col("weekday") >= _SATURDAY_INDEX,
    )


def extra_specs() -> list[ModelSpec]:
    """Return specs for targets and classifiers not covered by the standard specs."""
    season = lit(["winter", "spring", "summer", "autumn"])[floor(col("month") % 12 / 3)]
    tree = DecisionTreeClassifier(maxDepth=8, seed=SEED)
    return [
        weekend_spec(),
        ModelSpec(
            "weekday", "power_and_price", (*POWER_MEASURES, "electricity_price"), tree
        ),
        ModelSpec(
            "season",
            "weather",
            WEATHER_MEASURES,
            NaiveBayes(modelType="gaussian"),
            season,
        ),
    ]


def run_experiments(table: DataFrame, cases: Sequence[ModelSpec]) -> DataFrame:
    """Train each spec and evaluate it on its test split, returning one row per spec.

    Metrics that don't apply to a spec are null. Row counts for all specs are computed in one pass.
    """
    usable_filters = [is_usable(table, spec) for spec in cases]
    count_exprs = (
        array(count_if(u), count_if(u & col("is_test"))) for u in usable_filters
    )
    counts = table.agg(F.count("*"), *count_exprs).first()[1:]

    def train_and_evaluate(spec_with_counts: tuple[ModelSpec, list[int]]) -> DataFrame:
        spec, (num_usable, num_test) = spec_with_counts
        examples_df = examples(table, spec)
        train_df = examples_df.filter(~col("is_test"))
        model = spec.estimator.copy().fit(train_df) if num_usable > num_test else None
        row_counts = {
            "usable_rows": num_usable,
            "train_rows": num_usable - num_test,
            "test_rows": num_test,
        }
        predictions = apply_model(examples_df.filter("is_test"), model)
        null_metric = lit(None).cast("double")
        if spec.is_regression:
            scores = predictions.agg(mean_absolute_error().alias("mae"))
            scores = scores.withColumns(
                dict.fromkeys(_CLASSIFICATION_METRICS, null_metric)
            )
        else:
            scores = cyclic_scores(
                predictions, spec.ring and len(spec.ring)
            ).withColumn("mae", null_metric)
        return scores.select(
            lit(spec.target).alias("target"),
            lit(spec.feature_set).alias("feature_set"),
            lit(type(spec.estimator).__name__).alias("estimator"),
            *(
                lit(count).cast("long").alias(name)
                for name, count in row_counts.items()
            ),
            *_CLASSIFICATION_METRICS,
            "mae",
        )

    return _run_and_union(table, train_and_evaluate, list(zip(cases, counts)))


def count_near_misses(table: DataFrame, cases: Sequence[ModelSpec]) -> DataFrame:
    """For each spec and circular distance, count test predictions within that distance of the label."""

    def count_by_distance(spec: ModelSpec) -> DataFrame:
        if spec.ring is None:
            raise ValueError(
                f"{spec.target} doesn't wrap around, so it has no distances"
            )
        error = circular_distance(col("label"), col("prediction"), len(spec.ring))
        distances = range(len(spec.ring) // 2 + 1)
        count_exprs = (
            count_if(col("is_test") & (error <= distance)) for distance in distances
        )
        counts = fit_and_predict(table, spec).agg(
            F.count("*").alias("usable_rows"),
            count_if("is_test").alias("test_rows"),
            array(*count_exprs).alias("within"),
        )
        return counts.select(
            "*", posexplode("within").alias("distance", "within_rows")
        ).select(
            lit(spec.target).alias("target"),
            lit(spec.feature_set).alias("feature_set"),
            *("distance", "usable_rows", "test_rows", "within_rows"),
            F.round(100 * try_divide("within_rows", "test_rows"), 2).alias(
                "pct_within"
            ),
        )

    return _run_and_union(table, count_by_distance, cases)


def classify_by_feature_set(
    table: DataFrame, target: str, **forest_params: int
) -> DataFrame:
    """Train one forest per feature set and return class probabilities for every usable reading."""

    def classify(spec: ModelSpec) -> DataFrame:
        return fit_and_predict(table, spec).select(
            lit(spec.feature_set).alias("feature_set"),
            *READING_KEY,
            "label",
            "is_test",
            col("prediction").cast("int"),
            "probability",
        )

    return _run_and_union(
        table,
        classify,
        [forest_spec(target, name, **forest_params) for name in FEATURE_SETS],
    )


def classify_weekend(table: DataFrame) -> DataFrame:
    """Predict the weekend probability for every reading with valid power measures."""
    probability = col("probability")[1]
    return fit_and_predict(table, weekend_spec()).select(
        *READING_KEY,
        "label",
        "is_test",
        (probability > 0.5).cast("int").alias("prediction"),
        probability.alias("probability"),
    )


def _run_and_union(
    table: DataFrame, func: Callable[[Item], DataFrame], cases: Sequence[Item]
) -> DataFrame:
    if not cases:
        raise ValueError("Give at least one case")
    return union_all(run_concurrently(table.sparkSession, func, cases))
