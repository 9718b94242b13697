"""Tests for the sensor models, evaluated on held-out rows, and their evaluation metrics."""

import math
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, when

from tallyloom.functions.holdout import is_held_out
from tallyloom.models import cases, experiments, forests, metrics
from tallyloom.plans import diagnostics, models
from tallyloom.plans.sensors_sql import CLEAN_READINGS
from tallyloom.sensors.readings import (
    FEATURE_SETS,
    MEASURES,
    POWER_MEASURES,
    READING_KEY,
    WEATHER_MEASURES,
)
from tallyloom.sources.tables import read_sensor_readings
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_df, reading

READING_KEY_COLUMNS = list(READING_KEY)
REGRESSION_COLUMNS = [
    "temperature",
    "humidity",
    "local_month",
    "electricity_price",
    "power_tenants",
]


@pytest.fixture(scope="module")
def clean(sample_dir):
    return run_sql(CLEAN_READINGS, sample_dir).df()


@pytest.fixture(scope="module")
def study(spark, sample_dir):
    return {row[:2]: row for row in models.ml_experiments(spark, sample_dir).collect()}


@pytest.mark.parametrize("pack", [list, Vectors.dense])
def test_cyclic_scores_wrap_around_the_year(spark, pack):
    pairs = [(1, 1), (1, 12), (12, 2), (5, 8), (11, 11)]
    rows = [
        (
            label,
            float(prediction),
            pack([0.45 if month == prediction else 0.05 for month in range(13)]),
        )
        for label, prediction in pairs
    ]
    predictions_df = spark.createDataFrame(rows, ["label", "prediction", "probability"])
    actual = metrics.cyclic_scores(predictions_df, 12).collect()
    assert_same_rows(actual, [(5, 0.4, 40.0, 60.0, 80.0, 0.21)])
    assert metrics.cyclic_scores(predictions_df, 24).first().pct_within_2 == 40.0
    assert metrics.cyclic_scores(predictions_df, None).first().pct_within_2 is None


def test_out_of_range_label_has_zero_probability(spark):
    predictions_df = spark.createDataFrame(
        [(3, 0, [1.0])], ["label", "prediction", "probability"]
    )
    assert metrics.cyclic_scores(predictions_df, 4).collect() == [
        (1, 0.0, 0.0, 100.0, 100.0, 0.0)
    ]


def test_train_test_split_is_uniform_across_sites_months_and_hours(
    spark, sample_dir, clean
):
    split = (
        models.ml_split(spark, sample_dir)
        .toPandas()
        .merge(clean, on=READING_KEY_COLUMNS, validate="1:1")
    )
    assert len(split) == len(clean)
    assert set(split.subset) == {"train", "test"}
    for column in ("site_id", "local_month", "local_hour"):
        for _, group in split.groupby(column):
            assert abs((group.subset == "test").mean() - 0.2) <= 2 / math.sqrt(
                len(group)
            )


def test_train_test_split_depends_only_on_seed_and_key(spark):
    def collect_held_out(df, seed):
        return set(df.where(is_held_out(["id"], seed=seed)).where("id < 200").collect())

    assert collect_held_out(spark.range(200), 1) == collect_held_out(
        spark.range(900).repartition(5), 1
    )
    assert collect_held_out(spark.range(200), 1) != collect_held_out(
        spark.range(200), 2
    )


@pytest.mark.parametrize(
    "query, target, classes, ring, lift",
    [
        (models.ml_classify_month, "month", 13, 12, 1.4),
        (models.ml_classify_hour, "hour", 24, 24, 2),
    ],
)
def test_forests_beat_majority_class_baseline(
    spark, sample_dir, clean, study, query, target, classes, ring, lift
):
    predictions = (
        query(spark, sample_dir).toPandas().merge(clean, on=READING_KEY_COLUMNS)
    )
    for name, features in FEATURE_SETS.items():
        rows = predictions[predictions.feature_set == name]
        assert (
            len(rows)
            == len(rows.drop_duplicates(READING_KEY_COLUMNS))
            == len(clean.dropna(subset=features))
        )
        assert (rows.label == rows[f"local_{target}"]).all()
        probabilities = np.stack(rows.probability)
        assert probabilities.shape[1] == classes
        assert probabilities.sum(axis=1) == pytest.approx(1)
        assert (probabilities.argmax(axis=1) == rows.prediction).all()

        held_out = rows[rows.is_test]
        abs_error = (held_out.label - held_out.prediction).abs()
        cyclic_error = np.minimum(abs_error, ring - abs_error)
        assert 0.15 < len(held_out) / len(rows) < 0.25
        assert (cyclic_error == 0).mean() >= lift * rows.label.value_counts(
            normalize=True
        ).max()

        scores = study[target, name]
        assert scores[2:5] == (len(rows), len(rows) - len(held_out), len(held_out))
        assert scores.accuracy == pytest.approx((cyclic_error == 0).mean())
        pct_within = [
            100 * (cyclic_error <= tolerance).mean() for tolerance in range(3)
        ]
        assert list(scores[6:9]) == pytest.approx(pct_within, abs=0.005)
        true_label_probs = probabilities[rows.is_test, held_out.label]
        assert (scores.mean_true_probability, scores.mae) == (
            pytest.approx(true_label_probs.mean()),
            None,
        )


def test_forest_training_is_independent_of_test_rows_and_partitioning(spark, small_dir):
    readings_df = read_sensor_readings(spark, small_dir)
    perturbed_temperature = when(
        is_held_out(READING_KEY), -col("temperature")
    ).otherwise(col("temperature"))

    def collect_train_predictions(df):
        training_df = cases.build_training_table(df)
        predictions_df = cases.fit_and_predict(
            training_df, cases.forest_spec("month", "weather")
        )
        return (
            predictions_df.where(~col("is_test"))
            .select(*READING_KEY, "probability")
            .collect()
        )

    perturbed_df = readings_df.withColumn(
        "temperature", perturbed_temperature
    ).repartition(5)
    assert_same_rows(
        collect_train_predictions(readings_df), collect_train_predictions(perturbed_df)
    )


def test_regression_matches_least_squares_on_training_rows(
    spark, sample_dir, clean, study
):
    rows = (
        models.ml_regress(spark, sample_dir)
        .toPandas()
        .merge(clean, on=[*READING_KEY_COLUMNS, "power_tenants"])
    )
    assert len(rows) == len(clean.dropna(subset=REGRESSION_COLUMNS))
    intercept, *slopes, _ = brute_force.fit_least_squares(
        rows[~rows.is_test][REGRESSION_COLUMNS]
    )
    expected = intercept + rows[REGRESSION_COLUMNS[:-1]].to_numpy() @ slopes
    assert rows.prediction.to_numpy() == pytest.approx(expected, rel=1e-9)
    expected_mae = pytest.approx(
        (rows.power_tenants - expected)[rows.is_test].abs().mean()
    )
    assert rows.test_mae.unique().tolist() == [expected_mae]
    assert study["power_tenants", "regression"][5:] == (None,) * 5 + (expected_mae,)
    assert diagnostics.regression_errors(spark, sample_dir).first().mae == expected_mae


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_per_site_regression_matches_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    site_groups = (
        run_sql(CLEAN_READINGS, data_dir)
        .df()
        .dropna(subset=REGRESSION_COLUMNS)
        .groupby("site_id")
    )
    actual = {
        row.site_id: row[1:]
        for row in models.ml_regress_by_site(spark, data_dir).collect()
    }
    assert actual == {
        site: pytest.approx(
            (len(rows), *brute_force.fit_least_squares(rows[REGRESSION_COLUMNS])),
            rel=1e-8,
        )
        for site, rows in site_groups
    }


def test_weekend_classifier_meets_auc_threshold(spark, sample_dir, clean):
    rows = (
        models.ml_classify_weekend(spark, sample_dir)
        .toPandas()
        .merge(clean, on=READING_KEY_COLUMNS)
    )
    assert len(rows) == clean.has_power.sum()
    assert (rows.label == (rows.local_time.dt.weekday >= 5)).all()
    assert (rows.prediction == (rows.probability > 0.5)).all()
    held_out = rows[rows.is_test]
    assert brute_force.area_under_roc(held_out.label, held_out.probability) >= 0.7


def test_tuning_groups_folds_by_day(spark, sample_dir, clean):
    trials = models.ml_forest_tuning(spark, sample_dir).toPandas()
    complete_rows = clean[clean.complete]
    fold_sizes = (complete_rows.local_time.dt.day % 3).value_counts()
    assert len(trials) == 9
    assert trials.test_rows.tolist() == fold_sizes[trials.fold].tolist()
    assert (trials.train_rows + trials.test_rows == len(complete_rows)).all()
    mean_accuracy = trials.groupby("max_depth").accuracy.mean()
    assert trials[trials.is_best].max_depth.tolist() == [mean_accuracy.idxmax()] * 3
    assert (
        mean_accuracy.max()
        >= 2 * complete_rows.local_month.value_counts(normalize=True).max()
    )


def test_tuning_on_single_day_returns_null_accuracy(spark):
    training_df = cases.build_training_table(
        make_df(spark, "sensor_readings", map(reading, (0, 60)))
    )
    assert forests.tune_depth(training_df, depths=[2]).drop(
        "max_depth", "is_best"
    ).collect() == [
        (0, 2, 0, None),
        (1, 0, 2, None),
        (2, 2, 0, None),
    ]


def test_top_features_include_temperature_for_month_and_power_for_hour(
    spark, sample_dir, clean
):
    importances = (
        models.ml_feature_importance(spark, sample_dir).toPandas().sort_values("pos")
    )
    assert (importances.readings == clean.complete.sum()).all()
    for target, expected_feature, top_n in [
        ("month", "temperature", 2),
        ("hour", "power_tenants", 3),
    ]:
        target_rows = importances[importances.target == target]
        assert sorted(target_rows.feature) == sorted(MEASURES)
        assert target_rows.importance.is_monotonic_decreasing
        assert target_rows.importance.sum() == pytest.approx(1)
        assert expected_feature in target_rows.feature.head(top_n).tolist()


def test_custom_experiments_meet_accuracy_thresholds(spark, sample_dir):
    scores_df = models.ml_custom_experiments(spark, sample_dir).select(
        "target", "accuracy"
    )
    accuracy = dict(scores_df.collect())
    assert accuracy["weekend"] > 0.8
    assert accuracy["weekday"] > 0.3
    assert accuracy["season"] > 0.6


def test_model_specs_accept_arbitrary_columns_and_estimators(spark, sample_dir):
    specs = [
        cases.ModelSpec(
            "site_id", "power", POWER_MEASURES, LogisticRegression(maxIter=5)
        ),
        cases.ModelSpec(
            "frost",
            "weather",
            WEATHER_MEASURES,
            LinearSVC(maxIter=5),
            col("temperature") < 0,
        ),
        cases.ModelSpec(
            "humidity", "heat", ["temperature", "hour"], DecisionTreeRegressor()
        ),
    ]
    training_df = cases.build_training_table(read_sensor_readings(spark, sample_dir))
    site, frost, humidity = experiments.run_experiments(training_df, specs).collect()
    assert site.accuracy > 0.25 and site.pct_within_1 is None
    assert frost.accuracy > 0.9 and frost.mean_true_probability is None
    assert humidity.mae < 10 and humidity.accuracy is None


def test_diagnostics_match_experiment_metrics(spark, sample_dir, study):
    scores = study["month", "all"]
    evaluation = diagnostics.forest_accuracy(spark, sample_dir).first()
    assert evaluation[:2] == (scores.test_rows, pytest.approx(scores.accuracy))
    class_accuracy = diagnostics.forest_hits_by_class(spark, sample_dir).toPandas()
    class_metrics = class_accuracy.merge(
        diagnostics.forest_confidence_by_class(spark, sample_dir).toPandas()
    )
    for metric, tolerance in [("pct_correct", 0.01), ("mean_true_probability", 1e-9)]:
        weighted_mean = np.average(
            class_metrics[metric], weights=class_metrics.test_rows
        )
        assert weighted_mean == pytest.approx(scores[metric], abs=tolerance)


def test_near_miss_curves_extend_experiment_metrics_to_all_distances(
    spark, sample_dir, study
):
    curves = (
        models.forest_near_misses(spark, sample_dir).toPandas().sort_values("distance")
    )
    assert len(curves) == 60
    for experiment_key, curve in curves.groupby(["target", "feature_set"]):
        assert curve.pct_within[:3].tolist() == pytest.approx(
            study[experiment_key][6:9], abs=0.011
        )
        assert curve.within_rows.is_monotonic_increasing
        assert (
            curve.within_rows.max()
            == curve.test_rows.min()
            == study[experiment_key].test_rows
        )


def test_precision_and_f1_are_class_weighted_means(spark, small_dir):
    training_df = cases.build_training_table(read_sensor_readings(spark, small_dir))
    test_df = cases.fit_and_predict(
        training_df, cases.forest_spec("month", "all")
    ).where("is_test")
    label, prediction = np.array(test_df.select("label", "prediction").collect()).T
    same_label = label[:, None] == label
    true_pos = (same_label & (label == prediction)).sum(1)
    predicted_pos = (label[:, None] == prediction).sum(1)
    scores = diagnostics.forest_accuracy(spark, small_dir).first()
    assert scores.precision == pytest.approx(
        np.mean(true_pos / np.maximum(predicted_pos, 1))
    )
    assert scores.f1 == pytest.approx(
        np.mean(2 * true_pos / (predicted_pos + same_label.sum(1)))
    )


def test_regression_errors_are_computed_on_test_set(spark, small_dir):
    test_rows = models.ml_regress(spark, small_dir).where("is_test").toPandas()
    errors = test_rows.prediction - test_rows.power_tenants
    expected = len(errors), errors.abs().mean(), math.sqrt((errors**2).mean())
    assert tuple(
        diagnostics.regression_errors(spark, small_dir).first()
    ) == pytest.approx(expected)


def test_models_handle_empty_input(spark, empty_dir):
    for query in (
        models.ml_classify_hour,
        models.ml_regress,
        models.ml_regress_by_site,
    ):
        assert query(spark, empty_dir).isEmpty()
    results = models.ml_experiments(spark, empty_dir).collect()
    assert {row[2:] for row in results} == {(0, 0, 0, *[None] * 6)}
    assert diagnostics.forest_accuracy(spark, empty_dir).collect() == [
        (0, None, None, None)
    ]
    assert diagnostics.regression_errors(spark, empty_dir).collect() == [
        (0, None, None)
    ]


def test_tuning_prepares_examples_once_for_all_trials(spark):
    training_df = cases.build_training_table(
        make_df(spark, "sensor_readings", map(reading, (0, 86_400)))
    )
    with mock.patch.object(forests, "examples", wraps=cases.examples) as examples_spy:
        trials = forests.tune_depth(training_df, depths=[1]).collect()
    assert [(row.train_rows, row.test_rows) for row in trials] == [
        (2, 0),
        (1, 1),
        (1, 1),
    ]
    assert examples_spy.call_count == 1
