"""Least-squares regression of tenant power usage, both pooled across sites and per site."""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tallyloom.functions.numeric import all_finite
from tallyloom.models.cases import ModelSpec, fit_and_predict
from tallyloom.operators.least_squares import least_squares_by_group
from tallyloom.sensors.readings import (
    MEASURES,
    READING_KEY,
    DEFAULT_TIMEZONE,
    deduplicate_with_calendar,
)

TARGET = "power_tenants"
# Maps each feature column to the name of its coefficient column.
INPUTS = {
    "temperature": "b_temperature",
    "humidity": "b_humidity",
    "month": "b_month",
    "electricity_price": "b_price",
}


def mean_absolute_error() -> Column:
    """Return an aggregate for the mean absolute error between ``prediction`` and ``label``."""
    return avg(F.abs(col("prediction") - col("label")))


def power_regression_spec() -> ModelSpec:
    """Build an unregularized Gaussian GLM spec with an intercept. Month is treated as numeric."""
    return ModelSpec(TARGET, "regression", tuple(INPUTS), GeneralizedLinearRegression())


def predict_power(table: DataFrame) -> DataFrame:
    """Predict tenant power for every usable reading, and include the test set's MAE."""
    predictions = fit_and_predict(table, power_regression_spec())
    test_mae = predictions.filter("is_test").agg(mean_absolute_error()).scalar()
    return predictions.select(
        *READING_KEY, TARGET, "is_test", "prediction", test_mae.alias("test_mae")
    )


def power_models_by_site(
    readings: DataFrame, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Fit one model per site and return its coefficients and error, or nulls if underdetermined."""
    measure_cols = [name for name in (TARGET, *INPUTS) if name in MEASURES]
    valid_df = deduplicate_with_calendar(
        readings.filter(all_finite(measure_cols)), timezone
    )
    site_models = least_squares_by_group(valid_df, ["site_id"], list(INPUTS), TARGET)
    return site_models.withColumnsRenamed({"rows": "readings", **INPUTS})
