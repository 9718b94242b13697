"""Per-group linear regression without collecting a group into a single task.

A fit depends only on the group's means and covariances, which are computed as ordinary distributed
aggregates. Each group's small system of normal equations is then solved with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    first,
    least,
    var_pop,
    when,
)

from tallyloom.operators.joins import null_safe_join
from tallyloom.sources.scratch import checkpoint

MAX_BROADCAST_FITS = 500_000
# A feature is collinear if earlier features leave less than this fraction of its variance unexplained.
_PIVOT_TOLERANCE = 1e-12


def least_squares_by_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    max_broadcast_fits: int = MAX_BROADCAST_FITS,
) -> DataFrame:
    """Fit each group and return ``rows``, ``intercept``, a slope named after each feature and ``mae``.

    All outputs except the ``rows`` count are null if the group has no unique solution. Input values
    must be finite.
    """
    df = checkpoint(df.select(*keys, *features, target))
    fits_df = checkpoint(
        _solve(_compute_moments(df, keys, [*features, target]), keys, len(features))
    )
    can_broadcast = fits_df.count() <= max_broadcast_fits

    slopes = {name: col("slopes")[i] for i, name in enumerate(features)}
    prediction = col("intercept") + sum(
        slope * col(name) for name, slope in slopes.items()
    )
    return (
        null_safe_join(df, broadcast(fits_df) if can_broadcast else fits_df, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("rows"),
            first("intercept").alias("intercept"),
            *(first(slope).alias(name) for name, slope in slopes.items()),
            avg(F.abs(col(target) - prediction)).alias("mae"),
        )
    )


def _compute_moments(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute the mean of each variable and the covariance of each feature with every variable."""
    features = variables[:-1]
    return df.groupBy(*keys).agg(
        array(*map(avg, variables)).alias("means"),
        array(*map(var_pop, features)).alias("variances"),
        least(
            count("*") > len(features), *(F.min(x) < F.max(x) for x in features)
        ).alias("sound"),
        *(
            covar_pop(*sorted((feature, variable))).alias(f"cell_{i}_{j}")
            for i, feature in enumerate(features)
            for j, variable in enumerate(variables)
        ),
    )


def _solve(moments_df: DataFrame, keys: Sequence[str], num_features: int) -> DataFrame:
    """Solve the normal equations by Gauss-Jordan elimination. A near-zero pivot gives a null fit."""

    def cell(row: int, column: int) -> Column:
        return col(f"cell_{row}_{column}")

    system_df = moments_df
    for step in range(num_features):
        is_independent = cell(step, step) > _PIVOT_TOLERANCE * col("variances")[step]
        pivot = when(col("sound") & is_independent, cell(step, step))
        updates = {}
        for column in range(step + 1, num_features + 1):
            scaled = cell(step, column) / pivot
            for row in range(num_features):
                reduced = cell(row, column) - cell(row, step) * scaled
                updates[f"cell_{row}_{column}"] = scaled if row == step else reduced
        system_df = system_df.withColumns(updates)

    slopes = [cell(row, num_features) for row in range(num_features)]
    means = col("means")
    intercept = means[num_features] - sum(
        slope * means[i] for i, slope in enumerate(slopes)
    )
    return system_df.select(
        *keys, intercept.alias("intercept"), array(*slopes).alias("slopes")
    )
