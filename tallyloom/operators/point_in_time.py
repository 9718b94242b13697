"""Point-in-time features and model fits without look-ahead leakage.

Each row uses only facts with the same key and a strictly earlier time. Facts are pre-aggregated
per key and time, and cumulative sums over that smaller timeline are joined back. Nothing is
subtracted, so future values cannot leak into a result, even through floating-point rounding.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, isnotnull, lit

from tallyloom.operators.joins import null_safe_join, union_all
from tallyloom.operators.ordered import MAX_GROUP_ROWS, OrderedGroups
from tallyloom.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_COEFFICIENTS = "_coefficients"


def join_prior_totals(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time: str,
    max_group_rows: int = MAX_GROUP_ROWS,
    **values: Column,
) -> DataFrame:
    """Add to each row the sums of ``values`` over the earlier ``facts`` with the same keys.

    A sum is null if there are no such facts. The join is null-safe on the keys. Facts with a null
    time are ignored, and rows with a null time get null sums. Both inputs are read more than once.
    """
    fact_values = facts.select(
        *keys, time, *(value.alias(name) for name, value in values.items())
    )
    timeline = (
        fact_values if df is facts else union_all([fact_values, df.select(*keys, time)])
    )
    totals = _prior_totals(timeline, keys, time, max_group_rows)
    return null_safe_join(df, totals, [*keys, time], "left")


def with_rolling_forecast(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    feature_cols: Sequence[str],
    target: str,
    penalty: float,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the ``forecast`` of a ridge regression fitted to the group's earlier periods.

    ``earlier_mean`` is the mean target of those periods; both are null in a group's first period.
    A fit depends only on sums of products, so cumulative sums cover all periods in one pass, and
    the small linear systems are solved in batches on the executors. The intercept isn't penalised,
    so with little history a forecast stays near the mean. Values must be finite; ``df`` is read
    more than once.
    """
    if penalty <= 0:
        raise ValueError(f"The penalty must be positive, not {penalty}")
    terms = [lit(1.0), *(col(name).cast("double") for name in feature_cols)]
    pairs = [
        *combinations_with_replacement(terms, 2),
        *((term, col(target)) for term in terms),
    ]
    sum_cols = [f"_sum_{i}" for i in range(len(pairs))]
    products = (
        (left * right).alias(name) for name, (left, right) in zip(sum_cols, pairs)
    )
    sums = _prior_totals(
        df.select(*keys, period, *products), keys, period, max_group_rows
    )
    count = col(sum_cols[0])
    target_sum = col(sum_cols[-len(terms)])
    fits = sums.filter(count > 0).select(
        *keys,
        period,
        (target_sum / count).alias("earlier_mean"),
        _solve(array(*sum_cols), len(terms), penalty).alias(_COEFFICIENTS),
    )
    forecast = sum(term * col(_COEFFICIENTS)[i] for i, term in enumerate(terms))
    joined_df = null_safe_join(df, fits, [*keys, period], "left")
    return joined_df.withColumn("forecast", forecast).drop(_COEFFICIENTS)


def _prior_totals(
    df: DataFrame, keys: Sequence[str], time: str, max_group_rows: int
) -> DataFrame:
    """Return one row per key and time, with every other column summed over earlier times."""
    value_cols = df.drop(*keys, time).columns
    timeline = df.filter(isnotnull(time)).groupBy(*keys, time)
    timeline = timeline.agg(*(F.sum(name).alias(name) for name in value_cols))
    groups = OrderedGroups.balanced(timeline, keys, [time], max_group_rows)
    return groups.with_earlier_totals(
        **{name: col(name) for name in value_cols}
    ).to_frame()


def _solve(sums: Column, num_terms: int, penalty: float) -> Column:
    """Solve the ridge normal equations; ``sums`` holds the upper triangle of X'X followed by X'y."""

    @arrow_udf("array<double>")
    def solve(systems: pa.Array) -> pa.Array:
        packed = systems.flatten().to_numpy().reshape(len(systems), -1)
        matrices, (row, column) = np.zeros(
            (len(packed), num_terms, num_terms)
        ), np.triu_indices(num_terms)
        matrices[:, row, column] = matrices[:, column, row] = packed[:, :-num_terms]
        matrices += np.diag([0, *[penalty] * (num_terms - 1)])
        coefficients = np.linalg.solve(matrices, packed[:, -num_terms:, None])
        return pa.ListArray.from_arrays(
            num_terms * np.arange(len(packed) + 1), coefficients.ravel()
        )

    return solve(sums)
