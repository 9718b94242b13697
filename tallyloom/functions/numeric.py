"""Numeric helpers for null or non-finite measures and for cyclic values."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, least, lit, pmod, when


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Never null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def all_finite(values: Iterable[Column | str]) -> Column:
    """Return whether every value is finite."""
    return reduce(operator.and_, map(is_finite, values))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def circular_distance(first: Column, second: Column, period: int) -> Column:
    """Return the shortest distance modulo ``period``: December to January is 1 for period 12."""
    return least(pmod(first - second, period), pmod(second - first, period))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide an integer by a positive divisor, without losing precision on large values."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )
