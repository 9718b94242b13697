"""Utilities for running NumPy and Arrow functions on the executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 << 20


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a limit.

    Spark's default suits narrow rows. The intermediate arrays for a batch of texts are tens of
    times the batch size. A single text or image that exceeds the limit is still passed intact.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _MAX_BATCH_BYTES)


def solve_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    solve: Callable[[pa.Table], Mapping[str, Any]],
    **output_types: DataType,
) -> DataFrame:
    """Apply ``solve`` to each group in memory and return its output columns with the group keys.

    The caller must ensure that every group fits in a single task's memory.
    """
    key_fields = [StructField(key, rows.schema[key].dataType) for key in keys]
    schema = StructType(
        key_fields + [StructField(*output) for output in output_types.items()]
    )
    arrow_schema = to_arrow_schema(schema)

    def solve_with_keys(group: pa.Table) -> pa.Table:
        output_cols = solve(group)
        num_rows = len(next(iter(output_cols.values())))
        key_cols = {key: pa.repeat(group[key][0], num_rows) for key in keys}
        return pa.table({**key_cols, **output_cols}).cast(arrow_schema)

    return rows.groupBy(*keys).applyInArrow(solve_with_keys, schema)
