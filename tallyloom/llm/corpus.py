"""Shared Spark helpers for corpus operators: text columns, materialization and Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.operators.tasks import limit_arrow_batch_size
from tallyloom.session import temporary_settings
from tallyloom.sources.scratch import scratch_table
from tallyloom.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def doc_id_sort_key(*tie_breakers: str) -> Column:
    """Return a sort key that orders by ``doc_id``, nulls last, then by the tie-breaker columns."""
    return struct(isnull("doc_id").alias("missing"), "doc_id", *tie_breakers)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, which may use it many times or inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files.

    This truncates the lineage, so losing an executor only recomputes the current step.
    """
    with temporary_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return scratch_table(rows)


def create_broadcast_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows and mark it for a broadcast join."""
    spark_schema = DataType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in spark_schema]
    return broadcast(
        spark.createDataFrame(pa.table(columns, schema=to_arrow_schema(spark_schema)))
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size; ``func`` yields columns matching ``schema``."""
    limit_arrow_batch_size(rows.sparkSession)
    spark_schema = DataType.fromDDL(schema).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)
