"""Streaming table sinks with exactly-once semantics across restarts.

No watermarks are set because late rows must never be dropped. State therefore grows without bound,
and is stored in RocksDB on the executors' disks unless the session configures another provider.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyloom.operators.joins import null_safe_join
from tallyloom.session import temporary_settings
from tallyloom.sources.changes import ChangeLog

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A running streaming ``query`` and a function to ``read`` its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def upsert_stream(
    aggregate_df: DataFrame,
    table: ChangeLog,
    trigger_interval: str | None = None,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> LiveTable:
    """Upsert a streaming aggregate into ``table``, maintaining one current row per key.

    Batches contain full values rather than deltas, so replays are idempotent.
    ``after_batch`` is called with the changed rows and the batch ID after the write, and must also
    be idempotent. ``prepare``, if given, transforms each batch into the table's rows.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        with _cached(updates_df):
            changes_df = prepare(updates_df) if prepare else updates_df
            table.append(changes_df, batch_id)
            if after_batch:
                after_batch(changes_df, batch_id)

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return LiveTable(
        _start_query(aggregate_df.sparkSession, writer, table.path, trigger_interval),
        table.read,
    )


def sum_stream(
    rows: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    table: ChangeLog,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Aggregate each micro-batch and add the result to the running totals per key in ``table``.

    ``aggregate_batch`` runs as a batch query. Its deltas are added to the totals from before the
    current batch, so replays are idempotent.
    """

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        with _cached(batch_df), _cached(aggregate_batch(batch_df)) as deltas_df:
            previous_df = table.read(near=deltas_df, before=batch_id)
            combined_df = null_safe_join(
                previous_df, deltas_df.select(*table.keys), table.keys
            ).unionByName(deltas_df)
            sums = (
                F.sum(name).alias(name) for name in deltas_df.drop(*table.keys).columns
            )
            table.append(combined_df.groupBy(*table.keys).agg(*sums), batch_id)

    writer = rows.writeStream.foreachBatch(update_totals)
    return LiveTable(
        _start_query(rows.sparkSession, writer, table.path, trigger_interval),
        table.read,
    )


def append_stream(
    rows: DataFrame, path: str, trigger_interval: str | None = None
) -> LiveTable:
    """Append a stream to a Parquet table; Spark's file sink commits each batch exactly once."""
    spark = rows.sparkSession
    query = _start_query(
        spark,
        rows.writeStream.format("parquet").option("path", path),
        path,
        trigger_interval,
    )
    return LiveTable(query, lambda: spark.read.schema(rows.schema).parquet(path))


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    table_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query with a processing-time trigger, such as ``"1 minute"``.

    Without ``trigger_interval``, the query processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{table_path}.progress").trigger(
        **trigger
    )
    # A query copies the session config on start, so the original values can be restored afterwards.
    with _QUERY_START_LOCK, temporary_settings(spark, _get_stream_conf_defaults(spark)):
        return writer.start()


def _get_stream_conf_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults for config keys that the session has not set."""
    unset_keys = (key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None)
    return {key: _STATE_STORE_CONF[key] for key in unset_keys}
