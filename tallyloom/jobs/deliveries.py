"""Incrementally merge event deliveries into the stored match results.

A ledger next to the results stores each delivery's event ids as bitmaps. Affected matches are
re-aggregated from the ledger, so earlier events are never reread and events are deduplicated
within and across deliveries. Both tables are append-only and tolerate duplicate rows. Each merge
writes a small commit marker file on completion.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, when

from tallyloom.football.results import MATCH_KEYS, goal_conditions
from tallyloom.operators.counting import WORD_COLUMN, bitmap_counts, id_bitmaps
from tallyloom.sources import filesystem
from tallyloom.sources.changes import ChangeLog
from tallyloom.sources.folders import PartitionSpec

_log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("events", "home_goals", "away_goals")


def merge_delivery(
    events: DataFrame, delivery_no: int, output_dir: str, version: str = ""
) -> None:
    """Merge the events of delivery ``delivery_no`` into the stored results.

    An already merged ``version`` is skipped, and an interrupted merge is completed by the next one.
    For a new version, only the entries not yet recorded for this delivery are merged.
    """
    spark = events.sparkSession
    digest = hashlib.sha1(version.encode()).hexdigest()
    merges = _list_completed_merges(spark, output_dir)
    partition_spec = PartitionSpec("season")
    ledger_path = f"{output_dir}/ledger"
    if (delivery_no, digest) in merges:
        _log.info("Skipping the delivery %d, which is already merged", delivery_no)
        return
    bitmaps = id_bitmaps(
        events, "event_id", MATCH_KEYS, {"events": lit(True), **goal_conditions()}
    )
    entries = bitmaps.withColumns(
        {"delivery_no": lit(delivery_no), "merge_no": lit(len(merges))}
    )
    reader = partition_spec.reader(spark, entries.schema)
    is_new = col("merge_no") == len(merges)
    if delivery_no in dict(merges):
        existing_entries = reader.parquet(ledger_path).withColumn(
            "merge_no", lit(len(merges))
        )
        entries = entries.subtract(existing_entries.select(entries.columns))
    partition_spec.write(entries, ledger_path)

    new_entries = reader.parquet(ledger_path).filter(is_new)
    history = reader.parquet(ledger_path).filter(partition_spec.touched_by(new_entries))
    totals = _aggregate_ledger(
        history.join(new_entries.select("match_id").distinct(), "match_id", "semi")
    )
    ChangeLog.create(
        totals, f"{output_dir}/results", MATCH_KEYS, partition_spec
    ).append(totals, len(merges))
    marker_name = f"{len(merges):010d}_{delivery_no}_{digest}"
    filesystem.create_text(spark, f"{output_dir}/merges/{marker_name}", version)


def read_stored_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored matches, with the latest delivery's change type in ``last_change``."""
    merges = _list_completed_merges(spark, output_dir)
    results = ChangeLog.open(spark, f"{output_dir}/results").read(before=len(merges))
    latest_delivery, _ = max(merges)
    last_change = (
        when(col("first_delivery") == latest_delivery, "inserted")
        .when(col("last_delivery") == latest_delivery, "updated")
        .otherwise("unchanged")
    )
    return results.select(
        *MATCH_KEYS, *_COUNT_COLUMNS, last_change.alias("last_change")
    )


def _list_completed_merges(
    spark: SparkSession, output_dir: str
) -> list[tuple[int, str]]:
    """Return the delivery number and version digest of each completed merge."""
    marker_parts = (
        name.split("_") for name in filesystem.list_names(spark, f"{output_dir}/merges")
    )
    return [(int(delivery_no), digest) for _, delivery_no, digest in marker_parts]


def _aggregate_ledger(ledger: DataFrame) -> DataFrame:
    def delivery_range(min_col: str, max_col: str) -> list[Column]:
        return [
            F.min(min_col).alias("first_delivery"),
            F.max(max_col).alias("last_delivery"),
        ]

    return (
        ledger.groupBy(*MATCH_KEYS, WORD_COLUMN)
        .agg(
            *(bit_or(c).alias(c) for c in _COUNT_COLUMNS),
            *delivery_range("delivery_no", "delivery_no"),
        )
        .groupBy(*MATCH_KEYS)
        .agg(
            *bitmap_counts(_COUNT_COLUMNS),
            *delivery_range("first_delivery", "last_delivery"),
        )
    )
