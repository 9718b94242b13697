"""Deduplication of batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyloom.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def drop_repeats(
    rows: DataFrame, keys: Sequence[str], **further_keys: Column
) -> DataFrame:
    """Deduplicate by ``keys`` and ``further_keys``; rows sharing them must be exact duplicates.

    In batch queries, Spark deduplicates map-side before the shuffle. In streaming queries it
    shuffles every row, so a heavily duplicated row would overload one task. Streams are therefore
    deduplicated within each Arrow batch first, which requires a flat schema.
    """
    if rows.isStreaming:
        rows = rows.mapInArrow(_deduplicate_batches, rows.schema.toNullable())
    keyed_df = rows.select(
        "*", *(key.alias(name) for name, key in further_keys.items())
    )
    return keyed_df.dropDuplicates([*keys, *further_keys]).drop(*further_keys)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()
