"""Final stage of ``substring_dedup``: detect shared passages with many words but too few bytes to remove.

Each sliding window of words is fingerprinted by its minimum n-gram hash, called its anchor
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and
adjacent windows usually do too, so only about one hash per eighteen words is shuffled. Full windows
are then compared by 64-bit hash, but only around anchors that indicate a candidate match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    xxhash64,
)

from tallyloom.llm.arrays import hash_words, run_start_mask, split_words
from tallyloom.llm.bloom import build_bloom_filter
from tallyloom.llm.corpus import WORD_PATTERN, Batches, Columns, map_batches, stored
from tallyloom.operators.joins import null_safe_join

_DOCUMENT_KEYS = ["doc_id", "digest"]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_overlapping_texts(
    texts: DataFrame, resolved_digests: DataFrame, window_size: int
) -> DataFrame:
    """Return the ``digest`` of each text sharing ``window_size`` consecutive words with another document.

    ``texts`` has ``doc_id``, ``digest`` and the raw bytes in ``data``. Only matches between
    different ids count. Texts in ``resolved_digests`` are matched against but not returned.
    """

    def compute_batch_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["doc_id"], batch["digest"], *compute_anchors(
                batch["text"], window_size
            )

    texts = texts.select(
        col("doc_id").cast("long"), "digest", col("data").cast("string")
    )
    texts = texts.toDF(*_DOCUMENT_KEYS, "text")
    digest = col("digest")
    anchor_schema = "anchor array<long>, first array<int>, last array<int>"
    anchors = stored(
        map_batches(
            texts, compute_batch_anchors, f"doc_id long, digest binary, {anchor_schema}"
        )
    )
    candidate_anchors = stored(
        anchors.join(
            resolved_digests.select(digest, lit(True).alias("settled")),
            "digest",
            "left",
        )
        .select("doc_id", "settled", explode("anchor").alias("anchor"))
        .groupBy("anchor")
        .agg((_in_multiple_documents() & bool_or(isnull("settled"))).alias("in_doubt"))
        .filter("in_doubt")
    )
    spans = anchors.select(
        *_DOCUMENT_KEYS, inline(arrays_zip("anchor", "first", "last"))
    )
    spans, _ = build_bloom_filter(candidate_anchors, col("anchor")).split(
        spans, col("anchor")
    )
    span_set = collect_set(struct("first", "last")).alias("runs")
    spans = stored(spans.groupBy(*_DOCUMENT_KEYS).agg(span_set))

    candidate_texts, _ = build_bloom_filter(spans, digest).split(texts, digest)
    window_hash = xxhash64(F.slice("words", col("start") + 1, window_size)).alias(
        "content"
    )
    windows = stored(
        null_safe_join(candidate_texts, spans, _DOCUMENT_KEYS)
        .select(
            *_DOCUMENT_KEYS,
            "runs",
            regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        )
        .select(*_DOCUMENT_KEYS, "words", inline("runs"))
        .withColumn("start", explode(sequence("first", "last")))
        .select(*_DOCUMENT_KEYS, window_hash)
    )
    shared_hashes = (
        windows.groupBy("content")
        .agg(_in_multiple_documents().alias("shared"))
        .filter("shared")
    )
    unresolved_windows = windows.join(resolved_digests, "digest", "anti")
    return (
        null_safe_join(unresolved_windows, shared_hashes, ["content"], "semi")
        .select(digest)
        .distinct()
    )


def compute_anchors(texts: pa.Array, window_size: int) -> list[pa.ListArray]:
    """Return each text's anchor hashes and the word offsets of each anchor's first and last window."""
    words, offsets = split_words(texts)
    word_hashes = hash_words(words)
    ngram_size = max(1, window_size // 3)
    ngram_hashes = word_hashes.copy()
    for step in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes[:-step] += word_hashes[step:]
    min_hashes = ngram_hashes
    span = 1
    ngrams_per_window = window_size - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    end_text_ids = text_ids[window_size - 1 :]
    window_starts = np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)
    is_run_start = run_start_mask(min_hashes[window_starts]) | run_start_mask(
        text_ids[window_starts]
    )
    first = window_starts[is_run_start]
    last = window_starts[np.roll(is_run_start, -1)]
    list_offsets = np.searchsorted(first, offsets)
    text_starts = offsets[text_ids[first]]
    columns = min_hashes[first].view(np.int64), first - text_starts, last - text_starts
    return [pa.ListArray.from_arrays(list_offsets, column) for column in columns]


def _in_multiple_documents() -> Column:
    non_null_count = count("doc_id")
    return (F.min("doc_id") < F.max("doc_id")) | (
        (non_null_count > 0) & (non_null_count < count("*"))
    )
