"""Exact deduplication by two-pass Bloom filtering, without Python on the executors.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
In the first pass, each task adds its hashes to a counting Bloom filter, and only the filter blocks
are shuffled and merged. In the second, rows whose cells were all hit at least twice are shuffled
as candidate duplicates and compared by SHA-256; all other rows skip the shuffle.

Null and empty texts are treated as equal. Each duplicate group keeps exactly one row, the one with
the smallest ``doc_id`` (nulls last). Fully identical rows are also deduplicated. Texts are hashed
in full regardless of length, other columns are not compared, and empty input produces no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from tallyloom.llm.bloom import MAX_BLOCKS, counting_filter, build_bloom_filter
from tallyloom.llm.corpus import doc_id_sort_key, stored, text_or_empty
from tallyloom.operators.joins import null_safe_join

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest() -> Column:
    """Return the SHA-256 of a document's normalised text as lowercase hex."""
    return sha2(
        regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def duplicate_groups(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return each document's ``keep_id``, ``group_size``, ``kept`` flag and ``text_sha256``."""
    digest = col("text_sha256")
    row_id = monotonically_increasing_id().alias("row")
    hashed = stored(docs.select("doc_id", text_digest().alias("text_sha256"), row_id))
    candidates, unique = counting_filter(hashed, digest, max_blocks).split(
        hashed, digest
    )
    groups = candidates.groupBy(digest).agg(
        F.min(doc_id_sort_key("row")).alias("keeper"), count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keeper": doc_id_sort_key("row"), "group_size": lit(1).cast("long")}
    )
    grouped = null_safe_join(candidates, groups, ["text_sha256"])
    return singletons.unionByName(grouped).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
        digest,
    )


def drop_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return the deduplicated documents with all their columns.

    The second pass identifies candidates by a cheap hash of the raw text, so only candidates are
    normalised twice. Spark also applies the window group limit before the shuffle, so each task
    sends one row per group.
    """
    digest = col("digest")
    raw_hash = xxhash64("text")
    hashed = stored(
        docs.select(xxhash64(text_digest()).alias("digest"), raw_hash.alias("raw"))
    )
    candidate_hashes, _ = counting_filter(hashed, digest, max_blocks).split(
        hashed, digest
    )
    candidates, unique = build_bloom_filter(
        stored(candidate_hashes), col("raw"), max_blocks
    ).split(docs, raw_hash)
    window = Window.partitionBy("digest").orderBy(asc_nulls_last("doc_id"))
    deduplicated = (
        candidates.select(
            struct("*").alias("row"), "doc_id", text_digest().alias("digest")
        )
        .withColumn("place", row_number().over(window))
        .filter(col("place") == 1)
    )
    return unique.union(deduplicated.select("row.*"))
