"""Deduplicate lines across documents, without running Python on the executors.

Texts are split on line feeds. Lines are compared by a normalized key: the line with leading and
trailing ASCII whitespace trimmed and A to Z lowercased. Lines whose key has at least ``min_chars``
code points are kept only in the smallest ``doc_id`` with that key, which keeps every occurrence.

1. Each such line is reduced to a 128-bit hash, its document and its position. No text is shuffled.
2. The hashes are range-partitioned, with a secondary sort by document and position. In a streaming
   pass, the first occurrence of a hash determines its owner. Hot hashes are salted and their owners
   precomputed; they are detected by sampling, which affects performance but never the result.
3. The output is a keep bitmap per document, compressed so that runs of kept lines take no space.
4. Only documents that lose a line are shuffled to join with their bitmap.

A null or empty text counts as one empty line and is returned unchanged. Rows with the same
``doc_id``, including duplicate rows, form one document and are not deduplicated against each other.
Null ids form one document that sorts last. Texts and lines are never truncated, other columns don't
affect the result, and empty input produces empty output.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    asc_nulls_last,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    equal_null,
    first,
    flatten,
    get,
    getbit,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyloom.functions.text import with_pushdown_barrier
from tallyloom.llm.bloom import build_bloom_filter
from tallyloom.llm.corpus import let, stored, text_or_empty
from tallyloom.operators.joins import null_safe_join
from tallyloom.session import get_shuffle_partitions

MIN_CHARS = 10

_HASH_COLUMNS = ["high", "low"]
_DOCUMENT_KEYS = ["doc_id", "fingerprint"]
_WORD_SHIFT = 6
_BIT_MASK = (1 << _WORD_SHIFT) - 1
_ALL_KEPT_MASK = -1
_SALTS_PER_TASK = 4
_SAMPLES_PER_SALT = 32


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving every row and all other columns."""
    cleaned = _apply_bitmaps(docs, stored(build_keep_bitmaps(docs, min_chars)))
    return cleaned.withColumn("row", col("row").withField("text", col("text"))).select(
        "row.*"
    )


def build_line_report(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return each document's ``n_lines``, ``n_dropped`` and deduplicated ``text``."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return _apply_bitmaps(texts, stored(build_keep_bitmaps(docs, min_chars))).select(
        "row.doc_id",
        size(_lines(col("row.text"))).cast("long").alias("n_lines"),
        "n_dropped",
        "text",
    )


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the ``keep`` bitmap and ``n_dropped`` for each document with duplicate lines.

    Documents are keyed by ``doc_id`` and the ``fingerprint`` of their text. Line ``i`` maps to bit
    ``i % 64`` of word ``i div 64``. Only words with a cleared bit are stored, each as the number of
    all-ones words to ``skip`` before it and its ``bits``. All lines after the last word are kept.
    """
    bit_index = col("position").bitwiseAND(_BIT_MASK)
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
    words = (
        _find_duplicate_lines(stored(_hash_lines(docs, min_chars)))
        .groupBy(*_DOCUMENT_KEYS, shiftright("position", _WORD_SHIFT).alias("word"))
        .agg(bit_or(bit).alias("dropped"))
    )
    sorted_words = sort_array(collect_list(struct("word", "dropped")))
    return words.groupBy(*_DOCUMENT_KEYS).agg(
        let(sorted_words, _compress_bitmap).alias("keep"),
        F.sum(bit_count("dropped")).alias("n_dropped"),
    )


def _lines(text: Column) -> Column:
    return split(text, "\n")


def _fingerprint() -> Column:
    return xxhash64("doc_id", text_or_empty()).alias("fingerprint")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    line = col("line")
    # ``lower`` is much faster, but also changes non-ASCII letters, so use it only on ASCII lines.
    key = when(length(line) == octet_length(line), lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    hash_cols = (xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return (
        docs.select("doc_id", _fingerprint(), "text")
        .select(
            *_DOCUMENT_KEYS, posexplode(_lines(col("text"))).alias("position", "line")
        )
        .filter(octet_length(line) >= min_chars)
        .withColumn("line", with_pushdown_barrier(btrim(line, lit(whitespace))))
        .filter(length(line) >= min_chars)
        .select(*_DOCUMENT_KEYS, "position", key.alias("key"))
        .select(*hash_cols, *_DOCUMENT_KEYS, "position")
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose hash first occurs in another document."""
    n_partitions = get_shuffle_partitions(lines.sparkSession)
    partition_cols = [*_HASH_COLUMNS, "slice"]
    order_cols = [asc_nulls_last("doc_id"), "position"]
    first_doc_id = first("doc_id").over(
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lines.join(
            broadcast(_find_hot_hashes(lines, n_partitions)), _HASH_COLUMNS, "left"
        )
        .withColumn("slice", pmod(xxhash64("fingerprint", "position"), "slices"))
        .repartitionByRange(n_partitions, *partition_cols)
        .sortWithinPartitions(*partition_cols, *order_cols)
        .withColumn("owner", coalesce("owner", first_doc_id))
        .filter(~equal_null("doc_id", "owner"))
    )


def _find_hot_hashes(lines: DataFrame, n_partitions: int) -> DataFrame:
    """Return the ``owner`` and salt count (``slices``) of each hash that would skew a partition.

    At most a few hashes per partition are returned. Owners are exact and are aggregated map-side.
    """
    total_salts = _SALTS_PER_TASK * n_partitions
    sample_fraction = min(1.0, total_salts * _SAMPLES_PER_SALT / max(lines.count(), 1))
    hot_hashes = (
        lines.sample(sample_fraction, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .agg(ceil(count("*") / _SAMPLES_PER_SALT).alias("slices"))
        .filter(col("slices") > 1)
        .orderBy(desc("slices"), *_HASH_COLUMNS)
        .limit(total_salts)
    )
    lines_by_hash = lines.join(broadcast(hot_hashes), _HASH_COLUMNS).groupBy(
        *_HASH_COLUMNS, "slices"
    )
    return stored(lines_by_hash.agg(F.min("doc_id").alias("owner")))


def _compress_bitmap(words: Column) -> Column:
    def encode_entry(entry: Column, index: Column) -> Column:
        previous_word = coalesce(get(words, index - 1).word, lit(-1))
        return struct(
            (entry.word - previous_word - 1).alias("skip"),
            bitwise_not(entry.dropped).alias("bits"),
        )

    return transform(words, encode_entry)


def _decompress_bitmap(bitmap: Column) -> Column:
    all_kept = lit(_ALL_KEPT_MASK).cast("long")
    runs = transform(
        bitmap, lambda run: array_append(array_repeat(all_kept, run.skip), run.bits)
    )
    return flatten(runs)


def _apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input ``row`` with its ``n_dropped`` and its ``text`` filtered by its bitmap."""
    candidates, unaffected = build_bloom_filter(bitmaps, col("fingerprint")).split(
        docs, _fingerprint()
    )
    row = struct("*").alias("row")
    text = col("row.text")
    zero = lit(0).cast("long")

    def filter_lines(words: Column) -> Column:
        def is_kept(_: Column, index: Column) -> Column:
            word = coalesce(
                get(words, shiftright(index, _WORD_SHIFT)), lit(_ALL_KEPT_MASK)
            )
            return getbit(word, index.bitwiseAND(_BIT_MASK)) == 1

        return array_join(F.filter(_lines(text), is_kept), "\n")

    joined = null_safe_join(
        candidates.select(row, "doc_id", _fingerprint()),
        bitmaps,
        _DOCUMENT_KEYS,
        "left",
    )
    deduplicated_text = when(isnull("keep"), text).otherwise(
        let(_decompress_bitmap(col("keep")), filter_lines)
    )
    passthrough = unaffected.select(row, zero.alias("n_dropped"), "text")
    return passthrough.union(
        joined.select("row", coalesce("n_dropped", zero), deduplicated_text)
    )
