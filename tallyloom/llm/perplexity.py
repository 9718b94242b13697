"""Perplexity scoring and filtering of documents with a sharded n-gram model.

The model is sharded by the last two words of each n-gram, so one request covers a trigram and its
bigram. Each bundle of documents sends one packed message to each shard, where it is joined with
the shard's weights; the partial sums are then aggregated per document. A size-bounded bitmap of the
model's bigrams filters out most non-matching n-grams before the shuffle. To avoid skew from hot
bigrams, every shard is replicated and the scan tasks are spread across the replicas. An n-gram
containing a word with no id is sharded and looked up by its own hash. Shards are processed in a
few waves, each of which rescans the documents and releases its shuffle data before the next.

Every row is scored on its full text regardless of its id, and duplicate rows each count towards
their language's quantile. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    sequence,
    when,
    xxhash64,
)

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    pack,
    run_start_mask,
    sum_lists,
    unpack,
)
from tallyloom.llm.corpus import Batches, Columns, map_batches, stored, text_or_empty
from tallyloom.llm.gram_tables import (
    ID_MASK,
    MESSAGE_SCHEMA,
    WORD_SHIFT,
    Messages,
    iter_bundles,
    sort_by_key,
    partition_by_route,
    is_in_wave,
    pack_table,
    hash_last_bigram,
    shuffle_and_map_routes,
    unpacked,
    split_into_waves,
)
from tallyloom.llm.kneser_ney import (
    UNITS,
    HashedModel,
    Model,
    compute_ngram_keys,
    extract_trigrams,
)
from tallyloom.operators.joins import null_safe_join, union_all
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import passing_tables

_MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_GRAM = 8
_FILTER_SLICE_BITS = 1 << 22
_LEVELS_PER_NAT = 1000
# Bundle ids are even. A bundle's document table is tagged with its id, its requests with id + 1.
_WEIGHTS_TAG = -1


def score(docs: DataFrame, model: Model, ngrams_per_shard: int = 500_000) -> DataFrame:
    """Return each document's ``lang``, ``n_words`` and ``perplexity``, including its end token.

    A null or empty text is scored on the end token alone. Each task loads about
    ``ngrams_per_shard`` n-grams.
    """
    spark = docs.sparkSession
    num_shards = model.shards * max(
        1, round(model.size / model.shards / ngrams_per_shard)
    )
    # Each replica is a full copy of the model, so limit lookup tasks to the number of scan tasks.
    num_tasks = max(1, min(get_shuffle_partitions(spark), docs.rdd.getNumPartitions()))
    num_replicas = max(1, num_tasks // num_shards)
    # Duplicate rows share a key. Their weights and tokens scale equally, so the ratio is unchanged.
    keyed = docs.select("doc_id", "lang", text_or_empty().alias("text"))
    keyed = keyed.withColumn("key", xxhash64("doc_id", "text"))
    # Responses identify documents by index in a bundle, so task retries must build the same bundles.
    texts = keyed.select("key", "text").sortWithinPartitions("key")

    bitmap = _build_bigram_filter(
        model.blocks, min(model.size * _FILTER_BITS_PER_GRAM, _MAX_FILTER_BITS)
    )
    broadcast_data = pd.Index(model.word_hashes), pack(model.word_weights, 4), bitmap
    shared = spark.sparkContext.broadcast(broadcast_data)
    partial_sums = []
    for wave in split_into_waves(num_shards):
        requests = _build_lookup_requests(
            texts, model, shared, num_shards, wave, num_replicas
        )
        messages = union_all(
            [requests, _build_shard_messages(model, num_shards, wave, num_replicas)]
        )
        responses = shuffle_and_map_routes(
            messages, len(wave) * num_replicas, _answer_lookup_requests, MESSAGE_SCHEMA
        )
        sums_schema = "key long, weight long, tokens long, copies long"
        partial_sums.append(
            stored(
                shuffle_and_map_routes(
                    responses, num_tasks, _sum_lookup_responses, sums_schema
                )
            )
        )
    shared.destroy()
    sums = (
        union_all(partial_sums)
        .groupBy("key")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "tokens", "copies")))
    )
    return null_safe_join(keyed.drop("text"), sums, ["key"]).select(
        "doc_id",
        "lang",
        expr("tokens div copies - 1").alias("n_words"),
        exp(-col("weight") / col("tokens") / UNITS).alias("perplexity"),
    )


def flag_by_perplexity(scores: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add the per-language perplexity ``quantile`` as ``threshold``, and a ``kept`` flag.

    The quantile is computed over documents with words and rounded up to a 0.1% bin, so ties are
    treated equally. The window runs over each language's histogram rather than its documents. A
    null language forms its own group. Documents with no words are never kept.
    """
    scores = stored(scores)
    has_words = col("n_words") > 0
    binned = scores.withColumn("level", ceil(log("perplexity") * _LEVELS_PER_NAT))
    lang_window = Window.partitionBy("lang")
    cumulative_docs = F.sum("docs").over(lang_window.orderBy("level"))
    thresholds = (
        binned.groupBy("lang", "level")
        .agg(count_if(has_words).alias("docs"))
        .withColumn(
            "enough", cumulative_docs >= quantile * F.sum("docs").over(lang_window)
        )
        .withColumn("limit", F.min(when(col("enough"), col("level"))).over(lang_window))
    )
    return null_safe_join(binned, thresholds, ["lang", "level"]).select(
        *scores.columns,
        exp(col("limit") / _LEVELS_PER_NAT).alias("threshold"),
        (has_words & (col("level") <= col("limit"))).alias("kept"),
    )


def _build_bigram_filter(blocks: DataFrame, num_bits: int) -> np.ndarray:
    """Build a bitmap with a bit set for the last two words of every n-gram."""
    num_slices = max(1, -(-num_bits // _FILTER_SLICE_BITS))

    def emit_bit_offsets(batches: Batches) -> Iterator[Columns]:
        for ngrams, _ in unpacked(batches):
            hashes = hash_last_bigram(ngrams)
            set_bits = np.sort(
                hashes[run_start_mask(hashes)] % (num_slices * _FILTER_SLICE_BITS)
            )
            routes, offsets = np.divmod(
                set_bits[run_start_mask(set_bits)], _FILTER_SLICE_BITS
            )
            yield partition_by_route(offsets[np.newaxis], routes)

    def build_slice(route: int, messages: Messages) -> Iterator[Columns]:
        is_set = np.zeros(_FILTER_SLICE_BITS, bool)
        for _, (offsets,) in messages:
            is_set[offsets] = True
        yield [route], [np.packbits(is_set, bitorder="little").tobytes()]

    slices = shuffle_and_map_routes(
        map_batches(blocks, emit_bit_offsets, MESSAGE_SCHEMA),
        num_slices,
        build_slice,
        "at long, bits binary",
    )
    bitmap = np.zeros((num_slices, _FILTER_SLICE_BITS // 8), np.uint8)
    with passing_tables(blocks.sparkSession):
        for slice_index, slice_bytes in stored(slices).collect():
            bitmap[slice_index] = np.frombuffer(slice_bytes, np.uint8)
    return bitmap.ravel()


def _build_shard_messages(
    model: Model, num_shards: int, wave: range, num_replicas: int
) -> DataFrame:
    """Build messages with the n-grams and weights of the wave's shards, one copy per replica."""

    def reshard(batches: Batches) -> Iterator[Columns]:
        for table in unpacked(batches):
            shard_ids = hash_last_bigram(table[0]) % num_shards
            in_wave = is_in_wave(shard_ids, wave)
            yield partition_by_route(
                table.compress(in_wave, axis=1), shard_ids[in_wave]
            )

    blocks = (
        model.blocks
        if num_shards == model.shards
        else map_batches(model.blocks, reshard, MESSAGE_SCHEMA)
    )
    routes = sequence(
        col("route") * num_replicas, col("route") * num_replicas + (num_replicas - 1)
    )
    return blocks.where(col("route").between(wave[0], wave[-1])).select(
        explode(routes).alias("route"), lit(_WEIGHTS_TAG).alias("tag"), "packed"
    )


def _build_lookup_requests(
    texts: DataFrame,
    model: Model,
    shared: Broadcast,
    num_shards: int,
    wave: range,
    num_replicas: int,
) -> DataFrame:
    """Build each bundle's document table and its lookup requests of (n-gram, document index).

    In the first wave, the document tables also carry the unigram weights and token counts.
    """
    start_weight = model.start_weight
    hash_kind = model.hash_kind
    is_hashed = isinstance(model, HashedModel)

    def extract_ngrams(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
        vocabulary, packed_weights, bitmap = shared.value
        word_weights = unpack(packed_weights, 4) if 0 in wave else None
        for batch in batches:
            encoded_trigrams, offsets = extract_trigrams(
                batch["text"], vocabulary, hash_kind
            )
            keys = batch["key"].to_numpy()
            token_counts = np.diff(offsets)
            doc_table = np.vstack([keys, np.zeros((3, len(keys)), np.int64)])
            if 0 in wave:
                unigram_sums = sum_lists(
                    word_weights[encoded_trigrams[0] >> WORD_SHIFT], offsets
                )
                doc_table[1:] = (
                    start_weight + unigram_sums,
                    token_counts,
                    np.ones_like(keys),
                )
            ngrams, ends = _select_candidate_keys(
                encoded_trigrams, offsets, bitmap, is_hashed
            )
            in_wave = is_in_wave(hash_last_bigram(ngrams) % num_shards, wave)
            yield ngrams[in_wave], np.repeat(np.arange(len(keys)), token_counts)[
                ends[in_wave]
            ], doc_table

    def emit_requests(batches: Batches) -> Iterator[Columns]:
        replica = TaskContext.get().partitionId() % num_replicas
        for bundle in iter_bundles(
            extract_ngrams(batches), lambda arrays: sum(map(np.size, arrays))
        ):
            ngrams, batch_doc_indices, doc_tables = zip(*bundle)
            batch_offsets = lengths_to_offsets(
                [doc_table.shape[1] for doc_table in doc_tables]
            )
            doc_indices = np.concatenate(
                [
                    indices + offset
                    for indices, offset in zip(batch_doc_indices, batch_offsets)
                ]
            )
            requests, doc_table = np.stack(
                [np.concatenate(ngrams), doc_indices]
            ), np.hstack(doc_tables)
            tag = xxhash.xxh3_64_intdigest(doc_table[0].tobytes()) >> 2 << 1
            doc_table = np.vstack([np.arange(batch_offsets[-1]), doc_table])
            yield [wave[tag // 2 % len(wave)] * num_replicas + replica], [tag], [
                pack_table(doc_table)
            ]
            yield partition_by_route(
                requests,
                hash_last_bigram(requests[0]) % num_shards * num_replicas + replica,
                tag + 1,
            )

    return map_batches(texts, emit_requests, MESSAGE_SCHEMA)


def _select_candidate_keys(
    encoded_trigrams: np.ndarray,
    offsets: np.ndarray,
    bitmap: np.ndarray,
    is_hashed: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys that pass the bitmap filter and the index of each one's last token."""

    def might_contain(ngrams: np.ndarray) -> np.ndarray:
        bits = hash_last_bigram(ngrams) % (8 * len(bitmap))
        return (bitmap.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1).view(bool)

    trigrams = (
        compute_ngram_keys(encoded_trigrams) if is_hashed else encoded_trigrams[0]
    )
    bigrams = (
        compute_ngram_keys(encoded_trigrams, 2) if is_hashed else trigrams & ~ID_MASK
    )
    bigram_hit = might_contain(bigrams)
    # A trigram can only be in the model if the preceding bigram is; otherwise request just its bigram.
    context_hit = np.roll(bigram_hit, 1)
    context_hit[offsets[:-1]] = True
    ends = [np.flatnonzero(bigram_hit)]
    ngrams = [np.where(context_hit & (trigrams > 0), trigrams, bigrams)[ends[0]]]
    if is_hashed:
        for keys in (
            compute_ngram_keys(encoded_trigrams, 1),
            trigrams * (context_hit & bigram_hit),
        ):
            hashed_indices = np.flatnonzero(keys < 0)
            ends.append(hashed_indices[might_contain(keys[hashed_indices])])
            ngrams.append(keys[ends[-1]])
    return np.concatenate(ngrams), np.concatenate(ends)


def _answer_lookup_requests(_: int, messages: Messages) -> Iterator[Columns]:
    """Load a shard from the leading weight messages, then emit per-document sums for each bundle."""
    # Key 0 is a sentinel that matches no n-gram, so binary search works even on an empty shard.
    shard_keys, weights = np.zeros((2, 1), np.int64)

    def lookup_weights(ngrams: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(shard_keys, ngrams), len(shard_keys) - 1)
        return weights[indices] * (shard_keys[indices] == ngrams)

    for has_weights, group in groupby(
        messages, lambda message: message[0] == _WEIGHTS_TAG
    ):
        if has_weights:
            shard_keys, weights = sort_by_key(np.hstack([table for _, table in group]))
            continue
        for tag, table in group:
            bundle_id, is_request = divmod(tag, 2)
            if is_request:
                ngrams, doc_indices = table
                bigrams = ngrams & ~ID_MASK
                ngram_weights = lookup_weights(ngrams) + lookup_weights(bigrams) * (
                    (ngrams > 0) & (ngrams != bigrams)
                )
                sums = np.zeros(doc_indices.max() + 1, np.int64)
                np.add.at(sums, doc_indices, ngram_weights)
                table = np.stack([np.flatnonzero(sums), sums[sums != 0]])
            yield [bundle_id], [is_request], [pack_table(table)]


def _sum_lookup_responses(_: int, messages: Messages) -> Iterator[Columns]:
    """Add all responses to a bundle's document table. Bundles of identical rows are merged."""
    doc_table = next(messages)[1]
    for is_response, table in messages:
        if is_response:
            doc_table[2, table[0]] += table[1]
        else:
            doc_table[2:] += table[2:]
    yield doc_table[1:]
