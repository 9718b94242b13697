"""Train an interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

Each text is one word sequence, padded with two start tokens and an end token. An n-gram is encoded
as four longs: its packed word ids (see ``gram_tables``), then the 64-bit hash of each word that has
no id, predicted word first. Its key is the packed ids if every word has an id, and otherwise a
negative hash of all four longs.

The model is stored in additive form. An n-gram's ``weight`` is its gain over the back-off log
probability of its last word, plus the log of its back-off factor as the context of the next word.
A text's log probability is then the sum of the weights of all its n-grams, with unseen n-grams
contributing zero, so any partition of the model can be scored independently.

Trigrams are first sharded and counted by their first two words, which gives the per-context totals.
They are then reshuffled by their last two words, which gives the bigram counts. Each shard joins
them with the per-word totals and computes the weights.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from tallyloom.llm.arrays import fingerprint_words, hash_words, mix_bits, split_words
from tallyloom.llm.corpus import Batches, Columns, map_batches, stored, text_or_empty
from tallyloom.llm.gram_tables import (
    ID_BITS,
    MESSAGE_SCHEMA,
    WORD_SHIFT,
    Messages,
    batches_to_tables,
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
from tallyloom.operators.joins import union_all
from tallyloom.sources.scratch import passing_tables

# Fixed-point units per nat. Weights are integers so that sums don't depend on summation order.
UNITS = 1 << 20

_START, _END, _UNKNOWN, _FIRST_WORD = 1, 2, 3, 4
MAX_WORDS = (1 << ID_BITS) - _FIRST_WORD
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SHARD_TOKENS = 500_000
_OWN_WORDS, _USED_WORDS, _TRIGRAMS, _BACK_OFFS = range(4)


class VocabularyOverflowError(ValueError):
    """Raised when the vocabulary has more words than there are available ids."""


@dataclass(frozen=True)
class Model:
    """A trigram model: packed ``blocks`` of bigram and trigram weights, plus in-memory arrays.

    The arrays are bounded in size and hold the word hashes in id order and each id's unigram weight.
    The blocks hold ``size`` n-grams in total; each belongs to one ``route`` out of ``shards``.
    """

    blocks: DataFrame
    size: int
    shards: int
    word_hashes: np.ndarray
    word_weights: np.ndarray
    # Models saved with a ``hash`` column identify their words with ``hash_words``.
    hash_kind: str = "fingerprint"

    @property
    def grams(self) -> DataFrame:
        """The unpacked blocks, with one row per n-gram: its key (``gram``) and ``weight``."""
        return map_batches(self.blocks, unpacked, "gram long, weight long")

    @property
    def start_weight(self) -> int:
        """The weight of the start token, which is the initial score of every text."""
        return int(self.word_weights[_START])

    def save(self, folder: str) -> None:
        """Write the model to a new folder, so that it outlives the session's scratch tables."""
        hashes = np.pad(self.word_hashes, (_FIRST_WORD, 0))
        words = {
            "id": range(len(hashes)),
            self.hash_kind: hashes,
            "weight": self.word_weights,
        }
        self.grams.write.parquet(f"{folder}/grams")
        self.blocks.sparkSession.createDataFrame(pa.table(words)).write.parquet(
            f"{folder}/words"
        )

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Model:
        """Load a saved model from ``folder``."""
        words = spark.read.parquet(f"{folder}/words").toArrow().sort_by("id")
        hash_kind = "hash" if "hash" in words.column_names else "fingerprint"
        hashes = words[hash_kind].to_numpy()
        weights = words["weight"].to_numpy()
        ngrams = spark.read.parquet(f"{folder}/grams").select("gram", "weight")
        n_ngrams, n_hashed = ngrams.agg(F.count("*"), count_if(col("gram") < 0)).first()
        n_shards = n_ngrams // _SHARD_TOKENS + 1

        def pack_blocks(batches: Batches) -> Iterator[Columns]:
            return (
                partition_by_route(table, hash_last_bigram(table[0]) % n_shards)
                for table in batches_to_tables(batches)
            )

        blocks = map_batches(ngrams, pack_blocks, MESSAGE_SCHEMA).drop("tag")
        model_cls = HashedModel if n_hashed else Model
        return model_cls(
            blocks, n_ngrams, n_shards, hashes[_FIRST_WORD:], weights, hash_kind
        )


class HashedModel(Model):
    """A model whose vocabulary exceeds the id space, so only the most frequent words have ids.

    Any other word's weight is the unknown-word weight plus its unigram weight in the blocks.
    """


@dataclass(frozen=True)
class _SmoothingParams:
    """The discounts per order, the total unigram count, and the uniform mass added per unigram."""

    amounts: Mapping[int, tuple[float, ...]]
    total: int
    floor: float

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts - np.array([0, *self.amounts[order]])[np.minimum(counts, 3)]

    def freed(self, order: int, count_classes: np.ndarray) -> np.ndarray:
        """Return each context's discounted mass, given its number of n-grams of count 1, 2 and 3+."""
        return sum(
            discount * size
            for discount, size in zip(self.amounts[order], count_classes)
        )

    def unigram(self, continuation_counts: np.ndarray) -> np.ndarray:
        """Return continuation probabilities interpolated with a uniform distribution."""
        return (self.discounted(1, continuation_counts) + self.floor) / self.total


def train_with_hash_fallback(reference_docs: DataFrame) -> Model:
    """Train on the full vocabulary, returning a ``HashedModel`` if it exceeds the id space."""
    return _train(reference_docs, None, may_hash=True)


def train(reference_docs: DataFrame, max_words: int | None = None) -> Model:
    """Train a model on the ``text`` of all rows, including duplicate rows.

    The vocabulary is every word, or the most frequent words that fit within ``max_words``; exceeding
    ``MAX_WORDS`` raises an error. Out-of-vocabulary words share one id that is never counted, so
    they always get the lowest probability. With no training text, the model is uniform.
    """
    return _train(reference_docs, max_words, may_hash=False)


def extract_trigrams(
    texts: pa.Array, vocabulary: pd.Index, hash_kind: str = "fingerprint"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded trigram ending at each word and end token, and each text's offset."""
    if hash_kind == "fingerprint":
        hashes, offsets = fingerprint_words(texts)
    else:
        words, offsets = split_words(texts)
        hashes = hash_words(words)
    hashes = np.insert(hashes.view(np.int64), offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    ids = vocabulary.get_indexer(hashes) + _FIRST_WORD
    ids[offsets[1:] - 1] = _END

    trigrams = np.empty((4, len(ids)), np.int64)
    trigrams[0] = shifted_ids = ids << WORD_SHIFT
    trigrams[1] = hashes * (ids == _UNKNOWN)
    for row, shift in ((2, ID_BITS), (3, 0)):
        shifted_ids = np.roll(shifted_ids, 1) >> ID_BITS
        shifted_ids[offsets[:-1]] = _START << shift
        trigrams[0] |= shifted_ids
        trigrams[row, 1:] = trigrams[row - 1, :-1]
        trigrams[row, offsets[:-1]] = 0
    return trigrams, offsets


def compute_ngram_keys(ngrams: np.ndarray, order: int = 3) -> np.ndarray:
    """Return the key of each encoded n-gram, using only its last ``order`` words."""
    keys = ngrams[0] & -1 << ID_BITS * (3 - order)
    hashed_idx = np.flatnonzero(np.bitwise_or.reduce(ngrams[1 : order + 1]) != 0)
    hashes = np.zeros(len(hashed_idx), np.uint64)
    for row in _ngram_suffixes(ngrams.take(hashed_idx, axis=1), order).view(np.uint64):
        hashes = mix_bits(hashes + row)
    keys[hashed_idx] = ~(hashes >> 1).view(np.int64)
    return keys


def discounts(frequencies: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the count-of-counts.

    Falls back to fixed discounts when sparse data leaves the estimates undefined or out of range.
    """
    n = [frequencies.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _train(reference_docs: DataFrame, max_words: int | None, may_hash: bool) -> Model:
    with passing_tables(reference_docs.sparkSession) as retain_blocks:
        with passing_tables(reference_docs.sparkSession) as retain_counts:
            texts = stored(reference_docs.select(text_or_empty().alias("text")))
            word_hashes, n_words, n_tokens = _build_vocabulary(
                texts, max_words, may_hash
            )
            is_hashed = n_words > len(word_hashes)
            n_shards = n_tokens // _SHARD_TOKENS + 1
            trigrams = retain_counts(
                _count_trigrams(texts, word_hashes, is_hashed, n_shards)
            )

        word_totals = stored(_compute_word_totals(trigrams, n_shards))
        smoothing = _estimate_smoothing(trigrams, word_totals, n_words)
        word_weights = _collect_weights_by_id(
            word_totals, smoothing, _FIRST_WORD + len(word_hashes)
        )
        blocks = union_all(
            retain_blocks(
                stored(
                    _compute_weight_blocks(
                        trigrams, word_totals, smoothing, n_shards, wave
                    )
                )
            )
            for wave in split_into_waves(n_shards)
        )
    n_ngrams = blocks.agg(F.sum("size")).first()[0] or 0
    model_cls = HashedModel if is_hashed else Model
    return model_cls(blocks.drop("size"), n_ngrams, n_shards, word_hashes, word_weights)


def _build_vocabulary(
    texts: DataFrame, max_words: int | None, may_hash: bool
) -> tuple[np.ndarray, int, int]:
    """Return the hashes of the words that get ids, the vocabulary size, and the token count.

    Hashes are sorted by descending frequency. Words with equal counts are kept or dropped together.
    """

    def count_words(batches: Batches) -> Iterator[Columns]:
        for hashes in iter_bundles(
            fingerprint_words(batch["text"])[0] for batch in batches
        ):
            yield np.unique(np.concatenate(hashes).view(np.int64), return_counts=True)

    partial_counts = map_batches(texts, count_words, "gram long, count long")
    word_counts = stored(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    histogram = sorted(
        word_counts.groupBy(col("count").alias("seen")).count().collect(), reverse=True
    )
    cumulative_sizes = accumulate(size for _, size in histogram)
    allowed_sizes = [
        size for size in cumulative_sizes if max_words is None or size <= max_words
    ]
    n_words = max(allowed_sizes, default=0)
    if n_words > MAX_WORDS and not may_hash:
        raise VocabularyOverflowError(
            f"A model holds {MAX_WORDS} words, not {n_words}; pass max_words"
        )
    n_bins_with_ids = sum(size <= MAX_WORDS for size in allowed_sizes)
    count_cutoff = next((count for count, _ in histogram[n_bins_with_ids:]), 0)
    frequent_words = word_counts.where(col("count") > count_cutoff).toArrow()
    hashes = frequent_words.sort_by([("count", "descending"), ("gram", "ascending")])[
        "gram"
    ].to_numpy()
    return hashes, n_words, sum(count * size for count, size in histogram)


def _count_trigrams(
    texts: DataFrame, word_hashes: np.ndarray, is_hashed: bool, n_shards: int
) -> DataFrame:
    """Return one row per context shard, with its trigram counts and count-of-counts for 1 to 4."""
    broadcast_hashes = texts.sparkSession.sparkContext.broadcast(word_hashes)

    def emit_partial_counts(batches: Batches) -> Iterator[Columns]:
        vocabulary = pd.Index(broadcast_hashes.value)
        tables = (extract_trigrams(batch["text"], vocabulary)[0] for batch in batches)
        for ngrams in map(np.hstack, iter_bundles(tables)):
            if not is_hashed and ngrams[1].any():
                ngrams = ngrams.compress(~ngrams[1:].any(axis=0), axis=1)
            trigram_counts = _aggregate_ngram_counts(ngrams, np.ones_like(ngrams[0]))
            yield partition_by_route(
                trigram_counts,
                hash_last_bigram(_context_keys(trigram_counts)) % n_shards,
            )

    def merge_counts(_: int, messages: Messages) -> Iterator[Columns]:
        trigram_counts = _merge_ngram_counts(messages)
        yield [pack_table(trigram_counts)], [_count_of_counts(trigram_counts[4])]

    messages = map_batches(texts, emit_partial_counts, MESSAGE_SCHEMA)
    trigrams = stored(
        shuffle_and_map_routes(
            messages, n_shards, merge_counts, "packed binary, figures array<long>"
        )
    )
    broadcast_hashes.destroy()
    return trigrams


def _compute_word_totals(trigrams: DataFrame, n_shards: int) -> DataFrame:
    """Build messages for each shard with the totals of the words it owns and the words it uses.

    A word's totals are its continuation count and the context statistics of the bigrams it starts.
    Messages for owned words also carry the ``figures`` that ``_estimate_smoothing`` sums.
    """

    def emit_bigrams(batches: Batches) -> Iterator[Columns]:
        for trigram_counts in unpacked(batches):
            bigrams = _compute_continuation_counts(trigram_counts)
            yield partition_by_route(
                bigrams, hash_last_bigram(compute_ngram_keys(bigrams)) % n_shards
            )

    def emit_partial_totals(shard: int, messages: Messages) -> Iterator[Columns]:
        bigrams = _merge_ngram_counts(messages)
        keys = np.concatenate([compute_ngram_keys(bigrams, 1), _context_keys(bigrams)])
        counts = np.concatenate([np.zeros_like(bigrams[4]), bigrams[4]])
        word_keys, _, sums = _sum_by_key(
            keys, counts == 0, *_tallies(counts), counts == 3, counts == 4
        )
        yield partition_by_route(
            np.vstack([word_keys, sums]), hash_last_bigram(word_keys) % n_shards, shard
        )

    def merge_totals(shard: int, messages: Messages) -> Iterator[Columns]:
        source_shards, tables = zip(*messages)
        partial_totals = np.hstack(tables)
        word_keys, group_idx, sums = _sum_by_key(*partial_totals)
        # A shard only needs totals for the bigram positions in which it has seen the word.
        needed_totals = sums[:5].take(group_idx, axis=1) * (
            partial_totals[[1, 2, 2, 2, 2]] > 0
        )
        routes = np.repeat(source_shards, [table.shape[1] for table in tables])
        yield *partition_by_route(
            np.vstack([partial_totals[0], needed_totals]), routes, _USED_WORDS
        ), [None] * len(source_shards)

        n_bigrams, _, n1, n2, _, n3, n4 = sums.sum(axis=1)
        stats = [
            n_bigrams,
            np.sum(sums[0] > 2),
            *_count_of_counts(sums[0]),
            n1,
            n2,
            n3,
            n4,
        ]
        yield [shard], [_OWN_WORDS], [pack_table(np.vstack([word_keys, sums[:5]]))], [
            stats
        ]

    partials = shuffle_and_map_routes(
        map_batches(trigrams, emit_bigrams, MESSAGE_SCHEMA),
        n_shards,
        emit_partial_totals,
        MESSAGE_SCHEMA,
    )
    return shuffle_and_map_routes(
        partials, n_shards, merge_totals, f"{MESSAGE_SCHEMA}, figures array<long>"
    )


def _estimate_smoothing(
    trigrams: DataFrame, words: DataFrame, n_words: int
) -> _SmoothingParams:
    def sum_stats(df: DataFrame, n_stats: int) -> tuple[int, ...]:
        sums = (zeroifnull(F.sum(col("figures")[i])) for i in range(n_stats))
        return tuple(df.agg(*sums).first())

    total, n3_plus, *lower_order = sum_stats(words, 10)
    frequencies = {1: lower_order[:4], 2: lower_order[4:], 3: sum_stats(trigrams, 4)}
    discounts_by_order = {
        order: discounts(dict(enumerate(counts, 1)))
        for order, counts in frequencies.items()
    }
    discounted_mass = sum(
        discount * size
        for discount, size in zip(discounts_by_order[1], (*lower_order[:2], n3_plus))
    )
    # Add 2 because the end token and the unknown word can also be predicted.
    return _SmoothingParams(
        discounts_by_order, total or 1, (discounted_mass or 1) / (n_words + 2)
    )


def _collect_weights_by_id(
    words: DataFrame, smoothing: _SmoothingParams, ids: int
) -> np.ndarray:
    def compute_weights(batches: Batches) -> Iterator[Columns]:
        for totals in unpacked(batches):
            yield _compute_unigram_weights(totals[:, totals[0] > 0], smoothing)

    owned_words = words.where(col("tag") == _OWN_WORDS)
    keys, weights = (
        map_batches(owned_words, compute_weights, "gram long, weight long")
        .toArrow()
        .columns
    )
    weights_by_id = np.full(ids, _to_fixed_point_log(smoothing.unigram(0)))
    weights_by_id[keys.to_numpy() >> WORD_SHIFT] = weights.to_numpy()
    return weights_by_id


def _compute_weight_blocks(
    trigrams: DataFrame,
    words: DataFrame,
    smoothing: _SmoothingParams,
    n_shards: int,
    wave: range,
) -> DataFrame:
    """Return the packed weight blocks computed by the shards in ``wave``."""

    def emit_trigrams(batches: Batches) -> Iterator[Columns]:
        for trigram_counts in unpacked(batches):
            contexts, group_idx, context_stats = _sum_by_key(
                _context_keys(trigram_counts), *_tallies(trigram_counts[4])
            )
            shard = hash_last_bigram(compute_ngram_keys(trigram_counts, 2)) % n_shards
            in_wave = np.flatnonzero(is_in_wave(shard, wave))
            table = np.vstack(
                [
                    trigram_counts.take(in_wave, axis=1),
                    context_stats[1:].take(group_idx[in_wave], axis=1),
                ]
            )
            yield partition_by_route(table, shard[in_wave], _TRIGRAMS)

            shard = hash_last_bigram(contexts) % n_shards
            in_wave = is_in_wave(shard, wave)
            backoff_weights = _to_fixed_point_log(
                smoothing.freed(3, context_stats[1:, in_wave])
                / context_stats[0, in_wave]
            )
            yield partition_by_route(
                np.stack([contexts[in_wave], backoff_weights]),
                shard[in_wave],
                _BACK_OFFS,
            )

    def compute_shard_weights(_: int, messages: Messages) -> Iterator[Columns]:
        tables_by_tag = defaultdict(list)
        for tag, table in messages:
            tables_by_tag[tag].append(table)
        terms = [
            _compute_unigram_weights(owned[:, owned[0] < 0], smoothing)
            for owned in tables_by_tag[_OWN_WORDS]
        ]
        if _TRIGRAMS in tables_by_tag:
            trigram_counts, word_totals = (
                np.hstack(tables_by_tag.pop(tag)) for tag in (_TRIGRAMS, _USED_WORDS)
            )
            terms += _compute_backoff_gains(trigram_counts, word_totals, smoothing)
        keys, _, weights = _sum_by_key(*np.hstack(terms + tables_by_tag[_BACK_OFFS]))
        # A trigram with a hashed key is computed in its bigram's shard but may belong to any shard.
        target_shards = hash_last_bigram(keys) % n_shards
        routes, _, packed = partition_by_route(
            np.vstack([keys, weights]), target_shards
        )
        yield routes, np.bincount(target_shards)[routes], packed

    wave_words = words.where(col("route").between(wave[0], wave[-1])).drop("figures")
    messages = union_all(
        [map_batches(trigrams, emit_trigrams, MESSAGE_SCHEMA), wave_words]
    )
    return shuffle_and_map_routes(
        messages,
        len(wave),
        compute_shard_weights,
        "route long, size long, packed binary",
    )


def _compute_backoff_gains(
    trigrams: np.ndarray, words: np.ndarray, smoothing: _SmoothingParams
) -> list[np.ndarray]:
    """Return tables of log-probability gains over back-off for a shard's bigrams and trigrams.

    The rows after a trigram's count hold its context's number of trigrams of count 1, 2 and 3+.
    """
    words = sort_by_key(words)
    bigrams = _compute_continuation_counts(trigrams)
    continuation_counts = words[1][
        np.searchsorted(words[0], compute_ngram_keys(bigrams, 1))
    ]
    context_stats = words[2:].take(
        np.searchsorted(words[0], _context_keys(bigrams)), axis=1
    )
    backoff_mass = smoothing.freed(2, context_stats[1:]) * smoothing.unigram(
        continuation_counts
    )
    mass = smoothing.discounted(2, bigrams[4]) + backoff_mass
    bigram_gains = np.stack(
        [compute_ngram_keys(bigrams), _to_fixed_point_log(mass / backoff_mass)]
    )

    bigram_probs = (mass / context_stats[0])[
        np.searchsorted(bigram_gains[0], compute_ngram_keys(trigrams, 2))
    ]
    backoff_mass = smoothing.freed(3, trigrams[5:]) * bigram_probs
    mass = smoothing.discounted(3, trigrams[4]) + backoff_mass
    return [
        bigram_gains,
        np.stack(
            [compute_ngram_keys(trigrams), _to_fixed_point_log(mass / backoff_mass)]
        ),
    ]


def _compute_unigram_weights(
    totals: np.ndarray, smoothing: _SmoothingParams
) -> np.ndarray:
    """Return a table of unigram weights, relative to the unknown word for words without an id."""
    keys, continuation_counts, context_total, *count_classes = totals
    bigram_backoff, trigram_backoff = (
        _to_fixed_point_log(
            np.where(
                context_total,
                smoothing.freed(order, count_classes) / np.maximum(context_total, 1),
                1,
            )
        )
        for order in (2, 3)
    )
    log_probs = _to_fixed_point_log(smoothing.unigram(continuation_counts)) - (
        keys < 0
    ) * _to_fixed_point_log(smoothing.unigram(0))
    # The start token is never predicted, and any word that follows one start token follows two.
    return np.stack(
        [
            keys,
            bigram_backoff
            + np.where(keys == _START << WORD_SHIFT, trigram_backoff, log_probs),
        ]
    )


def _ngram_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return the encoding of each n-gram's last ``order`` words."""
    suffixes = ngrams[:4].copy()
    suffixes[0] &= -1 << ID_BITS * (3 - order)
    suffixes[order + 1 :] = 0
    return suffixes


def _context_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return the key of each n-gram's context (all but its last word)."""
    ids = (ngrams[0] & (1 << WORD_SHIFT) - 1) << ID_BITS
    return compute_ngram_keys(np.stack([ids, ngrams[2], ngrams[3], np.zeros_like(ids)]))


def _sum_by_key(
    keys: np.ndarray, *values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, each input's group index, and a row of sums per value array."""
    unique_keys, group_idx = np.unique(keys, return_inverse=True)
    return (
        unique_keys,
        group_idx,
        np.array([np.bincount(group_idx, row) for row in values], np.int64),
    )


def _tallies(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the values to sum per context: the counts, and indicators for counts 1, 2 and 3+."""
    return counts, counts == 1, counts == 2, counts > 2


def _count_of_counts(counts: np.ndarray) -> list[int]:
    """Return how many of the counts equal 1, 2, 3 and 4."""
    return [np.count_nonzero(counts == count) for count in range(1, 5)]


def _aggregate_ngram_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the distinct n-grams sorted by key, with their summed counts as a fifth row."""
    keys, group_idx, sums = _sum_by_key(compute_ngram_keys(ngrams), counts)
    representative_idx = np.empty_like(keys)
    representative_idx[group_idx] = np.arange(len(group_idx))
    return np.vstack([ngrams[:4].take(representative_idx, axis=1), sums])


def _merge_ngram_counts(messages: Messages) -> np.ndarray:
    """Merge partial n-gram counts incrementally, so frequent n-grams are held in memory once."""
    merged = np.zeros((5, 0), np.int64)
    for tables in iter_bundles(table for _, table in messages):
        merged = np.hstack([merged, *tables])
        merged = _aggregate_ngram_counts(merged, merged[4])
    return merged


def _compute_continuation_counts(trigrams: np.ndarray) -> np.ndarray:
    """Return bigram continuation counts, or raw counts after the start token (no word precedes it)."""
    is_after_start = trigrams[0] & (1 << WORD_SHIFT) - 1 == _START << ID_BITS | _START
    return _aggregate_ngram_counts(
        _ngram_suffixes(trigrams, 2), np.where(is_after_start, trigrams[4], 1)
    )


def _to_fixed_point_log(ratio: np.ndarray) -> np.ndarray:
    return np.rint(np.log(ratio) * UNITS).astype(np.int64)
