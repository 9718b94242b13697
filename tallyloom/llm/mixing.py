"""Sample sources to target weights and distribute the result across evenly mixed shards.

Each source's documents form a stream in seeded random order, which repeats until the source's
target is reached and is split into blocks of words. A tree of multivariate hypergeometric draws
divides the sources' exact block quotas among the shards, as a global shuffle of all blocks would.
Each shard then takes its own range of a permutation of every source's blocks, and shuffles locally.

Documents are never split, so a source misses its target by at most half a document. Documents with
no words are never sampled. A null source is treated as its own source, and duplicate rows count as
separate documents. The result depends on the rows and the seed, not on row order or partitioning.
Null ids are treated like any other id, extra columns don't affect the result, and empty input
produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyloom.llm.arrays import lengths_to_offsets
from tallyloom.llm.bloom import filter_of_repeats
from tallyloom.llm.corpus import (
    WORD_PATTERN,
    Batches,
    Columns,
    map_batches,
    create_broadcast_table,
    stored,
    text_or_empty,
)
from tallyloom.operators.joins import null_safe_join
from tallyloom.session import get_shuffle_partitions

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (0 if absent) or a function that returns
    the weights for the list of sources, sorted with nulls last. The total word budget is
    ``total_ratio`` times the corpus's word count, and no document is sampled more than
    ``max_epochs`` times. Shards hold about ``shard_words`` words, or fewer if needed to reach
    ``min_shards``. Having more than ``max_sources`` sources raises an error.
    """

    weights: Weights
    total_ratio: float = 1.0
    max_epochs: int = 2
    block_words: int = 4096
    shard_words: int = 1 << 25
    min_shards: int = 64
    max_sources: int = 100_000
    seed: int = 0


def build_mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``size`` in words, its source's ``source_size`` and ``target``, the
    words sampled from it (``taken``), the ``shards`` that hold its copies, and the copies' sort keys
    within those shards (``turns``)."""
    streams, copies, _ = _assign_shards(docs, config)
    placements = sort_array(collect_list(struct("shard", "turn")))
    assignments = copies.groupBy("row").agg(placements.alias("places"))
    shards, sort_keys = (
        coalesce(f"places.{name}", array()) for name in ("shard", "turn")
    )
    return streams.join(assignments, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * F.size(shards)).alias("taken"),
        "source",
        shards.alias("shards"),
        sort_keys.alias("turns"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled copy, with all input columns and one partition per shard.

    Rows with the same id, source and text are interchangeable, and only those rows are shuffled for
    deduplication. Any other text is shuffled once to join with its copies and once to their shards.
    """
    streams, copies, n_shards = _assign_shards(docs, config)
    join_keys = ["lot", "doc_id"]
    sort_key = col("lot")
    keyed_docs = docs.select(
        _random_sort_key(config.seed).alias("lot"),
        "doc_id",
        struct("*").alias("document"),
    )
    possible_duplicates, unique_docs = filter_of_repeats(streams, sort_key).split(
        keyed_docs, sort_key
    )
    return (
        null_safe_join(
            copies,
            unique_docs.union(possible_duplicates.dropDuplicates(join_keys)),
            join_keys,
        )
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("turn", "lot")
        .select("document.*")
    )


def allocate_with_caps(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Split ``total`` by weight, redistributing any excess over a cap among the remaining shares."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights can't be negative")
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        shares[i] = min(
            Fraction(caps[i]), total * positive_weights[i] / remaining_weight
        )
        total = total - shares[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return shares


def compute_shard_quotas(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to earlier shards and to ``shard`` itself.

    Each tree node seeds its own draw, so every shard can traverse its path independently.
    """
    low = 0
    high = n_shards
    offsets = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        left_size = int(quotas.sum()) * (middle - low) // (high - low)
        left_quotas = _sample_hypergeometric(
            np.random.default_rng([seed, low, high]), quotas, left_size
        )
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
    return offsets, quotas


def _sample_hypergeometric(
    rng: np.random.Generator, quotas: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw ``sample_size`` blocks from a multivariate hypergeometric distribution.

    NumPy's sampler is limited to a billion items. Here every block is sampled with equal
    probability, and any shortfall or surplus is corrected the same way. No step favours any block,
    so all subsets of ``sample_size`` blocks are equally likely.
    """
    sampled = np.zeros_like(quotas)
    while shortfall := sample_size - int(sampled.sum()):
        pool = quotas - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def _random_sort_key(seed: int) -> Column:
    """Return the seeded hash (``lot``) that orders documents within their source's stream."""
    return xxhash64(lit(seed), "doc_id", "source", "text")


def _assign_shards(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame, int]:
    """Return each document's stream offset, each sampled copy's shard, and the number of shards."""
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = stored(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _random_sort_key(config.seed).alias("lot"),
        )
    )
    sources, targets = _plan_sources(doc_sizes, config)
    streams = stored(
        _with_stream_offsets(null_safe_join(doc_sizes, sources, ["source"]))
    )

    quotas = np.array(
        [math.ceil(target / config.block_words) for target in targets], np.int64
    )
    n_shards = max(config.min_shards, math.ceil(sum(targets) / config.shard_words))
    blocks = map_batches(
        docs.sparkSession.range(n_shards if quotas.any() else 0),
        lambda batches: _assign_shard_blocks(batches, quotas, n_shards, config.seed),
        "shard int, number int, block long",
    )
    start_offset = col("epoch") * col("source_size") + col("before")
    copies = (
        streams.withColumn(
            "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
        )
        .withColumn("start", start_offset)
        .filter((col("size") > 0) & (col("start") + col("size") / 2 < col("target")))
        .withColumn("block", expr(f"start div {config.block_words}"))
        # Force a sort-merge join: blocks grow with the corpus, but Spark sizes them by shard count.
        .join(blocks.hint("merge"), ["number", "block"])
        .select("row", "lot", "doc_id", "shard", xxhash64("lot", "start").alias("turn"))
    )
    return streams, copies, n_shards


def _plan_sources(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, list[Fraction]]:
    """Return a table of each source's index, size, target and slice count, and the exact targets."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    source_stats = totals.limit(config.max_sources + 1).collect()
    if len(source_stats) > config.max_sources:
        raise ValueError(
            f"More than {config.max_sources} sources; group them or raise max_sources"
        )
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in source_stats]
    sizes = [row.size for row in source_stats]
    weight_spec = config.weights
    weights = (
        weight_spec(names)
        if callable(weight_spec)
        else [weight_spec.get(name, 0) for name in names]
    )
    caps = [config.max_epochs * size for size in sizes]
    targets = allocate_with_caps(
        Fraction(config.total_ratio) * sum(sizes), weights, caps
    )

    spark = doc_sizes.sparkSession
    rows_per_slice = sum(row.rows for row in source_stats) / (
        8 * get_shuffle_partitions(spark)
    )
    rows = [
        (
            row.source,
            source_idx,
            row.size,
            float(target),
            math.ceil(row.rows / rows_per_slice),
        )
        for source_idx, (row, target) in enumerate(zip(source_stats, targets))
    ]
    schema = "source string, number int, source_size long, target double, slices long"
    return create_broadcast_table(spark, rows, schema), targets


def _with_stream_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add each document's word offset (``before``) within its source, ordered by ``lot``.

    Each source is split into ``lot`` ranges in proportion to its row count, so a skewed source is
    spread over many tasks. There are at most eight slices per shuffle partition, plus one per source.
    """
    sliced = doc_sizes.withColumn(
        "slice", floor((col("lot") / 2.0**64 + 0.5) * col("slices"))
    )

    def exclusive_prefix_sum(partition_cols: Sequence[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    slice_keys = ["number", "slice"]
    totals = sliced.groupBy(*slice_keys).agg(F.sum("size").alias("size"))
    offsets = totals.select(
        *slice_keys, exclusive_prefix_sum(["number"], "slice").alias("offset")
    )
    return (
        sliced.join(broadcast(offsets), slice_keys)
        .withColumn(
            "before", col("offset") + exclusive_prefix_sum(slice_keys, "lot", "doc_id")
        )
        .withColumn("row", monotonically_increasing_id())
        .drop("slice", "slices", "offset")
    )


def _assign_shard_blocks(
    batches: Batches, quotas: np.ndarray, n_shards: int, seed: int
) -> Iterator[Columns]:
    """Yield each shard's blocks: its range of an affine permutation of every source's blocks."""
    stride_candidates, shifts = np.random.default_rng(seed).integers(
        quotas + 1, size=(2, len(quotas))
    )
    strides = np.array(
        list(map(_next_coprime, stride_candidates.tolist(), quotas.tolist()))
    )
    moduli = np.maximum(quotas, 1)
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, shard_quotas = compute_shard_quotas(quotas, shard, n_shards, seed)
            source_idx = np.repeat(np.arange(len(quotas)), shard_quotas)
            first_blocks = (
                (offsets.astype(object) * strides + shifts) % moduli
            ).astype(np.int64)
            steps = (
                np.arange(len(source_idx))
                - lengths_to_offsets(shard_quotas)[source_idx]
            )
            blocks = (first_blocks[source_idx] + steps * strides[source_idx]) % quotas[
                source_idx
            ]
            yield np.full(len(source_idx), shard), source_idx, blocks


def _next_coprime(guess: int, modulus: int) -> int:
    return next(
        candidate for candidate in count(guess) if math.gcd(candidate, modulus) == 1
    )
