"""Exact substring deduplication using a distributed suffix array.

A byte is removed if it is covered by a substring of ``min_bytes`` bytes that also occurs at another
position, in the same document or another. All occurrences are removed, overlapping ones count, and
matches never cross document boundaries.

1. Each distinct text is split into phrases, the symbols of the suffix array (see ``phrases``).
   A phrase that occurs only once ends every match, so it is excluded from the sort. The third and
   later repetitions in periodic text are also excluded; they are removed with the first two.
2. The suffixes are sorted with the difference-cover algorithm (see ``difference_cover``).
3. The longest common prefix (LCP) of adjacent suffixes gives the longest repeat starting at each
   phrase. Repeats of at least ``min_bytes`` are removed.
4. A window that extends past such a repeat by less than a phrase may also be repeated. These
   windows are compared with all others that begin with the same phrase, so span boundaries are
   byte-exact. Phrases and windows are compared by 64-bit hashes, at least two for any removal.
5. A passage of short words can have many words but few bytes. Optionally, a text that shares such a
   passage with another document is flagged without being modified (see ``word_passages``).

A null text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Duplicate rows
match each other, so the text is removed from all of them. Every row is reported regardless of id
or length. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    equal_null,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyloom.llm.arrays import flatten
from tallyloom.llm.bloom import build_bloom_filter
from tallyloom.llm.corpus import (
    Batches,
    Columns,
    let,
    map_batches,
    stored,
    text_or_empty,
)
from tallyloom.llm.difference_cover import build_suffix_array
from tallyloom.llm.phrases import PhraseConfig, merge_spans
from tallyloom.llm.word_passages import find_overlapping_texts
from tallyloom.operators.joins import null_safe_join, union_all
from tallyloom.sources.scratch import passing_tables

_RANKS_PER_BLOCK = 256


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    min_words: int | None = None,
    depth: float = 27,
) -> DataFrame:
    """Return each document's ``n_bytes``, maximal removed ``spans`` and remaining ``kept`` bytes.

    Spans have a ``start`` and an exclusive ``end`` in UTF-8 bytes. They may split a character, so
    ``kept`` is binary. ``has_repeats`` is true if any bytes were removed, or if the text shares
    ``min_words`` consecutive words with the text of another ``doc_id``.

    Suffixes are sorted by their first ``depth`` phrases. A window has about five phrases, and the
    rare ones with more than ``depth`` are handled in step 4, so ``depth`` does not affect the
    result. An infinite depth sorts suffixes fully, at the cost of two more sorts each time the
    longest repeat triples in length.
    """
    phrase_config = PhraseConfig(min_bytes)
    data = text_or_empty().cast("binary")
    texts = docs.select(
        "doc_id", data.alias("data"), unhex(sha2(data, 256)).alias("digest")
    )

    with passing_tables(docs.sparkSession) as materialize:
        strings = stored(_parse_phrases(texts, phrase_config, depth))
        suffixes = build_suffix_array(stored(_find_shared_phrases(strings)), depth)
        repeats = materialize(
            stored(
                _find_repeats(
                    strings, _common_prefix_lengths(strings, suffixes), phrase_config
                )
            )
        )
    with passing_tables(docs.sparkSession) as materialize:
        removals = materialize(
            stored(_resolve_boundary_windows(texts, repeats, min_bytes))
        )
        if min_words:
            flagged = materialize(
                stored(find_overlapping_texts(texts, removals, min_words))
            )
            removals = removals.union(flagged.withColumn("bounds", array()))

    digest = col("digest")
    candidates, unaffected = build_bloom_filter(removals, digest).split(texts, digest)
    return _remove_spans(
        union_all([unaffected, candidates.join(removals, "digest", "left")])
    )


def _parse_phrases(
    texts: DataFrame, phrase_config: PhraseConfig, depth: float
) -> DataFrame:
    """Split each distinct text long enough to hold a repeat into phrases, with a ``string`` id.

    ``echoes`` holds the bounds of the later repetitions in periodic text. Their phrases have width
    0 unless they are covered by the suffix of a phrase outside those repetitions.
    """

    def parse_text(text: bytes) -> tuple:
        cuts = phrase_config.cuts(text)
        hashes = phrase_config.names(text, cuts)
        widths = np.minimum(phrase_config.widths(cuts), min(depth, len(hashes)))
        is_periodic = phrase_config.echoes(text, cuts, hashes)
        positions = np.arange(len(hashes))
        if not is_periodic.any():
            return len(text), cuts, hashes, widths, None
        is_covered = (
            np.maximum.accumulate(positions + widths * ~is_periodic) > positions
        )
        periodic_bounds = merge_spans(
            *(bounds[is_periodic] for bounds in phrase_config.surroundings(cuts))
        )
        return len(text), cuts, hashes, widths * is_covered, periodic_bounds

    def parse_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["digest"], *zip(*map(parse_text, batch["data"].to_pylist()))

    parsed = map_batches(
        texts.filter(length("data") >= phrase_config.window).select("digest", "data"),
        parse_batches,
        "digest binary, size int, cuts array<int>, names array<long>, widths array<int>, "
        "echoes array<int>",
    )
    # These columns are identical across duplicates, so any row's values will do.
    first_values = (first(name).alias(name) for name in parsed.columns[1:])
    return (
        parsed.groupBy("digest")
        .agg((count("*") > 1).alias("copied"), *first_values)
        .withColumn("string", monotonically_increasing_id())
    )


def _find_shared_phrases(strings: DataFrame) -> DataFrame:
    phrases = strings.select(
        "string", "widths", posexplode("names").alias("position", "symbol")
    )
    phrases = phrases.filter(col("widths")[col("position")] > 0).drop("widths")
    shared_symbols = phrases.groupBy("symbol").count().filter(col("count") > 1)
    return null_safe_join(phrases, shared_symbols, ["symbol"], "semi")


def _common_prefix_lengths(strings: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute ``common``, each suffix's LCP with its neighbours in phrases, capped at one window.

    The suffix array is partitioned into blocks of ranks. Each block also includes the last suffix
    of the previous block and the first suffix of the next.
    """
    prefix = F.slice("names", col("position") + 1, col("widths")[col("position")])
    block_ids = [
        expr(f"(rank + {offset}) div {_RANKS_PER_BLOCK}") for offset in (0, -1, 1)
    ]
    rank_window = Window.partitionBy("block").orderBy("rank")
    return (
        _collect_lists(suffixes, "position", "rank")
        .join(strings, "string")
        .select("string", "names", "widths", inline(arrays_zip("position", "rank")))
        .select("string", "position", "rank", prefix.alias("prefix"))
        .withColumn("block", explode(sequence(block_ids[1], block_ids[2])))
        .withColumn("above", lag("prefix").over(rank_window))
        .withColumn("below", lead("prefix").over(rank_window))
        .filter(col("block") == block_ids[0])
        .withColumn(
            "common",
            greatest(_common_prefix_length("above"), _common_prefix_length("below")),
        )
    )


def _common_prefix_length(neighbour_col: str) -> Column:
    mismatch = array_position(
        zip_with("prefix", neighbour_col, equal_null), False
    ).cast("int")
    return when(col("prefix") == col(neighbour_col), F.size("prefix")).otherwise(
        mismatch - 1
    )


def _find_repeats(
    strings: DataFrame, prefixes: DataFrame, phrase_config: PhraseConfig
) -> DataFrame:
    """Return the ``bounds`` of each text's confirmed repeats, and its candidate windows.

    Windows are grouped by their first complete ``phrase`` and have start offsets from ``low`` to
    ``high``. A group is ``open`` (unresolved) unless it lies within the bounds. A text with an
    exact duplicate is removed entirely.
    """
    window_size = phrase_config.window

    def classify_windows(
        size: int, has_duplicate: bool, *arrays: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        cuts, hashes, widths, periodic_bounds, positions, lcp = arrays
        ends = np.append(cuts + phrase_config.context, np.int32(size + 1))
        starts = cuts[positions]
        match_ends = ends[positions + lcp]
        is_confirmed = match_ends - starts >= window_size
        known_bounds = [0, size] if has_duplicate else periodic_bounds
        bounds = merge_spans(
            np.append(known_bounds[::2], starts[is_confirmed]),
            np.append(known_bounds[1::2], match_ends[is_confirmed]),
        )
        max_ends = np.where(
            lcp < widths[positions], ends[positions + lcp + 1] - 1, size
        )
        low = phrase_config.surroundings(cuts)[0][positions]
        high = np.minimum(starts, max_ends - window_size)
        bound_idx = np.searchsorted(bounds, low, "right")
        is_open = (bound_idx % 2 == 0) | (
            np.searchsorted(bounds, high + window_size) != bound_idx
        )
        return bounds, *(
            column[low <= high] for column in (hashes[positions], low, high, is_open)
        )

    def classify_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            list_columns = _iter_list_columns(
                batch, "cuts", "names", "widths", "echoes", "position", "common"
            )
            rows = map(
                classify_windows,
                batch["size"].to_pylist(),
                batch["copied"].to_pylist(),
                *list_columns,
            )
            yield batch["string"], batch["digest"], *zip(*rows)

    matches = _collect_lists(prefixes, "position", "common")
    joined = strings.join(matches, "string", "left")
    return map_batches(
        joined.filter(col("copied") | isnotnull("position")),
        classify_batches,
        "string long, digest binary, bounds array<int>, "
        "phrase array<long>, low array<int>, high array<int>, open array<boolean>",
    )


def _resolve_boundary_windows(
    texts: DataFrame, repeats: DataFrame, window_size: int
) -> DataFrame:
    """Extend each text's ``bounds`` with the candidate windows that occur more than once."""
    groups = repeats.select(
        "string", "digest", inline(arrays_zip("phrase", "low", "high", "open"))
    )
    candidate_groups = null_safe_join(
        groups, groups.filter("open").select("phrase").distinct(), ["phrase"]
    )
    candidates = stored(
        _collect_lists(
            candidate_groups, "phrase", "low", "high", keys=("string", "digest")
        )
    )
    unique_windows = _collect_lists(
        _find_unique_windows(texts, candidates, window_size), "start"
    )

    def extend_bounds(*arrays: np.ndarray) -> np.ndarray:
        bounds, low, high, unique_starts = arrays
        candidate_starts = np.concatenate([low[:0], *map(np.arange, low, high + 1)])
        starts = np.setdiff1d(candidate_starts, unique_starts, assume_unique=True)
        return merge_spans(
            np.append(bounds[::2], starts),
            np.append(bounds[1::2], starts + window_size),
        )

    def extend_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            list_columns = _iter_list_columns(batch, "bounds", "low", "high", "start")
            yield batch["digest"], list(map(extend_bounds, *list_columns))

    joined = (
        repeats.select("string", "digest", "bounds")
        .join(candidates.select("string", "low", "high"), "string", "left")
        .join(unique_windows, "string", "left")
    )
    removals = map_batches(joined, extend_batches, "digest binary, bounds array<int>")
    return removals.filter(F.size("bounds") > 0)


def _find_unique_windows(
    texts: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Return the ``string`` and ``start`` of the candidate windows that occur exactly once."""
    digest = col("digest")
    candidate_texts, _ = build_bloom_filter(candidates, digest).split(
        texts.drop("doc_id"), digest
    )
    passage = substring("data", col("low") + 1, col("high") - col("low") + window_size)
    window_bytes = substring("passage", col("start") - col("low") + 1, window_size)
    return (
        candidate_texts.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select("string", "data", inline(arrays_zip("phrase", "low", "high")))
        .select("string", "phrase", "low", "high", passage.alias("passage"))
        .hint("rebalance", "phrase")
        .withColumn("start", explode(sequence("low", "high")))
        .groupBy(col("phrase"), xxhash64(window_bytes))
        .agg(
            count("*").alias("n"),
            *(F.min(name).alias(name) for name in ("string", "start")),
        )
        .filter(col("n") == 1)
    )


def _remove_spans(texts: DataFrame) -> DataFrame:
    bounds = coalesce("bounds", array())
    gaps = _bounds_to_spans(concat(array(lit(0)), bounds, array(length("data"))))

    def concat_kept_bytes(data: Column) -> Column:
        segments = transform(
            gaps, lambda gap: substr(data, gap.start + 1, gap.end - gap.start)
        )
        # array_join only accepts strings; the casts preserve the underlying bytes.
        return array_join(segments.cast("array<string>"), "").cast("binary")

    return texts.select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        _bounds_to_spans(bounds).alias("spans"),
        let(col("data"), concat_kept_bytes).alias("kept"),
        isnotnull("bounds").alias("has_repeats"),
    )


def _bounds_to_spans(bounds: Column) -> Column:
    starts = F.filter(bounds, lambda _, i: i % 2 == 0)
    ends = F.filter(bounds, lambda _, i: i % 2 == 1)
    return arrays_zip(starts.alias("start"), ends.alias("end"))


def _collect_lists(
    df: DataFrame, *columns: str, keys: tuple[str, ...] = ("string",)
) -> DataFrame:
    """Group by ``keys`` and collect each column into a list, keeping the lists index-aligned."""
    grouped = df.groupBy(*keys).agg(collect_list(struct(*columns)).alias("rows"))
    return grouped.select(*keys, *(col("rows")[name].alias(name) for name in columns))


def _iter_list_columns(
    batch: pa.RecordBatch, *columns: str
) -> Iterator[list[np.ndarray]]:
    """Yield each list column as one NumPy array per row, with nulls as empty arrays."""
    for name in columns:
        values, offsets = flatten(batch[name])
        yield np.split(values.to_numpy(), offsets[1:-1])
