"""Repetition-based quality filters built on a word-level suffix array of each document.

Adjacent suffixes in a suffix array share the longest prefixes, so its longest common prefix (LCP)
intervals give the longest repeat starting at each word. Maximal repeats are merged into spans, and
a document fails if they cover too much of it or any one is too long. Documents are evaluated
independently within their input partition, so there is no shuffle.

A null or empty text has no words and fails. Thresholds are inclusive: a metric equal to its
threshold passes. Every row is evaluated on its full text regardless of id, so duplicate rows get
the same result. Other columns do not affect the result, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from tallyloom.llm.arrays import run_start_mask, split_words, sum_lists
from tallyloom.llm.corpus import limit_arrow_batch_size, text_or_empty

_SYMBOLS = b"#*$%&|<>"
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_maximal_repeats",
    "covered_chars",
    "longest_repeat",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy to pass the repetition filter.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_window_percent`` of them are in repeated windows of ``window_words`` words. In addition,
    its maximal repeats of at least ``repeat_words`` words may cover at most
    ``max_covered_fraction`` of its word characters, and none may exceed ``max_repeat_words``.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    repeat_words: int = 5
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 200


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each document's counts, ``covered_fraction``, ``base_failed`` and ``kept``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. Repeats may overlap and
    include their first occurrence. Lengths are measured in words, and characters are code points.
    """
    limit_arrow_batch_size(docs.sparkSession)
    counts = col("counts")
    return docs.select("doc_id", _repetition_counts(rules).alias("counts")).select(
        "doc_id",
        *(counts[name].alias(name) for name in _COUNT_COLUMNS[:5]),
        _fails_base_rules(counts, rules).alias("base_failed"),
        _passes_rules(counts, rules).alias("kept"),
        *(counts[name].alias(name) for name in _COUNT_COLUMNS[5:]),
        _covered_fraction(counts).alias("covered_fraction"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the documents that pass the rules, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(_passes_rules(_repetition_counts(rules), rules))


def _fails_base_rules(counts: Column, rules: RepetitionRules) -> Column:
    exceeds_window_limit = (
        100 * counts.n_repeat_words > rules.max_window_percent * counts.n_words
    )
    return (counts.n_words < rules.min_words) | exceeds_window_limit


def _covered_fraction(counts: Column) -> Column:
    return counts.covered_chars / greatest(counts.word_chars, lit(1))


def _passes_rules(counts: Column, rules: RepetitionRules) -> Column:
    return (
        ~_fails_base_rules(counts, rules)
        & (_covered_fraction(counts) <= rules.max_covered_fraction)
        & (counts.longest_repeat <= rules.max_repeat_words)
    )


def _repetition_counts(rules: RepetitionRules) -> Column:
    @arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    def count_repeats(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(_count_batch(texts, rules), _COUNT_COLUMNS)

    return count_repeats(text_or_empty())


def _count_batch(texts: pa.Array, rules: RepetitionRules) -> list[np.ndarray]:
    words, offsets = split_words(texts)
    n_words = np.diff(offsets)

    # Give each text its own symbol range and end sentinel so one suffix array covers the batch.
    word_ids = np.insert(
        words.dictionary_encode().indices.to_numpy() + 1, offsets[1:], 0
    )
    word_lengths = np.insert(pc.utf8_length(words).to_numpy(), offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    repeat_lens = repeat_lengths(
        np.repeat(np.arange(len(texts)) << 32, n_words + 1) + word_ids
    )

    is_maximal = (repeat_lens >= rules.repeat_words) & (
        repeat_lens >= np.roll(repeat_lens, 1)
    )
    utf8_texts = texts.cast(pa.large_binary()).to_pylist()
    return [
        n_words,
        sum_lists(word_lengths, offsets),
        np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in utf8_texts]
        ),
        np.array([_count_duplicate_lines(text) for text in utf8_texts]),
        sum_lists(
            _coverage_mask(repeat_lens, repeat_lens >= rules.window_words), offsets
        ),
        sum_lists(is_maximal, offsets),
        sum_lists(word_lengths * _coverage_mask(repeat_lens, is_maximal), offsets),
        np.maximum.reduceat(repeat_lens, offsets[:-1]),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _coverage_mask(reach: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by repeats that start where ``start_mask`` is true.

    ``reach`` holds the length of the repeat starting at each position.
    """
    positions = np.arange(len(reach))
    return np.maximum.accumulate(positions + reach * start_mask) > positions


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    The last symbol must be unique. Suffixes are sorted by prefix doubling, re-sorting only those
    that are still tied. The ranks from each level are then used to compute the LCP array.
    """
    size = len(symbols)
    suffix_array, indices = np.arange(size), np.arange(size)
    keys = symbols
    rank = np.zeros(size, np.int32)
    ranks_by_level = []
    tied_levels = np.zeros(size, np.int8)
    while len(indices):
        sort_order = np.argsort(keys)
        suffix_array[indices] = suffixes = suffix_array[indices][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(indices * is_run_start)
        tied_levels[indices[~is_run_start]] += 1
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        indices, suffixes = indices[is_tied], suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * size
            + rank[suffixes + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(rank)

    lcp = np.zeros(size, np.int64)
    for level in reversed(range(len(ranks_by_level))):
        indices = np.flatnonzero(tied_levels > level)
        prev_rank, curr_rank = (
            ranks_by_level[level][suffix_array[idx] + lcp[indices]]
            for idx in (indices - 1, indices)
        )
        lcp[indices[prev_rank == curr_rank]] += 1 << level

    lengths = np.empty(size, np.int64)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths
