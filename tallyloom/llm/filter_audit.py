"""Measure each filter's contribution under every possible filter order.

The documents remaining after a step depend only on the set of filters applied so far, and five
filters have 32 subsets. Each document is therefore reduced to a 32-bit survival mask, where bit
``s`` is set if it passes every filter in subset ``s``. A positional popcount using carry-save
adders gives the survivor count of every subset by part and label. All metrics for all orders are
derived from differences of those counts. Texts are read once and never shuffled, and each task
emits one row of counts per part and label, regardless of the part's size.

Null texts and null parts are treated as empty strings. A null condition counts as a pass. Every
row is counted, including duplicates. A text is a duplicate only if it also appears under a smaller
``doc_id`` (nulls last), so rows sharing an id are never duplicates of each other. A mark is set
for a document if it is true in any of its label rows; unlabelled documents have no marks. Texts
are evaluated in full regardless of length, columns that no condition references are ignored, and
empty input produces no rows.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    count,
    from_json,
    get,
    getbit,
    inline,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    unhex,
    when,
)

from tallyloom.llm.corpus import (
    WORD_PATTERN,
    Batches,
    Columns,
    map_batches,
    stored,
    text_or_empty,
)
from tallyloom.operators.joins import null_safe_join

MAX_FILTERS = 5
# Sentinel used in place of a condition: rejects texts that also appear under a smaller doc_id.
IS_DUPLICATE = "is copy"

_NUM_SUBSETS = 1 << MAX_FILTERS
_ALL_SUBSETS_MASK = (1 << _NUM_SUBSETS) - 1

Filters = Mapping[str, Column | str]


def standard_filters() -> dict[str, Column | str]:
    """Return the default filters, keyed by letter.

    They reject documents that are too short (A), have too few distinct words (B), have too many
    uppercase letters (C), contain symbols (D) or are duplicates (E).
    """
    text = text_or_empty()
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    n_words = size(words).cast("long")
    n_distinct = size(array_distinct(words)).cast("long")
    n_uppercase = regexp_count(text, lit("[A-Z]")).cast("long")
    return {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * n_uppercase > 3 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": IS_DUPLICATE,
    }


def audit_filters(
    docs: DataFrame, filters: Filters, part: Column, marks: DataFrame | None = None
) -> DataFrame:
    """Return document counts for each ``part``, ``filter_order`` and ``step``.

    ``filters`` maps up to five letters to the condition under which a document fails. ``kept``
    counts the documents remaining after the step and ``removed`` those it drops. ``redundant``
    counts those that fail its filter but were dropped earlier, and ``unique_fails`` those that fail
    only its filter. ``shapley`` is the filter's total removals over all orders.
    ``marks`` has a ``doc_id`` and boolean label columns; for each label, ``<name>_lost`` counts the
    removed documents where it is true.
    """
    mark_names = [] if marks is None else marks.drop("doc_id").columns
    return build_filter_order_report(
        count_subset_survivors(docs, filters, part, marks), "".join(filters), mark_names
    )


def count_subset_survivors(
    docs: DataFrame, filters: Filters, part: Column, marks: DataFrame | None = None
) -> DataFrame:
    """Return partial counts of each subset's ``survivors`` by ``part`` and ``marks``, to be summed.

    Subset ``s`` contains filter ``i`` if bit ``i`` of ``s`` is set. The ``marks`` column is a
    similar bitmask over the label columns.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ValueError(f"Name one to {MAX_FILTERS} filters by a single letter each")
    evaluated = _compute_survival_masks(docs, list(filters.values()), part)
    label_mask = lit(0)
    if marks is not None:
        labels_df = marks.groupBy("doc_id").agg(
            bit_or(_flags_to_bitmask(marks.drop("doc_id"))).alias("marks")
        )
        evaluated = evaluated.join(labels_df, "doc_id", "left")
        label_mask = coalesce("marks", label_mask)
    masks_df = evaluated.select("part", label_mask.alias("marks"), "word")
    return map_batches(
        masks_df, _count_survivors, "part string, marks int, survivors array<long>"
    )


def build_filter_order_report(
    survivors: DataFrame, letters: str, mark_names: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``audit_filters`` metrics from the output of ``count_subset_survivors``."""
    all_filters = (1 << len(letters)) - 1

    def sum_survivors(condition: Column) -> Column:
        terms = (
            when(condition, col("survivors")[s]).otherwise(0)
            for s in range(all_filters + 1)
        )
        return array(*map(F.sum, terms))

    def count_removed(
        counts: Column, before: Column | int, after: Column | int
    ) -> Column:
        return get(counts, before) - get(counts, after)

    by_mark = [
        sum_survivors(getbit("marks", lit(i)) == 1) for i in range(len(mark_names))
    ]
    counts = col("counts")
    filter_bit = col("own")
    before = col("before")
    steps = from_json(
        lit(json.dumps(list(_iter_order_steps(letters)))),
        "array<struct<filter_order string, step int, number int, own int, before int>>",
    )
    removed = count_removed(counts, before, before + filter_bit)
    return (
        survivors.groupBy("part")
        .agg(sum_survivors(lit(True)).alias("counts"), array(*by_mark).alias("by_mark"))
        .withColumn("shapley", _shapley_sums(counts, len(letters)))
        .select("*", inline(steps))
        .select(
            "part",
            "filter_order",
            "step",
            get(counts, before + filter_bit).alias("kept"),
            removed.alias("removed"),
            (count_removed(counts, 0, filter_bit) - removed).alias("redundant"),
            count_removed(counts, all_filters - filter_bit, all_filters).alias(
                "unique_fails"
            ),
            *(
                count_removed(col("by_mark")[i], before, before + filter_bit).alias(
                    f"{name}_lost"
                )
                for i, name in enumerate(mark_names)
            ),
            get("shapley", "number").alias("shapley"),
        )
    )


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count the set bits at each position across 32-bit words, least significant bit first.

    A carry-save adder reduces three words to a sum word and a carry word of twice the weight.
    Words of equal weight are reduced until one remains, and only that word is unpacked into bits.
    """
    counts = np.zeros(_NUM_SUBSETS, np.int64)
    weight = 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 1:
            padded = np.append(words, np.zeros(-len(words) % 3, words.dtype))
            first, second, third = padded.reshape(3, -1)
            partial_sum = first ^ second
            carries.append(first & second | partial_sum & third)
            words = partial_sum ^ third
        counts += weight * (int(words[0]) >> np.arange(_NUM_SUBSETS) & 1)
        words = np.concatenate(carries)
        weight = 2 * weight
    return counts


def _filter_survival_mask(filter_index: int, fails: Column) -> Column:
    """Return one filter's survival mask: a failing row survives only subsets without the filter."""
    fail_mask = sum(
        1 << subset for subset in range(_NUM_SUBSETS) if not subset >> filter_index & 1
    )
    return when(fails, fail_mask).otherwise(_ALL_SUBSETS_MASK).cast("long")


def _compute_survival_masks(
    docs: DataFrame, filters: Sequence[Column | str], part: Column
) -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and survival mask (``word``)."""
    dedup_indexes = [i for i, fails in enumerate(filters) if fails is IS_DUPLICATE]
    masks = (
        _filter_survival_mask(i, fails)
        for i, fails in enumerate(filters)
        if i not in dedup_indexes
    )
    survival_mask = reduce(Column.bitwiseAND, masks, lit(_ALL_SUBSETS_MASK)).alias(
        "word"
    )
    part = coalesce(part.cast("string"), lit("")).alias("part")
    if not dedup_indexes:
        return docs.select("doc_id", part, survival_mask)

    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    evaluated = stored(docs.select("doc_id", part, survival_mask, digest))
    min_ids = evaluated.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    )
    # Including doc_id in the join key spreads duplicates across partitions, avoiding skew.
    joined = null_safe_join(evaluated, min_ids, ["digest", "doc_id"], "left")
    masks = (_filter_survival_mask(i, isnull("n")) for i in dedup_indexes)
    return joined.withColumn("word", reduce(Column.bitwiseAND, masks, col("word")))


def _flags_to_bitmask(flags: DataFrame) -> Column:
    bits = (when(flags[i], 1 << i).otherwise(0) for i in range(len(flags.columns)))
    return sum(bits, lit(0))


def _count_survivors(batches: Batches) -> Iterator[Columns]:
    totals = defaultdict(int)
    for batch in batches:
        groups = pa.table(batch).group_by(["part", "marks"], use_threads=False)
        for part, marks, survival_masks in zip(
            *groups.aggregate([("word", "list")]).columns
        ):
            counts = positional_popcount(
                survival_masks.values.to_numpy().astype(np.uint32)
            )
            totals[part.as_py(), marks.as_py()] += counts
    if totals:
        yield *zip(*totals), list(totals.values())


def _iter_order_steps(letters: str) -> Iterator[dict[str, str | int]]:
    """Yield each step of each order, with bitmasks of its ``own`` filter and those ``before`` it."""
    for order in permutations(range(len(letters))):
        filter_order = "".join(letters[index] for index in order)
        before = 0
        for step, index in enumerate(order, 1):
            filter_bit = 1 << index
            yield dict(
                filter_order=filter_order,
                step=step,
                number=index,
                own=filter_bit,
                before=before,
            )
            before += filter_bit


def _shapley_sums(counts: Column, num_filters: int) -> Column:
    """Return each filter's total removals over all orders, as a weighted sum of subset counts.

    A subset's survivor count is added once for each order in which it is the prefix before the
    filter, and subtracted once for each order in which it is the prefix ending with the filter.
    """

    def weight(subset: int, filter_index: int) -> int:
        in_subset = subset >> filter_index & 1
        num_before = subset.bit_count() - in_subset
        return (
            (-1) ** in_subset
            * factorial(num_before)
            * factorial(num_filters - 1 - num_before)
        )

    subsets = range(1 << num_filters)
    return array(
        *(sum(weight(s, i) * counts[s] for s in subsets) for i in range(num_filters))
    )
