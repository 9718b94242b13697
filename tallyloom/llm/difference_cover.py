"""Distributed suffix sorting with the DC3 algorithm (Kärkkäinen and Sanders, 2003).

The sample consists of the suffixes at indices 1 and 2 modulo 3, a difference cover. Their first
three symbols are sorted and given lexicographic names (dense ranks). The names form strings a third
as long, whose suffixes are ranked recursively until all names are unique. Any two suffixes reach
sample positions within two steps, so the non-sample suffixes can be merged using fixed-size keys.

Each symbol is a ``(string, position, symbol)`` row and every sort uses range partitioning. Rows
keep their position through the recursion: at a given ``stride``, a derived string consists of the
positions congruent modulo the stride. Sort keys end with the position, which spreads hot keys
across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from tallyloom.llm.corpus import (
    Batches,
    Columns,
    map_batches,
    create_broadcast_table,
    stored,
)
from tallyloom.operators.joins import union_all

_SUFFIX_COLUMNS = ["string", "position"]
_SORT_KEY_COLUMNS = ["first", "second", "third"]
_END_SENTINEL = -1
_NUM_KINDS = 4


def build_suffix_array(symbols: DataFrame, depth: float = math.inf) -> DataFrame:
    """Return the zero-based ``rank`` of the suffix at each ``(string, position)``.

    Symbols are non-negative longs. A suffix stops at the end of its string or at the first missing
    position. Suffixes that share their first ``depth`` symbols (by default, all of them) are
    ordered arbitrarily. Each recursion level triples the compared prefix length.
    """
    ranks = (
        _compute_rank_terms(symbols, depth, 1)
        .groupBy(*_SUFFIX_COLUMNS)
        .agg(F.sum("term").alias("rank"))
    )
    sorted_df, _ = _sort_entries(
        ranks.select(*_SUFFIX_COLUMNS, *_sort_entry_columns(0, F.col("rank")))
    )
    return sorted_df.select(*_SUFFIX_COLUMNS, F.col("place").alias("rank"))


def _compute_rank_terms(symbols: DataFrame, depth: float, stride: int) -> DataFrame:
    """Return rows whose ``term`` values sum, per suffix, to the number of preceding suffixes."""
    triple = (
        F.col("symbol"),
        _lookahead("symbol", 1, stride),
        _lookahead("symbol", 2, stride),
    )
    triples = symbols.select(*_SUFFIX_COLUMNS, *_sort_entry_columns(0, *triple))
    term = F.col("place").alias("term")
    if depth <= 3 * stride:
        return _sort_entries(triples)[0].select(*_SUFFIX_COLUMNS, term)
    sample, has_ties = _sort_entries(triples.filter(_residue(stride) != 0))
    if not has_ties:
        return _merge_nonsample_suffixes(
            symbols, sample.select(*_SUFFIX_COLUMNS, term), stride
        )
    reduced = sample.select(*_SUFFIX_COLUMNS, F.col("name").alias("symbol"))
    return _merge_nonsample_suffixes(
        symbols, _compute_rank_terms(reduced, depth, 3 * stride), stride
    )


def _merge_nonsample_suffixes(
    symbols: DataFrame, sample_terms: DataFrame, stride: int
) -> DataFrame:
    """Add the rank terms that merge the residue-0 suffixes into the sorted sample.

    Residues 0 and 1 are compared by one symbol and a rank, residues 0 and 2 by two symbols and a
    rank. Both orderings share one sort, with the first shifted into the negative key range.
    """
    ranked = (
        union_all([symbols, sample_terms])
        .repartition("string")
        .groupBy(*_SUFFIX_COLUMNS)
        .agg(F.max("symbol").alias("symbol"), F.sum("term").alias("rank"))
        .select(
            *_SUFFIX_COLUMNS,
            "symbol",
            _lookahead("symbol", 1, stride).alias("next_symbol"),
            _lookahead("rank", 1, stride).alias("next_rank"),
            _lookahead("rank", 2, stride).alias("second_rank"),
        )
    )
    residue = _residue(stride)
    is_sample = (_residue(stride) != 0).cast("int")
    mod1_cols = _sort_entry_columns(
        is_sample, F.col("symbol") + (-1 << 63), F.col("next_rank")
    )
    mod2_cols = _sort_entry_columns(
        2 + is_sample, F.col("symbol"), F.col("next_symbol"), F.col("second_rank")
    )
    entries = array(
        when(residue != 2, struct(*mod1_cols)), when(residue != 1, struct(*mod2_cols))
    )
    sorted_df, _ = _sort_entries(
        ranked.select(*_SUFFIX_COLUMNS, inline(entries)).filter(isnotnull("kind"))
    )
    term = when(F.col("kind") == 0, F.col("place")).otherwise(F.col("opposite"))
    return sample_terms.union(sorted_df.select(*_SUFFIX_COLUMNS, term))


def _residue(stride: int) -> Column:
    return expr(f"position div {stride} % 3")


def _lookahead(column: str, steps: int, stride: int) -> Column:
    """Return the value ``steps`` positions ahead in the derived string, or the end sentinel."""
    window = Window.partitionBy("string").orderBy(
        F.col("position") % stride, "position"
    )
    is_contiguous = (
        lead("position", steps).over(window) == F.col("position") + steps * stride
    )
    return when(is_contiguous, lead(column, steps).over(window)).otherwise(
        _END_SENTINEL
    )


def _sort_entry_columns(kind: Column | int, *key: Column) -> list[Column]:
    """Build the ``kind`` and zero-padded sort key columns that ``_sort_entries`` expects."""
    padded = (*key, lit(0), lit(0))
    key_cols = (
        col.cast("long").alias(name) for col, name in zip(padded, _SORT_KEY_COLUMNS)
    )
    return [lit(kind).alias("kind"), *key_cols]


def _sort_entries(entries: DataFrame) -> tuple[DataFrame, bool]:
    """Sort entries by key and report whether any keys without an end sentinel are tied.

    Each entry gets its global index (``place``), the dense rank of its key (``name``), and the
    number of preceding entries of the ``opposite`` kind (0 pairs with 1, 2 with 3). Counts are
    computed per partition, and one summary row from each partition provides the global offsets.
    """
    sort_cols = [*_SORT_KEY_COLUMNS, *_SUFFIX_COLUMNS]
    local_counts = stored(
        map_batches(
            entries.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
            _compute_running_counts,
            "part int, summary array<long>, string long, position int, kind int, "
            "place int, name int, opposite int",
        )
    )
    offsets = []
    kind_counts = np.zeros(_NUM_KINDS, np.int64)
    num_keys = 0
    prev_key = None
    has_ties = False
    for partition_id, summary in sorted(
        local_counts.select("part", "summary").dropna().collect()
    ):
        first_key, last_key = summary[:3], summary[3:6]
        num_ties, local_num_keys, *local_kind_counts = summary[6:]
        has_ties |= num_ties > 0 or (
            first_key == prev_key and _END_SENTINEL not in first_key
        )
        num_keys -= first_key == prev_key
        offsets.append(
            (partition_id, kind_counts.sum(), num_keys, kind_counts.tolist())
        )
        kind_counts = kind_counts + local_kind_counts
        num_keys = num_keys + local_num_keys
        prev_key = last_key
    schema = "part int, places long, names long, kinds array<long>"
    with_offsets = local_counts.filter(isnotnull("kind")).join(
        create_broadcast_table(entries.sparkSession, offsets, schema), "part"
    )
    sorted_df = with_offsets.select(
        *_SUFFIX_COLUMNS,
        "kind",
        (F.col("places") + F.col("place")).alias("place"),
        (F.col("names") + F.col("name")).alias("name"),
        (F.col("kinds")[F.col("kind").bitwiseXOR(1)] + F.col("opposite")).alias(
            "opposite"
        ),
    )
    return sorted_df, has_ties


def _compute_running_counts(batches: Batches) -> Iterator[Columns]:
    """Yield a sorted partition's running counts, then a summary row of boundary keys and totals."""
    partition_id = TaskContext.get().partitionId()
    kind_counts = np.zeros(_NUM_KINDS, np.int64)
    num_keys = 0
    num_ties = 0
    first_key = None
    last_key = None
    for batch in batches:
        size = batch.num_rows
        kind = batch["kind"].to_numpy()
        keys = np.stack([batch[name].to_numpy() for name in _SORT_KEY_COLUMNS])
        key_changed = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
        is_new_key = np.append(keys[:, 0].tolist() != last_key, key_changed)
        dense_rank = num_keys - 1 + np.cumsum(is_new_key)
        num_ties += np.count_nonzero(~is_new_key & (keys[-1] != _END_SENTINEL))
        cumulative = kind_counts[:, None] + np.cumsum(
            np.arange(_NUM_KINDS)[:, None] == kind, axis=1
        )
        counts = (
            kind_counts.sum() + np.arange(size),
            dense_rank,
            cumulative[kind ^ 1, np.arange(size)],
        )
        yield np.full(size, partition_id), pa.nulls(size), batch["string"], batch[
            "position"
        ], kind, *counts
        kind_counts = cumulative[:, -1]
        num_keys = dense_rank[-1] + 1
        first_key = first_key or keys[:, 0].tolist()
        last_key = keys[:, -1].tolist()
    if first_key:
        yield [partition_id], [
            [*first_key, *last_key, num_ties, num_keys, *kind_counts]
        ], *[[None]] * 6
