"""Packed tables for shuffling and storing n-grams at a few bytes each instead of one row each.

An n-gram key is a long holding three 21-bit word ids, with the predicted word in the highest bits
and 0 in the unused slots of shorter n-grams. A table is a 2-D array of longs: one row of keys
followed by rows of values. A message is a packed table with a destination ``route`` and a ``tag``
that determines its order within the route.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from tallyloom.llm.arrays import run_start_mask
from tallyloom.llm.corpus import Batches, Columns, map_batches

ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1
WORD_SHIFT = 2 * ID_BITS
MESSAGE_SCHEMA = "route long, tag long, packed binary"

_PRIME = 1_000_000_007
_MAX_BUNDLE_VALUES = 2_000_000
_NUM_WAVES = 3

Item = TypeVar("Item")
Messages = Iterator[tuple[int, np.ndarray]]


def hash_last_bigram(ngrams: np.ndarray) -> np.ndarray:
    """Hash the last two words, so that a trigram and its suffix bigram get the same hash."""
    return (ngrams >> ID_BITS) % _PRIME


def split_into_waves(num_shards: int) -> list[range]:
    """Split the shards into ranges that are shuffled one at a time to limit peak disk usage."""
    num_waves = min(_NUM_WAVES, num_shards)
    return [
        range(*bounds)
        for bounds in pairwise(
            num_shards * i // num_waves for i in range(num_waves + 1)
        )
    ]


def is_in_wave(shard: np.ndarray, wave: range) -> np.ndarray:
    """Return a boolean mask of the shards that belong to the wave."""
    return (shard >= wave.start) & (shard < wave.stop)


def iter_bundles(
    items: Iterable[Item], size: Callable[[Item], int] = np.size
) -> Iterator[list[Item]]:
    """Group consecutive items into bounded lists, large enough to avoid tiny per-shard messages."""
    bundle, bundle_size = [], 0
    for item in items:
        bundle.append(item)
        bundle_size += size(item)
        if bundle_size >= _MAX_BUNDLE_VALUES:
            yield bundle
            bundle, bundle_size = [], 0
    if bundle:
        yield bundle


def batches_to_tables(batches: Batches) -> Iterator[np.ndarray]:
    """Convert Arrow batches whose columns are all longs into tables of bounded size."""
    tables = (
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )
    return map(np.hstack, iter_bundles(tables))


def unpacked(batches: Batches) -> Iterator[np.ndarray]:
    """Lazily deserialize the tables in the ``packed`` column."""
    return (
        unpack_table(packed)
        for batch in batches
        for packed in batch["packed"].to_pylist()
    )


def partition_by_route(table: np.ndarray, routes: np.ndarray, tag: int = 0) -> Columns:
    """Partition the table into one message per route, given the route of each key."""
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(routes[order]))
    payloads = [
        pack_table(table.take(indexes, axis=1))
        for indexes in np.split(order, starts)[1:]
    ]
    return routes[order[starts]], [tag] * len(payloads), payloads


def shuffle_and_map_routes(
    messages: DataFrame,
    num_partitions: int,
    handler: Callable[[int, Messages], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle by route and call ``handler`` on each route's ``(tag, table)`` pairs in tag order."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for route, group in groupby(rows, itemgetter("route")):
            yield from handler(
                route, ((row["tag"], unpack_table(row["packed"])) for row in group)
            )

    shuffled = messages.repartitionById(
        num_partitions, pmod("route", lit(num_partitions)).cast("int")
    )
    return map_batches(
        shuffled.sortWithinPartitions("route", "tag"), process_partition, schema
    )


def sort_by_key(table: np.ndarray) -> np.ndarray:
    """Return the table sorted by key."""
    is_sorted = np.all(table[0, 1:] >= table[0, :-1])
    return table if is_sorted else table.take(np.argsort(table[0]), axis=1)


def pack_table(table: np.ndarray) -> bytes:
    """Sort the table by key and serialize it with lossless compression.

    A word id is delta-encoded while the higher-order ids match the previous key. Each row is stored
    as a bitmap of its non-zero values, followed by those values, zigzag-encoded and split into one
    block per byte position.
    """
    keys, *values = sort_by_key(table)
    deltas, same_prefix = [], np.ones(len(keys), bool)
    for ids in (keys >> WORD_SHIFT, keys >> ID_BITS & ID_MASK, keys & ID_MASK):
        deltas.append(np.where(same_prefix, np.diff(ids, prepend=0), ids))
        same_prefix &= deltas[-1] == 0

    blocks = [np.array(table.shape, "<i4").tobytes()]
    for row in (*deltas, *values):
        is_nonzero = row != 0
        nonzero = row.compress(is_nonzero)
        zigzag = (nonzero << 1 ^ nonzero >> 63).astype("<u8")
        byte_width = (int(zigzag.max(initial=0)).bit_length() + 7) // 8
        blocks.append(bytes([byte_width]) + np.packbits(is_nonzero).tobytes())
        blocks += [zigzag.view(np.uint8)[i::8].copy() for i in range(byte_width)]
    compressor = zstandard.ZstdCompressor(1).compressobj(sum(map(len, blocks)))
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    chunks = [
        compressor.compress(block) + compressor.flush(flush_mode) for block in blocks
    ]
    return b"".join(chunks) + compressor.flush()


def unpack_table(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack_table`` into a table sorted by key."""
    read = BytesIO(zstandard.decompress(packed)).read
    num_rows, num_keys = np.frombuffer(read(8), "<i4").tolist()
    rows = np.zeros((num_rows + 2, num_keys), np.int64)
    for row in rows:
        byte_width = read(1)[0]
        bitmap = np.frombuffer(read((num_keys + 7) // 8), np.uint8)
        nonzero_indexes = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        zigzag = np.zeros(len(nonzero_indexes), "<u8")
        for i in range(byte_width):
            zigzag.view(np.uint8)[i::8] = np.frombuffer(
                read(len(nonzero_indexes)), np.uint8
            )
        row[nonzero_indexes] = (zigzag >> 1 ^ -(zigzag & 1)).astype(np.int64)

    keys = np.zeros(num_keys, np.int64)
    prefix_changed = np.zeros(num_keys, bool)
    for deltas in rows[:3]:
        sums = np.cumsum(deltas)
        run_starts = np.maximum.accumulate(prefix_changed * np.arange(num_keys))
        keys = keys << ID_BITS | sums - (sums - deltas)[run_starts]
        prefix_changed |= deltas != 0
    rows[2] = keys
    return rows[2:]
