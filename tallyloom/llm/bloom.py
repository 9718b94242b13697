"""Split-block Bloom filters, built and probed with built-in functions alone.

A key sets one bit in each of the four 64-bit lanes of one block. While a filter is being built it
is a table, which may span any number of blocks. It is then folded to the size that its content
needs, and broadcast. ``max_blocks`` bounds the broadcast at 32 bytes of bits per block; a fuller
filter only lets more rows through.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    expr,
    getbit,
    isnotnull,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_sum,
    when,
    xxhash64,
)

from tallyloom.llm.corpus import stored

MAX_BLOCKS = 1 << 21
_LANES = range(4)
_CELLS_PER_BLOCK = 48
_COUNTING_CELLS_PER_BLOCK = 20
# A lane's 64 counters of four bits fill four words; cell ``c`` is counter ``c div 4`` of ``c % 4``.
_COUNTER_WORDS = range(4)
_COUNTER_LOW_BITS_MASK = 0x1111111111111111
_EVEN_COUNTERS_MASK = 0x0F0F0F0F0F0F0F0F


@dataclass(frozen=True)
class BloomFilter:
    """The non-empty ``blocks`` of a filter that has ``size`` blocks."""

    blocks: DataFrame
    size: int

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose key may be in the filter, and those whose key isn't. Nothing shuffles."""
        hashed = rows.select(struct("*").alias("row"), xxhash64(key).alias("hash"))
        own_block = _block_index() % self.size == col("slot")
        probed = hashed.join(broadcast(self.blocks), own_block, "left")
        bits = (getbit(col(f"lane{lane}"), _bit_index(lane)) for lane in _LANES)
        present = reduce(Column.bitwiseAND, bits).eqNullSafe(1)
        return probed.filter(present).select("row.*"), probed.filter(~present).select(
            "row.*"
        )


def build_bloom_filter(
    rows: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """A filter that holds every key of ``rows``."""
    return _build_filter_from_cells(_hash_to_cells(rows, key), max_blocks)


def semi_join(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, for rows that are too wide to shuffle.

    A filter leaves few other keys, which are found exactly and are then small enough to broadcast.
    """
    # Equal keys hash alike only if they are of one type.
    if rows.select(key).schema[0].dataType != wanted.select(key).schema[0].dataType:
        return rows.join(wanted, key, "semi")
    likely, _ = build_bloom_filter(wanted, col(key)).split(
        rows.filter(isnotnull(key)), col(key)
    )
    return likely.join(
        stored(likely.select(key).join(wanted, key, "anti")), key, "anti"
    )


def counting_filter(
    rows: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """A filter that holds every key which occurs more than once, and under 1% of the others.

    Each task counts its keys in a filter of its own, with a block for every twenty rows of the
    table, and the tasks' filters are added up. No key is shuffled, and a task sends a block once
    however many keys or copies hit it. The result holds the cells that were hit twice.
    """
    needed = rows.count() // _COUNTING_CELLS_PER_BLOCK + 1
    size = min(needed, max_blocks)
    counted = build_counter_blocks(rows, key, size * math.ceil(needed / size))
    blocks = counted.groupBy((col("block") % size).alias("slot")).agg(
        *(bit_or(_repeated_cells_mask(lane)).alias(f"lane{lane}") for lane in _LANES)
    )
    return BloomFilter(stored(blocks), size)


def build_counter_blocks(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """Each used ``block`` of a counting filter, with its ``hits`` and its words of counters."""

    def counters(lane: int, word: int) -> Column:
        one = call_function("shiftleft", lit(1).cast("long"), _bit_index(lane) - word)
        hit = when(_bit_index(lane) % len(_COUNTER_WORDS) == word, one).otherwise(0)
        return try_sum(hit).alias(f"counters{lane}_{word}")

    words = (counters(lane, word) for lane in _LANES for word in _COUNTER_WORDS)
    hashes = rows.select(xxhash64(key).alias("hash"))
    return hashes.groupBy((_block_index() % size).alias("block")).agg(
        count("*").alias("hits"), *words
    )


def filter_of_repeats(
    rows: DataFrame, key: Column, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """A filter of the keys that occur more than once, where hardly any do, as among ids.

    It shuffles a counter for every cell that is hit, far more rows than ``counting_filter``. In
    return its size follows the repeated keys alone, however many others there are.
    """
    counters = _hash_to_cells(rows, key).groupBy("cell").count()
    return _build_filter_from_cells(
        stored(counters.filter(col("count") > 1).select("cell")), max_blocks
    )


def _block_index() -> Column:
    return shiftrightunsigned("hash", 6 * len(_LANES))


def _bit_index(lane: int) -> Column:
    return (shiftrightunsigned("hash", 6 * lane).bitwiseAND(63)).cast("int")


def _repeated_cells_mask(lane: int) -> Column:
    """The lane's cells whose counter is above one, or all of them if a counter ran over.

    A counter that runs over carries into the next, after which they add up to less than the hits.
    """
    total, twice = lit(0), lit(0).cast("long")
    for word in _COUNTER_WORDS:
        counters = col(f"counters{lane}_{word}")
        halves = (
            shiftright(counters, by).bitwiseAND(_EVEN_COUNTERS_MASK) for by in (0, 4)
        )
        # Modulo 255 a number is the sum of its bytes.
        total += sum(halves) % 255
        above_one = reduce(
            Column.bitwiseOR, (shiftright(counters, by) for by in (1, 2, 3))
        )
        twice = twice.bitwiseOR(
            shiftleft(above_one.bitwiseAND(_COUNTER_LOW_BITS_MASK), word)
        )
    return when(total == col("hits"), twice).otherwise(-1)


def _hash_to_cells(rows: DataFrame, key: Column) -> DataFrame:
    """The four cells of each key, numbered ``256 * block + 64 * lane + bit``."""
    cells = array(
        *(_block_index() * 256 + lane * 64 + _bit_index(lane) for lane in _LANES)
    )
    return rows.select(xxhash64(key).alias("hash")).select(explode(cells).alias("cell"))


def _build_filter_from_cells(cells: DataFrame, max_blocks: int) -> BloomFilter:
    size = min(cells.count() // _CELLS_PER_BLOCK + 1, max_blocks)
    own_lane = shiftright("cell", 6) % len(_LANES)
    mask = expr("shiftleft(1L, int(cell % 64))")
    blocks = cells.groupBy((shiftright("cell", 8) % size).alias("slot")).agg(
        *(bit_or(when(own_lane == lane, mask)).alias(f"lane{lane}") for lane in _LANES)
    )
    return BloomFilter(blocks, size)
