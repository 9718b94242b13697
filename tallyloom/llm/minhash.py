"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2021).

Classic MinHash needs one permutation per signature coordinate. C-MinHash needs only two: the first
maps shingles to positions on a ring, and the second is circularly shifted by one step per coordinate
to produce all the hashes. A shingle's hashes are therefore one contiguous slice of a lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.arrays import hash_words, run_start_mask, split_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings: ``bands * rows`` signature coordinates, on a ring of size ``2 ** ring_bits``.

    Two sets with Jaccard similarity s share no band with probability ``(1 - s ** rows) ** bands``.
    With the defaults, that is about one in a million at 0.75 and one in a billion at 0.81.
    """

    bands: int = 50
    rows: int = 5
    ring_bits: int = 20
    seed: int = 0


class CirculantHasher:
    """Computes C-MinHash signatures from two permutations that each task rebuilds from the seed."""

    def __init__(self, banding: BandingConfig) -> None:
        rng = np.random.default_rng(banding.seed)
        ring_size = 1 << banding.ring_bits
        self.scatter = rng.permutation(ring_size).astype(np.uint32)
        permutation = rng.permutation(ring_size).astype(np.uint32)
        signature_length = banding.bands * banding.rows
        self.shifts = sliding_window_view(
            np.resize(permutation, ring_size + signature_length - 1), signature_length
        )
        self.mixers = rng.integers(
            1 << 64, size=(banding.bands, banding.rows), dtype=np.uint64
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each shift. ``shingles`` must not be empty."""
        positions = self.scatter[shingles % len(self.scatter)]
        min_hashes = self.shifts[positions[0]]
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            hashes = self.shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            min_hashes = np.minimum(min_hashes, hashes.min(axis=0))
        return min_hashes

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket per signature band, or no buckets for an empty set."""
        if not len(shingles):
            return shingles
        bands = self.signature(shingles).reshape(self.mixers.shape) + 1
        return (bands * self.mixers).sum(axis=1).view(np.int64)


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A shorter text has one shingle, and a text with no words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    for start, end in pairwise(offsets.tolist()):
        span = max(1, min(shingle_size, end - start))
        shingles = hashes[start : end - span + 1].copy()
        for step in range(1, span):
            shingles *= _MULTIPLIER
            shingles += hashes[start + step : end - span + 1 + step]
        shingles.sort()
        yield shingles[run_start_mask(shingles)].view(np.int64)
