"""Exact integer matrix multiplication using floating-point BLAS.

BLAS has no integer matrix product, and a float64 sum is exact only below 2**53. Each integer is
therefore split into limbs narrow enough that their dot products stay below that limit in any
summation order. The partial products are then shifted and accumulated in int64.
"""

from __future__ import annotations

import numpy as np

_FLOAT64_PRECISION_BITS = 53
_POINT_BATCH_SIZE = 512


def max_limb_bits(length: int) -> int:
    """Return the maximum limb width that keeps a sum of ``length`` products below 2**53."""
    return (_FLOAT64_PRECISION_BITS - length.bit_length()) // 2


def split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split int64 values into float64 limbs in base ``2 ** bits``, least significant first.

    The most significant limb carries the sign. Only as many limbs as needed are returned.
    """
    limbs, base = [], 1 << bits
    while values.max(initial=0) > base or values.min(initial=0) < -base:
        limbs.append((values & (base - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T``, exactly wherever the result fits in int64."""
    bits = max_limb_bits(left.shape[1])
    right_limbs = split_limbs(right, bits)
    products = np.zeros((len(left), len(right)), np.int64)
    for left_exponent, left_limb in enumerate(split_limbs(left, bits)):
        for exponent, right_limb in enumerate(right_limbs, left_exponent):
            products += (left_limb @ right_limb.T).astype(np.int64) << bits * exponent
    return products


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest entry and the squared distance to it.

    Ties go to the lowest index. Every squared distance must fit in int64.
    """
    indexes, distances = np.zeros((2, len(points)), np.int64)
    squared_norms = (entries * entries).sum(axis=1)
    scaled_entries = -2 * entries
    for start in range(0, len(points), _POINT_BATCH_SIZE):
        batch = slice(start, start + _POINT_BATCH_SIZE)
        scores = dot_products(points[batch], scaled_entries)
        scores += squared_norms
        indexes[batch] = scores.argmin(axis=1)
        distances[batch] = scores[np.arange(len(scores)), indexes[batch]]
    return indexes, distances + (points * points).sum(axis=1)
