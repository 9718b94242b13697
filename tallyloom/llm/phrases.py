"""Content-defined chunking of text into phrases, so identical passages split the same way.

A position is a cut point if, among the 8-byte grams that start within ``gap`` bytes of it, the
minimum hash belongs to the first or the last (a closed syncmer; Edgar, 2021). This depends only on
the next ``context`` bytes, and cut points are at most ``gap`` apart. A phrase extends from one cut
point to the end of the next one's context, so identical phrase sequences imply identical bytes, and
every window of ``window`` bytes contains at least one complete phrase.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import xxhash

_GRAM_BYTES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PhraseConfig:
    """Chunking parameters for detecting repeated substrings of ``window`` bytes."""

    window: int

    def __post_init__(self) -> None:
        if self.gap < 1:
            raise ValueError(f"Repeats must have at least {_GRAM_BYTES + 2} bytes")

    @property
    def gap(self) -> int:
        return (self.window - _GRAM_BYTES + 1) // 3

    @property
    def context(self) -> int:
        return self.gap + _GRAM_BYTES

    def cuts(self, text: bytes) -> np.ndarray:
        """Return the cut points (always two or more) of a text of at least ``window`` bytes."""
        grams = np.ndarray(len(text) - _GRAM_BYTES + 1, "<u8", text, strides=(1,))
        rolling_min = hashes = (grams * _MULTIPLIER >> 32).astype(np.uint32)
        span = 1
        while span <= self.gap:
            step = min(span, self.gap + 1 - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        is_syncmer = (rolling_min == hashes[: -self.gap]) | (
            rolling_min == hashes[self.gap :]
        )
        return np.flatnonzero(is_syncmer).astype(np.int32)

    def names(self, text: bytes, cuts: np.ndarray) -> np.ndarray:
        """Return a non-negative 63-bit hash of each phrase."""
        context = self.context
        phrases = (
            text[start : end + context] for start, end in pairwise(cuts.tolist())
        )
        return (
            np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), np.uint64) >> 1
        ).view(np.int64)

    def widths(self, cuts: np.ndarray) -> np.ndarray:
        """Count the phrases needed, starting at each one, to cover a window or reach the end."""
        end_indices = np.searchsorted(cuts, cuts[:-1] + (self.window - self.context))
        return (
            np.minimum(end_indices, len(cuts) - 1) - np.arange(len(end_indices))
        ).astype(np.int32)

    def surroundings(self, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per phrase, the span of all windows in which it is the first complete phrase."""
        return np.append(np.int32(0), cuts[:-2] + 1), cuts[:-1] + self.window

    def echoes(
        self, text: bytes, cuts: np.ndarray, phrase_hashes: np.ndarray
    ) -> np.ndarray:
        """Flag phrases whose surrounding span has already occurred at least twice in this text."""
        if len(set(phrase_hashes.tolist())) > len(phrase_hashes) - 2:
            return np.zeros(len(phrase_hashes), bool)
        spans = zip(*(bounds.tolist() for bounds in self.surroundings(cuts)))
        occurrences = defaultdict(count)
        return np.array(
            [next(occurrences[text[start:end]]) >= 2 for start, end in spans]
        )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge half-open spans and return their sorted bounds as ``[start, end, start, end, ...]``."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    bounds = np.concatenate(
        [starts[:1], starts[1:][has_gap], ends[:-1][has_gap], ends[-1:]]
    )
    return np.sort(bounds).astype(np.int32)
