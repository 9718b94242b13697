"""Deterministic train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

SEED = 42
TEST_FRACTION = 0.2
_NUM_BUCKETS = 1_000_000


def is_held_out(
    keys: Sequence[str], test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return whether the row belongs to the test set.

    Rows are assigned by hashing the seed and the keys. Unlike ``randomSplit``, this is stable
    across reruns, executor loss, file layout changes and new rows, and rows with equal keys always
    land in the same split.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"The test share must be between 0 and 1, not {test_fraction}")
    return pmod(xxhash64(lit(seed), *keys), _NUM_BUCKETS) < test_fraction * _NUM_BUCKETS
