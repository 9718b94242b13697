"""Check near-duplicate groups against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from tallyloom.llm.minhash import BandingConfig, CirculantHasher
from tallyloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.brute_force import by_id, find_near_duplicate_groups, get_shingles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    replace_random_words,
    make_doc_rows,
    random_text,
    collect_retained_rows,
)


def make_word_sequence(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


ROWS = EDGE_CASE_ROWS + make_doc_rows(
    [
        *(
            replace_random_words(random_text("family", 200), seed, 1 + seed % 7)
            for seed in range(60)
        ),
        *(
            f"{random_text('boilerplate', 120)} {random_text(seed, 4 + seed)}"
            for seed in range(60)
        ),
        *(
            make_word_sequence("chain", 10 * step, 10 * step + 100)
            for step in range(12)
        ),
        *(make_word_sequence("exactly", 0, 4 + n_shingles) for n_shingles in (75, 100)),
        *(make_word_sequence("nearly", 0, 4 + n_shingles) for n_shingles in (74, 100)),
        *("Two  Words", "two\nwords", "É", "é"),
    ]
)
SINGLE_BUCKET_BANDING = BandingConfig(bands=1, rows=1, ring_bits=0)


@pytest.fixture(scope="module")
def keepers():
    """Return, for each row, the index of its group's canonical (retained) row and the group size."""
    groups = find_near_duplicate_groups([row[1] for row in ROWS])
    return [
        (min(sorted(group), key=lambda i: by_id(ROWS[i])), len(group))
        for group in groups
    ]


@pytest.mark.parametrize(
    "banding", [BandingConfig(), SINGLE_BUCKET_BANDING], ids=["banded", "one bucket"]
)
def test_groups_match_brute_force(spark, keepers, banding):
    expected = [
        (
            row[0],
            len(get_shingles(row[1])),
            ROWS[canonical_idx][0],
            i == canonical_idx,
            group_size,
        )
        for i, (row, (canonical_idx, group_size)) in enumerate(zip(ROWS, keepers))
    ]
    groups_df = near_duplicate_groups(
        documents(spark, ROWS), SimilarityConfig(banding=banding)
    )
    assert to_multiset(groups_df) == to_multiset(expected)


def test_retains_one_document_per_group(spark, keepers):
    docs_df = documents(spark, ROWS)
    assert collect_retained_rows(drop_near_duplicates(docs_df), docs_df) == to_multiset(
        ROWS[i] for i, _ in set(keepers)
    )


def test_signature_uses_circular_shifts_of_one_permutation():
    hasher = CirculantHasher(BandingConfig(4, 3, ring_bits=6))
    members = np.array([3, 17, 40])
    permutation = hasher.shifts[:, 0]
    assert sorted(permutation) == sorted(hasher.scatter) == list(range(64))
    expected = [
        np.roll(permutation, -shift)[hasher.scatter[members]].min()
        for shift in range(12)
    ]
    assert hasher.signature(members).tolist() == expected


def test_collision_rates_at_similarity_threshold_match_theory():
    hasher = CirculantHasher(BandingConfig())
    signature_rates = []
    band_rates = []
    for union in np.random.default_rng(1).integers(1 << 62, size=(300, 400)):
        signature_rates.append(
            np.mean(hasher.signature(union[:350]) == hasher.signature(union[50:]))
        )
        band_rates.append(
            np.mean(hasher.buckets(union[:350]) == hasher.buckets(union[50:]))
        )
    assert np.mean(signature_rates) == pytest.approx(0.75, abs=0.01)
    assert (
        np.mean(band_rates) == pytest.approx(0.75**5, abs=0.015) and min(band_rates) > 0
    )
