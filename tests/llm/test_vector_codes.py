"""Test exact dot products and product quantization against Python ints, on synthetic vectors."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm import queries
from tallyloom.llm.exact_products import (
    dot_products,
    max_limb_bits,
    nearest,
    split_limbs,
)
from tallyloom.llm.vector_codes import Codebooks, Quantizer, decode, encode, train
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    with_conflicting_columns,
)

SMALL_QUANTIZER = Quantizer(parts=2, entries=5, rounds=3)
INVALID_VECTORS = [None, [1.0, None], [math.nan], [0.0, math.inf], [-math.inf]]


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    return with_conflicting_columns(vectors_df.coalesce(3))


def distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right))


def brute_force_quantize(rows, quantizer):
    """Return (id, label, code, error) for each valid row, along with the codebooks."""
    rows = [r for r in rows if r[1] is not None and all(x is not None for x in r[1])]
    rows = [row for row in rows if all(map(math.isfinite, row[1]))]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    subvector_dim = math.ceil(max(len(row[1]) for row in rows) / quantizer.parts)
    padding = [0] * subvector_dim * quantizer.parts
    int_vectors = [
        [math.floor(quantizer.scale * x) for x in row[1]] + padding for row in rows
    ]
    codebooks, subspace_assignments = [], []
    for subspace in range(quantizer.parts):
        points = [
            vector[subspace * subvector_dim : (subspace + 1) * subvector_dim]
            for vector in int_vectors
        ]
        centroids = points[: quantizer.entries]
        for iteration in range(quantizer.rounds + 1):
            assignments = [
                min((distance(p, centroid), i) for i, centroid in enumerate(centroids))
                for p in points
            ]
            for i in range(len(centroids) if iteration < quantizer.rounds else 0):
                if cluster := [
                    point
                    for point, (_, index) in zip(points, assignments)
                    if index == i
                ]:
                    centroids[i] = [
                        sum(column) // len(cluster) for column in zip(*cluster)
                    ]
        codebooks.append(centroids)
        subspace_assignments.append(assignments)
    encoded_rows = [
        (
            row[0],
            row[2],
            bytes(index for _, index in row_assignments),
            sum(error for error, _ in row_assignments),
        )
        for row, row_assignments in zip(rows, zip(*subspace_assignments))
    ]
    return encoded_rows, codebooks


def assert_matches_brute_force(spark, rows, quantizer=SMALL_QUANTIZER):
    expected_rows, expected_codebooks = brute_force_quantize(rows, quantizer)
    codebooks = train(table(spark, rows), quantizer)
    encoded_df = encode(table(spark, rows), codebooks)
    assert codebooks.entries.tolist() == expected_codebooks
    assert to_multiset(
        encoded_df.select("vec_id", "label", "code", "error")
    ) == to_multiset(expected_rows)
    assert encoded_df.columns == [
        "vec_id",
        "label",
        *CONFLICTING_COLUMN_NAMES,
        "code",
        "error",
    ]


@given(st.integers(1, 300), st.integers(0, 62), st.randoms(use_true_random=False))
def test_dot_products_are_exact_within_int64_range(length, left_bits, rng):
    def random_matrix(bits):
        return [
            [rng.randint(-(2**bits), 2**bits) for _ in range(length)] for _ in range(2)
        ]

    left = random_matrix(left_bits)
    right = random_matrix(max(0, 62 - left_bits - length.bit_length()))
    actual = dot_products(np.array(left), np.array(right)).tolist()
    for row_products, left_row in zip(actual, left):
        for product, right_row in zip(row_products, right):
            expected = sum(a * b for a, b in zip(left_row, right_row))
            assert product == expected or abs(expected) >= 2**63


@pytest.mark.parametrize("length", [1, 16, 255, 256, 4096])
def test_limb_product_sums_are_exact_in_float64(length):
    bits = max_limb_bits(length)
    limbs = split_limbs(np.array([2**63 - 1, -(2**63), 2**bits, -1]), bits)
    assert length * int(np.abs(limbs).max()) ** 2 < 2**53
    assert len(split_limbs(np.array([-2048, 2048]), bits)) == 1


def test_nearest_distinguishes_centroids_beyond_float_precision():
    magnitude = 10**9 + 1
    points = np.array([[magnitude, 3]])
    centroids = np.array([[-magnitude, 1], [-magnitude, 2], [-magnitude, 4]])
    assert len(set(((points - centroids).astype(float) ** 2).sum(axis=1))) == 1
    assert [result.tolist() for result in nearest(points, centroids)] == [
        [1],
        [4 * magnitude**2 + 1],
    ]


def test_single_iteration_matches_hand_computed_example(spark):
    # The third vector is equidistant from both centroids, so it joins the first cluster (mean -1.5).
    rows = [(1, [-2.5], 0), (2, [3.5], 0), (3, [0.5], 0)]
    codebooks = train(
        table(spark, rows), Quantizer(parts=1, entries=2, rounds=1, scale=1)
    )
    assert codebooks.entries.tolist() == [[[-2], [3]]]
    assert codebooks.sha256() == hashlib.sha256(b"-2,3").hexdigest()
    encoded_df = encode(table(spark, rows), codebooks).select("vec_id", "code", "error")
    assert to_multiset(encoded_df) == to_multiset(
        [(1, b"\0", 1), (2, b"\1", 0), (3, b"\0", 4)]
    )


@pytest.mark.parametrize("size", [0.002, 1.0, 500_000.0])
def test_codes_match_brute_force_for_tied_typical_and_large_vectors(spark, size):
    rng = random.Random(size)
    rows = [
        (i, [rng.uniform(-size, size) for _ in range(6)], i % 3) for i in range(1500)
    ]
    assert_matches_brute_force(spark, rng.sample(rows, len(rows)))


def test_edge_case_rows_match_brute_force(spark):
    ragged_rows = [(i, [i / 7, -i / 3, 1.0][: i % 4], None) for i in range(20)]
    bad_id_rows = [
        (None, [9.0, 9.0], 1),
        (1, [-1.0], 1),
        (1, [-2.0], 1),
        *[(2, [0.5] * 3, 2)] * 30,
    ]
    assert_matches_brute_force(
        spark,
        [*((-1, vector, 0) for vector in INVALID_VECTORS), *bad_id_rows, *ragged_rows],
    )
    assert_matches_brute_force(spark, [(None, [1.0, 2.0], None), (7, [3.0, 4.0], None)])
    assert_matches_brute_force(spark, [(1, [], 0), (2, [], 0)])
    high_dim_rows = [(i, [i / 9] * 300_000, 0) for i in range(2)]
    assert_matches_brute_force(
        spark, high_dim_rows, Quantizer(parts=2, entries=1, rounds=1)
    )


def test_encode_returns_no_rows_when_all_vectors_are_invalid(spark):
    vectors_df = table(spark, [(1, vector, 0) for vector in INVALID_VECTORS])
    assert encode(vectors_df, train(vectors_df, SMALL_QUANTIZER)).collect() == []


def test_rejects_vectors_whose_distances_would_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        train(table(spark, [(1, [1e30, 0.0], 0)]), SMALL_QUANTIZER)


def test_saved_codebooks_decode_within_half_a_quantization_step(spark, tmp_path):
    rows = [(i, [i / 7, -i / 3, i * 1.0, 0.1], 0) for i in range(5)]
    train(table(spark, rows), SMALL_QUANTIZER).save(spark, str(tmp_path / "books"))
    codebooks = Codebooks.load(spark, str(tmp_path / "books"))
    codes_df = encode(table(spark, rows), codebooks).select("vec_id", "code")
    codes_df = codes_df.union(
        spark.createDataFrame([(9, None)], codes_df.schema)
    ).coalesce(1)
    decoded = dict(decode(codes_df, codebooks).collect())
    assert decoded.pop(9) is None
    assert decoded == {
        vec_id: pytest.approx(vector, abs=0.5 / 1024) for vec_id, vector, _ in rows
    }


def test_compressed_vectors_matches_brute_force_on_sample_embeddings(spark, small_dir):
    embeddings = pq.read_table(f"{small_dir}/embeddings.parquet").select(
        ["vec_id", "embedding", "label"]
    )
    encoded_rows, codebooks = brute_force_quantize(
        list(zip(*embeddings.to_pydict().values())), Quantizer()
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for _, label, _, error in encoded_rows:
        error_by_label[label] += error
    expected = [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, code, error in encoded_rows
    ]
    assert any(error_by_label.values())
    assert to_multiset(queries.compressed_vectors(spark, small_dir)) == to_multiset(
        expected
    )
