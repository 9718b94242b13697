"""Test secret detection and randomness scoring. All keys and passwords here are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyloom.llm import randomness
from tallyloom.llm.corpus import let
from tallyloom.llm.secret_scan import find_secrets
from tests.llm.brute_force import find_pattern_spans, randomness_score
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, make_doc_rows

_FRAGMENTS = [
    *("token", "PassWord", "api_key", "APIKEY", "ſecret", "token=", "secret: "),
    *(
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "😀",
        "é",
        "abc",
        "AKIA",
        "TESTONLY",
        "0123456789ab",
    ),
]


def test_pattern_spans_match_python_reference(spark):
    texts = [
        "".join(random.Random(seed).choices(_FRAGMENTS, k=200)) for seed in range(150)
    ]
    texts += ["AKIA" + "X" * 15, "AKIA" + "X" * 16, "token=abcdef " * 5000]
    rows = EDGE_CASE_ROWS + make_doc_rows(texts)
    actual = [
        (
            row.doc_id,
            tuple(tuple(span) for span in row.secrets if span.kind != "random"),
        )
        for row in find_secrets(documents(spark, rows)).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (row[0], find_pattern_spans(row[1])) for row in rows
    )


def test_flags_random_tokens_but_not_human_written_tokens(spark):
    rng = random.Random(0)
    alphabets = [
        alphabet for name, alphabet in randomness.ENCODINGS.items() if name != "hex"
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(24, 70)
    ]
    non_random_tokens = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "usr/local/share/applications/Python3",
        "the-quick-brown-fox-jumps-over-2024",
        "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        "31415926535897932384626",
    ]
    docs_df = documents(
        spark, make_doc_rows(f"😀 {token}." for token in keys + non_random_tokens)
    )
    actual = [row.secrets for row in find_secrets(docs_df).orderBy("doc_id").collect()]
    num_detected = sum(
        spans == [("random", 2, 2 + len(key))] for spans, key in zip(actual, keys)
    )
    assert num_detected >= 0.98 * len(keys) and actual[len(keys) :] == [[]] * len(
        non_random_tokens
    )


@pytest.mark.parametrize("other_keys, copies", [(0, 7), (0, 5000), (999, 5000)])
def test_duplicating_a_key_does_not_change_detected_spans(spark, other_keys, copies):
    # These keys are synthetic test data.
    rng, token = random.Random(2), col("text")
    keys = [
        "".join(rng.choices(randomness.ENCODINGS["base62"], k=40)) for _ in range(1000)
    ]
    score = let(
        randomness.detect_encoding(token),
        lambda encoding: randomness.non_randomness_score(token, encoding),
    )
    duplicate_key = (
        documents(spark, make_doc_rows(keys))
        .where(score == 3)
        .agg(F.min(token))
        .first()[0]
    )
    texts = [duplicate_key, *[key for key in keys if key != duplicate_key][:other_keys]]
    offsets = [i % 50 for i in range(copies - 1)]

    def collect_spans(texts):
        secrets_df = find_secrets(documents(spark, make_doc_rows(texts))).orderBy(
            "doc_id"
        )
        return [row.secrets for row in secrets_df.collect()]

    baseline = collect_spans(texts)
    with_duplicates = collect_spans(
        texts + [" " * offset + duplicate_key for offset in offsets]
    )
    assert baseline[0] == [("random", 0, 40)]
    assert with_duplicates[: len(texts)] == baseline
    assert with_duplicates[len(texts) :] == [
        [("random", offset, offset + 40)] for offset in offsets
    ]


def test_p_values_match_hand_computed_example(spark):
    token = col("token")
    encoding = col("encoding")
    p_value_fns = (randomness.uniformity_p, randomness.runs_p, randomness.serial_p)
    tokens_df = spark.createDataFrame([("0123456789abcdef0123",)], "token string")
    tokens_df = tokens_df.withColumn("encoding", randomness.detect_encoding(token))
    uniformity_p, runs_p, serial_p = tokens_df.select(
        *(fn(token, encoding) for fn in p_value_fns)
    ).first()
    # Chi-squared is 2.4 with 15 degrees of freedom. There are 2 character class transitions vs. 8.906
    # expected, with variance 5.259. The lagged products sum to 72.25, with variance 19 * 6.25².
    assert uniformity_p == pytest.approx(0.9999, abs=0.003)
    assert runs_p == pytest.approx(math.erfc(6.906 / math.sqrt(2 * 5.259)), rel=0.005)
    assert serial_p == pytest.approx(
        math.erfc(72.25 / 6.25 / math.sqrt(2 * 19)), rel=0.005
    )


def test_mostly_non_random_stratum_gets_stricter_threshold(spark):
    null_scores = [int(-10 * math.log10((i + 0.5) / 100)) for i in range(100)]
    strata = {
        "keys": null_scores,
        "keys and a word": [*null_scores, 50],
        "words": null_scores + [15] * 500,
    }
    rows = [(name, score) for name, scores in strata.items() for score in scores]
    tokens_df = spark.createDataFrame(rows, "stratum string, grade int")
    assert randomness.compute_score_thresholds(tokens_df, 0.01, 0.05) == {
        "keys and a word": 50,
        "words": 15,
    }


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    rng, token = random.Random(1), col("text")
    cases = [("hex", 20), ("hex", 40), ("base32", 26), ("base62", 20), ("base64", 44)]
    rows = [
        (
            0,
            "".join(rng.choices(randomness.ENCODINGS[name], k=length)),
            None,
            f"{name} {length}",
        )
        for name, length in cases
        for _ in range(1500)
    ]
    score = let(
        randomness.detect_encoding(token),
        lambda encoding: randomness.non_randomness_score(token, encoding),
    )
    scores_pdf = (
        documents(spark, rows).select("source", score.alias("grade")).toPandas()
    )
    above_half = (scores_pdf.grade < 3).groupby(scores_pdf.source).mean()
    below_one_percent = (scores_pdf.grade >= 20).groupby(scores_pdf.source).mean()
    assert above_half.between(0.45, 0.57).all(), above_half
    assert (below_one_percent < 0.025).all(), below_one_percent


def test_random_spans_are_tokens_below_brute_force_threshold(spark):
    # Synthetic tokens: some are uniformly random, others use only a subset of the alphabet.
    alphabet = randomness.ENCODINGS["base62"]
    rng = random.Random(0)
    tokens = ("".join(rng.choices(alphabet[:: 1 + i % 3], k=40)) for i in range(600))
    scores = {token: randomness_score(token, alphabet) for token in tokens}
    # The scan approximates the normal tail, so a score very close to an integer may round either way.
    scores = {
        token: int(score) for token, score in scores.items() if 0.05 < score % 1 < 0.95
    }
    num_low_scores = 1 + sum(score < 3 for score in scores.values())

    def is_candidate_threshold(threshold):
        num_dismissed = sum(score >= threshold for score in scores.values())
        num_reported = sum(score <= threshold for score in scores.values())
        too_many_reported = 0.95 * num_reported > 2 * (
            num_low_scores + 2 * math.sqrt(num_low_scores)
        )
        return too_many_reported or 10 ** (
            -threshold / 10
        ) <= 0.01 * num_dismissed / len(scores)

    threshold = min(filter(is_candidate_threshold, scores.values()))
    actual = (
        find_secrets(documents(spark, make_doc_rows(scores)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.secrets for row in actual] == [
        [("random", 0, 40)] * (score < threshold) for score in scores.values()
    ]
