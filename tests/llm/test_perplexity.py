"""Check that sharded scoring matches the reference model and separates held-out text by quality."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import arrays, bloom, gram_tables, kneser_ney, perplexity, queries
from tests.compare import assert_same_rows
from tests.llm.brute_force import KneserNey, words_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_doc_rows


def make_zipf_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(n_words))


REFERENCE_TEXTS = [make_zipf_text(seed, seed) for seed in range(90)] + [
    None,
    "one",
    "one",
]
ROWS = EDGE_CASE_ROWS + make_doc_rows(
    make_zipf_text(seed, seed) for seed in range(70, 110)
)


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert kneser_ney.discounts({1: 3}) == (0.5, 1.0, 1.5)


def test_reference_model_probabilities_sum_to_one():
    model = KneserNey(REFERENCE_TEXTS, kneser_ney.discounts)
    vocab = {word for text in REFERENCE_TEXTS for word in words_of(text)} | {
        model.END,
        "unknown",
    }
    for context in [("w1", "w1"), ("unknown", "w2"), (model.START, model.START)]:
        assert sum(
            model.probability((*context, word)) for word in vocab
        ) == pytest.approx(1)


def test_perplexity_matches_reference_after_reload_and_sharding(spark, tmp_path):
    model = kneser_ney.train(documents(spark, make_doc_rows(REFERENCE_TEXTS)))
    model.save(str(tmp_path))
    reference = KneserNey(REFERENCE_TEXTS, kneser_ney.discounts)
    docs_df = documents(spark, ROWS)
    expected = [
        (doc_id, lang, len(words_of(text)), reference.perplexity(text))
        for doc_id, text, lang, _ in ROWS
    ]
    unsharded = perplexity.score(docs_df, model, 10**6).collect()
    sharded = perplexity.score(
        docs_df, kneser_ney.Model.load(spark, str(tmp_path)), 700
    ).collect()
    assert_same_rows(unsharded, sharded)
    actual = sorted(map(tuple, unsharded), key=repr)
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=repr), strict=True
    ):
        assert actual_row == (
            *expected_row[:3],
            pytest.approx(expected_row[3], rel=1e-5),
        )


def test_words_pruned_from_vocabulary_score_as_unseen(spark):
    model = kneser_ney.train(
        documents(spark, make_doc_rows(["a b a b a b rare"])), max_words=2
    )
    scores_df = perplexity.score(
        documents(spark, make_doc_rows(["a b", "a rare", "a unseen"])), model
    )
    known, rare, unseen = (
        row.perplexity for row in scores_df.orderBy("doc_id").collect()
    )
    assert known < rare == unseen < math.inf


def test_vocabulary_overflow_raises_instead_of_dropping_words(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "MAX_WORDS", 2)
    with pytest.raises(ValueError, match="holds 2 words, not 3"):
        kneser_ney.train(documents(spark, make_doc_rows(["a b a b a b rare"])))


def test_threshold_is_computed_per_language(spark):
    rows = [
        *((i, "en", 5, 10.0 * i) for i in range(1, 5)),
        *((i, None, 5, 1000.0 * i) for i in range(5, 9)),
        *((i, "de", 5, 7.0) for i in range(9, 12)),
        (12, "en", 0, 1.0),
        (13, "fr", 0, 1.0),
    ]
    scores_df = spark.createDataFrame(rows, ["doc_id", "lang", "n_words", "perplexity"])
    flagged = perplexity.flag_by_perplexity(scores_df, 0.5).orderBy("doc_id").collect()
    assert [row.doc_id for row in flagged if row.kept] == [1, 2, 5, 6, 9, 10, 11]
    assert [flagged[i].threshold for i in (0, 4)] == pytest.approx(
        [20, 6000], rel=0.001
    )


def test_query_matches_reference_on_edge_case_labels(spark, tmp_path):
    # Only ids 0-19 are trusted: a conflicting label excludes a document, and null labels are ignored.
    edge_case_labels = [
        (0, 1),
        (1, None),
        (20, 1),
        (20, 0),
        (21, None),
        (None, 1),
        (10**6, 1),
    ]
    labels = [*((doc_id, 1) for doc_id in range(20)), *edge_case_labels]
    spark.createDataFrame(labels, ["doc_id", "quality"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    reference = KneserNey(
        [row[1] for row in ROWS if row[0] in range(20)], kneser_ney.discounts
    )
    buckets = [math.ceil(1000 * math.log(reference.perplexity(row[1]))) for row in ROWS]
    expected = []
    for (doc_id, text, lang, _), bucket in zip(ROWS, buckets):
        lang_buckets = sorted(
            b for row, b in zip(ROWS, buckets) if row[2] == lang and words_of(row[1])
        )
        is_retained = (
            bool(words_of(text))
            and bucket <= lang_buckets[math.ceil(0.7 * len(lang_buckets)) - 1]
        )
        expected.append((doc_id, lang, is_retained))
    result_df = queries.perplexity_quality(spark, str(tmp_path), quantile=0.7)
    assert_same_rows(result_df.select("doc_id", "lang", "kept").collect(), expected)


def test_drops_low_quality_and_retains_held_out_high_quality_documents(
    spark, sample_dir
):
    flagged_df = queries.perplexity_quality(spark, sample_dir, max_trusted_docs=150)
    labelled_pdf = flagged_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    retention_rate = labelled_pdf.groupby("quality").kept.mean()
    assert retention_rate[1] > 0.97 and retention_rate[0] < 0.5


def test_trains_on_every_trusted_document(spark, tmp_path):
    texts = [f"w{i % 7} own{i}" for i in range(10_050)]
    docs_df = documents(spark, make_doc_rows(texts))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores = queries.perplexity_quality(spark, str(tmp_path)).toPandas().perplexity
    # The texts are alike except for one unique word, so any left out of training would be an outlier.
    assert len(scores) == len(texts) and scores.max() < 1.01 * scores.min()


def test_hash_fallback_matches_reference_on_vocabulary_overflow(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "MAX_WORDS", 2)
    model = kneser_ney.train_with_hash_fallback(
        documents(spark, make_doc_rows(REFERENCE_TEXTS))
    )
    assert isinstance(model, kneser_ney.HashedModel)
    texts = [row[1] for row in ROWS]
    reference = KneserNey(REFERENCE_TEXTS, kneser_ney.discounts)
    actual = sorted(
        perplexity.score(documents(spark, make_doc_rows(texts)), model, 700).collect()
    )
    expected = [reference.perplexity(text) for text in texts]
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-5)


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_training_shuffle_bytes_per_word_are_bounded(spark):
    vocab = [f"w{i}" for i in range(3000)]
    texts = (" ".join(random.Random(seed).choices(vocab, k=500)) for seed in range(400))
    trusted_df = documents(spark, make_doc_rows(texts))
    bytes_before = get_shuffle_write_bytes(spark)
    kneser_ney.train(trusted_df)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 30 * 400 * 500


@pytest.mark.parametrize("ids", [0, 20, 10**6])
def test_shards_processed_in_multiple_waves_match_reference(
    spark, monkeypatch, tmp_path, ids
):
    monkeypatch.setattr(kneser_ney, "MAX_WORDS", ids)
    monkeypatch.setattr(kneser_ney, "_SHARD_TOKENS", 600)
    model = kneser_ney.train_with_hash_fallback(
        documents(spark, make_doc_rows(REFERENCE_TEXTS))
    )
    assert len(gram_tables.split_into_waves(model.shards)) > 1
    model.save(str(tmp_path))
    texts = [row[1] for row in ROWS]
    reference = KneserNey(REFERENCE_TEXTS, kneser_ney.discounts)
    expected = [reference.perplexity(text) for text in texts for _ in range(2)]
    # Both sides of the union produce identical document batches.
    docs_df = documents(spark, make_doc_rows(texts))
    for scoring_model in (model, kneser_ney.Model.load(spark, str(tmp_path))):
        actual = sorted(
            perplexity.score(docs_df.union(docs_df), scoring_model).collect()
        )
        assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-5)
        assert [row.n_words for row in actual[::2]] == [
            len(words_of(text)) for text in texts
        ]


def test_model_saved_with_plain_word_hashes_resolves_vocabulary(spark, tmp_path):
    (word_hash,), units_per_nat = (
        arrays.hash_words(pa.array(["a"])).view(np.int64).tolist(),
        kneser_ney.UNITS,
    )
    words = [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, -units_per_nat),
        (3, 0, -9 * units_per_nat),
        (4, word_hash, -5 * units_per_nat),
    ]
    spark.createDataFrame(words, ["id", "hash", "weight"]).write.parquet(
        f"{tmp_path}/words"
    )
    end_after_word = [(2 << 42 | 4 << 21, 2 * units_per_nat)]
    spark.createDataFrame(end_after_word, ["gram", "weight"]).write.parquet(
        f"{tmp_path}/grams"
    )
    model = kneser_ney.Model.load(spark, str(tmp_path))
    actual = sorted(
        perplexity.score(documents(spark, make_doc_rows(["a", "b"])), model).collect()
    )
    assert [math.log(row.perplexity) for row in actual] == pytest.approx([2, 5])


@pytest.mark.parametrize("length", [0, 1, 5000])
def test_pack_table_round_trip(length):
    rng = np.random.default_rng(length)
    table = rng.integers(-(2**63), 2**63, (3, length)) >> rng.integers(
        0, 64, (3, length)
    )
    unpacked = gram_tables.unpack_table(gram_tables.pack_table(table))
    assert sorted(unpacked.T.tolist()) == sorted(table.T.tolist())


def test_fingerprints_are_equal_only_for_equal_words():
    similar_words = [
        "a" * n_before + char + "a" * n_after
        for n_before in range(20)
        for n_after in range(20)
        for char in "aé\0"
    ]
    texts = [
        *(row[1] or "" for row in EDGE_CASE_ROWS),
        " ".join(similar_words),
        "\t\r".join(reversed(similar_words)),
    ]
    hashes, offsets = arrays.fingerprint_words(pa.array(texts))
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    words = [word for text in texts for word in words_of(text)]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize("kind", ["long", "int"])
def test_bloom_semi_join_matches_native_semi_join(spark, kind):
    docs_df = spark.range(60_000).selectExpr(
        "nullif(id % 50000, 3) AS doc_id", "id AS text"
    )
    trusted_df = spark.range(0, 9000, 3).selectExpr(
        f"CAST(nullif(id, 6) AS {kind}) AS doc_id"
    )
    result_df = bloom.semi_join(docs_df, trusted_df.union(trusted_df), "doc_id")
    assert_same_rows(
        result_df.collect(), docs_df.join(trusted_df, "doc_id", "semi").collect()
    )
