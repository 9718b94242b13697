"""Tests for source target allocation, recursive shard splitting and the resulting data mix."""

import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tallyloom.llm.mixing import (
    MixConfig,
    _random_sort_key,
    mix_documents,
    build_mix_report,
    compute_shard_quotas,
    allocate_with_caps,
)
from tests.llm.brute_force import words_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    collect_retained_rows,
)

SOURCES = ["hot", "hot", "hot", "small", None, "unwanted"]
ROWS = EDGE_CASE_ROWS + [
    (i, random_text(i, 1 + i % 50), "en", SOURCES[i % 6]) for i in range(900)
]
WEIGHTS = {"hot": 4, "small": 9, None: 1, "web": 1, "books": 6}
MIX = MixConfig(WEIGHTS, total_ratio=1.1, block_words=100, min_shards=7)


def test_allocation_redistributes_excess_until_within_caps():
    assert allocate_with_caps(Fraction(80), [5, 2, 1], [99, 99, 99]) == [50, 20, 10]
    assert allocate_with_caps(Fraction(80), [5, 2, 1, 0], [20, 30, 99, 99]) == [
        20,
        30,
        30,
        0,
    ]
    assert allocate_with_caps(Fraction(80), [1, 1], [0, 10]) == [0, 10]


@pytest.mark.parametrize("times", [1, 10**12])
def test_shard_quotas_are_balanced_and_assign_each_block_once(times):
    quotas = times * np.array([500, 0, 37, 1, 220])
    offsets, counts = map(
        np.array,
        zip(*(compute_shard_quotas(quotas, shard, 11, 3) for shard in range(11))),
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quota_follows_hypergeometric_distribution():
    samples = [
        compute_shard_quotas(np.array([30, 70]), 2, 4, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(25 * 0.3, rel=0.02)
    assert np.var(samples) == pytest.approx(25 * 0.3 * 0.7 * 75 / 99, rel=0.1)


def test_mix_meets_targets_with_whole_documents(spark):
    docs_df = documents(spark, ROWS)
    report = build_mix_report(docs_df, MIX).collect()
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (row[0], len(words_of(row[1]))) for row in ROWS
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    targets = {row.source: row.target for row in report}
    assert sum(targets.values()) == pytest.approx(1.1 * sum(row.size for row in report))
    assert targets["unwanted"] == 0 and targets["hot"] == pytest.approx(
        4 * targets[None]
    )
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert {
        shard for row in report if row.source == "hot" for shard in row.shards
    } == set(range(7))

    mixed = collect_retained_rows(mix_documents(docs_df, MIX), docs_df)
    copies = Counter(row.doc_id for row in report for _ in row.shards)
    assert (
        set(mixed) <= set(ROWS)
        and Counter(row[0] for row in mixed.elements()) == copies
    )


def test_shards_are_shuffled_independently_of_input_order_and_partitioning(
    spark, configure
):
    baseline = mix_documents(documents(spark, ROWS), MIX).select("doc_id").collect()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        mix_documents(documents(spark, ROWS[::-1]), MIX).select("doc_id").collect()
        == baseline
    )
    assert sum(prev == curr for prev, curr in zip(baseline, baseline[1:])) < 10


def test_report_matches_sampled_documents_and_output_order(spark):
    docs_df = documents(spark, ROWS[len(EDGE_CASE_ROWS) :])
    report = {row.doc_id: row for row in build_mix_report(docs_df, MIX).collect()}
    shuffled_rows = [
        report[row.doc_id]
        for row in docs_df.orderBy(_random_sort_key(MIX.seed)).collect()
    ]
    cumulative_words = Counter()
    sampled_words = Counter()
    for row in shuffled_rows * MIX.max_epochs:
        sampled_words[row.doc_id] += row.size * (
            cumulative_words[row.source] + row.size / 2 < row.target
        )
        cumulative_words[row.source] += row.size
    assert {doc_id: row.taken for doc_id, row in report.items()} == sampled_words

    positions = sorted(
        (*position, row.doc_id)
        for row in shuffled_rows
        for position in zip(row.shards, row.turns)
    )
    assert [row.doc_id for row in mix_documents(docs_df, MIX).collect()] == [
        p[2] for p in positions
    ]


def test_blocks_are_never_broadcast(spark, capsys):
    build_mix_report(documents(spark, ROWS), MIX).explain()
    assert re.findall(r"(\w+)Join .*block#", capsys.readouterr().out) == ["SortMerge"]


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="More than 2 sources"):
        build_mix_report(
            documents(spark, EDGE_CASE_ROWS), MixConfig(WEIGHTS, max_sources=2)
        )
