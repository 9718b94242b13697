"""Tests for exact deduplication and its underlying Bloom filter."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tallyloom.llm.bloom import (
    MAX_BLOCKS,
    build_counter_blocks,
    counting_filter,
    filter_of_repeats,
)
from tallyloom.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tests.llm.brute_force import by_id
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_doc_rows,
    collect_retained_rows,
)

ROWS = EDGE_CASE_ROWS + make_doc_rows(
    ["a b", "a\tb", "a \r\n b", " a b", "a b ", "A b", "a\xa0b", " "]
    + ["hot" if i % 3 == 0 else f"text {i}" for i in range(300)]
)


def normalise_text(row):
    return re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")


def group_of(row):
    candidates = (
        i
        for i, other in enumerate(ROWS)
        if len(other[1] or "") < 10 or other[1] == row[1]
    )
    matches = [i for i in candidates if normalise_text(ROWS[i]) == normalise_text(row)]
    return sorted(matches, key=lambda i: by_id(ROWS[i]))


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1], ids=["roomy", "overfull"])
def test_groups_match_brute_force_regardless_of_filter_saturation(spark, max_blocks):
    docs_df = documents(spark, ROWS)
    groups = list(map(group_of, ROWS))
    digests = [hashlib.sha256(normalise_text(row).encode()).hexdigest() for row in ROWS]
    expected = [
        (ROWS[i][0], ROWS[group[0]][0], len(group), i == group[0], digests[i])
        for i, group in enumerate(groups)
    ]
    assert to_multiset(duplicate_groups(docs_df, max_blocks)) == to_multiset(expected)
    expected_retained = to_multiset(ROWS[i] for i in {group[0] for group in groups})
    assert (
        collect_retained_rows(drop_exact_duplicates(docs_df, max_blocks), docs_df)
        == expected_retained
    )


@pytest.mark.parametrize("build", [counting_filter, filter_of_repeats])
def test_filter_flags_all_duplicates_with_few_false_positives(spark, build):
    df = spark.range(20_000).union(spark.range(1000))
    candidates_df, unique_df = build(df, col("id")).split(df, col("id"))
    assert candidates_df.filter("id < 1000").count() == 2000
    assert 18_800 < unique_df.count() == 21_000 - candidates_df.count()


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 997], ids=["whole", "folded"])
def test_counter_overflow_never_marks_duplicates_as_unique(spark, max_blocks):
    copies = explode(sequence(lit(0), 1 + col("id") % 70))
    df = spark.range(3000).select("id", copies).repartition(5)
    _, unique_df = counting_filter(df, col("id"), max_blocks).split(df, col("id"))
    assert unique_df.isEmpty()


def test_first_pass_shuffles_each_block_once_per_task(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    blocks_df = build_counter_blocks(
        spark.range(0, 100_000, numPartitions=4), col("id"), 5000
    )
    assert sum(row.hits for row in blocks_df.collect()) == 100_000
    plan_node = blocks_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() <= 4 * 5000
