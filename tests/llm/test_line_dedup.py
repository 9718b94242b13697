"""Compare line deduplication with a reference that maps each line to its first document."""

import random
import re
import string

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyloom.llm import line_dedup, queries
from tallyloom.llm.corpus import stored
from tallyloom.llm.line_dedup import (
    drop_repeated_lines,
    build_keep_bitmaps,
    build_line_report,
)
from tests.compare import assert_matches_sql, get_reference_sql
from tests.llm.brute_force import by_id
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_doc_rows,
    random_text,
    collect_retained_rows,
)

_LINES = [
    *(
        "",
        " ",
        "too short",
        "just ten!!",
        "JUST TEN!!",
        " \t just ten!!\r\x0b\x0c",
        "just  ten!!",
    ),
    *(
        "ÉCOLE DU SOIR",
        "École du soir",
        "école du soir",
        "\xa0just ten!!",
        "just ten!!\x00",
    ),
    *("😀" * 9, "😀" * 10, "Kelvin \u212a sign", "kelvin k sign"),
    *(random_text(seed, 5) for seed in range(300)),
]
ROWS = EDGE_CASE_ROWS + [
    (
        None if seed % 50 == 0 else seed // 2,
        "\n".join(rng.choices(_LINES, k=seed % 150)),
        "en",
        "",
    )
    for seed in range(400)
    for rng in [random.Random(seed)]
]


def brute_force_line_dedup(rows, min_chars):
    """Yield each row with the lines it retains after deduplication."""
    first_id_by_line = {}
    for row in sorted(rows, key=by_id):
        retained = []
        for line in (row[1] or "").split("\n"):
            key = line.strip(string.whitespace).encode().lower().decode()
            if (
                len(key) < min_chars
                or first_id_by_line.setdefault(key, row[0]) == row[0]
            ):
                retained.append(line)
        yield row, retained


def test_report_matches_hand_computed_values(spark):
    texts = [
        "All rights reserved\nshort\nall rights reserved",
        "Its own line\n  ALL RIGHTS RESERVED\r\nshort\n",
        "its own line",
        None,
    ]
    assert to_multiset(
        build_line_report(documents(spark, make_doc_rows(texts)))
    ) == to_multiset(
        [
            (0, 3, 0, texts[0]),
            (1, 4, 1, "Its own line\nshort\n"),
            (2, 1, 1, ""),
            (3, 1, 0, ""),
        ]
    )


@pytest.mark.parametrize("min_chars", [1, 10])
def test_report_matches_brute_force(spark, min_chars):
    expected = [
        (row[0], n_lines, n_lines - len(retained), "\n".join(retained))
        for row, retained in brute_force_line_dedup(ROWS, min_chars)
        for n_lines in [(row[1] or "").count("\n") + 1]
    ]
    assert to_multiset(
        build_line_report(documents(spark, ROWS), min_chars)
    ) == to_multiset(expected)


def test_drop_repeated_lines_changes_only_text_column(spark):
    docs_df = documents(spark, ROWS)
    expected = [
        (row[0], row[1] and "\n".join(retained), *row[2:])
        for row, retained in brute_force_line_dedup(ROWS, 10)
    ]
    assert collect_retained_rows(drop_repeated_lines(docs_df), docs_df) == to_multiset(
        expected
    )


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = [f"line number {i:020}" for i in range(100_000)]
    duplicate_lines = [lines[i] for i in (0, 63, 64, 70_001)]
    docs_df = documents(
        spark, make_doc_rows(["\n".join(duplicate_lines), "\n".join(lines)])
    )
    [bitmap] = build_keep_bitmaps(docs_df).collect()
    assert bitmap.keep == [(0, 2**63 - 2), (0, -2), (1091, ~(1 << 49))]
    expected_text = "\n".join(line for line in lines if line not in duplicate_lines)
    assert build_line_report(docs_df).filter("doc_id = 1").collect() == [
        (1, 100_000, 4, expected_text)
    ]


def test_hot_key_is_range_partitioned_evenly_with_single_sort(spark, capsys):
    rows = make_doc_rows(
        f"{random_text(i, 9)}\nthe same footer\n{random_text(-i - 0.5, 9)}"
        for i in range(6000)
    )
    lines_df = stored(line_dedup._hash_lines(documents(spark, rows[::-1]), 10))
    duplicates_df = line_dedup._find_duplicate_lines(lines_df).select(
        "doc_id", spark_partition_id()
    )
    actual = duplicates_df.collect()
    assert sorted(doc_id for doc_id, _ in actual) == list(range(1, 6000))
    assert (
        max(to_multiset(row[1:] for row in actual).values())
        < 1.5 * lines_df.count() / 8
    )
    duplicates_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    plan_nodes = re.findall(r"\b(?:Sort \[|Exchange \w+)", plan)
    assert plan_nodes == ["Sort [", "Exchange rangepartitioning"]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.repeated_lines(spark, sample_dir)
    assert_matches_sql(result_df, get_reference_sql(queries.repeated_lines), sample_dir)
    assert not result_df.filter("n_dropped > 0").isEmpty()
