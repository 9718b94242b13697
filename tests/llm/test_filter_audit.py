"""Compare the filter audit with applying the filters sequentially in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from tallyloom.llm import queries
from tallyloom.llm.filter_audit import (
    IS_DUPLICATE,
    audit_filters,
    positional_popcount,
    standard_filters,
)
from tests.compare import assert_matches_sql, get_reference_sql
from tests.llm.brute_force import by_id, words_of
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, make_doc_rows


def get_failed_filters(rows):
    """Yield each row with the letters of the standard filters it fails."""
    first_id_by_text = {}
    for row in sorted(rows, key=by_id):
        text, words = row[1] or "", words_of(row[1])
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            any(symbol in text for symbol in "#$%&*|"),
            first_id_by_text.setdefault(text, row[0]) != row[0],
        )
        yield row, {letter for letter, failed in zip("ABCDE", failure_flags) if failed}


def brute_force_audit(rows, good_ids, toxic_ids):
    row_failures = list(get_failed_filters(rows))
    for lang in {row[2] or "" for row in rows}:
        docs = [
            (row[0], failed) for row, failed in row_failures if (row[2] or "") == lang
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, letter in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if letter in failed]
                remaining = [doc for doc in remaining if letter not in doc[1]]
                redundant = sum(letter in failed for _, failed in docs) - len(removed)
                unique_fails = sum(failed == {letter} for _, failed in docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    unique_fails,
                    *removed_by_label,
                )
                steps.append((letter, (lang, "".join(order), step, *counts)))
                shapley[letter] += len(removed)
        yield from ((*row, shapley[letter]) for letter, row in steps)


def make_borderline_text(rng):
    """Generate a text that is at, or off by one from, each filter's threshold."""
    n_words = rng.choice([199, 200])
    n_distinct = rng.choice([99, 100])
    words = (f"wö{i % (n_distinct - 1):02}" for i in range(n_words - 1))
    text = " ".join([*words, rng.choice(".....<#$%&*|")]).ljust(1100, "x")
    return text.replace("x", "X", rng.choice([33, 34]))


@given(st.lists(st.integers(0, 2**32 - 1), max_size=200), st.integers(1, 500))
def test_positional_popcount_counts_every_bit_position(words, repeats):
    expected = [repeats * sum(word >> bit & 1 for word in words) for bit in range(32)]
    assert (
        positional_popcount(np.array(words * repeats, np.uint32)).tolist() == expected
    )


def test_two_filter_audit_matches_hand_computed_values(spark):
    docs_df = documents(spark, make_doc_rows(["a", "a", "long", "long", "b", "other"]))
    audit_df = audit_filters(
        docs_df, {"S": length("text") < 2, "C": IS_DUPLICATE}, col("source")
    )
    assert audit_df.columns[3:] == [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "shapley",
    ]
    assert sorted(map(tuple, audit_df.collect())) == [
        ("web", "CS", 1, 4, 2, 0, 1, 3),
        ("web", "CS", 2, 2, 2, 1, 2, 5),
        ("web", "SC", 1, 3, 3, 0, 2, 5),
        ("web", "SC", 2, 2, 1, 1, 1, 3),
    ]


def test_all_orders_match_brute_force_on_edge_case_rows_and_labels(spark):
    rng = random.Random(0)
    langs = rng.choices(["en", "de", "", None], k=300)
    rows = [(i, make_borderline_text(rng), lang, "") for i, lang in enumerate(langs)]
    rows += [*EDGE_CASE_ROWS, (999, " ".join(map(str, range(500_000))), "en", "")]
    flags = [True, False, None]
    labels = [
        (rng.randrange(-9, 400), rng.choice(flags), rng.choice(flags))
        for _ in range(300)
    ]
    good_ids, toxic_ids = ({row[0] for row in labels if row[i]} for i in (1, 2))
    labels_df = spark.createDataFrame(
        [*labels, (None, True, True)], "doc_id long, good boolean, toxic boolean"
    )
    audit_df = audit_filters(
        documents(spark, rows), standard_filters(), col("lang"), labels_df
    )
    assert len({frozenset(failed) for _, failed in get_failed_filters(rows)}) == 32
    assert to_multiset(audit_df) == to_multiset(
        brute_force_audit(rows, good_ids, toxic_ids)
    )


def test_null_condition_does_not_count_as_failure(spark):
    docs_df = documents(spark, make_doc_rows([None, "x"]))
    audit_df = audit_filters(docs_df, {"X": col("text") == "x"}, lit(7))
    assert audit_df.collect() == [("7", "X", 1, 1, 1, 0, 1, 1)]


@pytest.mark.parametrize("letters", [[], list("ABCDEF"), ["AB"]])
def test_rejects_invalid_filter_count_or_name(spark, letters):
    with pytest.raises(ValueError, match="single letter"):
        audit_filters(
            documents(spark, []), dict.fromkeys(letters, IS_DUPLICATE), col("lang")
        )


def test_query_matches_reference_sql(spark, sample_dir):
    query = queries.filter_interactions
    assert_matches_sql(query(spark, sample_dir), get_reference_sql(query), sample_dir)
