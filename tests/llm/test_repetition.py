"""Check repetition metrics against a brute-force scan of every window."""

import re
from itertools import compress, count
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.repetition import drop_repetitive, repeat_lengths, repetition_report
from tests.llm.brute_force import flag_repeated_windows, words_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_doc_rows,
    random_text,
    collect_retained_rows,
)

SHORT_REPEAT_TEXT = " ".join(f"buy it now for less item{i}" for i in range(20))
LONG_REPEAT_TEXT = f"{random_text('echo', 201)} ! {random_text('between', 1500)} ? {random_text('echo', 201)}"
ROWS = EDGE_CASE_ROWS + make_doc_rows(
    [
        SHORT_REPEAT_TEXT,
        LONG_REPEAT_TEXT,
        *(
            f"{random_text('a', 15)} ! {random_text('b', n_words)} ? {random_text('a', 15)}"
            for n_words in (67, 68)
        ),
        *(random_text("brief", n_words) for n_words in (19, 20)),
        *("la " * repeats for repeats in (8, 9, 300)),
        "menu\n\nmenu\n \n \nmenu \nmenu\r\nmenu\n<a> | & # é",
    ]
)


def expected_row(doc_id, text):
    words = tuple(words_of(text))
    lines = [line for line in text.split("\n") if words_of(line)]

    def get_repeated_words(width):
        return list(compress(words, flag_repeated_windows([words], width)[0]))

    n_chars = len("".join(words))
    n_repeated_words = len(get_repeated_words(8))
    n_repeated_chars = len("".join(get_repeated_words(5)))
    longest_repeat = next(
        width for width in count() if not get_repeated_words(width + 1)
    )
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    is_retained = (
        not base_failed and n_repeated_chars <= 0.4 * n_chars and longest_repeat <= 200
    )
    base_metrics = (
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return (
        doc_id,
        len(words),
        n_chars,
        *base_metrics,
        base_failed,
        is_retained,
        n_repeated_chars,
        longest_repeat,
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 2), max_size=60))
def test_repeat_lengths_returns_longest_repeat_at_each_position(symbols):
    suffixes = [[*symbols[i:], 0] for i in range(len(symbols) + 1)]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes
                if other != suffix
            ),
            default=0,
        )
        for suffix in suffixes
    ]
    assert repeat_lengths(np.array([*symbols, 0])).tolist() == expected


def test_metrics_and_filter_results_match_brute_force(spark):
    docs_df = documents(spark, ROWS)
    expected = [expected_row(row[0], row[1] or "") for row in ROWS]
    report_df = repetition_report(docs_df).drop("n_maximal_repeats", "covered_fraction")
    assert to_multiset(report_df) == to_multiset(expected)
    expected_retained = compress(ROWS, (row[7] for row in expected))
    assert collect_retained_rows(drop_repetitive(docs_df), docs_df) == to_multiset(
        expected_retained
    )


def test_maximal_repeats_detect_repetition_missed_by_fixed_windows(spark):
    report_df = repetition_report(
        documents(spark, make_doc_rows([SHORT_REPEAT_TEXT, LONG_REPEAT_TEXT]))
    )
    result_df = report_df.select(
        "base_failed", "kept", "n_maximal_repeats", "longest_repeat"
    )
    assert to_multiset(result_df) == to_multiset(
        [(False, False, 20, 5), (False, False, 2, 201)]
    )
