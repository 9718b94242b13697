"""Query tests on synthetic texts that exceed an Arrow batch and differ only in their suffixes."""

import hashlib
import os

import pytest
from pyspark.sql.functions import lit
from tallyloom.llm.filter_audit import audit_filters, standard_filters
from tests.llm.corpora import documents, make_doc_rows, random_text

NUM_WORDS = 400_000
BODY = " ".join(f"w{i}" for i in range(NUM_WORDS))
SHARED_PASSAGE = random_text("shared", 150)
# The password is a dummy test value.
TEXTS = [
    f"{BODY}\n{SHARED_PASSAGE}",
    f"{BODY}  {SHARED_PASSAGE}",
    f"{BODY}\npassword=hunter2!",
    f"x {SHARED_PASSAGE}",
]
QUERY_NAMES = [
    *(
        "token_counts",
        "bpe_round_trip",
        "secret_spans",
        "perplexity_quality",
        "near_duplicates",
    ),
    *("source_mix", "exact_duplicates", "repetition_quality", "repeated_lines"),
]


def test_filter_audit_does_not_truncate_long_texts(spark):
    docs_df = documents(spark, make_doc_rows([BODY, f"{BODY} #", f"{BODY} x", BODY]))
    steps_df = audit_filters(docs_df, standard_filters(), lit("all")).filter(
        "filter_order = 'ABCDE'"
    )
    assert dict(steps_df.select("step", "removed").collect()) == {
        1: 0,
        2: 0,
        3: 0,
        4: 1,
        5: 1,
    }
