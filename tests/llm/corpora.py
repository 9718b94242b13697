"""Small synthetic corpora for the tests."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row hash slot lane0 digest place kept size lot shard turn document counts ids words key node "
    "fingerprint count n_words text_hash"
).split()
_WORDS = [
    prefix + suffix
    for prefix in "bdklmnprst"
    for suffix in ("a", "el", "ino", "ö", "ur")
]


def random_text(seed, n_words):
    """Return a text of ``n_words`` random words, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(_WORDS, k=n_words))


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def make_doc_rows(texts, start_id=0):
    """Build one document row per text, with sequential ids."""
    return [(start_id + i, text, "en", "web") for i, text in enumerate(texts)]


EDGE_CASE_ROWS = [
    (-1, None, None, None),
    (-2, "", "en", "web"),
    (-3, " \t\r\n\x0b\x0c ", "en", "web"),
    (-4, "one", None, "web"),
    (-5, "ONE", "en", None),
    (-6, "naïve 😀 日本語 x y\x1cz\x00 <|endoftext|> #*$%", "ja", "Ünï"),
    (-7, random_text("twice", 150), "en", "web"),
    (-7, random_text("twice", 150), "en", "web"),
    (-8, random_text("first under one id", 120), "en", "web"),
    (-8, random_text("second under one id", 120), "en", "books"),
    (None, random_text("twice", 150), "en", "web"),
    (None, random_text("no id", 130), "de", "books"),
    (None, None, None, None),
    (2**63 - 1, random_text("long", 40_000), "en", "books"),
    (-(2**63), "z" * 3000, "en", "web"),
]


def documents(spark, rows):
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def collect_retained_rows(result_df, docs_df):
    """Collect a filter's output as a multiset, asserting the schema and extra columns are unchanged."""
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert all(list(row[4:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return to_multiset(row[:4] for row in rows)
