"""Tests for the built-in queries and the pipeline on sample and empty tables."""

import hashlib
import re
from unittest import mock

import pyarrow.parquet as pq
import pytest
from tallyloom.llm import queries
from tallyloom.sources.scratch import scratch_table
from tests.compare import assert_matches_sql, get_reference_sql
from tests.llm.corpora import to_multiset, documents, make_doc_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def empty_corpus(small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in (
        "documents.parquet",
        "pages.parquet",
        "labels.parquet",
        "embeddings.parquet",
    ):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{table}").empty_table(), corpus_dir / table
        )
    return str(corpus_dir)


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    query = queries.exact_duplicates
    assert_matches_sql(query(spark, sample_dir), get_reference_sql(query), sample_dir)


def test_digests_match_hand_computed_values(spark, tmp_path):
    # The token is a dummy test value.
    texts = ["Hello world", f"é token={'ab' * 12}"]
    documents(spark, make_doc_rows(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_df = queries.bpe_round_trip(spark, str(tmp_path)).where("doc_id = 0")
    assert to_multiset(encoded_df) == to_multiset(
        [(0, 2, sha256("15496,995"), sha256("Hello world"))]
    )
    spans = "assign:2:32,hex:8:32"
    assert to_multiset(queries.secret_spans(spark, str(tmp_path))) == to_multiset(
        [(0, 0, 0, 0, sha256(""), "", 0), (1, 1, 0, 1, sha256(spans), spans, 0)]
    )


def test_near_duplicates_retain_all_rows_with_smallest_id(spark, tmp_path):
    rows = [*make_doc_rows(["a b", "A  b", None]), *make_doc_rows(["a b"])]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.near_duplicates(spark, str(tmp_path)).select(
        "doc_id", "component_id", "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 0, True), (0, 0, True), (1, 0, False), (2, 2, True)]
    )


@pytest.mark.parametrize("name", ["secret_spans", "exact_duplicates", "repeated_lines"])
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, small_dir, capsys, name
):
    with mock.patch(
        "tallyloom.llm.corpus.scratch_table", wraps=scratch_table
    ) as scratch_table_spy:
        result_df = getattr(queries, name)(spark, small_dir)
    for df in [*(call.args[0] for call in scratch_table_spy.call_args_list), result_df]:
        df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
