"""Test the operators' shuffles and skew handling when one key holds a third of all rows."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql.functions import array, length, spark_partition_id

from tallyloom.llm import bpe, near_dedup, queries, warc
from tallyloom.llm.corpus import stored
from tallyloom.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tallyloom.llm.mixing import MixConfig, mix_documents
from tallyloom.llm.repetition import drop_repetitive
from tallyloom.llm.token_counts import count_tokens
from tallyloom.llm.vocabulary import load_vocabulary
from tallyloom.sources.scratch import scratch_table
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_doc_rows,
    random_text,
)
from tests.test_scaling import TINY_SKEW_LIMITS


@pytest.fixture(scope="module")
def hot_corpus(spark):
    """Return a skewed corpus in which a third of the rows share the same text and source."""
    rows = [
        (
            (i, random_text(i, 8), "en", f"site{i % 50}")
            if i % 3
            else (i, "the hot text", "en", "hot")
        )
        for i in range(9000)
    ]
    return stored(documents(spark, rows).repartition(8))


@pytest.fixture
def executed_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_per_document_operators_do_not_shuffle(spark, hot_corpus, executed_plan):
    vocabulary = load_vocabulary()
    encoded_df = hot_corpus.select("doc_id", array(length("text")).alias("ids"))
    counts_df = count_tokens(hot_corpus, vocabulary)
    decoded_df = bpe.decode(encoded_df, vocabulary)
    for result_df in (counts_df, decoded_df, drop_repetitive(hot_corpus)):
        plan = executed_plan(result_df)
        assert (
            not re.search(r"\bExchange|BatchEvalPython", plan)
            and plan.count("Arrow") == 1
        )


def test_exact_dedup_drops_duplicates_map_side_before_shuffle(
    hot_corpus, executed_plan
):
    plan = executed_plan(drop_exact_duplicates(hot_corpus))
    assert re.search(
        r"Exchange hashpartitioning\(digest.*\n.*WindowGroupLimit .*Partial", plan
    )


@pytest.mark.parametrize("report", [duplicate_groups, near_dedup.near_duplicate_groups])
def test_duplicate_group_labelling_uses_skew_join(
    hot_corpus, configure, executed_plan, report
):
    result_df = report(hot_corpus)
    configure(TINY_SKEW_LIMITS)
    assert "skew=true" in executed_plan(result_df)


def test_resolve_revisits_uses_skew_join_for_hot_payload(
    hot_corpus, tmp_path, configure, executed_plan
):
    pages_df = hot_corpus.select("doc_id", "source", "text").toDF(
        "page_id", "url", "html"
    )
    index_df = stored(warc.write_archives(pages_df, str(tmp_path)).repartition(8))
    configure(TINY_SKEW_LIMITS)
    assert "skew=true" in executed_plan(warc.resolve_revisits(index_df))


def test_compressed_vectors_uses_skew_join_for_hot_label_error(
    spark, tmp_path, configure, executed_plan
):
    vectors_df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "id AS vec_id",
        "array(sin(id), cos(id), 0, 1) AS embedding",
        "id * sign(id % 3) AS label",
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = queries.compressed_vectors(spark, str(tmp_path))
    configure(TINY_SKEW_LIMITS)
    assert "skew=true" in executed_plan(result_df)


def test_hot_source_is_balanced_across_shards(hot_corpus):
    config = MixConfig({"hot": 9, "site1": 1}, block_words=30, min_shards=8)
    shards = (
        mix_documents(hot_corpus, config)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    sizes = [size for _, size in shards]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)


def test_near_duplicates_and_shared_passages_need_few_comparisons_per_document(spark):
    near_duplicates = [
        replace_random_words(random_text("family", 300), seed, 1 + seed % 3)
        for seed in range(1000)
    ]
    overlapping_texts = [
        f"{random_text('passage', 150)} {random_text(seed, 40)}" for seed in range(1000)
    ]
    with mock.patch.object(
        near_dedup, "_confirm", wraps=near_dedup._confirm
    ) as confirm_spy:
        groups_df = near_dedup.near_duplicate_groups(
            documents(spark, make_doc_rows(near_duplicates + overlapping_texts))
        )
    assert groups_df.filter("kept").count() == 1001
    assert (
        sum(call.args[0].distinct().count() for call in confirm_spy.call_args_list)
        < 10 * 2000
    )


def test_finds_near_duplicate_templated_pages_without_comparing_all_pairs(spark):
    def render_page(variants):
        slots = (f"{slot}.{variant}" for slot, variant in enumerate(variants))
        return " ".join(f"{slot}.{word}" for slot in slots for word in range(8))

    pages = [random.Random(seed).choices(range(3), k=30) for seed in range(3200)]
    # A page with three slots changed is still 76% similar to the original.
    edited_pages = [
        [(variant + (i in (7, 8, 20))) % 3 for i, variant in enumerate(p)]
        for p in pages[:300]
    ]
    docs_df = documents(spark, make_doc_rows(map(render_page, pages + edited_pages)))
    band_match_spy = mock.Mock(wraps=near_dedup._sharing_a_band)
    with mock.patch.object(near_dedup, "_sharing_a_band", band_match_spy):
        groups_df = near_dedup.near_duplicate_groups(docs_df)
    duplicates = groups_df.filter("NOT kept").select("doc_id", "component_id").collect()
    assert sorted(duplicates) == [(3200 + i, i) for i in range(300)]
    assert band_match_spy.call_args.args[0].count() < 2 * 3500


def test_encoding_runs_at_most_one_python_operator_per_stage(hot_corpus, capsys):
    with mock.patch(
        "tallyloom.llm.corpus.scratch_table", wraps=scratch_table
    ) as scratch_table_spy:
        encoded_df = bpe.encode(
            hot_corpus, load_vocabulary(), 20, collapse_repeats=True
        )
    encoded_df.collect()
    for df in [
        *(call.args[0] for call in scratch_table_spy.call_args_list),
        encoded_df,
    ]:
        df.explain()
    stages = re.split("Exchange|== [A-Za-z ]+ ==", capsys.readouterr().out)
    assert max(stage.count("Arrow") for stage in stages) == 1
