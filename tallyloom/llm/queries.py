"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    equal_null,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    sha2,
    size,
    transform,
    try_sum,
    xxhash64,
)

from tallyloom.llm import bpe, kneser_ney, perplexity, vector_codes, warc
from tallyloom.llm.bloom import MAX_BLOCKS, semi_join
from tallyloom.llm.corpus import read_documents, stored
from tallyloom.llm.exact_dedup import duplicate_groups
from tallyloom.llm.filter_audit import audit_filters, standard_filters
from tallyloom.llm.line_dedup import MIN_CHARS, build_line_report
from tallyloom.llm.mixing import MixConfig, build_mix_report
from tallyloom.llm.near_dedup import near_duplicate_groups
from tallyloom.llm.repetition import repetition_report
from tallyloom.llm.secret_scan import PATTERN_KINDS, find_secrets
from tallyloom.llm.substring_dedup import remove_repeats
from tallyloom.llm.token_counts import count_tokens
from tallyloom.llm.vocabulary import load_vocabulary
from tallyloom.operators.joins import null_safe_join
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import table_path


def _rotating_weights(sources: Sequence[str | None]) -> list[int]:
    return list(islice(cycle((5, 2, 1)), len(sources)))


TRAINING_MIX = MixConfig(_rotating_weights, total_ratio=1.5, max_epochs=2)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those longer than ``limit`` tokens."""
    counts = count_tokens(read_documents(spark, data_dir), load_vocabulary(tokenizer))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a pattern-match digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and text."""
    vocabulary = load_vocabulary(tokenizer)
    return bpe.compute_decoded_checksums(
        bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400, min_words: int = 51
) -> DataFrame:
    """Remove every passage that occurs more than once and report the removals per document.

    ``has_repeats`` is also set when a document shares ``min_words`` consecutive words with another
    but the match has too few bytes to be removed. The result includes the cleaned ``text``, where
    truncated characters become U+FFFD, the removed ``spans`` as byte offsets, and the fraction of
    bytes removed.
    """
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(read_documents(spark, data_dir), min_bytes, min_words).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "has_repeats",
        make_valid_utf8(col("kept").cast("string")).alias("text"),
        "spans",
        (removed_bytes / greatest("n_bytes", lit(1))).alias("removed_share"),
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages to WARC files, read them back via the index, and return record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "warc")
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    records = warc.read_records(
        warc.write_archives(pages, archive_dir, min_revisit_bytes), archive_dir
    )
    with_sizes = records.withColumn("payload_bytes", length("payload").cast("long"))
    return warc.resolve_revisits(
        stored(with_sizes.drop("payload", "url")), "payload_bytes"
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def perplexity_quality(
    spark: SparkSession,
    data_dir: str,
    max_trusted_docs: int | None = None,
    quantile: float = 0.9,
) -> DataFrame:
    """Score each document's perplexity and flag whether it is within its language's ``quantile``.

    The model is trained on the full vocabulary of every document whose labels all have ``quality``
    1. To hold some out, set ``max_trusted_docs``; that many are sampled by a hash of their id.
    """
    docs = read_documents(spark, data_dir)
    trusted = (
        spark.read.parquet(table_path(data_dir, "labels"))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter(col("quality") == 1)
    )
    if max_trusted_docs is not None:
        trusted = trusted.orderBy(xxhash64("doc_id")).limit(max_trusted_docs)
    training_texts = (
        semi_join(docs.select("doc_id", "text"), trusted, "doc_id")
        .select("text")
        .distinct()
    )
    model = kneser_ney.train_with_hash_fallback(training_texts)
    return perplexity.flag_by_perplexity(perplexity.score(docs, model), quantile)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.75 on five-word shingles.

    Every row with a group's smallest id is ``kept``, including duplicate rows.
    """
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("kept", equal_null("doc_id", "component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a 150% mix with source weights cycling 5, 2, 1."""
    return build_mix_report(read_documents(spark, data_dir), TRAINING_MIX)


def exact_duplicates(
    spark: SparkSession, data_dir: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Group documents by whitespace-normalised text and flag the one to keep in each group."""
    return duplicate_groups(read_documents(spark, data_dir), max_blocks)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and flag whether it is kept."""
    return repetition_report(read_documents(spark, data_dir))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding to a four-byte code, with its squared error and per-label total."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    codebooks = vector_codes.train(vectors)
    codes = stored(
        vector_codes.encode(vectors.select("vec_id", "label", "embedding"), codebooks)
    )
    label_errors = codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    return null_safe_join(codes, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def repeated_lines(
    spark: SparkSession, data_dir: str, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Keep each line only in the first document containing it, and report removals per document."""
    report = build_line_report(read_documents(spark, data_dir), min_chars)
    return report.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per language, at each step of every filter order."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id",
        (col("quality") == 1).alias("good"),
        (col("toxic") == 1).alias("toxic"),
    )
    return audit_filters(
        read_documents(spark, data_dir), standard_filters(), col("lang"), labels
    )
