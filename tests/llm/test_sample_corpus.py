"""Compare each query's full output on the sample corpus with a pure-Python reference."""

import base64
import hashlib
import os
import re
from collections import Counter
from itertools import compress, cycle

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyloom.llm import queries
from tallyloom.llm.vocabulary import DEFAULT_FILE
from tests.llm import brute_force
from tests.llm.brute_force import flag_repeated_windows, words_of
from tests.llm.corpora import to_multiset


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def read_columns(data_dir, table, *columns):
    return (
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )


def read_corpus(data_dir):
    ids, texts = read_columns(data_dir, "documents", "doc_id", "text")
    return ids, [text or "" for text in texts]


def test_tokens_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    counts, digests = [], []
    for doc_id, text in zip(*read_corpus(sample_dir)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        digests.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(counts)
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == to_multiset(
        digests
    )


def test_secret_spans_include_every_pattern_match(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    for doc_id, text in zip(*read_corpus(sample_dir)):
        row, spans = rows_by_id.pop(doc_id), brute_force.find_pattern_spans(text)
        kind_counts = Counter(span[0] for span in spans)
        span_strings = ["%s:%d:%d" % span for span in spans]
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(span_strings))
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == span_strings
    assert not rows_by_id


def test_repeated_passages_match_brute_force(spark, small_dir):
    ids, texts = read_corpus(small_dir)
    overlap_flags = brute_force.flag_ngram_overlap(list(zip(ids, texts)), 51)
    texts, expected = [text.encode() for text in texts], []
    for doc_id, text, mask, has_overlap in zip(
        ids, texts, flag_repeated_windows(texts, 400), overlap_flags
    ):
        deduped = bytes(compress(text, (not flag for flag in mask)))
        runs = brute_force.find_true_runs(mask)
        removed_fraction = sum(mask) / max(len(text), 1)
        details = (
            has_overlap or any(mask),
            deduped.decode(errors="replace"),
            runs,
            removed_fraction,
        )
        expected.append(
            (doc_id, len(text), sum(mask), len(runs), sha256(deduped), *details)
        )
    assert any(0 < removed < size for _, size, removed, *_ in expected)
    actual = queries.repeated_passages(spark, small_dir).collect()
    assert to_multiset(
        (*row[:7], tuple(map(tuple, row.spans)), row[8]) for row in actual
    ) == to_multiset(expected)


def test_warc_round_trip_preserves_every_page(spark, sample_dir):
    ids, pages = read_columns(sample_dir, "pages", "page_id", "html")
    payloads = [(html or "").encode() for html in pages]
    expected = []
    max_page_ids = {payload: page_id for page_id, payload in sorted(zip(ids, payloads))}
    for page_id, payload in zip(ids, payloads):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if max_page_ids[payload] == page_id
            else ("revisit", max_page_ids[payload])
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert to_multiset(queries.warc_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )


def test_near_duplicates_match_all_pairs_comparison(spark, sample_dir):
    (ids, texts), expected = read_corpus(sample_dir), []
    for doc_id, text, group in zip(
        ids, texts, brute_force.find_near_duplicate_groups(texts)
    ):
        min_id = min(ids[i] for i in group)
        num_shingles = len(brute_force.get_shingles(text))
        expected.append((doc_id, num_shingles, min_id, doc_id == min_id, len(group)))
    assert sum(row[3] for row in expected) < len(set(texts))
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )


def test_source_mix_follows_weights_capped_at_two_epochs(spark, sample_dir):
    ids, texts, sources = read_columns(
        sample_dir, "documents", "doc_id", "text", "source"
    )
    sizes = [len(words_of(text)) for text in texts]
    totals = Counter()
    for source, size in zip(sources, sizes):
        totals[source] += size
    weights, capped_targets = dict(zip(sorted(totals), cycle((5, 2, 1)))), {}
    while True:
        words_per_weight = (1.5 * sum(sizes) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > 2 * totals[name]
        ]
        if not over_cap:
            break
        capped_targets |= {name: 2 * totals[name] for name in over_cap}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
    targets = capped_targets | {
        name: weight * words_per_weight for name, weight in weights.items()
    }

    actual = queries.source_mix(spark, sample_dir).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        zip(ids, sizes, map(totals.get, sources))
    )
    assert capped_targets and {
        row.source: row.target for row in actual
    } == pytest.approx(targets)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_repetition_counts_match_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text in zip(*read_corpus(sample_dir)):
        words = tuple(words_of(text))
        lines = list(filter(words_of, text.split("\n")))
        num_repeated = sum(flag_repeated_windows([words], 8)[0])
        num_symbols, num_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
            lines
        ) - len(set(lines))
        counts = (
            len(words),
            len("".join(words)),
            num_symbols,
            num_duplicate_lines,
            num_repeated,
        )
        expected.append(
            (doc_id, *counts, len(words) < 20 or 100 * num_repeated > 30 * len(words))
        )
    actual = queries.repetition_quality(spark, sample_dir).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(expected)
    quality_by_id = dict(zip(*read_columns(sample_dir, "labels", "doc_id", "quality")))
    extra_rejected_ids = {
        row.doc_id for row in actual if not row.base_failed and not row.kept
    }
    assert {
        quality_by_id[doc_id] for doc_id in extra_rejected_ids & quality_by_id.keys()
    } == {0}
