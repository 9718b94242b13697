"""Test that token counts, token IDs and decoded text match the ``tokenizers`` library."""

import os
import random
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyloom.llm import bpe
from tallyloom.llm.arrays import flatten
from tallyloom.llm.token_counts import count_tokens
from tallyloom.llm.vocabulary import (
    DEFAULT_FILE,
    MERGED_ID,
    WordEncoder,
    load_vocabulary,
    merge_word,
    split_text,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, make_doc_rows

_FRAGMENTS = [
    *"ab Z9'!<|>\n\t\r\x85\xa0 　\x1c​é٣😀",
    *("  ", "'s", "'ll", "'S", "<|endoftext|>", "<|endoftext", " the", "aaaa"),
]
ROWS = EDGE_CASE_ROWS + make_doc_rows(
    "".join(random.Random(seed).choices(_FRAGMENTS, k=seed % 40)) for seed in range(600)
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def encode_token_ids(tokenizer, text):
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "word", ["", "a", " national", "a" * 7, "ab" * 20_000, "日"], ids=len
)
def test_each_merge_reduces_token_count_by_one(vocabulary, library, word):
    symbols, num_merges = merge_word(word.encode(), vocabulary.merges)
    assert tuple(
        symbol for symbol in symbols if symbol != MERGED_ID
    ) == encode_token_ids(library, word)
    assert len(word.encode()) - num_merges == len(encode_token_ids(library, word))


def test_batch_word_encoding_matches_reference(vocabulary, library):
    words = [
        "".join(random.Random(n).choices("aaethinö", k=n % 40)) for n in range(3000)
    ]
    words += ["<|endoftext|>", *("a" * length for length in range(40))]
    encoder = WordEncoder(vocabulary.merges, vocabulary.specials)
    actual = encoder.encode([word.encode() for word in words]).to_pylist()
    assert list(map(tuple, actual)) == [
        encode_token_ids(library, word) for word in words
    ]


def test_pre_tokenization_matches_reference_across_code_points(
    spark, vocabulary, library
):
    code_points = [
        code_point for code_point in range(0x32400) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{chr(code_point)}1" for code_point in code_points[i : i + 2000])
        for i in range(0, len(code_points), 2000)
    ]
    actual = (
        documents(spark, make_doc_rows(texts))
        .select(split_text("text", []), "text")
        .toArrow()
    )
    for words, text in zip(*actual.to_pydict().values()):
        expected = library.pre_tokenizer.pre_tokenize_str(text)
        assert words == [text[start:end] for _, (start, end) in expected]


def test_token_counts_match_reference(spark, vocabulary, library):
    expected = [
        (doc_id, len((text or "").encode()), len(encode_token_ids(library, text)))
        for doc_id, text, *_ in ROWS
    ]
    assert to_multiset(count_tokens(documents(spark, ROWS), vocabulary)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("frequent_words", [0, 30, 100_000])
def test_token_ids_match_reference_for_any_broadcast_size(
    spark, vocabulary, library, frequent_words
):
    encoded_rows = bpe.encode(
        documents(spark, ROWS), vocabulary, frequent_words
    ).collect()
    expected = [(row[0], encode_token_ids(library, row[1])) for row in ROWS]
    assert to_multiset(
        (row.doc_id, tuple(row.ids)) for row in encoded_rows
    ) == to_multiset(expected)


@pytest.mark.parametrize("repeats", [False, True])
def test_rare_words_include_text_hash_only_for_duplicate_doc_ids(
    spark, vocabulary, library, repeats
):
    rows = [(None, "no id!"), (1, None), (2, ""), (3, "odd wörds<|endoftext|>")]
    rows += [(None, "nor here"), (3, "other words"), rows[3]] * repeats
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    with mock.patch.object(bpe, "stored", wraps=bpe.stored) as stored_spy:
        encoded_rows = bpe.encode(docs_df, vocabulary, frequent_words=0).collect()
    expected = [(doc_id, encode_token_ids(library, text)) for doc_id, text in rows]
    assert to_multiset(
        (row.doc_id, tuple(row.ids)) for row in encoded_rows
    ) == to_multiset(expected)
    dtypes = dict(
        column for call in stored_spy.call_args_list for column in call.args[0].dtypes
    )
    assert ("text_hash" in dtypes) == repeats and dtypes["rare"] == "array<smallint>"


@pytest.mark.parametrize("largest", [65_534, 65_535])
def test_max_token_id_is_preserved_at_smallint_boundary(spark, vocabulary, largest):
    pieces = vocabulary.pieces | {largest: b"<end>"}
    extended_vocabulary = replace(
        vocabulary, pieces=pieces, specials={"<end>": largest}
    )
    encoded_df = bpe.encode(
        documents(spark, make_doc_rows(["<end><end>"])),
        extended_vocabulary,
        frequent_words=0,
    )
    assert encoded_df.first().ids == [largest, largest]


def test_collapse_repeats_preserves_duplicate_rows(spark, vocabulary, library):
    rows = EDGE_CASE_ROWS + ROWS[-3:] * 700
    encoded_rows = bpe.encode(
        documents(spark, rows), vocabulary, 30, collapse_repeats=True
    ).collect()
    expected = [(row[0], encode_token_ids(library, row[1])) for row in rows]
    assert to_multiset(
        (row.doc_id, tuple(row.ids)) for row in encoded_rows
    ) == to_multiset(expected)


def test_lists_are_reassembled_by_position_regardless_of_row_order():
    rows = [
        {
            "head": [n, None][i > 0],
            "rows": n * (i == 0),
            "list": n,
            "position": i,
            "part": [i],
        }
        for n in range(1, 9)
        for i in range(n)
    ]
    batches = pa.Table.from_pylist(random.Random(0).sample(rows, len(rows))).to_batches(
        5
    )
    reassembled = bpe._reassemble_lists(
        batches, lambda parts: tuple(map(np.asarray, flatten(parts)))
    )
    actual = {
        head.as_py(): values.tolist()
        for batch in reassembled
        for head, values in zip(*batch)
    }
    assert actual == {n: list(range(n)) for n in range(1, 9)}


def test_encode_decode_round_trip(spark, vocabulary):
    decoded_df = bpe.decode(bpe.encode(documents(spark, ROWS), vocabulary), vocabulary)
    assert to_multiset(decoded_df.select("doc_id", "text")) == to_multiset(
        (row[0], row[1] or "") for row in ROWS
    )


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    candidate_ids = [*range(90, 260), 50256, 99_999]
    id_lists = [
        random.Random(seed).choices(candidate_ids, k=seed % 9) for seed in range(300)
    ] + [None]
    rows = [(i, ids, "mine", "old") for i, ids in enumerate(id_lists)]
    encoded_df = spark.createDataFrame(
        rows, "id int, ids array<int>, head string, text string"
    )
    expected = [
        (i, "mine", library.decode(ids or [], skip_special_tokens=False))
        for i, ids in enumerate(id_lists)
    ]
    assert to_multiset(bpe.decode(encoded_df, vocabulary)) == to_multiset(expected)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokenizer_types(file):
    with pytest.raises(ValueError):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], file))
