"""BPE encoding by joining against distinct words, and decoding by joining against token pieces.

Spark splits the texts into words, each distinct word is encoded once, and the ids are joined back
by position. Word frequencies are heavily skewed, so the lookup table has two parts:

- A bounded number of frequent words are broadcast, so that hot keys are never shuffled. They are
  chosen from a sample; the choice affects performance but never the ids.
- All other words are materialized on shared storage. Their occurrences are joined on the word and
  regrouped by document. These rows dominate the shuffle, so they are kept narrow.

No stage runs more than one Python UDF, since each one needs its own worker process per core.

Every row is encoded in full regardless of its id, and duplicate rows are preserved. Encoding
ignores other columns, and empty input produces no rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.arrays import flatten, lengths_to_offsets, pack, unpack
from tallyloom.llm.corpus import (
    Batches,
    Columns,
    map_batches,
    create_broadcast_table,
    stored,
    text_or_empty,
)
from tallyloom.llm.vocabulary import Vocabulary, WordEncoder, split_text
from tallyloom.operators.joins import null_safe_join
from tallyloom.sources.scratch import passing_tables

_DOCUMENT = ["doc_id", "text_hash"]
_LONGEST_FREQUENT_WORD = 32
_KEYS_PER_ROW = 8
_ID_BYTES = 4
_HOLE = -1
_MAX_SHORT = 32_767
_COPIES_PER_ROW = 256

RaggedArray = tuple[np.ndarray, np.ndarray]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    frequent_words: int = 250_000,
    sample_docs: int = 20_000,
    collapse_repeats: bool = False,
) -> DataFrame:
    """Encode each document as token ``ids``, adding no special tokens. Null text has no tokens.

    ``n_tokens`` is the token count, and ``ids_sha256`` is the digest of the comma-separated decimal
    ids. ``frequent_words`` limits the size of the broadcast lookup table. ``collapse_repeats``
    shuffles the texts to encode duplicate rows only once, which pays off for multi-epoch mixes.
    """
    words = split_text(col("text"), list(vocabulary.specials))
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    if collapse_repeats:
        texts = stored(_collapse_duplicates(texts))
    else:
        texts = texts.withColumns({"text_hash": xxhash64("text"), "copies": lit(1)})
    frequent_df = _find_frequent_words(texts, words, frequent_words, sample_docs)
    frequent_df = broadcast(_encode_distinct_words(frequent_df, vocabulary))
    doc_keys = _document_key_columns(texts)
    rare_df = _encode_rare_words(texts, doc_keys, words, frequent_df, vocabulary)

    lookup_df = _broadcast_lookup(
        texts, struct(*_DOCUMENT, "copies"), words, frequent_df, missing=[_HOLE]
    )
    schema = "doc_id long, text_hash long, copies int, packed binary"
    packed_df = map_batches(lookup_df, _pack_documents, schema)
    joined = null_safe_join(packed_df, rare_df.hint("merge"), doc_keys, "left")
    joined = joined.select(
        "doc_id", "copies", "packed", coalesce("rare", array()).alias("rare")
    )
    schema = "doc_id long, ids array<int>, n_tokens long, ids_sha256 string, copies int"
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        map_batches(joined, _fill_placeholders, schema)
        .withColumn("copies", copy_index)
        .drop("copies")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Null or unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. An existing ``text`` column
    is overwritten and other columns are preserved. The pieces are broadcast to avoid a shuffle.
    """
    pieces = create_broadcast_table(
        encoded.sparkSession, [*vocabulary.pieces.items()], "id int, piece binary"
    )
    passthrough = struct("*").withField("text", lit("")).dropFields("ids")
    lookup_df = _broadcast_lookup(encoded, passthrough, col("ids"), pieces, missing=b"")
    schema = f"{lookup_df.select('head').schema.toDDL()}, text string"
    row = col("head").withField("text", col("text")).alias("row")
    return map_batches(lookup_df, _decode_documents, schema).select(row).select("row.*")


def compute_decoded_checksums(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` with ``decoded_sha256``, the digest of the decoded text."""
    decoded = decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def _collapse_duplicates(texts: DataFrame) -> DataFrame:
    """Collapse duplicates into a row with a ``copies`` count, salting large groups to avoid skew."""
    copies = col("count")
    chunk_start = col("first")
    chunk_starts = sequence(lit(0), copies - 1, lit(_COPIES_PER_ROW))
    counted = (
        texts.groupBy("doc_id", "text")
        .count()
        .withColumn("first", explode(chunk_starts))
    )
    return counted.select(
        "doc_id",
        "text",
        xxhash64("text", chunk_start).alias("text_hash"),
        least(copies - chunk_start, lit(_COPIES_PER_ROW)).cast("int").alias("copies"),
    )


def _document_key_columns(texts: DataFrame) -> list[str]:
    """Return the document key columns, omitting the incompressible hash if ids are unique."""
    duplicate_ids = texts.groupBy("doc_id").count().filter(col("count") > 1)
    return ["doc_id"] if duplicate_ids.isEmpty() else _DOCUMENT


def _find_frequent_words(
    texts: DataFrame, words: Column, limit: int, sample_docs: int
) -> DataFrame:
    sample = texts.sample(min(1.0, sample_docs / max(texts.count(), 1)), seed=0)
    return (
        sample.select(explode(words).alias("word"))
        .filter(octet_length("word") <= _LONGEST_FREQUENT_WORD)
        .groupBy("word")
        .count()
        .orderBy(desc("count"), octet_length("word"))
        .limit(limit)
        .select("word")
    )


def _encode_distinct_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the token ``ids`` of each distinct ``word``."""
    merges = words.sparkSession.sparkContext.broadcast(vocabulary.merges)
    special_tokens = vocabulary.specials

    def encode_words(batches: Batches) -> Iterator[Columns]:
        encoder = None
        for batch in batches:
            encoder = encoder or WordEncoder(merges.value, special_tokens)
            yield batch["word"], encoder.encode(
                batch["word"].cast(pa.binary()).to_pylist()
            )

    return stored(map_batches(words, encode_words, "word string, ids array<int>"))


def _narrow_id(number: Column, vocabulary: Vocabulary) -> Column:
    """Subtract ``_MAX_SHORT`` from an id or placeholder so that up to 65,535 ids fit in a short."""
    fits_short = max(vocabulary.pieces) <= 2 * _MAX_SHORT
    return (number - _MAX_SHORT).cast("short" if fits_short else "int")


def _encode_rare_words(
    texts: DataFrame,
    doc_keys: list[str],
    words: Column,
    frequent_df: DataFrame,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Collect each document's ``rare`` words in order, as narrowed ids terminated by ``_HOLE``."""
    occurrences = texts.select(*doc_keys, posexplode(words).alias("position", "word"))
    sorted_words = sort_array(collect_set(struct("position", "ids")))
    terminator = _narrow_id(lit(_HOLE), vocabulary)
    ids = F.flatten(
        transform(sorted_words, lambda word: array_append(word.ids, terminator))
    )
    with passing_tables(texts.sparkSession) as keep:
        joined = _join_word_ids(
            occurrences.join(frequent_df, "word", "anti"), vocabulary
        )
        # Each task has few words per document, so map-side aggregation would gain little.
        grouped = joined.repartition(*doc_keys).groupBy(*doc_keys)
        return keep(stored(grouped.agg(ids.alias("rare"))))


def _join_word_ids(occurrences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each ``word`` with its narrowed ``ids`` by joining against the distinct words."""
    with passing_tables(occurrences.sparkSession) as keep:
        occurrences = stored(occurrences)
        word_ids = _encode_distinct_words(
            occurrences.select("word").distinct(), vocabulary
        )
        word_ids = word_ids.withColumn(
            "ids", transform("ids", lambda n: _narrow_id(n, vocabulary))
        )
        return keep(
            stored(occurrences.join(word_ids.hint("merge"), "word").drop("word"))
        )


def _broadcast_lookup(
    rows: DataFrame,
    head: Column,
    keys: Column,
    table: DataFrame,
    missing: bytes | list[int],
) -> DataFrame:
    """Look up each element of the ``keys`` array in a broadcast key-value table.

    Each array gets a ``list`` id and is exploded into rows with a ``position`` and a ``part``, the
    concatenated values of eight keys. With one row per key, the transfer to Python would cost more
    than the join. The first row, emitted even for an empty array, carries the ``head`` and the
    array's row count in ``rows``.
    """
    keys_col = col("keys")
    lanes = range(_KEYS_PER_ROW)
    last_index = greatest(size(keys_col) - 1, lit(0))
    starts = sequence(lit(0), last_index, lit(_KEYS_PER_ROW))
    exploded = (
        rows.select(head.alias("head"), keys.alias("keys"))
        .withColumn("list", monotonically_increasing_id())
        .select("*", posexplode(starts).alias("position", "start"))
        .select(
            when(col("position") == 0, col("head")).alias("head"),
            when(col("position") == 0, size(starts)).otherwise(0).alias("rows"),
            "list",
            "position",
            *(get(keys_col, col("start") + lane).alias(f"key{lane}") for lane in lanes),
        )
    )
    values = []
    for key, value in ((f"key{lane}", f"value{lane}") for lane in lanes):
        exploded = exploded.join(table.toDF(key, value), key, "left")
        fallback = when(isnotnull(key), lit(missing)).otherwise(lit(missing[:0]))
        values.append(coalesce(value, fallback))
    return exploded.select(
        "head", "rows", "list", "position", concat(*values).alias("part")
    )


def _reassemble_lists(
    batches: Batches, read_parts: Callable[[pa.Array], RaggedArray]
) -> Iterator[tuple[pa.StructArray, list[np.ndarray]]]:
    """Reassemble ``_broadcast_lookup`` output into each list's head and its values in order.

    A broadcast join keeps a list's rows in one partition, so no shuffle is needed. Rows may arrive
    in any order, so runs of consecutive positions are buffered until the list is complete.
    """
    buffers = defaultdict(dict)
    heads = {}
    remaining = Counter()
    for batch in batches:
        list_ids, positions, row_counts = (
            batch[name].to_numpy() for name in ("list", "position", "rows")
        )
        values, offsets = read_parts(batch["part"])
        boundaries = (
            np.flatnonzero((np.diff(list_ids) != 0) | (np.diff(positions) != 1)) + 1
        )
        completed = []
        for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            list_id = int(list_ids[start])
            position = int(positions[start])
            buffers[list_id][position] = values[offsets[start] : offsets[end]]
            if position == 0:
                heads[list_id] = batch["head"].slice(start, 1)
            remaining[list_id] += int(row_counts[start]) - (end - start)
            if not remaining[list_id]:
                del remaining[list_id]
                completed.append(list_id)
        if completed:
            parts = (
                [runs[pos] for pos in sorted(runs)]
                for runs in map(buffers.pop, completed)
            )
            yield pa.concat_arrays(map(heads.pop, completed)), list(
                map(np.concatenate, parts)
            )
    if buffers:
        raise RuntimeError("The rows of a document were spread over several tasks")


def _pack_documents(batches: Batches) -> Iterator[Columns]:
    def read_ids(parts: pa.Array) -> RaggedArray:
        ids, offsets = flatten(parts)
        return ids.to_numpy(), offsets

    for heads, id_lists in _reassemble_lists(batches, read_ids):
        yield *heads.flatten(), [pack(ids - _HOLE, _ID_BYTES) for ids in id_lists]


def _fill_placeholders(batches: Batches) -> Iterator[Columns]:
    """Insert each rare word's ids at its placeholder, then drop placeholders and terminators."""
    for batch in batches:
        id_lists = [unpack(packed, _ID_BYTES) for packed in batch["packed"].to_pylist()]
        frequent_ids = np.concatenate(id_lists) + _HOLE
        rare_ids, rare_offsets = flatten(batch["rare"])
        rare_ids = rare_ids.to_numpy().astype(np.int32) + _MAX_SHORT
        word_indexes = lengths_to_offsets(rare_ids == _HOLE)[:-1]
        ids = np.insert(
            frequent_ids, np.flatnonzero(frequent_ids == _HOLE)[word_indexes], rare_ids
        )
        offsets = lengths_to_offsets([len(ids) for ids in id_lists]) + rare_offsets
        offsets -= np.searchsorted(np.flatnonzero(ids == _HOLE), offsets)
        token_ids = pa.ListArray.from_arrays(offsets, ids[ids != _HOLE])
        yield batch["doc_id"], token_ids, np.diff(offsets), _compute_digests(
            token_ids
        ), batch["copies"]


def _compute_digests(ids: pa.ListArray) -> list[str]:
    serialized = pc.binary_join(ids.cast(pa.list_(pa.string())), ",").cast(pa.binary())
    return [hashlib.sha256(payload).hexdigest() for payload in serialized.to_pylist()]


def _decode_documents(batches: Batches) -> Iterator[Columns]:
    def read_bytes(parts: pa.Array) -> RaggedArray:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), b"")
        return np.frombuffer(joined[0].as_py(), np.uint8), lengths_to_offsets(
            pc.binary_length(parts)
        )

    for heads, byte_arrays in _reassemble_lists(batches, read_bytes):
        yield heads, [
            text_bytes.tobytes().decode(errors="replace") for text_bytes in byte_arrays
        ]
