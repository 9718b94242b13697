"""Byte-level BPE: vocabulary loading, pre-tokenization and merging."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from tallyloom.llm.arrays import lengths_to_offsets, run_start_mask

DEFAULT_FILE = "byte_bpe_50k.json"

# Token id by byte, merge rank by packed pair of ids, and resulting token id by rank.
Merges = tuple[list[int], dict[int, int], list[int]]

_ID_BITS = 20
MERGED_ID = (1 << _ID_BITS) - 1
_MAX_VECTORIZED_LENGTH = 32

# Letters and numbers added in Unicode 14 to 16, which Java 17 still treats as unassigned.
_NEW_LETTERS = """
    0870-0887 0889-088E 08B5 08C8-08C9 0C5D 0CDD 170D 171F 1B4C 1C89-1C8A 2C2F 2C5F 9FFD-9FFF
    A7C0-A7C1 A7CB-A7CD A7D0-A7D1 A7D3 A7D5-A7DC A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592
    10594-10595 10597-105A1 105A3-105B1 105B3-105B9 105BB-105BC 105C0-105F3 10780-10785 10787-107B0
    107B2-107BA 10D4A-10D65 10D6F-10D85 10EC2-10EC4 10F70-10F81 11071-11072 11075 1123F-11240
    11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11740-11746 11AB0-11ABF 11BC0-11BE0 11F02
    11F04-11F10 11F12-11F33 12F90-12FF0 1342F 13441-13446 13460-143FA 16100-1611D 16A70-16ABE
    16D40-16D6C 18CFF 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122 1B132 1B155 1DF00-1DF1E
    1DF25-1DF2A 1E030-1E06D 1E290-1E2AD 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0 1E7E0-1E7E6 1E7E8-1E7EB
    1E7ED-1E7EE 1E7F0-1E7FE 2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D 31350-323AF
"""
_NEW_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16AC0-16AC9 16D70-16D79 1CCF0-1CCF9
    1D2C0-1D2D3 1E4F0-1E4F9 1E5F1-1E5FA
"""
# Unicode's White_Space characters.
_SPACE = r"[\x09-\x0D\x20\x85\p{Z}]"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, special token ids and merge tables."""

    pieces: dict[int, bytes]
    specials: dict[str, int]
    merges: Merges


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` for anything but plain byte-level BPE, to avoid producing incorrect ids.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    config = json.loads(Path(path).read_bytes())
    if not _is_plain_byte_bpe(config):
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    token_ids = config["model"]["vocab"]
    byte_to_char = _byte_to_unicode()
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    merges = (
        [token_ids[char] for char in byte_to_char],
        {
            token_ids[left] << _ID_BITS | token_ids[right]: rank
            for rank, (left, right) in enumerate(pairs)
        },
        [token_ids[left + right] for left, right in pairs],
    )
    specials = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_to_char)}
    pieces = {
        token_id: piece.translate(char_to_byte).encode("latin-1")
        for piece, token_id in token_ids.items()
    }
    pieces.update(
        {token_id: special.encode() for special, token_id in specials.items()}
    )
    return Vocabulary(pieces, specials, merges)


def split_text(text: Column, specials: Sequence[str]) -> Column:
    """Pre-tokenize text into the words that BPE merges within, one word per special token.

    A word is a run of letters, numbers or symbols with an optional leading space, an English
    contraction, or whitespace. Text before a special token is split as if it ended there.
    """
    letter = _extended_char_class(r"\p{L}", _NEW_LETTERS)
    number = _extended_char_class(r"\p{N}", _NEW_NUMBERS)
    longest_first = sorted(specials, key=len, reverse=True)
    special = "|".join(map(re.escape, longest_first)) or "(?!)"
    word_patterns = (
        f" ?{letter}+",
        special,
        "'(?:s|t|re|ve|m|ll|d)",
        f" ?{number}+",
        f" ?(?:(?!{special})[^{_SPACE}{letter}{number}])++",
        rf"{_SPACE}+(?={_SPACE}|{special}|\z)",
        _SPACE,
    )
    return regexp_extract_all(text, lit("|".join(word_patterns)), 0)


def merge_word(word: bytes, merges: Merges) -> tuple[list[int], int]:
    """Apply BPE merges to a word and return its symbols and the number of merges.

    A symbol merged into its left neighbour is replaced with ``MERGED_ID``. The symbols form a
    linked list, and a heap orders adjacent pairs by rank and position. Each merge pushes the two
    pairs it creates, and stale pairs are skipped when popped, so even a multi-megabyte word takes
    O(n log n) time.
    """
    byte_ids, ranks, result_ids = merges
    get_rank, size = ranks.get, len(word)
    # The end sentinel also acts as the first symbol's left neighbour, at index -1.
    symbols = [*map(byte_ids.__getitem__, word), MERGED_ID]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = [
        (rank, pos)
        for pos in range(size - 1)
        if (rank := get_rank(symbols[pos] << _ID_BITS | symbols[pos + 1])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, pos = heappop(heap)
        merged_pos = next_pos[pos]
        if get_rank(symbols[pos] << _ID_BITS | symbols[merged_pos]) != rank:
            continue
        n_merges += 1
        symbols[pos], symbols[merged_pos] = result_ids[rank], MERGED_ID
        left, right = prev_pos[pos], next_pos[merged_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank(symbols[left] << _ID_BITS | symbols[pos])) is not None:
            heappush(heap, (rank, left))
        if (rank := get_rank(symbols[pos] << _ID_BITS | symbols[right])) is not None:
            heappush(heap, (rank, pos))
    return symbols, n_merges


class WordEncoder:
    """Vectorized BPE encoder. Each pass merges the lowest-ranked pair in every word."""

    def __init__(self, merges: Merges, specials: dict[str, int]) -> None:
        byte_ids, ranks, result_ids = self.merges = merges
        self.specials = {
            special.encode(): [token_id] for special, token_id in specials.items()
        }
        self.byte_ids = np.array(byte_ids)
        self.results = np.array(result_ids)
        # An unmergeable pair gets index -1, which selects a sentinel rank higher than all others.
        self.pairs = pd.Index(list(ranks))
        self.ranks = np.array([*ranks.values(), len(result_ids)])

    def encode(self, words: Sequence[bytes]) -> pa.ListArray:
        """Return each word's token ids. Long words use ``merge_word`` to avoid many passes."""
        words, finished = list(words), []
        for pos, word in enumerate(words):
            if len(word) > _MAX_VECTORIZED_LENGTH or word in self.specials:
                ids = np.array(
                    self.specials.get(word) or merge_word(word, self.merges)[0]
                )
                finished.append(
                    (np.full(len(ids), pos)[ids != MERGED_ID], ids[ids != MERGED_ID])
                )
                words[pos] = b""
        word_indices = np.repeat(np.arange(len(words)), list(map(len, words)))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        while len(symbols):
            is_word_start = run_start_mask(word_indices)
            pairs = symbols << _ID_BITS | np.roll(
                np.where(is_word_start, MERGED_ID, symbols), -1
            )
            rank_keys = self.ranks[self.pairs.get_indexer(pairs)] << 32 | np.arange(
                len(pairs)
            )
            rank, pos = np.divmod(
                np.minimum.reduceat(rank_keys, np.flatnonzero(is_word_start)), 1 << 32
            )
            can_merge = rank < len(self.results)
            symbols[pos[can_merge]] = self.results[rank[can_merge]]
            is_active = can_merge[np.cumsum(is_word_start) - 1]
            finished.append((word_indices[~is_active], symbols[~is_active]))
            is_active[pos[can_merge] + 1] = False
            word_indices = word_indices[is_active]
            symbols = symbols[is_active]
        word_indices, ids = map(np.concatenate, zip(*finished))
        offsets = lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
        return pa.ListArray.from_arrays(
            offsets, ids[np.argsort(word_indices, stable=True)].astype("i4")
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_options))
        and max(model["vocab"].values()) < MERGED_ID
        and all(
            token["content"][0] in punctuation
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _byte_to_unicode() -> list[str]:
    """Return the character that represents each byte in tokenizer files.

    Printable bytes other than space map to themselves, and the rest to code points from U+0100 up.
    """
    placeholders = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in chars
    ]


def _extended_char_class(category: str, ranges: str) -> str:
    """Build a regex class for ``category`` plus ``ranges``, checked only for unassigned characters."""
    escaped_ranges = "".join(re.sub("[0-9A-F]+", r"\\x{\g<0>}", ranges).split())
    return rf"[{category}[\p{{Cn}}&&[{escaped_ranges}]]]"
