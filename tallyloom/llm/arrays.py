"""NumPy and Arrow helpers for processing a batch of texts.

Per-text lists are stored as a flat array plus ``offsets``: text ``i`` spans
``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

_ODD_MULTIPLIER = 0x2545F4914F6CDD1D


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and each list's offsets into them."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each list, or 0 for an empty list."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words and per-text offsets."""
    tokens, offsets = flatten(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(is_word), lengths_to_offsets(is_word)[offsets]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()]


def fingerprint_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, as split by ``split_words``, and per-text offsets.

    Words of up to 16 bytes are hashed directly from the buffer, which is several times faster than
    extracting them for ``hash_words``. The two functions produce different hashes.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    buffer = b" ".join([b"", *encoded, b" " * 8])
    data = np.frombuffer(buffer, np.uint8)
    is_whitespace = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    windows_u64 = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    lengths_u64 = lengths.view(np.uint64)
    hashes = mix_bits(
        mix_bits(windows_u64[starts] << 64 - 8 * np.minimum(lengths_u64, 8))
        + lengths_u64
    )
    idx_over_8 = np.flatnonzero(lengths > 8)
    hashes[idx_over_8] = mix_bits(
        hashes[idx_over_8] + windows_u64[starts[idx_over_8] + lengths[idx_over_8] - 8]
    )
    idx_over_16 = idx_over_8[lengths[idx_over_8] > 16]
    spans = zip(starts[idx_over_16].tolist(), lengths[idx_over_16].tolist())
    hashes[idx_over_16] = [
        xxhash.xxh3_64_intdigest(buffer[start : start + size]) for start, size in spans
    ]
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values ^ values >> 32
    mixed *= _ODD_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= _ODD_MULTIPLIER
    return mixed


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def pack(values: np.ndarray, width: int = 8) -> bytes:
    """Split ``width``-byte integers into byte planes and compress them for a shuffle."""
    byte_planes = (
        np.ascontiguousarray(values, f"<i{width}").view(np.uint8).reshape(-1, width).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, width: int = 8) -> np.ndarray:
    """Decode the integers encoded by ``pack``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        width, -1
    )
    return np.stack(byte_planes, axis=1).ravel().view(f"<i{width}")
