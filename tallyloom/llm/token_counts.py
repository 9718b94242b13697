"""BPE token counting without materialising the tokens.

Every row is counted independently, regardless of id or text length. Pairs of equal rank are merged
left to right. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tallyloom.llm.arrays import flatten, sum_lists
from tallyloom.llm.corpus import Batches, Columns, map_batches, text_or_empty
from tallyloom.llm.vocabulary import Merges, Vocabulary, merge_word, split_text

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 64


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's UTF-8 ``n_bytes`` and ``n_tokens``, both 0 for a null or empty text.

    A word's token count is its byte length minus the number of merges, and a special token counts
    as one. Texts are counted within their input partition, so there is no shuffle.
    """
    broadcast_merges = docs.sparkSession.sparkContext.broadcast(vocabulary.merges)
    specials = {special.encode() for special in vocabulary.specials}

    def count_batches(batches: Batches) -> Iterator[Columns]:
        cache = _TokenCountCache(broadcast_merges.value, specials)
        for batch in batches:
            words, offsets = flatten(batch["words"])
            dict_encoded = words.dictionary_encode()
            distinct_words = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            tokens_per_word = np.fromiter(
                map(cache.__getitem__, distinct_words), np.int64, len(distinct_words)
            )
            n_tokens = sum_lists(
                tokens_per_word[dict_encoded.indices.to_numpy()], offsets
            )
            yield batch["doc_id"], batch["n_bytes"], n_tokens

    words_df = docs.select(
        col("doc_id").cast("long"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        split_text(text_or_empty(), list(vocabulary.specials)).alias("words"),
    )
    return map_batches(
        words_df, count_batches, "doc_id long, n_bytes long, n_tokens long"
    )


class _TokenCountCache(dict):
    """Bounded cache of token counts by word, computed on a miss. Only short words are cached."""

    def __init__(self, merges: Merges, specials: set[bytes]) -> None:
        self.merges, self.specials = merges, specials

    def __missing__(self, word: bytes) -> int:
        count = (
            1 if word in self.specials else len(word) - merge_word(word, self.merges)[1]
        )
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = count
        return count
