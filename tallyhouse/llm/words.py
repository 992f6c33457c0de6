"""Tokenization on ASCII whitespace, for Spark columns and for NumPy arrays within a task."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_extract_all
from xxhash import xxh3_64_intdigest

WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


class HashedWords:
    """64-bit word hashes for a batch of texts. Text i corresponds to `hashes[bounds[i] : bounds[i + 1]]`."""

    def __init__(self, texts: Sequence[bytes]):
        tokenized = [text.split() for text in texts]
        self.bounds = np.cumsum([0, *map(len, tokenized)])
        self.hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(tokenized)),
            np.uint64,
            self.bounds[-1],
        )
        self.text_no = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram at each position, including n-grams that cross text boundaries."""
        ngram_count = max(0, len(self.hashes) - n + 1)
        ngram_hashes = np.zeros(ngram_count, np.uint64)
        for offset in range(n):
            ngram_hashes *= _MULTIPLIER
            ngram_hashes ^= self.hashes[offset : offset + ngram_count]
        return ngram_hashes

    def starts(self, n: int) -> np.ndarray:
        """Return the start positions of n-grams that don't cross a text boundary."""
        end_text_indices = self.text_no[n - 1 :]
        return np.flatnonzero(self.text_no[: len(end_text_indices)] == end_text_indices)
