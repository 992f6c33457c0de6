"""Detect benchmark contamination in documents using word-level approximate matching.

An item that allows k edits is split into k + 1 pieces, so any match within that limit contains at least one piece
unchanged. Only the text around such a piece is verified, using Myers' edit distance algorithm ("A fast bit-vector
algorithm for approximate string matching based on dynamic programming", 1999).
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    make_valid_utf8,
    octet_length,
)

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.batches import as_bytes, apply_text_udf
from tallyhouse.llm.frames import (
    document_text,
    document_keys,
    materialize,
    with_lookup,
    anti_join,
)
from tallyhouse.llm.words import HashedWords
from tallyhouse.operators.ordering import with_running_sums

ERROR_RATE = 0.25
BLOCK_BYTES = 8 << 20

_ASCII_NON_ALNUM = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
_NON_ALNUM_TO_SPACE = bytes.maketrans(_ASCII_NON_ALNUM, b" " * len(_ASCII_NON_ALNUM))
_FILTER_BITS = 22


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_key`, `version`, `item_id` and `distance` for each item (`item_id`, `text`) found in a document.

    Words are case-insensitive alphanumeric runs. An item of n words matches with up to `error_rate` x n substitutions,
    insertions or deletions, and `distance` is the minimum edit count. Null texts and items without words never match.
    The benchmark is broadcast in blocks of `block_bytes` plus at most one item; documents are scanned once per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    block_results = []
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        leaks = apply_text_udf(
            _PieceIndex(items, error_rate).search,
            "array<struct<item_id: long, distance: int>>",
        )
        scanned = documents.select(*named_columns(**document_keys(), leaks=leaks))
        block_results.append(
            materialize(scanned.select(*document_keys(), inline("leaks")))
        )
    return reduce(DataFrame.unionByName, block_results)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Add `contaminated`, the sorted `item_ids` matched by `find_leaks`, and their minimum `distance` (null if none).

    Each row is evaluated on its own text, including duplicates and rows without an id. Duplicate items are listed
    once. An item without an id marks the row as contaminated but isn't listed.
    """
    leaks = find_leaks(documents, benchmark, error_rate).groupBy(*document_keys())
    leaks = materialize(
        leaks.agg(
            *named_columns(
                item_ids="sort_array(collect_set(item_id))", distance="min(distance)"
            )
        )
    )

    def build_flag_columns(match: Column) -> dict[str, Column]:
        item_ids = coalesce(match["item_ids"], array())
        return {
            "contaminated": match.isNotNull(),
            "item_ids": item_ids,
            "distance": match["distance"],
        }

    return with_lookup(documents, leaks, document_keys(), build_flag_columns)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop the rows matched by `find_leaks`, leaving the rest unchanged."""
    return anti_join(
        documents, find_leaks(documents, benchmark, error_rate), document_keys()
    )


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty `pattern` and any substring of `text`."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        eq_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((eq_mask & vert_pos) + vert_pos ^ vert_pos) | eq_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
    return min_distance


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        *named_columns(item_id="bigint(item_id)", text=make_valid_utf8(document_text()))
    ).distinct()
    items = with_running_sums(
        items.withColumn("size", octet_length("text") + 8),
        [],
        ["item_id", "text"],
        ["size"],
    )
    items = materialize(
        items.selectExpr(
            "item_id", "text", f"(size_so_far - size) div {block_bytes} AS block"
        )
    )
    for block in range(1 + (items.agg(F.max("block")).first()[0] or 0)):
        yield items.where(col("block") == block).toArrow()


def _tokenize(texts: pa.Array) -> HashedWords:
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return HashedWords(
        [text.translate(_NON_ALNUM_TO_SPACE) for text in as_bytes(lowercased)]
    )


class _PieceIndex:
    """Index of a benchmark block that maps each piece length to sorted piece hashes and their start offsets."""

    def __init__(self, items: pa.Table, error_rate: float):
        self._item_ids = items["item_id"].to_pylist()
        self._items = _tokenize(items["text"].combine_chunks())
        self._error_rate = error_rate
        starts_by_length = defaultdict(list)
        for item_start, item_end in pairwise(self._items.bounds.tolist()):
            num_pieces = self._budget(item_end - item_start) + 1
            for start, stop in pairwise(
                item_start + (item_end - item_start) * i // num_pieces
                for i in range(num_pieces + 1)
            ):
                starts_by_length[stop - start].append(start)
        self._pieces = {}
        self._may_be_piece = np.zeros(1 << _FILTER_BITS, bool)
        for length in starts_by_length.keys() - {0}:
            starts = np.array(starts_by_length[length])
            hashes = self._items.grams(length)[starts]
            self._pieces[length] = np.sort(hashes), starts[np.argsort(hashes)]
            self._may_be_piece[hashes >> 64 - _FILTER_BITS] = True

    def search(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        words = _tokenize(texts)
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in self._alignments(words).items():
            item = self._items.hashes[
                slice(*self._items.bounds[item_idx : item_idx + 2])
            ].tolist()
            text, max_edits = words.hashes[
                slice(*words.bounds[text_idx : text_idx + 2])
            ], self._budget(len(item))
            regions = _merge_regions(
                [
                    (max(0, start - max_edits), start + len(item) + max_edits)
                    for start in sorted(starts)
                ]
            )
            distance = min(
                min_substring_edit_distance(item, text[start:stop].tolist())
                for start, stop in regions
            )
            if distance <= max_edits:
                leaks[text_idx].append((self._item_ids[item_idx], distance))
        return leaks

    def _alignments(self, words: HashedWords) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the item's candidate start offsets in the text, based on matching pieces."""
        alignments = defaultdict(set)
        for length, (hashes, starts) in self._pieces.items():
            ngrams = words.grams(length)
            hits = np.flatnonzero(self._may_be_piece[ngrams >> 64 - _FILTER_BITS])
            lower_bounds, upper_bounds = (
                np.searchsorted(hashes, ngrams[hits], side)
                for side in ("left", "right")
            )
            for hit, lo, hi in np.column_stack([hits, lower_bounds, upper_bounds])[
                lower_bounds < upper_bounds
            ].tolist():
                text_idx = words.text_no[hit]
                for start in starts[lo:hi]:
                    item_idx = self._items.text_no[start]
                    alignments[text_idx, item_idx].add(
                        hit
                        - words.bounds[text_idx]
                        - start
                        + self._items.bounds[item_idx]
                    )
        return alignments

    def _budget(self, num_words: int) -> int:
        return math.floor(self._error_rate * num_words)


def _merge_regions(regions: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = regions[:1]
    for start, stop in regions[1:]:
        merged.append((merged.pop()[0] if start <= merged[-1][1] else start, stop))
    return merged
