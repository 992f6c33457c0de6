"""Exact substring deduplication across a corpus, using matching statistics against suffix automata.

A window is `min_words` consecutive words. Streaming every document through the automaton of every reference shard
would be quadratic, so text is routed to shards by anchor:

1. A window's anchor (minimizer) is the smallest hash of its word n-grams, so equal windows have equal anchors.
   Consecutive windows usually share an anchor and form a run.
2. The first run of each repeated anchor is reference text. A shard is the reference text within `SHARD_WORDS`
   consecutive windows of a document, which bounds the size of its automaton.
3. All later runs are streamed through the automaton of their anchor's shard. The automata of the hottest shards are
   broadcast, so text shared by much of the corpus is never shuffled. Every other automaton is built in the partition
   that receives its runs, salted across several tasks if there are many.
4. Maximal matches of at least `min_words` words are duplicates. Unmatched windows can still duplicate each other, so
   the steps are repeated with each window as its own anchor until none remain.

Hashes are used only for routing. The automata compare the actual words, so the result is exact.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    desc,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.batches import map_batches, map_rows, slice_by_bytes, values
from tallyhouse.llm.frames import (
    document_text,
    document_keys,
    materialize,
    unique_column_name,
    with_struct_fields,
    with_lookup,
)
from tallyhouse.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    matching_statistics,
)
from tallyhouse.llm.words import HashedWords
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import Scratch

ANCHOR_WORDS = 8
SHARD_WORDS = 512
RUNS_PER_SALT = 2000
BROADCAST_SHARDS = 128
BROADCAST_SHARD_BYTES = 16_384

_KEY = ["doc_key", "version", "offset"]
_REFERENCE = "reference"
_LATER = "later"
_REPEAT = "repeat"
_OPEN = "open"


class _Passage(NamedTuple):
    """A span of `length` words starting at word `offset`. `holders` is the maximum run count among its anchors."""

    doc_key: int
    version: int
    offset: int
    length: int
    text: bytes
    role: str
    shard: int = 0
    salt: int = 0
    holders: int = 0


_PASSAGE_SCHEMA = (
    "doc_key long, version long, offset long, length long, text binary, role string, shard long, salt long, "
    "holders long"
)


def find_repeated_spans(
    documents: DataFrame, min_words: int = 20, broadcast_shards: int = BROADCAST_SHARDS
) -> DataFrame:
    """Return `doc_key`, `version` and `spans` (word `offset` and `length`) for documents with duplicate passages.

    At most `broadcast_shards` automata are broadcast, each built from at most `BROADCAST_SHARD_BYTES` of text. This
    affects only performance, not the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    passages = documents.select(
        *named_columns(
            **document_keys(), offset="0L", text=document_text().cast("binary")
        )
    )
    anchor_words = min(ANCHOR_WORDS, min_words)
    duplicates = None
    with Scratch(documents.sparkSession) as scratch:
        while duplicates is None or not passages.isEmpty():
            routes = _route_runs_to_shards(passages, min_words, anchor_words, scratch)
            match_results = _match_passages(
                passages, routes, min_words, broadcast_shards, scratch
            )
            new_duplicates = match_results.where(col("role") == _REPEAT)
            duplicates = (
                new_duplicates
                if duplicates is None
                else duplicates.unionByName(new_duplicates)
            )
            passages = match_results.where(col("role") == _OPEN).select(*_KEY, "text")
            anchor_words = min_words
        spans = sort_array(collect_set(struct("offset", "length")))
        return materialize(
            duplicates.groupBy("doc_key", "version").agg(spans.alias("spans"))
        )


def remove_repeats(
    documents: DataFrame, min_words: int = 20, broadcast_shards: int = BROADCAST_SHARDS
) -> DataFrame:
    """Remove from `text` every word in a window that has an earlier occurrence, and count them in `n_removed`.

    An occurrence is earlier if it has a smaller `doc_id` or starts at a smaller offset in the same document. Windows
    are matched against the original input. Whitespace between retained words is preserved, and null, empty and short
    texts are returned unchanged. Rows with the same id and text are treated as one document and get the same result.
    Other rows that share an id are ordered by text hash, and null ids sort last.
    """
    spans = find_repeated_spans(documents, min_words, broadcast_shards)
    temp_col = unique_column_name(documents)
    return with_struct_fields(
        _with_spans_removed(documents, spans, temp_col), col(temp_col)
    ).drop(temp_col)


def drop_repeats(
    documents: DataFrame, min_words: int = 20, length_column: str | None = None
) -> DataFrame:
    """Deduplicate like `remove_repeats`, but add no columns and drop documents whose words are all removed.

    If `length_column` exists, it is updated to the character count of each modified text.
    """
    temp_col = unique_column_name(documents)
    deduped_df = _with_spans_removed(
        documents, find_repeated_spans(documents, min_words), temp_col
    )
    is_unchanged = col(temp_col)["n_removed"] == 0
    updates = {"text": col(temp_col)["text"]}
    if length_column in documents.columns:
        updates[length_column] = when(is_unchanged, col(length_column)).otherwise(
            F.length(updates["text"])
        )
    return (
        deduped_df.where(is_unchanged | (updates["text"] != ""))
        .withColumns(updates)
        .drop(temp_col)
    )


def _route_runs_to_shards(
    passages: DataFrame, min_words: int, anchor_words: int, scratch: Scratch
) -> DataFrame:
    """Return the runs whose anchor occurs more than once, each with its assigned shard."""
    schema = (
        "doc_key long, version long, offset long, anchor long, start long, windows long"
    )
    with Scratch(passages.sparkSession) as temp_scratch:
        runs = materialize(
            map_batches(
                passages, partial(_extract_anchor_runs, min_words, anchor_words), schema
            ),
            temp_scratch,
        )
        position = struct(*_KEY, "start")
        anchors = (
            runs.groupBy("anchor")
            .agg(*named_columns(first=F.min(position), holders="count(*)"))
            .where("holders > 1")
        )
        shard = f"xxhash64(first.doc_key, first.version, first.offset, first.start div {SHARD_WORDS})"
        route_columns = named_columns(shard=shard, is_first=position == col("first"))
        routes = join_lookup(runs, materialize(anchors, temp_scratch), "anchor")
        return materialize(
            routes.select(*_KEY, "start", "windows", "holders", *route_columns), scratch
        )


def _extract_anchor_runs(
    min_words: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        words = HashedWords(values(rows["text"]))
        windows = words.starts(min_words)
        if not len(windows):
            continue
        ngrams = words.grams(anchor_words)
        anchor_offsets = (
            windows
            + sliding_window_view(ngrams, min_words - anchor_words + 1).argmin(axis=1)[
                windows
            ]
        )
        run_starts = np.flatnonzero(np.diff(anchor_offsets, prepend=-1))
        anchors, row_ids = (
            ngrams[anchor_offsets[run_starts]].view(np.int64),
            words.text_no[windows[run_starts]],
        )
        # Periodic text repeats the same anchor. Three runs are sufficient, so merge the rest into the third.
        same_anchor = np.concatenate(
            [[False] * 3, (anchors[1:] == anchors[:-1]) & (row_ids[1:] == row_ids[:-1])]
        )
        keep_mask = ~sliding_window_view(same_anchor, 3).all(axis=1)
        run_starts, anchors, row_ids = (
            run_starts[keep_mask],
            anchors[keep_mask],
            row_ids[keep_mask],
        )
        yield pa.record_batch(
            {
                **{key: rows[key].take(row_ids) for key in _KEY},
                "anchor": anchors,
                "start": windows[run_starts] - words.bounds[row_ids],
                "windows": np.diff(run_starts, append=len(windows)),
            }
        )


def _match_passages(
    passages: DataFrame,
    routes: DataFrame,
    min_words: int,
    broadcast_shards: int,
    scratch: Scratch,
) -> DataFrame:
    """Match later runs against their shards. The result includes duplicate spans and the text of unresolved windows."""
    automata = passages.sparkSession.sparkContext.broadcast(
        _build_hot_shard_automata(passages, routes, min_words, broadcast_shards)
    )
    routed_df = passages.join(_group_routes_by_passage(routes), _KEY)
    mapped_df = materialize(
        map_rows(
            routed_df,
            lambda rows: _match_broadcast_shards(automata.value, min_words, rows),
            _PASSAGE_SCHEMA,
        ),
        scratch,
    )
    automata.destroy()
    shuffled_df = mapped_df.where(col("role").isin(_REFERENCE, _LATER)).repartition(
        "shard", "salt"
    )
    shuffled_df = shuffled_df.sortWithinPartitions(
        "shard", "salt", col("role") == _LATER
    )
    return mapped_df.unionByName(
        materialize(
            map_rows(shuffled_df, partial(_match_by_shard, min_words), _PASSAGE_SCHEMA),
            scratch,
        )
    )


def _build_hot_shard_automata(
    passages: DataFrame, routes: DataFrame, min_words: int, count: int
) -> dict[int, Automaton]:
    """Build automata for up to `count` shards with the most routed windows."""
    shard_load = routes.groupBy("shard").agg(F.sum("windows").alias("demand"))
    hot_shards = [
        row.shard for row in shard_load.orderBy(desc("demand"), "shard").take(count)
    ]
    first_runs = _group_routes_by_passage(
        routes.where(col("is_first") & col("shard").isin(hot_shards))
    )
    references = map_rows(
        passages.join(broadcast(first_runs), _KEY),
        partial(_extract_routed_passages, min_words),
        _PASSAGE_SCHEMA,
    )
    texts = references.groupBy("shard").agg(collect_set("text").alias("texts"))
    small_shards = texts.where(
        f"aggregate(texts, 0L, (size, text) -> size + length(text)) <= {BROADCAST_SHARD_BYTES}"
    )
    return {
        row.shard: build_automaton(bytes(text).split() for text in row.texts)
        for row in small_shards.collect()
    }


def _group_routes_by_passage(routes: DataFrame) -> DataFrame:
    runs = "flatten(sort_array(collect_set(array(start, windows, shard, bigint(is_first), holders))))"
    return routes.groupBy(*_KEY).agg(*named_columns(runs=runs))


def _extract_routed_passages(
    min_words: int, rows: Iterator[tuple]
) -> Iterator[_Passage]:
    """Yield the text of the routed runs, merging adjacent runs with the same shard and role into one passage."""
    for doc_key, version, offset, text, runs in rows:
        words = text.split()
        segments = []
        expected_next = None
        for start, n_windows, shard, is_first, run_count in runs.reshape(
            -1, 5
        ).tolist():
            if expected_next != (start, shard, is_first):
                segments.append(
                    (
                        start,
                        shard,
                        _REFERENCE if is_first else _LATER,
                        run_sizes := [],
                        run_counts := [],
                    )
                )
            run_sizes.append(n_windows)
            run_counts.append(run_count)
            expected_next = (start + n_windows, shard, is_first)
        for start, shard, role, run_sizes, run_counts in segments:
            length = sum(run_sizes) + min_words - 1
            span_text = b" ".join(words[start : start + length])
            # Replicate reference text to every salt of its anchors; send later text to one salt common to its anchors.
            if role == _REFERENCE:
                salts = range(1 + max(run_counts) // RUNS_PER_SALT)
            else:
                salts = [
                    hash((doc_key, version, offset + start))
                    % (1 + min(run_counts) // RUNS_PER_SALT)
                ]
            for salt in salts:
                yield _Passage(
                    doc_key,
                    version,
                    offset + start,
                    length,
                    span_text,
                    role,
                    shard,
                    salt,
                    max(run_counts),
                )


def _match_broadcast_shards(
    automata: Mapping[int, Automaton], min_words: int, rows: Iterator[tuple]
) -> Iterator[_Passage]:
    for passage in _extract_routed_passages(min_words, rows):
        if passage.shard not in automata:
            yield passage
        elif passage.role == _LATER:
            yield from _scan_passage(automata[passage.shard], passage, min_words)


def _match_by_shard(min_words: int, rows: Iterator[tuple]) -> Iterator[_Passage]:
    """Match passages against their shard's automaton. `rows` must be sorted by shard and salt, reference text first."""
    for (_, _, role), passages in groupby(
        map(_Passage._make, rows), lambda row: (row.shard, row.salt, row.role)
    ):
        if role == _REFERENCE:
            automaton = build_automaton(
                text.split() for text in {passage.text for passage in passages}
            )
        else:
            for passage in passages:
                yield from _scan_passage(automaton, passage, min_words)


def _scan_passage(
    automaton: Automaton, passage: _Passage, min_words: int
) -> Iterator[_Passage]:
    words, start = passage.text.split(), 0
    match_lengths = matching_statistics(automaton, words)[min_words - 1 :]
    for is_match, windows in groupby(
        [match_length >= min_words for match_length in match_lengths]
    ):
        n_windows = len(list(windows))
        length = n_windows + min_words - 1
        span = (passage.doc_key, passage.version, passage.offset + start, length)
        if is_match:
            yield _Passage(*span, b"", _REPEAT)
        elif passage.holders > 2:
            yield _Passage(*span, b" ".join(words[start : start + length]), _OPEN)
        start += n_windows


def _with_spans_removed(documents: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """Add a struct column `name` with fields `text` and `n_removed`. Only texts with spans are sent to the UDF."""

    def remove_batch_spans(
        texts: pa.Array, offsets: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        results = [
            row[0] and _remove_spans(*row)
            for row in zip(values(texts), values(offsets), values(lengths))
        ]
        return pa.array(
            results, pa.struct({"text": pa.binary(), "n_removed": pa.int64()})
        )

    def apply_removal(match: Column) -> dict[str, Column]:
        text = when(match.isNotNull(), document_text().cast("binary"))
        remove_spans_udf = arrow_udf(
            remove_batch_spans, "text binary, n_removed long"
        ).asNondeterministic()
        return {
            name: remove_spans_udf(
                text, match["spans"]["offset"], match["spans"]["length"]
            )
        }

    fields = named_columns(
        text=f"coalesce(string({name}.text), text)",
        n_removed=f"coalesce({name}.n_removed, 0)",
    )
    return with_lookup(documents, spans, document_keys(), apply_removal).withColumn(
        name, struct(*fields)
    )


def _remove_spans(
    text: bytes, offsets: np.ndarray, lengths: np.ndarray
) -> tuple[bytes, int]:
    """Remove each span and its trailing whitespace. Spans must be sorted and may overlap."""
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | (codes >= 0x09) & (codes <= 0x0D)
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    chunks = [text[: word_starts[0]]]
    cursor = 0
    n_removed = 0
    for offset, stop in zip(offsets.tolist(), (offsets + lengths).tolist()):
        chunks.append(text[word_starts[cursor] : word_starts[offset]])
        n_removed += max(0, stop - max(offset, cursor))
        cursor = max(cursor, stop)
    tail = text[word_starts[cursor] :]
    return b"".join([*chunks, tail]) if tail else b"".join(chunks).rstrip(), n_removed
