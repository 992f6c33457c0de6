"""Near-duplicate document detection with SimHash (Charikar, "Similarity estimation techniques", 2002)."""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.batches import as_bytes, apply_text_udf
from tallyhouse.llm.frames import document_keys, materialize, unique_column_name
from tallyhouse.llm.hamming_trie import FINGERPRINTS_PER_TASK, find_hamming_edges
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import Scratch

SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` is one shingle, and a text without words
    returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `version`, `fingerprint`, `component_id` and `is_first` for each input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, and `is_first` flags that document. Null and empty texts have fingerprint
    0 and are matched like any other. Rows with a null id sort last in their component, and a component with only
    null ids has a null `component_id`. Duplicate rows are preserved. Fingerprints are deduplicated before the join,
    and no task holds more than `max_per_task` of them.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be at least 1 and max_distance at least 0")
    simhash = apply_text_udf(
        lambda texts: [fingerprint(text, shingle_words) for text in as_bytes(texts)],
        "long",
    )
    hashed_df = materialize(
        documents.select(
            "doc_id", *named_columns(**document_keys(), fingerprint=simhash)
        )
    )
    with Scratch(documents.sparkSession) as scratch:
        distinct_df = hashed_df.groupBy("fingerprint").agg(
            *named_columns(first="min(struct(doc_key, version, doc_id))")
        )
        distinct_df = materialize(distinct_df, scratch)
        components = connected_components(
            find_hamming_edges(distinct_df, max_distance, scratch, max_per_task)
        )
        labelled_df = distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        labelled_df = materialize(
            labelled_df.withColumn("component", coalesce("component", "fingerprint")),
            scratch,
        )
        canonical_docs = labelled_df.groupBy("component").agg(
            *named_columns(first="min(first)")
        )
        groups = materialize(
            join_lookup(labelled_df.drop("first"), canonical_docs, "component").drop(
                "component"
            )
        )
    columns = named_columns(
        component_id="first.doc_id",
        is_first="doc_key = first.doc_key AND version = first.version",
    )
    return join_lookup(hashed_df, groups, "fingerprint").select(
        *hashed_df.columns, *columns
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`: its first document, with duplicate rows dropped."""
    key_col = unique_column_name(documents)
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    first_keys = groups.where("is_first").select(
        struct(*document_keys()).alias(key_col)
    )
    # With identical join key types on both sides, the join reuses the window's shuffle of the texts.
    keyed_df = documents.withColumn(
        key_col,
        struct(*named_columns(**document_keys())).cast(
            first_keys.schema[key_col].dataType
        ),
    )
    row_number_col = unique_column_name(keyed_df)
    window = Window.partitionBy(key_col).orderBy(xxhash64(struct("*").cast("string")))
    deduped_df = keyed_df.withColumn(row_number_col, row_number().over(window)).where(
        col(row_number_col) == 1
    )
    return deduped_df.join(first_keys.distinct(), key_col, "left_semi").drop(
        key_col, row_number_col
    )
