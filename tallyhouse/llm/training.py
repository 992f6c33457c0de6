"""Cross-validation folds and size-limited samples for model training."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.frames import document_text


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null IDs match no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return `text` and `label` (0 or 1) for at most `max_documents` documents, sampled by a hash of their ID.

    Null labels are ignored. Rows are deduplicated by ID and by text, keeping the maximum label.
    """
    doc_labels = labels.where(col(label_col).isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(col(label_col).cast("int") > 0).cast("int").alias("label")
    )
    matched_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    # Deduplicate before repartitioning so that duplicate texts aren't all shuffled to one task.
    texts = texts.groupBy(*named_columns(text=make_valid_utf8(document_text())))
    texts = texts.agg(*named_columns(doc_id="min(doc_id)", label="max(label)"))
    repartitioned_df = texts.repartition(
        documents.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    return (
        repartitioned_df.groupBy("doc_id")
        .agg(*named_columns(text="min(text)", label="max(label)"))
        .drop("doc_id")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
