"""A multiple-instance quality classifier that learns passage importance from document-level labels.

Each document is a bag of passages. Passage features cover character class bigrams, word lengths, word repetition and
a hashed vocabulary. The network in `attention` encodes these features, assigns each passage an attention weight and
scores the weighted mean.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm import attention
from tallyhouse.llm.batches import as_bytes, apply_text_udf
from tallyhouse.llm.frames import materialize, with_struct_fields
from tallyhouse.llm.training import labelled_sample
from tallyhouse.llm.words import HashedWords
from tallyhouse.sources.scratch import Scratch

PASSAGE_BYTES = 400
LONGEST_WORD = 16
VOCABULARY_BUCKETS = 32
REPEAT_DISTANCES = (1, 2, 3)

# Character classes by byte. Unlisted bytes, such as symbols, fall into one additional class.
_CHAR_CLASSES = (
    b" \t\x0b\x0c",
    b"\r\n",
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".?",
    b"!",
    b",;:'\"()-",
)
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if code in chars),
        len(_CHAR_CLASSES),
    )
    for code in range(256)
)
_KIND_COUNT = len(_CHAR_CLASSES) + 1
_WHITE_KINDS = 2
_FEATURE_COUNT = (
    _KIND_COUNT**2 + LONGEST_WORD + VOCABULARY_BUCKETS + len(REPEAT_DISTANCES) + 3
)


@dataclass(frozen=True)
class QualityModel:
    """Network parameters, plus the `centre` and `spread` used to standardise the input features."""

    centre: np.ndarray
    spread: np.ndarray
    parameters: attention.Parameters


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_passages: int = 80_000,
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    The training sample is limited to `max_documents` whole documents and `max_passages` passages in total. If there
    are no labels, the model scores every text 0.5.
    """
    with Scratch(documents.sparkSession) as scratch:
        examples = labelled_sample(documents, labels, "quality", max_documents)
        columns = named_columns(
            draw="xxhash64(text)",
            size=f"greatest(1, ceil(octet_length(text) / {PASSAGE_BYTES}))",
        )
        examples = materialize(examples.select("*", *columns), scratch)
        remaining_passages, excluded_hashes = max_passages, []
        for text_hash, size in sorted(examples.select("draw", "size").collect()):
            if size <= remaining_passages:
                remaining_passages -= size
            else:
                excluded_hashes.append(text_hash)
        train_df = examples.where(~col("draw").isin(excluded_hashes))
        bags = train_df.select(
            "draw",
            "size",
            "label",
            apply_text_udf(_serialize_passage_features, "binary").alias("rows"),
        )
        bags = bags.toArrow().sort_by("draw")
    features = (
        np.frombuffer(b"".join(bags["rows"].to_pylist()), np.float16)
        .reshape(-1, _FEATURE_COUNT)
        .astype(np.float32)
    )
    centre = np.zeros(_FEATURE_COUNT, np.float32)
    spread = np.ones(_FEATURE_COUNT, np.float32)
    if len(features):
        # The last feature stays 1 as the encoder's bias term. Adding 0.1 avoids amplifying rare features.
        centre[:-1], spread[:-1] = (
            features.mean(axis=0)[:-1],
            features.std(axis=0)[:-1] + 0.1,
        )
    parameters = attention.train(
        (features - centre) / spread, bags["size"].to_numpy(), bags["label"].to_numpy()
    )
    return QualityModel(centre, spread, parameters)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`), based only on the full text.

    Also adds the passage count, `n_passages`, and `key_passage`, the 0-based index of the passage with the highest
    attention weight. A null or empty text is treated as one empty passage. Rows are scored independently.
    """

    def score_batch(texts: pa.Array) -> list[tuple]:
        features, bag_sizes = encode_passages(as_bytes(texts))
        result = attention.ForwardPass(
            model.parameters, (features - model.centre) / model.spread, bag_sizes
        )
        # Round the scores because floating-point error in matrix products varies between batches.
        scores = result.scores.round(9)
        key_passages = map(
            np.argmax, np.split(result.attention, np.cumsum(bag_sizes[:-1]))
        )
        return list(
            zip(scores, (scores >= threshold).astype(int), bag_sizes, key_passages)
        )

    return with_struct_fields(
        documents,
        apply_text_udf(
            score_batch, "score double, predicted int, n_passages int, key_passage int"
        ),
    )


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages, and return the feature matrix and the passage count per text."""
    bag_sizes = [max(1, -(-len(text) // PASSAGE_BYTES)) for text in texts]
    passages = [
        text[len(text) * i // size : len(text) * (i + 1) // size]
        for text, size in zip(texts, bag_sizes)
        for i in range(size)
    ]
    feature_batches = [
        _extract_features(passages[start : start + 2048])
        for start in range(0, len(passages), 2048)
    ]
    return np.concatenate(feature_batches), np.array(bag_sizes)


def _extract_features(passages: list[bytes]) -> np.ndarray:
    count = len(passages)
    lengths = np.array([len(passage) for passage in passages])
    words = HashedWords(passages)

    def histogram(
        passage_index: np.ndarray, bucket: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_index * n_buckets + bucket, minlength=count * n_buckets
        ).reshape(count, n_buckets)
        return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))

    def repetition_rate(hashes: np.ndarray, distance: int) -> np.ndarray:
        passage_indices = words.text_no[distance:][
            hashes[distance:] == hashes[:-distance]
        ]
        return np.bincount(passage_indices, minlength=count) / np.maximum(
            1, np.diff(words.bounds)
        )

    classes = np.frombuffer(
        b" ".join([b"", *passages, b""]).translate(_CHAR_CLASS_BY_BYTE), np.uint8
    )
    word_bounds = np.flatnonzero(np.diff(classes >= _WHITE_KINDS))
    passage_word_keys = words.text_no << 40 | (words.hashes >> 24).view(np.int64)
    features = [
        histogram(
            np.repeat(np.arange(count), lengths + 1),
            classes[:-1] * _KIND_COUNT + classes[1:],
            _KIND_COUNT**2,
        ),
        histogram(
            words.text_no,
            np.minimum(word_bounds[1::2] - word_bounds[::2], LONGEST_WORD) - 1,
            LONGEST_WORD,
        ),
        histogram(
            words.text_no, passage_word_keys % VOCABULARY_BUCKETS, VOCABULARY_BUCKETS
        ),
        *(
            repetition_rate(passage_word_keys, distance)
            for distance in REPEAT_DISTANCES
        ),
        repetition_rate(np.sort(passage_word_keys), 1),
        lengths / PASSAGE_BYTES,
        np.ones(count),
    ]
    return np.sqrt(np.column_stack(features), dtype=np.float32)


def _serialize_passage_features(texts: pa.Array) -> list[bytes]:
    features, bag_sizes = encode_passages(as_bytes(texts))
    return [
        bag.tobytes()
        for bag in np.split(features.astype(np.float16), np.cumsum(bag_sizes[:-1]))
    ]
