"""Language identification by compression (Benedetto, Caglioti and Loreto, "Language trees and zipping", 2002).

Each language has a Zstandard raw-content dictionary, which is a plain list of its common words. A text is assigned
the language whose dictionary compresses it best.
"""

import string
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.batches import as_bytes, apply_text_udf, values
from tallyhouse.llm.frames import document_text, materialize, with_struct_fields
from tallyhouse.operators.ordering import get_top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256
DICTIONARY_WORDS = 5000
COMPRESSION_LEVEL = 5
MIN_MARGIN = 0.01
# Compress in blocks, since a long text would otherwise act as its own dictionary.
BLOCK_BYTES = 512

# The length limit splits scripts without spaces between words into chunks.
_WORD = r"[\p{L}\p{M}]{1,16}"
# Zstandard stores very short inputs uncompressed and doesn't search for matches in the last bytes of any input.
_PADDING = b" " * 32
_WHITE_SPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()


def train_dictionaries(
    documents: DataFrame, documents_per_language: int = 500
) -> dict[str, bytes]:
    """Train a dictionary for each non-null `lang` on a hash-based sample of up to `documents_per_language` documents.

    Each dictionary holds the words with the highest document frequency. Words more than twice as common in another
    language are excluded, to filter out foreign quotations and boilerplate. Texts without letters or labeled `und` are
    ignored. To bound the model size, more than `MAX_LANGUAGES` languages raises a `ValueError`.
    """
    text = make_valid_utf8(document_text())
    labeled = documents.select(
        *named_columns(
            lang="string(lang)", text=text, draw=xxhash64("doc_id", document_text())
        )
    )
    labeled = labeled.where((col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
    # Sample the minimum hash in each bucket of each language, to avoid shuffling a whole language to one task.
    buckets = labeled.groupBy("lang", pmod("draw", lit(documents_per_language))).agg(
        *named_columns(draw="min(draw)")
    )
    sample_keys = materialize(buckets.select("lang", "draw"))
    sample_sizes = materialize(
        sample_keys.groupBy("lang").agg(*named_columns(sampled="count(*)"))
    )
    if sample_sizes.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    sample = (
        labeled.join(broadcast(sample_keys), ["lang", "draw"])
        .distinct()
        .join(broadcast(sample_sizes), "lang")
    )
    word = explode(array_distinct(regexp_extract_all(lower("text"), lit(_WORD), 0)))
    # Smooth the denominator by 10 documents so that a tiny sample doesn't inflate its word frequencies.
    words = (
        sample.withColumn("word", word)
        .groupBy("lang", "word")
        .agg(*named_columns(rate="count(*) / (max(sampled) + 10)"))
    )
    candidates = words.withColumn(
        "top", F.max("rate").over(Window.partitionBy("word"))
    ).where("2 * rate >= top")
    top_words = get_top_n_per_group(
        candidates,
        ["lang"],
        [desc("rate"), xxhash64("word")],
        DICTIONARY_WORDS,
        "place",
    )
    # Put the most frequent words last, where matches are cheapest to encode.
    content = (
        "array_join(sort_array(collect_list(struct(place, word)), false).word, ' ')"
    )
    return {
        lang: f" {words} ".encode()
        for lang, words in top_words.groupBy("lang").agg(expr(content)).collect()
    }


def identify_language(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected`, based only on each document's full text.

    `score` is the margin, from 0 to 1: the fraction of bytes the best dictionary saves over the runner-up, or over no
    dictionary if that is closer. Texts below `min_margin` are rejected but keep their prediction; ties go to the first
    language by name. Null texts and texts without letters are labeled `und`, scored 0 and rejected, as are all texts
    if `dictionaries` is empty. Each row is classified independently, including duplicates.
    """
    return with_struct_fields(documents, _predict_language(dictionaries, min_margin))


def drop_unidentified(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Drop the rows that `identify_language` rejects, leaving the rest unchanged."""
    return documents.where(~_predict_language(dictionaries, min_margin)["rejected"])


def _predict_language(dictionaries: Mapping[str, bytes], min_margin: float) -> Column:
    classify = partial(_Classifier(dictionaries).classify, min_margin)
    return apply_text_udf(classify, "lang_pred string, score double, rejected boolean")


class _Classifier:
    """Compression-based language classifier. Compressors aren't serializable, so each task builds its own lazily."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._dictionaries = dict(sorted(dictionaries.items()))
        self._compressors = []

    def classify(
        self, min_margin: float, texts: pa.Array
    ) -> list[tuple[str, float, bool]]:
        self._compressors = self._compressors or list(
            map(_build_compressor, [*self._dictionaries.values(), b""])
        )
        languages = list(self._dictionaries)
        letter_pattern = regex.compile(r"\p{L}")
        predictions = []
        for text, normalized in zip(values(texts), _normalize_texts(texts)):
            if not languages or not letter_pattern.search(text):
                predictions.append((UNDETERMINED, 0.0, True))
                continue
            blocks = [
                b" " + normalized[i : i + BLOCK_BYTES] + _PADDING
                for i in range(0, len(normalized), BLOCK_BYTES)
            ]
            sizes = [
                sum(map(len, map(compressor.compress, blocks)))
                for compressor in self._compressors
            ]
            best_idx = sizes.index(min(sizes[:-1]))
            margin = max(0.0, 1 - sizes.pop(best_idx) / min(sizes))
            predictions.append((languages[best_idx], margin, margin < min_margin))
        return predictions


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a short minimum match and minimal frame headers, so short texts still differ in size."""
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    return [
        text.translate(_WHITE_SPACE_TO_SPACE, _DIGITS_AND_PUNCTUATION)
        for text in as_bytes(pc.utf8_lower(texts))
    ]
