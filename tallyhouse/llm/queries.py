"""Queries that run each corpus operator over its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import evaluate_once, named_columns
from tallyhouse.llm import (
    decontamination,
    language,
    mixing,
    neighbours,
    quality,
    simhash,
    substrings,
    toxicity,
)
from tallyhouse.llm.frames import document_text, materialize
from tallyhouse.llm.inputs import read_table
from tallyhouse.llm.known_licenses import common_licenses
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.training import in_fold
from tallyhouse.llm.words import split_words

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
REPEAT_WORDS = 20
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        *named_columns(fingerprint="lpad(lower(hex(fingerprint)), 16, '0')"),
        "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    sized_df = mixing.with_size_and_quality(read_table(spark, data_dir, "documents"))
    mixed_df = mix(materialize(sized_df.select("doc_id", "source", "size", "quality")))
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *named_columns(taken="size * copies"),
        "source",
        "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored_df = toxicity.score_toxicity(documents, model, threshold=0.5)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the common licences in each document and the most restrictive licence family among them."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), common_licenses(spark)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of four folds from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = quality.fit_quality(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored_df = quality.score_quality(documents, model, threshold=0.7)
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_passages",
        "key_passage",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to a quarter of an item's words."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = decontamination.flag_contaminated(documents, benchmark)
    return flagged_df.select("doc_id", "contaminated", "item_ids", "distance")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages; return each document's total and removed word counts and a digest of the rest."""
    deduped_df = substrings.remove_repeats(
        read_table(spark, data_dir, "documents"), REPEAT_WORDS
    )
    words_df = deduped_df.select(
        "doc_id", "n_removed", evaluate_once(split_words(document_text())).alias("kept")
    )
    n_words, digest = named_columns(
        n_words="size(kept) + n_removed", kept_sha256="sha2(array_join(kept, ' '), 256)"
    )
    return words_df.select("doc_id", n_words, "n_removed", digest)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.where("vec_id % 20 = 0"), vectors, count=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out one of four folds from dictionary training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language.identify_language(
        documents, language.train_dictionaries(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def mix(sized_df: DataFrame) -> DataFrame:
    """Apply the production source mix to documents that have `size` and `quality` columns."""
    return mixing.mix_sources(
        sized_df, mixing.cyclic_weights(sized_df, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )
