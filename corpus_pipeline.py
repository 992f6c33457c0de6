"""Five-stage pipeline that turns raw documents into a training mix. Each stage consumes the previous one's full output.

Every stage processes full texts of any length and returns no rows for empty input. Extra columns pass through
unchanged, regardless of their names.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import (
    decontamination,
    language,
    mixing,
    queries,
    simhash,
    substrings,
)
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.inputs import read_table
from tallyhouse.session import create_cluster_session
from tallyhouse.sources.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no clear best match among the corpus languages.

    This includes ties and null or empty texts. A null `lang` is only excluded from training. Duplicate rows are kept.
    """
    return language.drop_unidentified(docs, language.train_dictionaries(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Null ids sort last, and duplicate rows collapse to one. Null and empty texts form a single group.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, drop documents with nothing left, and update `n_chars`.

    Null and empty texts are unchanged. Null ids sort last. Duplicate rows count as one document and are all kept.
    """
    return substrings.drop_repeats(docs, queries.REPEAT_WORDS, length_column="n_chars")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item in the `benchmark` table.

    Each row is checked independently, including duplicates and rows with a null id. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per sampled copy of a document.

    Adds or replaces `size`, `quality`, `source_size`, `target`, `copies` and `epoch`. Null is treated as its own
    source. Null and empty texts are never sampled. Duplicate rows are all counted and are sampled together.
    """
    return mixing.repeat_by_epoch(queries.mix(mixing.with_size_and_quality(docs)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        # Release each stage's input as soon as its output is materialized.
        with scratch:
            docs = materialize(stage(spark, docs, sf_dir), scratch := Scratch(spark))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a table of documents into a training mix."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    options = parser.parse_args()
    run(create_cluster_session(), options.data).write.parquet(options.output)
