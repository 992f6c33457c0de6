"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
DOCUMENT_SCHEMA = TEXT_SCHEMA | {
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

CONFLICTING_COLUMNS = [
    "_work",
    "_KEY",
    "_found",
    "_result",
    "doc_key",
    "version",
    "offset",
    "key",
    "place",
    "label",
    "a.b",
]
"""Column names that collide with the operators' temporary columns or need special quoting."""

PYTHON_OPERATORS = ("Python", "Pandas", "Arrow", "ExistingRDD")


def make_documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame of document IDs and texts, plus every column in `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        make_df(
            spark, texts.items() if isinstance(texts, Mapping) else texts, TEXT_SCHEMA
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))


def make_random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo de fa"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
