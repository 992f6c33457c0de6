"""Tests for language identification on held-out and edge-case documents."""

import random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.inputs import read_table
from tallyhouse.llm.language import (
    MAX_LANGUAGES,
    drop_unidentified,
    identify_language,
    train_dictionaries,
)
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.builders import (
    TEXT_SCHEMA,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)

# Two synthetic languages.
SYLLABLES = {"north": "ka lo mi ne su", "south": "brü zög wyx qué"}
LABELLED_TEXT_SCHEMA = TEXT_SCHEMA | {"lang": "string"}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, make_random_text(rng, 80, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (None, None, "north"),
        (90, "123", "digits"),
        (91, "nameless", None),
        (92, "kalo", "south"),
        rows[0],
    ]
    return train_dictionaries(
        with_conflicting_columns(make_df(spark, rows, LABELLED_TEXT_SCHEMA))
    )


def test_identifies_language_of_held_out_documents(spark, large_dir):
    result_df = queries.document_languages(spark, large_dir).join(
        read_table(spark, large_dir, "documents"), "doc_id"
    )
    metrics_df = result_df.where("held_out").selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))", "max(score)"
    )
    accuracy, rejection_rate, max_score = metrics_df.first()
    assert accuracy > 0.99 and rejection_rate < 0.02 and max_score <= 1


def test_dictionaries_exclude_words_from_other_languages(dictionaries):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert b" kalo " in dictionaries["north"] and b" kalo " not in dictionaries["south"]


def test_classifies_on_full_text_and_rejects_unidentifiable_texts(spark, dictionaries):
    rng = random.Random(2)
    long_text = f"{make_random_text(rng, 5000, SYLLABLES['north'])} {make_random_text(rng, 100_000, SYLLABLES['south']).upper()}"
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "12 + 3"),
        (5, "кот сидит на окне"),
        *[(None, "kalo mine")] * 2,
    ]
    predictions_df = identify_language(
        make_documents(spark, rows).withColumn("score", lit("own")), dictionaries
    )
    assert collect_sorted_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0", "rejected")
    ) == [
        *[(None, "north", True, False)] * 2,
        (1, "south", True, False),
        *[(doc_id, "und", False, True) for doc_id in (2, 3, 4)],
        (5, "north", False, True),
    ]
    identified_df = drop_unidentified(make_documents(spark, rows), dictionaries)
    assert collect_sorted_rows(identified_df) == collect_sorted_rows(
        make_documents(spark, [rows[0], *rows[-2:]])
    )


def test_tie_resolves_to_first_language_and_is_rejected(spark, dictionaries):
    tied_df = identify_language(
        make_documents(spark, {1: "kalo mine"}),
        dict.fromkeys("ba", dictionaries["north"]),
    )
    assert collect_sorted_rows(tied_df["lang_pred", "score", "rejected"]) == [
        ("a", 0.0, True)
    ]


def test_empty_training_set_yields_undetermined_language(spark):
    assert train_dictionaries(make_df(spark, [], LABELLED_TEXT_SCHEMA)) == {}
    assert (
        identify_language(make_documents(spark, {1: "kalo"}), {}).first().lang_pred
        == "und"
    )


def test_training_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        train_dictionaries(
            make_df(
                spark,
                [(i, "a", str(i)) for i in range(MAX_LANGUAGES + 1)],
                LABELLED_TEXT_SCHEMA,
            )
        )
