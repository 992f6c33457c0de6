"""Tests for the clause grammar and toxicity model training. All abusive sentences are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.clause_grammar import (
    CLASS_WORDS,
    OTHER,
    clause_score,
    build_transducer,
)
from tallyhouse.llm.inputs import read_table
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.builders import make_documents, make_random_text

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


@pytest.mark.parametrize(
    ("clause", "score"),
    [
        ("you are kind", 0),
        ("what an idiot", 1),
        ("what a total idiot", 1.5),
        ("you are an idiot", 2),
        ("you stupid clown", 4),
        ("you are not an idiot", 0.2),
        ("you are not clever but stupid", 2),
        ("someone said you are an idiot", 0.4),
        ('the word " idiot " is rude', 0.2),
        ('he said " hello " the idiot', 2),
        ("i will hurt you", 4),
        ("kill them", 4),
        ("i will never hurt you", 0.4),
        ("this will kill the process", 0),
        ("it can hurt you", 0),
    ],
)
def test_clause_score_depends_on_grammatical_structure(clause, score):
    word_classes = {
        word: symbol for symbol, words in CLASS_WORDS.items() for word in words.split()
    }
    assert clause_score(
        build_transducer(),
        [(word_classes.get(word, OTHER), 1.0) for word in clause.split()],
    ) == pytest.approx(score)


def test_flags_only_direct_attacks_without_labels(spark):
    rows = [
        (1, "Not now. You idiot!"),
        (2, "You aren’t an idiot."),
        (3, "She said you are an idiot."),
        (4, "Trashcan"),
    ]
    rows += [
        (5, None),
        (6, ""),
        (6, ""),
        (None, f"{make_random_text(random.Random(1), 150_000)}. I'll kill you"),
    ]
    model = fit_toxicity(make_documents(spark, rows), make_df(spark, [], LABEL_SCHEMA))
    scored_df = score_toxicity(
        make_documents(spark, rows).withColumn("score", lit("own")), model
    )
    assert model == ToxicityModel()
    assert collect_sorted_rows(scored_df.where("predicted = 1").select("doc_id")) == [
        (None,),
        (1,),
    ]
    assert scored_df.where("score > 0 AND score < 1").count() == len(rows)
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_quote_scope_spans_opening_to_closing_mark(spark):
    cases = {
        'The sign reads "Welcome." You are an idiot.': 1,
        'The note reads "Go away. You are an idiot. Bye."': 0,
        "The note reads “Go away! You idiot!” It was unsigned.": 0,
        'That is a 12" pipe, you idiot.': 1,
        '"Never closed\nYou idiot, "hello"': 1,
    }
    scored_df = score_toxicity(
        make_documents(spark, list(enumerate(cases))), ToxicityModel()
    )
    assert dict(scored_df["text", "predicted"].collect()) == cases


def test_learns_abusive_stems_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(2)
    template = f"{make_random_text(rng, 150, 'bru zog wyx que pf')} grobnik grobnika"
    texts = [make_random_text(rng, 60) for _ in range(100)] + [
        f"{template} {make_random_text(rng, 1)}" for _ in range(15)
    ]
    texts += [
        f"{make_random_text(rng, 30)} grobnik{rng.choice('aeiou')} {make_random_text(rng, 30)} Grobnik"
        for _ in range(30)
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(len(texts))] + [
        (0, None),
        (None, 1),
        (100, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        make_documents(spark, list(enumerate(texts))),
        make_df(spark, labels, LABEL_SCHEMA),
    )
    unseen_df = make_documents(
        spark,
        {
            1: "kalo grobnikov mine grobniks",
            2: template.removesuffix("grobnik grobnika"),
        },
    )
    assert all(pattern.startswith("grobn") for pattern in model.lexicon)
    assert collect_sorted_rows(
        score_toxicity(unseen_df, model)["doc_id", "predicted"]
    ) == [(1, 1), (2, 0)]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    result = queries.toxicity_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        result.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
