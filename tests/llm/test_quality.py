"""Tests for the attention network and the quality classifier. All low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import attention, queries
from tallyhouse.llm.inputs import read_table
from tallyhouse.llm.quality import PASSAGE_BYTES, fit_quality, score_quality
from tallyhouse.llm.training import in_fold, labelled_sample
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.builders import make_documents, make_random_text

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    parameters = {
        name: rng.normal(0, 0.4, value.shape)
        for name, value in attention.init_parameters(5, rng).items()
    }

    def compute_loss(overrides: dict) -> float:
        scores = attention.ForwardPass(parameters | overrides, features, sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        attention.ForwardPass(parameters, features, sizes).gradients(labels).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: parameters[name] + step}) - compute_loss(
            {name: parameters[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_attention_identifies_single_low_quality_passage(spark):
    rng = random.Random(2)

    def make_text(noisy_index: int | None) -> str:
        passages = (
            make_random_text(rng, 99).replace(" ", "$$ " if i == noisy_index else " ")
            for i in range(12)
        )
        return "".join(passage[:PASSAGE_BYTES] for passage in passages)

    noisy_index_by_doc = {
        doc_id: doc_id // 2 % 12 if doc_id % 2 else None for doc_id in range(240)
    }
    corpus = make_documents(
        spark,
        {doc_id: make_text(index) for doc_id, index in noisy_index_by_doc.items()},
    )
    model = fit_quality(
        corpus,
        make_df(
            spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
        ),
    )
    held_out = score_quality(corpus.where("doc_id >= 200"), model).collect()
    assert {
        row.doc_id: None if row.predicted else row.key_passage for row in held_out
    }.items() <= noisy_index_by_doc.items()


def test_classifies_held_out_documents_accurately(spark, large_dir):
    result = queries.quality_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        result.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.99 and positive_rate_by_label[0] < 0.05


def test_scores_default_to_one_half_without_labels(spark):
    corpus = make_documents(
        spark, [(1, None), (2, ""), (2, ""), (None, "é" * 10**6)]
    ).withColumn("score", lit("own"))
    model = fit_quality(corpus, make_df(spark, [(1, None)], LABEL_SCHEMA))
    scored_df = score_quality(corpus, model, threshold=0.7)[
        "doc_id", "score", "predicted", "n_passages"
    ]
    assert collect_sorted_rows(scored_df) == [
        (None, 0.5, 0, 5000),
        (1, 0.5, 0, 1),
        (2, 0.5, 0, 1),
        (2, 0.5, 0, 1),
    ]
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_labelled_sample_deduplicates_and_respects_limit(spark):
    corpus = make_documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (3, None),
            (4, "unlabelled"),
            (None, "nameless"),
        ],
    )
    labels = make_df(
        spark,
        [(1, 0), (2, 0), (2, 1), (3, 0), (4, None), (5, 1), (None, 1)],
        LABEL_SCHEMA,
    )
    assert collect_sorted_rows(labelled_sample(corpus, labels, "quality", 10)) == [
        ("", 0),
        ("a", 1),
    ]
    assert labelled_sample(corpus, labels, "quality", 1).count() == 1


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    corpus = make_documents(spark, [(doc_id, "") for doc_id in [None, *range(-20, 20)]])
    expected = [
        (doc_id,)
        for doc_id in range(-20, 20)
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert collect_sorted_rows(corpus.where(in_fold(2, 4)).select("doc_id")) == expected
