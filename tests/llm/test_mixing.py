"""Tests for source mixing against a brute-force target allocation."""

import random
from collections import Counter
from itertools import cycle

import pytest

from tallyhouse.llm.mixing import (
    cyclic_weights,
    mix_sources,
    repeat_by_epoch,
    with_size_and_quality,
)
from tests.builders import make_df
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.builders import (
    PYTHON_OPERATORS,
    make_documents,
    with_conflicting_columns,
)

SIZED_DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "source": "string",
    "size": "bigint",
    "quality": "double",
}
WEIGHT_SCHEMA = {"source": "string", "weight": "double"}


def test_size_is_word_count_and_symbols_lower_quality(spark):
    sized_df = with_size_and_quality(
        make_documents(spark, {1: None, 2: " a\x0bb\xa0c\n", 3: "a### b"})
    )
    assert collect_sorted_rows(sized_df["doc_id", "size", "quality"]) == [
        (1, 0, 1.0),
        (2, 2, 1.0),
        (3, 2, 0.5),
    ]


def test_sources_reach_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["", "B", "a", "big", "ｚ", "😀", None]
    rows = [
        (doc_id, rng.choice([*sources, *["big"] * 6]), rng.randint(0, 20), rng.random())
        for doc_id in range(2000)
    ]
    sized_df = with_conflicting_columns(make_df(spark, rows, SIZED_DOCUMENT_SCHEMA))
    weights_df = cyclic_weights(sized_df, [5, 2, 1])
    mixed_df = mix_sources(sized_df, weights_df, share=1.5, max_epochs=2)
    assert not any(
        operator in get_physical_plan(mixed_df) for operator in PYTHON_OPERATORS
    )
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        mix_sources(sized_df.repartition(5), weights_df, share=1.5, max_epochs=2)
    )

    source_sizes = Counter()
    sampled_sizes = Counter()
    mixed_rows = mixed_df.collect()
    for row in mixed_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = brute_force.allocate_targets(
        source_sizes, dict(zip(sources, cycle([5, 2, 1]))), 1.5, 2
    )
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=10)
    assert all(
        0 <= row.copies - row.target // row.source_size <= 1
        for row in mixed_rows
        if row.size
    )
    assert {row.copies for row in mixed_rows} == {0, 1, 2}


def test_samples_documents_in_proportion_to_quality(spark):
    sized_df = make_df(
        spark,
        [(doc_id, "web", 1, 1.0 + 3 * (doc_id % 2)) for doc_id in range(20_000)],
        SIZED_DOCUMENT_SCHEMA,
    )
    mixed_df = mix_sources(
        sized_df, make_df(spark, [("web", 1.0)], WEIGHT_SCHEMA), share=0.05
    )
    counts_by_quality = dict(
        repeat_by_epoch(mixed_df).groupBy("quality").count().collect()
    )
    assert sum(counts_by_quality.values()) == 1000
    assert counts_by_quality[4.0] / counts_by_quality[1.0] == pytest.approx(4, rel=0.2)


def test_handles_nulls_duplicates_and_empty_or_unweighted_sources(spark):
    rows = [
        (1, "a", 5, None),
        (1, "a", 5, None),
        (None, "a", None, 1.0),
        (2, "empty", 0, 1.0),
        (3, "other", 9, -1.0),
    ]
    mixed_df = mix_sources(
        make_df(spark, rows, SIZED_DOCUMENT_SCHEMA),
        make_df(spark, [("a", 1.0), ("empty", 1.0)], WEIGHT_SCHEMA),
        9,
        2,
    )
    assert collect_sorted_rows(
        mixed_df["doc_id", "source_size", "target", "copies"]
    ) == [
        (None, 10, 20.0, 0),
        (1, 10, 20.0, 2),
        (1, 10, 20.0, 2),
        (2, 0, 0.0, 0),
        (3, 9, 0.0, 0),
    ]
    assert collect_sorted_rows(repeat_by_epoch(mixed_df)["doc_id", "epoch"]) == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
    ]


def test_empty_input_returns_empty_mix(spark):
    empty_df = make_df(spark, [], SIZED_DOCUMENT_SCHEMA)
    assert mix_sources(empty_df, cyclic_weights(empty_df, [1])).collect() == []
