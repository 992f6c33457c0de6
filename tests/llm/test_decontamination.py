"""Tests for benchmark decontamination against a brute-force edit distance reference."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import (
    min_substring_edit_distance,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.builders import make_documents, make_random_text

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}
QUESTION = "Which river flows through the old town of Überlingen?"


@settings(max_examples=300)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert min_substring_edit_distance(pattern, text) == brute_force.min_edit_distance(
        pattern, text
    )


def test_finds_all_leaks_within_edit_budget_across_blocks(spark):
    rng = random.Random(1)
    items = {
        item_id: rng.choices("abcdefg", k=rng.choice([3, 7, 12, 30, 70]))
        for item_id in range(20)
    }

    def apply_random_edits(words: list[str]) -> list[str]:
        edit_rate = rng.random() / 2
        return [
            new
            for old in words
            for new in (
                [old]
                if rng.random() > edit_rate
                else rng.choice([[], ["x"], [old, "y"]])
            )
        ]

    texts = {
        doc_id: rng.choices("az", k=doc_id % 9)
        + apply_random_edits(items[doc_id % 20])
        + rng.choices("az", k=doc_id % 4)
        for doc_id in range(80)
    }
    distances = (
        (doc_id, item_id, brute_force.min_edit_distance(items[item_id], texts[doc_id]))
        for doc_id in texts
        for item_id in items
    )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, item_id, distance in distances
        if distance <= len(items[item_id]) // 4
    ]
    benchmark_df = make_df(
        spark,
        [(item_id, " ".join(words)) for item_id, words in items.items()],
        ITEM_SCHEMA,
    )
    corpus_df = make_documents(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    assert max(distance for *_, distance in expected) > 5
    assert (
        collect_sorted_rows(
            find_leaks(corpus_df, benchmark_df, block_bytes=500).drop("version")
        )
        == expected
    )


def test_ignores_case_and_punctuation_and_flags_edge_case_rows_by_text(spark):
    benchmark_df = make_df(
        spark,
        [(1, QUESTION), (1, QUESTION), (2, None), (3, "?!"), (None, "no id at all")],
        ITEM_SCHEMA,
    )
    rows = [
        (
            1,
            f"{make_random_text(random.Random(2), 200_000)} “WHICH river—flows\nthrough the new town of überlingen”",
        ),
        (2, "Which river flows through the forest?"),
        (2, QUESTION),
        (3, None),
        (4, ""),
        (4, ""),
        (None, "No id at all."),
    ]
    flagged_df = flag_contaminated(make_documents(spark, rows), benchmark_df)[
        "doc_id", "contaminated", "item_ids", "distance"
    ]
    assert collect_sorted_rows(flagged_df.where("contaminated")) == [
        (None, True, [], 0),
        (1, True, [1], 1),
        (2, True, [1], 0),
    ]
    clean_df = drop_contaminated(make_documents(spark, rows), benchmark_df)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        make_documents(spark, [rows[1], *rows[3:6]])
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            make_documents(spark, {1: QUESTION}), make_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            make_documents(spark, []), make_df(spark, [(1, QUESTION)], ITEM_SCHEMA)
        ).collect()
        == []
    )
