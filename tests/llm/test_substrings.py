"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from pathlib import Path

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, substrings
from tallyhouse.llm.substrings import drop_repeats, remove_repeats
from tallyhouse.llm.suffix_automaton import build_automaton, matching_statistics
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    TEXT_SCHEMA,
    make_documents,
    make_random_text,
)


def make_overlapping_texts(rng: random.Random) -> dict[int, str | None]:
    """Generate texts from shared, edited and periodic segments. A third share one passage in different contexts."""
    shared_words = make_random_text(rng, 400).split()
    common_passage = make_random_text(rng, 24)

    def make_segment() -> str:
        start = rng.randrange(len(shared_words))
        periodic_text = " ".join(shared_words[: rng.randint(1, 3)] * 25)
        random_ab_text = " ".join(rng.choices("ab", k=60))
        return rng.choice(
            [
                " ".join(shared_words[start : start + rng.randint(5, 90)]),
                make_random_text(rng, 3),
                periodic_text,
                random_ab_text,
            ]
        )

    texts = [
        "\n".join(
            [
                make_segment(),
                common_passage if i % 3 == 0 else "",
                make_segment(),
                make_segment(),
            ]
        )
        for i in range(150)
    ]
    long_text = make_random_text(rng, 60_000)
    texts += [
        None,
        "",
        " \t",
        "short",
        f"{long_text} {long_text}",
        "again " * 50_000,
        texts[0],
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(max_examples=300)
@given(st.lists(st.text("ab", max_size=12), max_size=3), st.text("abc", max_size=20))
def test_matching_statistics_returns_longest_suffix_match_lengths(passages, text):
    def get_longest_match_length(end: int) -> int:
        return max(
            length
            for length in range(end + 1)
            if any(text[end - length : end] in passage for passage in ["", *passages])
        )

    assert matching_statistics(build_automaton(passages), text) == [
        get_longest_match_length(end) for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize(
    ("min_words", "broadcast_shards", "runs_per_salt"),
    [(20, 10, 7), (9, 0, 3), (3, 1000, 2000)],
)
def test_matches_brute_force_across_broadcast_and_salting_settings(
    spark, monkeypatch, min_words, broadcast_shards, runs_per_salt
):
    monkeypatch.setattr(substrings, "RUNS_PER_SALT", runs_per_salt)
    texts = make_overlapping_texts(random.Random(min_words))
    expected_words = brute_force.deduplicate_substrings(texts, min_words)
    result = remove_repeats(make_documents(spark, texts), min_words, broadcast_shards)[
        "doc_id", "text", "n_removed"
    ].collect()
    assert {
        doc_id: (brute_force.split_words(text), n_removed)
        for doc_id, text, n_removed in result
    } == {
        doc_id: (words, len(brute_force.split_words(texts[doc_id])) - len(words))
        for doc_id, words in expected_words.items()
    }


def test_preserves_whitespace_nulls_and_duplicate_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ty\na  b c\nz\n"),
        (None, "é a b c "),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = remove_repeats(make_documents(spark, rows), min_words=3)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_removed",
    ]
    assert collect_sorted_rows(deduplicated_df["doc_id", "text", "n_removed"]) == [
        (None, "é", 3),
        (1, "a b c", 0),
        (1, "a b c", 0),
        (2, " x\ty\nz\n", 3),
        (3, None, 0),
        (4, "", 0),
    ]


def test_drops_only_documents_with_all_words_removed(spark):
    df = make_df(
        spark,
        [(1, "a b", None), (2, " a b ", 5), (3, "a b é", 5), (4, None, 7)],
        TEXT_SCHEMA | {"n": "bigint"},
    )
    assert collect_sorted_rows(drop_repeats(df, 2, "n")) == [
        (1, "a b", None),
        (3, "é", 1),
        (4, None, 7),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_repeat_removal_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            Path(queries.__file__)
            .with_name("sql")
            .joinpath("repeat_removal.sql")
            .read_text()
        )
        assert collect_sorted_rows(
            queries.repeat_removal(spark, sample_dir)
        ) == collect_sorted_rows(expected.fetchall())
