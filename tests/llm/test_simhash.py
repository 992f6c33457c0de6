"""Tests for SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.hamming_trie import find_close_pairs, find_hamming_edges
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tallyhouse.sources.scratch import Scratch
from tests.builders import make_df
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.builders import make_documents, make_random_text


def make_clustered_fingerprints(rng: random.Random, count: int) -> list[int]:
    """Generate chains and clusters of fingerprints with Hamming distances above and below the threshold."""
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(set(fingerprints))


@settings(max_examples=200)
@given(st.text("aAÄä \t\n\x0b\x0c\r\x1c\x85\xa0😀", max_size=30))
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode(), 3) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_search_finds_each_close_pair_once(max_distance):
    keys = make_clustered_fingerprints(random.Random(1), 600)
    batches = find_close_pairs(np.array(keys, np.uint64), max_distance)
    pairs = sorted(
        tuple(sorted((keys[a], keys[b]))) for batch in batches for a, b in zip(*batch)
    )
    assert pairs == [
        (a, b) for a, b in combinations(keys, 2) if (a ^ b).bit_count() <= max_distance
    ]


def test_splitting_skewed_subtries_across_tasks_preserves_components(spark):
    keys = make_clustered_fingerprints(random.Random(2), 300)
    keys += random.Random(3).sample(range(1 << 52, 1 << 60, 1 << 52), 150)
    signed_df = make_df(
        spark,
        [((key + 2**63) % 2**64 - 2**63,) for key in set(keys)],
        {"fingerprint": "bigint"},
    )
    components = {key: {key} for key in keys}
    with Scratch(spark) as scratch:
        for a, b in find_hamming_edges(signed_df, 2, scratch, per_task=300).collect():
            merged = components[a % 2**64] | components[b % 2**64]
            components |= dict.fromkeys(merged, merged)
    assert {
        key: min(members) for key, members in components.items()
    } == brute_force.connected_components(dict(zip(keys, keys)), 2)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    base_text = make_random_text(rng, 1500)
    long_text = make_random_text(rng, 150_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "two words",
        long_text,
        long_text.upper(),
        *(make_random_text(rng, 50) for _ in range(20)),
    ]
    texts += [
        f"{base_text} {make_random_text(rng, rng.randint(0, 12))}" for _ in range(60)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected = brute_force.connected_components(fingerprints, 2)
    assert len(set(expected.values())) < len(set(fingerprints.values()))
    groups = near_duplicate_groups(make_documents(spark, texts))[
        "doc_id", "fingerprint", "component_id"
    ].collect()
    assert {
        doc_id: (value % 2**64, component_id) for doc_id, value, component_id in groups
    } == {doc_id: (fingerprints[doc_id], expected[doc_id]) for doc_id in texts}


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (3, "A b c"),
        (None, "a b c"),
        (3, "other"),
        (None, "alone"),
        (None, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        make_documents(spark, [(2, "a b c"), (3, "other"), (None, "alone")])
    )


def test_text_column_is_shuffled_only_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(
        drop_near_duplicates(make_documents(session, {1: "a", 2: "b"}))
    )
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 1


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
