"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np

from tallyhouse.llm import queries
from tallyhouse.llm.inputs import read_table
from tallyhouse.llm.neighbours import (
    CollisionIndex,
    collision_threshold,
    nearest_neighbours,
)
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.builders import with_conflicting_columns

VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}


def compute_recall(result: list[tuple], vectors: dict, k: int) -> float:
    """Return recall@k, after asserting that every query has ordered ranks and exact scores."""
    expected = brute_force.nearest(
        vectors, [vec_id for vec_id in sorted(vectors) if vec_id % 20 == 0], k
    )
    assert [row[:2] for row in result] == [
        (query_id, rank + 1) for query_id in expected for rank in range(k)
    ]
    assert result == sorted(result, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        math.isclose(
            score, np.dot(vectors[query_id], vectors[neighbour_id]), rel_tol=1e-12
        )
        for query_id, _, neighbour_id, score in result
    )
    return np.mean(
        [neighbour_id in expected[query_id] for query_id, _, neighbour_id, _ in result]
    )


def test_embedding_neighbours_recall_is_at_least_90_percent(spark, large_dir):
    vectors = dict(
        read_table(spark, large_dir, "embeddings")["vec_id", "embedding"].collect()
    )
    assert (
        compute_recall(
            collect_sorted_rows(queries.embedding_neighbours(spark, large_dir)),
            vectors,
            20,
        )
        >= 0.9
    )


def test_recall_holds_across_shards_with_unequal_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 24)) * rng.lognormal(size=(1500, 1))
    matrix[::3] = 500 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    result = collect_sorted_rows(
        nearest_neighbours(
            vectors_df.where("vec_id % 20 = 0"), vectors_df, 10, shard_vectors=400
        )
    )
    assert compute_recall(result, vectors, 10) >= 0.9
    assert [row[2] for row in result[:10]] == list(range(3, 33, 3))


def test_index_verifies_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + rng.normal(
        0, 0.2, (4000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    verified_indices, _ = CollisionIndex(
        matrix, 80, collision_threshold(80, 0.95), seed=0
    ).search(matrix[0], 10)
    assert len(verified_indices) < 40 and sum(verified_indices < 20) >= 10


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-1.0, -2.0]),
        (2, [-1.0, -2.0]),
        (3, [3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark,
            [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
            VECTOR_SCHEMA,
        )
    )
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df.where("NOT vec_id <=> 3"), vectors_df, 20)
    ) == [
        (1, 1, 3, 3.0),
        (1, 2, 2, -5.0),
        (2, 1, 3, -3.0),
        (2, 2, 1, -5.0),
    ]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 20).collect() == []
