"""Approximate maximum inner product search by collision counting (Huang et al., "Query-aware locality-sensitive
hashing for approximate nearest neighbor search", 2015).

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. A tile pairs one shard with one
block: its task indexes the shard, as one sorted array per random projection, and runs the block's queries. A vector
collides with a query in a projection if it falls in a window around the query's projected value. Windows widen without
rehashing, and only vectors with enough collisions are scored against the query. Spark then merges the per-shard
results.
"""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.frames import materialize
from tallyhouse.operators.ordering import get_top_n_per_group

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 16_384
MAX_TASKS = 100_000
INITIAL_RADIUS = 0.25
PAGES = 255
"""Maximum pages per sorted array. Windows are widened to page boundaries, so a vector's position fits in one byte."""

# Probability that two vectors one window radius apart collide under a Gaussian projection.
_COLLISION_PROBABILITY = 2 * NormalDist().cdf(1) - 1
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int,
    projections: int = 80,
    recall: float = 0.95,
    shard_vectors: int = SHARD_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top `count` matches by inner product as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must have `vec_id` and `embedding`. A query never matches its own id, and ties go to the smaller id.
    Each true neighbour is found with probability at least `recall`, regardless of the data; more `projections` mean
    fewer candidates to score. Scores are exact, in double precision. If there are fewer than `count` candidates, all
    are returned.

    Rows are dropped if their id is null, or if their vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are not compared. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    threshold = collision_threshold(projections, recall)
    if count < 1 or threshold < 1:
        raise ValueError(
            "count must be at least 1, and there must be enough projections for the recall"
        )
    queries = materialize(_clean_vectors(queries))
    vectors = materialize(_clean_vectors(vectors))
    shards = 1 + vectors.count() // shard_vectors
    # The vectors are replicated for every block, so use only as many blocks as memory or parallelism requires.
    blocks = max(
        1 + queries.count() // BLOCK_QUERIES,
        queries.sparkSession.sparkContext.defaultParallelism // shards,
    )
    # Replicate each query to every shard, and each vector to every block.
    block_offset = f"pmod(xxhash64(vec_id), {blocks}) * {shards}"
    shard_id = f"pmod(xxhash64(vec_id), {shards})"
    queries = _assign_tiles(
        queries,
        f"sequence({block_offset}, {block_offset} + {shards - 1})",
        is_query=True,
    )
    vectors = _assign_tiles(
        vectors,
        f"sequence({shard_id}, {blocks * shards - 1}, {shards})",
        is_query=False,
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, count, projections, threshold, seed)

    # Tiles are small but CPU-heavy, so distribute them evenly instead of letting Spark coalesce them by size.
    tiles = queries.unionByName(vectors).repartitionById(
        min(blocks * shards, MAX_TASKS), "task"
    )
    results = tiles.groupBy("task", "tile", "length").applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    top_matches = get_top_n_per_group(
        results, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def collision_threshold(projections: int, recall: float) -> int:
    """Return the highest collision count that a vector at the window radius reaches with probability >= `recall`."""
    p, tail_probability = _COLLISION_PROBABILITY, 0.0
    for collisions in range(projections, 0, -1):
        tail_probability += (
            math.comb(projections, collisions)
            * p**collisions
            * (1 - p) ** (projections - collisions)
        )
        if tail_probability >= recall:
            return collisions
    return 0


class CollisionIndex:
    """LSH index holding the sorted random projections of one shard's `vectors`.

    An extra coordinate maps all vectors onto the unit sphere, where a larger inner product with a query means a smaller
    distance from it (Neyshabur and Srebro, "On symmetric and asymmetric LSHs for inner product search", 2015).
    """

    def __init__(
        self, vectors: np.ndarray, projections: int, threshold: int, seed: int
    ):
        self._vectors = vectors
        self._threshold = threshold
        norms = np.hypot.reduce(vectors, axis=1)
        self._greatest_norm = np.abs(norms).max()
        unit_vectors = np.column_stack(
            [
                vectors / self._greatest_norm,
                np.sqrt(1 - (norms / self._greatest_norm) ** 2),
            ]
        )
        self._directions = np.random.default_rng(seed).normal(
            size=(projections, unit_vectors.shape[1])
        )
        projected = self._directions @ unit_vectors.T
        order = np.argsort(projected, axis=1)
        page_size = math.ceil(len(vectors) / PAGES)
        self._pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self._pages, order, np.arange(len(vectors)) // page_size, axis=1
        )
        page_starts = np.take_along_axis(projected, order[:, ::page_size], axis=1)
        # Shift the arrays into disjoint ranges so they form one sorted array and need only one searchsorted call.
        self._shifts = (
            np.arange(projections)
            * 8
            * (np.linalg.norm(self._directions, axis=1).max() + 1)
        )
        self._page_starts = (page_starts + self._shifts[:, None]).ravel()
        self._pages_before = np.arange(projections) * page_starts.shape[1]

    def search(self, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Widen the radius until it covers `count` candidates; return all verified row indices and inner products."""
        norm = math.hypot(*query)
        n_vectors = len(self._vectors)
        centres = self._directions[:, :-1] @ (query / norm) + self._shifts
        scores = np.zeros(n_vectors)
        is_verified = np.zeros(n_vectors, bool)
        radius, required_radius = 0.0, math.inf
        while radius < required_radius and not is_verified.all():
            radius = min(max(2 * radius, INITIAL_RADIUS), required_radius)
            rows = np.flatnonzero(
                (self._collisions(centres, radius) >= self._threshold) & ~is_verified
            )
            # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
            scores[rows], is_verified[rows] = (
                np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query),
                True,
            )
            if len(verified_scores := scores[is_verified]) >= count:
                cosine = (
                    np.partition(verified_scores, -count)[-count]
                    / norm
                    / self._greatest_norm
                )
                required_radius = math.sqrt(2 - 2 * min(1, max(-1, cosine)))
        return np.flatnonzero(is_verified), scores[is_verified]

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count, for each vector, the projections in which it falls inside the window.

        Checking each vector's page is many times faster than accumulating the window entries individually. Page
        numbers are unsigned, so a page before the window wraps around on subtraction and fails the range check.
        """
        starts, stops = (
            np.searchsorted(self._page_starts, [centres - radius, centres + radius])
            - self._pages_before
        )
        starts, stops = np.array([np.maximum(starts - 1, 0), stops], np.uint8)[
            :, :, None
        ]
        is_inside = self._pages - starts < stops - starts
        return is_inside.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(centres))
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, part -> part IS NOT NULL AND abs(part) < double('inf'))"
    )
    valid_df = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, part -> part != 0)"
    )
    return valid_df.groupBy(*named_columns(vec_id=col("vec_id").cast("long"))).agg(
        *named_columns(embedding="min(embedding)")
    )


def _assign_tiles(df: DataFrame, tiles_expr: str, *, is_query: bool) -> DataFrame:
    df = df.select(
        "*",
        *named_columns(
            is_query=lit(is_query),
            length="size(embedding)",
            tile=f"explode({tiles_expr})",
        ),
    )
    return df.withColumn("task", expr(f"int(tile % {MAX_TASKS})"))


def _search_tile(
    tile: pa.Table, count: int, projections: int, threshold: int, seed: int
) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    matrix = (
        tile["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    if is_query.all() or not is_query.any():
        return _RESULT_SCHEMA.empty_table()
    index = CollisionIndex(
        matrix[~is_query].astype(float), projections, threshold, seed
    )
    vec_ids = ids[~is_query]
    results = []
    for query_id, query in zip(ids[is_query], matrix[is_query].astype(float)):
        rows, scores = index.search(query, count + 1)
        top_indices = np.flatnonzero(scores >= np.sort(scores)[-count - 1 :][0])
        top_indices = top_indices[
            np.lexsort([vec_ids[rows[top_indices]], -scores[top_indices]])
        ]
        top_indices = top_indices[vec_ids[rows[top_indices]] != query_id][:count]
        results.append(
            (
                np.full(len(top_indices), query_id),
                vec_ids[rows[top_indices]],
                scores[top_indices],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )
