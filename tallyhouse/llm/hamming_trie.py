"""Hamming distance self-join of 64-bit fingerprints, by traversing pairs of nodes in their binary trie.

A pair is pruned as soon as the prefixes of its nodes differ by more than the maximum distance. Spark traverses the
upper levels with joins until both subtries of a pair fit in one task. Dense parts of the trie are split further, so
large near-duplicate clusters don't increase task size. Each task then traverses the lower levels in NumPy.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.batches import map_rows
from tallyhouse.llm.frames import materialize
from tallyhouse.sources.scratch import Scratch

FINGERPRINTS_PER_TASK = 500_000
LEVELS_PER_JOIN = 4
PAIRS_PER_STEP = 1 << 16


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values within `max_distance` of each other.

    Each pair of subtries emits a spanning forest rather than all matching pairs, which preserves connected components.
    """
    spark = fingerprints.sparkSession
    pairs = materialize(spark.sql("SELECT 0L AS left, 0L AS right"), scratch)
    task_inputs = []
    for depth in range(LEVELS_PER_JOIN, 65, LEVELS_PER_JOIN):
        members = fingerprints.selectExpr(
            "fingerprint", f"shiftrightunsigned(fingerprint, {64 - depth}) AS node"
        )
        nodes = materialize(
            members.groupBy("node").agg(*named_columns(size="count(*)")), scratch
        )
        pairs = materialize(_child_pairs(pairs, nodes, max_distance), scratch)
        fits_in_task = col("size") <= max(per_task, 2)
        task_inputs.append(_with_subtries(pairs.where(fits_in_task), members, scratch))
        pairs = pairs.where(~fits_in_task)
        if pairs.isEmpty():
            break
        fingerprints = materialize(
            _filter_subtrie_members(pairs, members, scratch), scratch
        )
    # Each row is expensive to process, so repartition for parallelism even when the data is small.
    subtries = reduce(DataFrame.unionByName, task_inputs).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_rows(
        subtries, partial(_spanning_forest_edges, max_distance), "a long, b long"
    )


def _child_pairs(pairs: DataFrame, nodes: DataFrame, max_distance: int) -> DataFrame:
    for side in ("left", "right"):
        parent = f"shiftrightunsigned(node, {LEVELS_PER_JOIN}) AS {side}"
        pairs = pairs.join(
            nodes.selectExpr(parent, f"node AS {side}_child", f"size AS {side}_size"),
            side,
        )
    is_candidate = f"(left != right OR left_child <= right_child) AND bit_count(left_child ^ right_child) <= {max_distance}"
    return pairs.where(is_candidate).select(
        *named_columns(
            left="left_child", right="right_child", size="left_size + right_size"
        )
    )


def _filter_subtrie_members(
    pairs: DataFrame, members: DataFrame, scratch: Scratch
) -> DataFrame:
    nodes = materialize(
        pairs.selectExpr("explode(array(left, right)) AS node").distinct(), scratch
    )
    return members.join(nodes, "node", "left_semi")


def _with_subtries(pairs: DataFrame, members: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the `keys` in each pair's subtries, and whether it pairs a node with itself."""
    subtries = (
        _filter_subtrie_members(pairs, members, scratch)
        .groupBy("node")
        .agg(*named_columns(keys="collect_list(fingerprint)"))
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            subtries.selectExpr(f"node AS {side}", f"keys AS {side}_keys"), side
        )
    keys = "if(left = right, left_keys, concat(left_keys, right_keys))"
    return pairs.select(*named_columns(keys=keys, is_one_node="left = right"))


def _spanning_forest_edges(
    max_distance: int, subtries: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    for keys, is_self_pair in subtries:
        keys = np.sort(keys.view(np.uint64))
        root = np.arange(len(keys))
        for a, b in find_close_pairs(keys, max_distance, across_root=not is_self_pair):
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(keys)))
        yield from zip(
            keys[root[non_roots]].view(np.int64).tolist(),
            keys[non_roots].view(np.int64).tolist(),
        )


def find_close_pairs(
    keys: np.ndarray, max_distance: int, across_root: bool = False
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of index pairs for the sorted, distinct `keys` that differ in at most `max_distance` bits.

    If `across_root` is set, only yield pairs with one key on each side of the trie's first branching node.
    """
    first_idx, prefix_masks, left_child = _build_trie(keys)
    node_keys = keys[first_idx]
    # Any two keys diverge at exactly one node. A self-pair has distance 0, so start from every pair of siblings.
    left_siblings = left_child[:1] if across_root else left_child[left_child > 0]
    stack = [(left_siblings, left_siblings + 1)]
    while stack:
        a, b = stack.pop()
        if len(a) > PAIRS_PER_STEP:
            stack += zip(np.array_split(a, 2), np.array_split(b, 2))
            continue
        mask_a, mask_b = prefix_masks[a], prefix_masks[b]
        candidates = np.flatnonzero(
            np.bitwise_count((node_keys[a] ^ node_keys[b]) & mask_a & mask_b)
            <= max_distance
        )
        shallower = np.where(mask_a <= mask_b, a, b)[candidates]
        deeper = (a + b)[candidates] - shallower
        children = left_child[shallower]
        if (is_leaf := children == 0).any():
            yield first_idx[shallower[is_leaf]], first_idx[deeper[is_leaf]]
            children = children[~is_leaf]
            deeper = deeper[~is_leaf]
        if len(children):
            stack.append(
                (
                    np.concatenate([children, children + 1]),
                    np.concatenate([deeper, deeper]),
                )
            )


def _build_trie(keys: np.ndarray) -> list[np.ndarray]:
    """Build the trie as per-node arrays: first key index, common prefix mask and left child index (0 for leaves)."""
    levels, num_nodes = [], 1
    first_idx = np.array([0])
    last_idx = np.array([len(keys) - 1])
    while len(first_idx):
        suffix_masks = keys[first_idx] ^ keys[last_idx]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        is_internal = first_idx < last_idx
        levels.append(
            (
                first_idx,
                ~suffix_masks,
                np.where(is_internal, num_nodes + 2 * np.cumsum(is_internal) - 2, 0),
            )
        )
        first_idx = first_idx[is_internal]
        last_idx = last_idx[is_internal]
        split_idx = np.searchsorted(
            keys, keys[last_idx] & ~(suffix_masks[is_internal] >> 1)
        )
        first_idx = np.column_stack([first_idx, split_idx]).ravel()
        last_idx = np.column_stack([split_idx - 1, last_idx]).ravel()
        num_nodes += len(first_idx)
    return [np.concatenate(column) for column in zip(*levels)]
