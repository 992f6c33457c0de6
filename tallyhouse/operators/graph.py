"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size. Within a partition, a task finds the local
components and labels each with its minimum-hash node. Every node is then merged into its minimum-hash label across
partitions, and the next iteration processes the edges that still connect different nodes. Reseeding the hash in each
iteration shrinks the graph by a constant factor on average, even for path graphs (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020), so the number of iterations is logarithmic.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import Scratch, checkpoint_rows

EDGES_PER_TASK = 500_000


def components_by_shared_key(
    members: DataFrame, node_column: str, key_column: str
) -> DataFrame:
    """Return `node_column` and `component` for nodes connected directly or transitively by a shared key.

    Each node is linked only to the smallest node with the same key, so a key with n nodes produces n - 1 edges.
    """
    hubs = members.groupBy(key_column).agg(
        *named_columns(
            hub=f"min({node_column})",
            is_shared=f"min({node_column}) < max({node_column})",
        )
    )
    edges = join_lookup(members, hubs.where("is_shared"), key_column).where(
        f"{node_column} != hub"
    )
    return connected_components(
        edges.selectExpr("hub AS a", f"{node_column} AS b")
    ).withColumnRenamed("node", node_column)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for each endpoint of the non-null edges (`a`, `b`).

    Each component is labelled with one of its nodes.
    """
    with Scratch(edges.sparkSession) as scratch:
        return checkpoint_rows(_compute_components(edges, edges_per_task, scratch))


def _compute_components(
    edges: DataFrame, edges_per_task: int, scratch: Scratch
) -> DataFrame:
    label_mappings: list[DataFrame] = []
    while True:
        edges = scratch.keep(edges.distinct())
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        label_mappings.append(
            scratch.keep(
                _merge_within_partitions(
                    edges, num_partitions, seed=len(label_mappings)
                )
            )
        )
        if num_partitions == 1:
            break
        edges = _contract_edges(edges, label_mappings[-1])

    components = label_mappings.pop()
    for labels in reversed(label_mappings):
        final_labels = components.selectExpr(
            "node AS component", "component AS merged_into"
        )
        components = labels.join(final_labels, "component", "left")
        components = components.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components


def _merge_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_batches = list(batches)
        if not edge_batches:
            return
        local_edges = pd.concat(edge_batches)
        endpoint_codes, nodes = pd.factorize(
            pd.concat([local_edges["a"], local_edges["b"]])
        )
        hashes = np.empty(len(nodes), np.int64)
        hashes[endpoint_codes] = np.concatenate(
            [local_edges["hash_a"], local_edges["hash_b"]]
        )
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[endpoint_codes], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame(
            {"node": nodes[hash_order], "component": nodes[hash_order[root]]}
        )

    node_type = dict(edges.dtypes)["a"]
    hash_columns = named_columns(
        hash_a=f"xxhash64({seed}, a)", hash_b=f"xxhash64({seed}, b)"
    )
    hashed_edges = (
        edges.repartition(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    ).select("*", *hash_columns)
    labels = hashed_edges.mapInPandas(
        label_partition, f"node {node_type}, component {node_type}"
    )
    return labels.groupBy("node").agg(
        *named_columns(component=f"min_by(component, xxhash64({seed}, component))")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(
            labels.selectExpr(f"node AS {endpoint}", f"component AS new_{endpoint}"),
            endpoint,
        )
    return edges.where("new_a != new_b").select(
        *named_columns(a=least("new_a", "new_b"), b=greatest("new_a", "new_b"))
    )
