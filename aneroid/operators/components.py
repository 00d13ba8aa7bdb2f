"""Connected components for graphs of any size and diameter, by iterative contraction.

Each iteration partitions the edges and runs union-find within each partition. Local components
that share a node are linked in the next, smaller graph. Roots are chosen by a hash with a new
salt in each iteration, so even a long path shrinks by a constant factor.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.session import materialize

EDGES_PER_TASK = 500_000


def _make_partition_merger(
    salt: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_arrays = [batch.to_numpy() for batch in batches]
        if not edge_arrays:
            return
        endpoints = np.concatenate(edge_arrays)
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        priority_order = np.argsort(pd.util.hash_array(nodes ^ salt))
        src, dst = np.argsort(priority_order)[node_indices.reshape(endpoints.shape)].T
        root = np.arange(len(nodes))
        while len(src):
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(root, root[root]):
                root = root[root]
            is_unmerged = root[src] != root[dst]
            src = root[src[is_unmerged]]
            dst = root[dst[is_unmerged]]
        yield pd.DataFrame(
            {"node": nodes[priority_order], "root": nodes[priority_order][root]}
        )

    return merge_partition


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each node in the ``(src, dst)`` edges, ignoring self-loops.

    Node IDs are 64-bit integers, and each component is labelled with one of its node IDs. Edges
    are range-partitioned by ``src``, so this is fastest when adjacent nodes have nearby IDs.
    """
    parent_mappings = []
    for salt in itertools.count():
        canonical_edges = edges.where(F.col("src") != F.col("dst")).select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        canonical_edges = materialize(canonical_edges.distinct())
        n_tasks = max(1, math.ceil(canonical_edges.count() / edges_per_task))
        # The final iteration is only correct if all remaining edges are in a single partition.
        partitioned_edges = (
            canonical_edges.repartition(1)
            if n_tasks == 1
            else canonical_edges.repartitionByRange(n_tasks, "src", "dst")
        )
        local_components = materialize(
            partitioned_edges.mapInPandas(
                _make_partition_merger(salt), "node BIGINT, root BIGINT"
            )
        )
        if n_tasks == 1:
            break
        parents = materialize(
            local_components.groupBy("node").agg(F.min("root").alias("parent"))
        )
        parent_mappings.append(parents)
        edges = local_components.join(parents, "node").selectExpr(
            "root AS src", "parent AS dst"
        )

    labels = local_components.selectExpr("node", "root AS component")
    for parents in reversed(parent_mappings):
        parent_labels = parents.join(
            labels.withColumnRenamed("node", "parent"), "parent", "left"
        )
        labels = materialize(
            parent_labels.selectExpr("node", "coalesce(component, parent) component")
        )
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )
