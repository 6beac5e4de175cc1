"""Connected components, computed with Spark joins for the full graph and with NumPy within a single tile."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (id, other), label each node with the minimum id in its component, as ``component_id``.

    The minimum node of each component is omitted from the result.

    Edges point to their smaller endpoint. In each iteration, a node keeps only its minimum target and connects its
    other targets to it, then every edge is redirected to its target's minimum target (pointer jumping). Path lengths
    halve each iteration until only stars remain. Both join sides are materialized, so Spark can split the skewed
    partitions of high-degree nodes, and losing an executor costs at most one iteration.
    """
    endpoints = F.greatest("id", "other").alias("id"), F.least("id", "other").alias(
        "target"
    )
    edges = materialize(pairs.filter("id <> other").select(*endpoints).distinct())
    target = F.col("target")
    parent = F.col("lowest")
    grandparent = F.col("onward")
    while True:
        parents = materialize(edges.groupBy("id").agg(F.min(target).alias("lowest")))
        edges = materialize(
            edges.join(parents, "id")
            .join(parents.toDF("lowest", "onward"), "lowest", "left")
            .groupBy(
                F.when(target == parent, F.col("id")).otherwise(target).alias("id"),
                F.coalesce(grandparent, parent).alias("target"),
            )
            .agg(F.bool_or((target != parent) | grandparent.isNotNull()).alias("moved"))
        )
        if not edges.agg(F.bool_or("moved")).first()[0]:
            return parents.toDF("id", "component_id")


def smallest_reachable(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given undirected edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
