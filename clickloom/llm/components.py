"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.plans.lookup import SizedTable, lookup_join, materialize_and_measure
from clickloom.plans.scratch import materialize


def connected_components(input_edges: DataFrame) -> SizedTable:
    """Return ``(node, root)`` for every non-root node in a two-column edge list.

    A component's root is its smallest node. Each iteration makes a node's smallest neighbour its
    parent, applies pointer jumping, and rewires the other edges to the parents, so paths shrink by
    a constant factor. Each iteration is checkpointed, and no task collects an adjacency list.
    """
    src, dst = input_edges.columns
    edges = input_edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    node_root = F.col("root")
    neighbour_root = F.coalesce("their_root", "neighbour")
    low = F.least(node_root, neighbour_root).alias("low")
    high = F.greatest(node_root, neighbour_root).alias("high")
    while True:
        parents = materialize_and_measure(
            edges.groupBy("node").agg(F.min("neighbour").alias("root"))
        )
        neighbour_parents = parents.derive(
            parents.frame.toDF("neighbour", "their_root")
        )
        root_pairs = materialize(
            lookup_join(
                lookup_join(edges, parents, ["node"]),
                neighbour_parents,
                ["neighbour"],
                "left",
            )
            .select("node", low, high)
            .distinct()
        )
        if root_pairs.where(F.col("low") != F.col("high")).isEmpty():
            return parents
        rewired_node = F.explode(F.array_remove(F.array("node", "high"), F.col("low")))
        edges = root_pairs.select(
            rewired_node.alias("node"), F.col("low").alias("neighbour")
        )
