"""Connected components for graphs with many small components, most of which can be resolved locally within a task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.components import connected_components
from rowsieve.workspace import snapshot


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes numbered 0 to ``n_nodes - 1``."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return parents


def label_components(
    edges: DataFrame, most_edges: int, edges_per_task: int = 100_000
) -> DataFrame:
    """Label each ``node`` in the (``node``, ``root``) edges with its ``component``, the smallest connected node ID.

    Each task first contracts a bounded bucket of edges into star graphs. The global connected components algorithm
    runs only if a node then belongs to more than one star.
    """

    def contract_edges(bucket: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [bucket["node"].to_numpy(), bucket["root"].to_numpy()], return_inverse=True
        )
        return pa.table(
            {
                "node": nodes,
                "root": nodes[
                    find_component_roots(len(nodes), *endpoints.reshape(2, -1))
                ],
            }
        )

    n_buckets = max(1, math.ceil(most_edges / edges_per_task))
    bucketed_edges = edges.withColumn(
        "share", F.pmod(F.xxhash64("node", "root"), F.lit(n_buckets))
    ).groupBy("share")
    stars = snapshot(
        bucketed_edges.applyInArrow(contract_edges, "node bigint, root bigint"), "stars"
    ).frame
    labels = stars.groupBy("node").agg(
        F.min("root").alias("component"), F.max("root").alias("highest")
    )
    if labels.filter(F.col("component") != F.col("highest")).isEmpty():
        return labels.drop("highest")
    components = connected_components(
        stars.withColumn("link", F.struct("node", "root")), "link", "node", "root"
    )
    return components.select("link.node", "component").distinct()
