"""Connected components by randomised contraction.

Each iteration merges every node into a group with some of its neighbours and continues on the contracted graph.
An iteration is expected to remove at least a quarter of the nodes, so the iteration count is logarithmic even for long
chains, and the total cost is a small multiple of the first iteration's. See Bögeholz, Brand and Todor, "In-database
connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.joins import lookup
from rowsieve.workspace import Snapshot, snapshot


def connected_components(
    df: DataFrame, key: str, src_col: str, dst_col: str
) -> DataFrame:
    """Return each edge's ``key``, its ``component`` (the minimum node id) and that component's ``size`` in edges.

    Self-loops are allowed. They count towards the size but are excluded from contraction.
    """
    min_node = F.least(src_col, dst_col)
    max_node = F.greatest(src_col, dst_col)
    endpoints = snapshot(
        df.select(key, min_node.alias("node"), max_node.alias("other")), "links"
    ).frame
    edges = (
        endpoints.filter(F.col("node") != F.col("other"))
        .select("node", "other")
        .distinct()
    )
    remaining = snapshot(edges.toDF("a", "b"), "edges")

    merges: list[Snapshot] = []
    while remaining.rows or not merges:
        merges.append(_merge_neighbours(remaining.frame, salt=len(merges)))
        previous = remaining
        remaining = _contract_edges(remaining.frame, merges[-1])
        previous.discard()
    remaining.discard()

    labelled = lookup(
        endpoints, _resolve_final_groups(merges), ["node"], spread_by=key
    ).withColumn("group", F.coalesce("group", "node"))
    components = labelled.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labelled, components, ["group"], spread_by=key).select(
        key, "component", "size"
    )


def _merge_neighbours(edges: DataFrame, salt: int) -> Snapshot:
    """Assign each ``node`` a ``group``: its minimum-hash neighbour or that neighbour's own, whichever hashes lower.

    Looking two hops ahead contracts a whole star graph at once, which is the topology a placeholder value produces.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(salt), node_col)

    neighbours = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_neighbours = snapshot(
        neighbours.groupBy("node").agg(
            F.min_by("neighbour", hash_node("neighbour")).alias("pick")
        ),
        "picks",
    )
    two_hops = lookup(
        min_neighbours.frame.toDF("start", "node"),
        min_neighbours,
        ["node"],
        spread_by="start",
    )
    group = F.when(hash_node("node") < hash_node("pick"), F.col("node")).otherwise(
        F.col("pick")
    )
    groups = snapshot(
        two_hops.select(F.col("start").alias("node"), group.alias("group")), "groups"
    )
    min_neighbours.discard()
    return groups


def _contract_edges(edges: DataFrame, groups: Snapshot) -> Snapshot:
    """Return the distinct edges between different groups."""
    a_labelled = lookup(edges.toDF("node", "b"), groups, ["node"], spread_by="b")
    a_labelled = a_labelled.select(
        F.col("node").alias("a"),
        F.col("group").alias("a_group"),
        F.col("b").alias("node"),
    )
    cross_edges = lookup(a_labelled, groups, ["node"], spread_by="a").filter(
        F.col("a_group") != F.col("group")
    )
    canonical = cross_edges.select(
        F.least("a_group", "group").alias("a"),
        F.greatest("a_group", "group").alias("b"),
    )
    return snapshot(canonical.distinct(), "edges")


def _resolve_final_groups(merges: list[Snapshot]) -> Snapshot:
    """Compose the merges in reverse order to map each original ``node`` to its final ``group``."""
    resolved = merges[-1]
    for mapping in reversed(merges[:-1]):
        joined = lookup(
            mapping.frame.toDF("start", "node"), resolved, ["node"], spread_by="start"
        )
        combined = snapshot(
            joined.select("start", F.coalesce("group", "node")).toDF("node", "group"),
            "groups",
        )
        mapping.discard()
        resolved.discard()
        resolved = combined
    return resolved
