"""Traverse parent-child hierarchies of any depth, allowing for dangling references and cycles.

Both operators use pointer jumping, doubling the distance covered in each iteration, so a path of length ``d`` takes
about ``log2(d)`` iterations. Only non-leaf nodes take part in the iterations, and no ancestor lists are materialised.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.joins import lookup
from rowsieve.workspace import Snapshot, snapshot

ROOT = "root"
DANGLING = "dangling"
CYCLE = "loop"


def trace_ancestor_paths(df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return, for each ``node``, how its ancestor path ends (``end``), its ``last`` node and its length in ``steps``.

    A path ends at a ``root`` (null parent), is ``dangling`` (parent not in the table) or enters a cycle (``loop``), in
    which case ``last`` and ``steps`` are null. ``key`` must be unique.
    """
    paths = df.select(
        F.col(key).alias("node"),
        F.col(key).alias("last"),
        F.lit(0).cast("long").alias("steps"),
        F.col(parent_col).alias("next"),
        F.when(F.isnull(parent_col), ROOT).alias("end"),
    )
    unresolved_count = F.count_if(F.isnull("end"))
    parents = paths.join(
        df.select(F.col(parent_col).alias("node")).distinct(), "node", "left_semi"
    )
    traced = snapshot(parents, "lines", open=unresolved_count)
    # Depths are contiguous, so once an iteration resolves no paths, all remaining paths lead into cycles.
    while traced.metrics["open"]:
        previous = traced
        traced = snapshot(
            _extend_paths(traced.frame, traced), "lines", open=unresolved_count
        )
        previous.discard()
        if traced.metrics == previous.metrics:
            break

    is_resolved = F.col("end").isNotNull()
    return _extend_paths(paths, traced).select(
        "node",
        F.coalesce("end", F.lit(CYCLE)).alias("end"),
        F.when(is_resolved, F.col("last")).alias("last"),
        F.when(is_resolved, F.col("steps")).alias("steps"),
    )


def _extend_paths(paths: DataFrame, known_paths: Snapshot) -> DataFrame:
    """Extend each unresolved path with its next node's path from ``known_paths``."""
    prefixes = paths.toDF("start", "own_last", "own_steps", "node", "own_end")
    joined = lookup(prefixes, known_paths, ["node"], spread_by="start")
    return joined.select(
        F.col("start").alias("node"),
        F.coalesce("last", "own_last").alias("last"),
        (F.col("own_steps") + F.coalesce(F.col("steps") + 1, F.lit(0))).alias("steps"),
        "next",
        F.coalesce("own_end", "end", F.when(F.isnull("last"), DANGLING)).alias("end"),
    )


def descendant_totals(
    df: DataFrame, key: str, parent_col: str, amount_col: str
) -> DataFrame:
    """Return each non-leaf ``node``'s ``children`` and ``descendants`` counts and its descendants' ``total`` amount.

    A node is never its own descendant, and nodes in a cycle are descendants of each other. Null amounts count as zero.
    ``key`` must be unique.
    """
    nodes = df.select(
        F.col(key).alias("node"),
        F.nullif(F.col(parent_col), F.col(key)).alias("target"),
        F.coalesce(amount_col, F.lit(0)).alias("own"),
    )
    child_totals = nodes.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("children"), F.sum("own").alias("children_total")
    )
    initial_cols = {
        "descendants": F.col("children"),
        "total": F.col("children_total"),
        "lowest": F.col("node"),
    }
    state = snapshot(
        child_totals.join(nodes, "node").withColumns(initial_cols), "totals"
    )

    # The set of nodes receiving totals shrinks with each iteration, until only nodes in cycles remain.
    receiver_count = state.rows
    while True:
        previous, state = state, _propagate_totals(state)
        previous.discard()
        only_cycles_remain = (
            state.metrics["receivers"] == receiver_count
            and not state.metrics["relabelled"]
        )
        if only_cycles_remain or not state.metrics["senders"]:
            return _resolve_cycles(state.frame)
        receiver_count = state.metrics["receivers"]


def _propagate_totals(state: Snapshot) -> Snapshot:
    """Extend totals from ``d`` levels to ``2d`` levels, where ``target`` is the ancestor ``d`` levels up.

    ``lowest`` is the minimum node id on the path to the target. For nodes in a cycle it converges to a cycle id. Their
    totals are counted repeatedly and replaced later, so an overflow there must not fail the job.
    """
    incoming = state.frame.groupBy(F.col("target").alias("node")).agg(
        F.try_sum("descendants").alias("more_descendants"),
        F.try_sum("total").alias("more_total"),
    )
    sources = state.frame.select(
        F.col("target").alias("node"),
        F.col("node").alias("start"),
        F.struct("*").alias("row"),
    )
    jumped = lookup(sources, state, ["node"], spread_by="start").select(
        "row.*",
        F.col("target").alias("next_target"),
        F.col("lowest").alias("target_lowest"),
    )
    updated_totals = {
        name: F.try_add(F.col(name), F.coalesce(f"more_{name}", F.lit(0))).try_cast(
            state.frame.schema[name].dataType
        )
        for name in ("descendants", "total")
    }
    next_state = jumped.join(incoming, "node", "left").select(
        "node",
        "own",
        "children",
        "children_total",
        *(value.alias(name) for name, value in updated_totals.items()),
        F.col("next_target").alias("target"),
        F.least("lowest", "target_lowest").alias("lowest"),
        F.when(F.col("next_target").isNotNull(), F.col("target_lowest")).alias("loop"),
        (F.col("target_lowest") < F.col("lowest")).alias("relabelled"),
        incoming["node"].isNotNull().alias("received"),
    )
    return snapshot(
        next_state,
        "totals",
        senders=F.count("target"),
        receivers=F.count_if("received"),
        relabelled=F.count_if("relabelled"),
    )


def _resolve_cycles(state: DataFrame) -> DataFrame:
    """Set each cycle node's totals to those of the whole cycle and its descendants, excluding the node itself."""
    cycle_totals = (
        state.filter(F.col("loop").isNotNull())
        .groupBy("loop")
        .agg(
            F.sum("children").alias("loop_rows"),
            F.sum("children_total").alias("loop_total"),
        )
    )
    labelled = state.withColumn("loop", F.when(F.col("received"), F.col("loop")))
    return lookup(labelled, cycle_totals, ["loop"], spread_by="node").select(
        "node",
        "children",
        F.coalesce(F.col("loop_rows") - 1, "descendants").alias("descendants"),
        F.coalesce(F.col("loop_total") - F.col("own"), "total").alias("total"),
    )
