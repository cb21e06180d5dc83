"""A self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Documents with identical n-grams are deduplicated into one *node*, so exact duplicates add no further cost.
2. Nodes are shuffled by band hash. The lowest node id in a bucket is its *leader*, and buckets with the same leader
   form a *candidate group* (the ``crowd`` column). Two nodes are a candidate pair if they share a bucket, and their
   first shared bucket determines which group owns the pair. Pairs are never materialised as rows.
3. Jaccard distance is a metric, so nodes within half the maximum distance of a common centre are pairwise similar.
   They form a *clique*, whose links are counted without verification. Large groups of very close duplicates therefore
   take linear time.
4. The remaining candidate pairs are verified on their full n-gram sets. Each group is split into blocks of bounded
   size, and each pair of blocks is a *tile* for one task. A tile returns each node's link count and a spanning forest.
5. The similarity classes are the connected components of the cliques and forests.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.llm.graphs import label_components, find_component_roots
from rowsieve.llm.key_filter import build_bloom_filter
from rowsieve.llm.minhash import (
    Banding,
    choose_banding,
    gram_sets,
    jaccard,
    pairwise_jaccard,
    majority_ngrams,
    sign,
)
from rowsieve.llm.words import make_text_udf
from rowsieve.operators.joins import lookup
from rowsieve.workspace import Snapshot, discarding_snapshots, snapshot

_NGRAMS_PER_BLOCK = 1_000_000
_CONSENSUS_SAMPLE_SIZE = 7


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    Text is lowercased and split on ASCII whitespace. A pair exactly at the threshold is found with probability at least
    ``recall``, and more similar pairs almost surely. A task compares two blocks of about ``block_size`` documents.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 256
    block_size: int = 1000

    @property
    def banding(self) -> Banding:
        """The LSH band and row counts derived from these settings."""
        return choose_banding(self.threshold, self.recall, self.max_hashes)


def find_similarity_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links``.

    A class is a connected component of linked documents, identified by its lowest id. ``n_links`` is the number of
    other rows that a row is directly linked to.

    A text with fewer than ``n`` words is a single n-gram, so it links only to its duplicates; null and empty texts are
    all duplicates of each other. Texts are never truncated. Each row is a separate document, even if its id is null or
    duplicated. Empty input yields empty output, and other columns are ignored.
    """
    signatures = _compute_signatures(docs, config)
    classified = lookup(
        signatures.frame.drop("buckets"),
        _assign_classes(docs, signatures, config),
        ["digest"],
        spread_by="node",
    )
    class_id = F.coalesce("keeper.doc_id", "doc_id").alias("class_id")
    return classified.select(
        "doc_id", class_id, F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each class from :func:`find_similarity_classes`, with all columns unchanged.

    Null ids sort last. Ties are broken by a hash of id and text, then by the other columns cast to a single string, so
    the result doesn't depend on input order.
    """
    with discarding_snapshots() as retain:
        signatures = _compute_signatures(docs, config)
        classified = lookup(
            signatures.frame,
            _assign_classes(docs, signatures, config),
            ["digest"],
            spread_by="node",
            how="inner",
        )
        is_canonical = (F.col("node") == F.col("keeper.node")).alias("stays")
        keep_flags = retain(
            snapshot(
                classified.filter(F.col("n_links") > 0)
                .select("node", is_canonical)
                .distinct(),
                "verdicts",
            )
        )

    rows = docs.select(F.struct("*").alias("row"), _node_id())
    might_be_linked = build_bloom_filter(keep_flags, "node")("node")
    flagged = lookup(rows.filter(might_be_linked), keep_flags, ["node"], spread_by=None)
    first_row = F.min_by("row", F.col("row").dropFields("text").cast("string")).alias(
        "row"
    )
    deduplicated = (
        flagged.filter(F.coalesce("stays", F.lit(True))).groupBy("node").agg(first_row)
    )
    return (
        rows.filter(~might_be_linked)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _node_id() -> Column:
    return F.xxhash64("doc_id", "text").alias("node")


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> Snapshot:
    compute_minhash = partial(sign, n=config.n, banding=config.banding)
    signature = make_text_udf(compute_minhash, "digest binary, buckets array<bigint>")(
        "text"
    ).alias("signature")
    return snapshot(
        docs.select("doc_id", _node_id(), signature).select(
            "doc_id", "node", "signature.*"
        ),
        "signatures",
    )


def _assign_classes(
    docs: DataFrame, signatures: Snapshot, config: SimilarityConfig
) -> Snapshot:
    """Return the class representative (``keeper``) and ``n_links`` per ``digest`` that has duplicates or candidates."""
    with discarding_snapshots() as retain:
        members = _form_cliques(
            _with_ngrams(docs, _find_candidates(signatures.frame, config), config),
            config,
        )
        verified = snapshot(_verify_in_tiles(members.frame, config), "links")

        nodes = members.frame.select("node", "digest", "first", "copies", "clique")
        edges = verified.frame.select("node", "root").union(
            nodes.select("node", "clique")
        )
        link_counts = verified.frame.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = nodes.join(
            label_components(edges, verified.rows + members.rows), "node"
        ).join(link_counts, "node", "left")
        nodes = snapshot(nodes, "nodes").frame

        representatives = nodes.groupBy("component").agg(F.min("first").alias("keeper"))
        clique_sizes = nodes.groupBy("clique").agg(F.sum("copies").alias("clique_size"))
        nodes = lookup(
            lookup(nodes, representatives, ["component"], spread_by="node"),
            clique_sizes,
            ["clique"],
            spread_by="node",
        )
        n_links = F.col("clique_size") - 1 + F.coalesce("links", F.lit(0))
        return retain(
            snapshot(
                nodes.select("digest", "keeper", n_links.alias("n_links")), "classes"
            )
        )


def _find_candidates(signatures: DataFrame, config: SimilarityConfig) -> Snapshot:
    """Return nodes in multi-document buckets, with their candidate groups (``crowds``) and per-band ``leaders``."""
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "node")
    ).alias("first")
    nodes = signatures.groupBy("digest").agg(
        first_doc, F.count("*").alias("copies"), F.first("buckets").alias("buckets")
    )
    nodes = snapshot(nodes.withColumn("node", F.col("first.node")), "distinct").frame

    postings = nodes.select(
        "node", "copies", F.posexplode("buckets").alias("band", "bucket")
    )
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("documents")
    )
    shared_buckets = buckets.filter(F.col("documents") > 1).drop("documents")
    by_node = lookup(
        postings.drop("copies"),
        shared_buckets,
        ["bucket"],
        spread_by="node",
        how="inner",
    ).groupBy("node")
    bands = range(config.banding.bands)
    leaders = F.array(
        *(
            F.expr(f"coalesce(max(if(band = {band}, leader, NULL)), node)")
            for band in bands
        )
    )
    by_node = by_node.agg(
        leaders.alias("leaders"), F.collect_set("leader").alias("crowds")
    )
    return snapshot(nodes.drop("buckets").join(by_node, "node"), "candidates")


def _with_ngrams(
    docs: DataFrame, candidates: Snapshot, config: SimilarityConfig
) -> Snapshot:
    texts = docs.select(_node_id(), "text").filter(
        build_bloom_filter(candidates, "node")("node")
    )
    matched = lookup(
        texts, candidates, ["node"], spread_by=None, how="inner"
    ).dropDuplicates(["node"])
    ngrams = make_text_udf(partial(gram_sets, n=config.n), "binary")("text")
    return snapshot(matched.withColumn("grams", ngrams).drop("text"), "grams")


def _form_cliques(candidates: Snapshot, config: SimilarityConfig) -> Snapshot:
    """Assign each node to the ``clique`` around its first group's consensus if close enough, else to a singleton.

    The consensus is the set of n-grams found in a majority of a small sample of members. Any set is a valid centre, so
    the sample affects only how much verification is left for the tiles, not which links are found.
    """

    @F.arrow_udf("binary")
    def consensus_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            (majority_ngrams(ngram_sets.as_py()) for ngram_sets in groups), pa.binary()
        )

    @F.arrow_udf("double")
    def jaccard_udf(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        return pa.array(
            (jaccard(a.as_py(), b.as_py()) for a, b in zip(left_sets, right_sets)),
            pa.float64(),
        )

    nodes = candidates.frame.withColumn("crowd", F.array_min("crowds"))
    ranked = nodes.withColumn(
        "rank", F.row_number().over(Window.partitionBy("crowd").orderBy("node"))
    )
    samples = ranked.filter(F.col("rank") <= _CONSENSUS_SAMPLE_SIZE).groupBy("crowd")
    centres = samples.agg(consensus_udf(F.collect_list("grams")).alias("centre"))
    is_close = 2 * jaccard_udf("grams", "centre") > 1 + config.threshold
    clique = (
        F.when(is_close, F.xxhash64("centre")).otherwise(F.col("node")).alias("clique")
    )
    with_centres = lookup(nodes, centres, ["crowd"], spread_by="node")
    members = snapshot(
        with_centres.select(*candidates.frame.columns, clique), "members"
    )
    candidates.discard()
    return members


def _verify_in_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replicate nodes to their groups' tiles and verify them, skipping block pairs within a group's largest clique."""
    load = F.greatest(
        F.lit(1 / config.block_size), F.octet_length("grams") / (8 * _NGRAMS_PER_BLOCK)
    ).alias("load")
    exploded = members.select(
        "node",
        "copies",
        "clique",
        "leaders",
        "grams",
        load,
        F.explode("crowds").alias("crowd"),
    )
    clique_loads = exploded.groupBy("crowd", "clique").agg(F.sum("load").alias("load"))
    groups = clique_loads.groupBy("crowd").agg(
        F.max(F.struct("load", "clique")).alias("core"),
        F.sum("load").alias("load"),
        F.count("*").alias("cliques"),
    )
    # A group that fits in one block doesn't need a separate block for its largest clique (the core).
    core_load = F.when(F.col("load") > 1, F.col("core.load")).otherwise(0)
    groups = groups.filter(F.col("cliques") > 1).select(
        "crowd",
        F.when(core_load > 0, F.col("core.clique")).alias("core"),
        F.ceil(core_load).alias("core_blocks"),
        F.ceil(F.col("load") - core_load).alias("outer_blocks"),
    )

    in_core = F.col("clique") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, outer_blocks + F.pmod(node_hash, "core_blocks")).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    n_partners = F.when(in_core, outer_blocks).otherwise(
        outer_blocks + F.col("core_blocks")
    )
    exploded = lookup(
        exploded, groups, ["crowd"], spread_by="node", how="inner"
    ).withColumn("block", block)
    tiled = exploded.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    ).select(
        *("node", "copies", "clique", "leaders", "grams", "crowd", "block"),
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, config.threshold)

    return tiled.groupBy("crowd", "low", "high").applyInArrow(
        verify, "node bigint, root bigint, links bigint"
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    left, right = _candidate_pairs(tile)
    if len(left):
        is_link = pairwise_jaccard(tile["grams"].to_pylist(), left, right) >= threshold
        left, right = left[is_link], right[is_link]
    nodes = tile["node"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(left, doc_counts[right], len(tile)) + np.bincount(
        right, doc_counts[left], len(tile)
    )
    linked = np.flatnonzero(link_counts)
    roots = nodes[find_component_roots(len(tile), left, right)]
    return pa.table(
        {
            "node": nodes[linked],
            "root": roots[linked],
            "links": link_counts[linked].astype(np.int64),
        }
    )


def _candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of cross-clique pairs whose first shared bucket belongs to this tile's candidate group."""
    group_leader, low, high = (
        tile[name][0].as_py() for name in ("crowd", "low", "high")
    )
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].to_numpy()
    left_rows = np.flatnonzero(blocks == low)
    right_rows = np.flatnonzero(blocks == high)
    pair_mask = np.zeros((len(left_rows), len(right_rows)), bool)
    for leaders in (
        tile["leaders"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)
        .T[::-1]
    ):
        left_leaders = leaders[left_rows, None]
        np.copyto(
            pair_mask,
            left_leaders == group_leader,
            where=left_leaders == leaders[right_rows],
        )
    pair_mask &= cliques[left_rows, None] != cliques[right_rows]
    left_idx, right_idx = np.nonzero(np.triu(pair_mask) if low == high else pair_mask)
    return left_rows[left_idx], right_rows[right_idx]
