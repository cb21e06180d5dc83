"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rowsieve.llm.corpus import SCHEMAS, read_table
from rowsieve.llm.graphs import label_components
from rowsieve.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similarity_classes,
)
from rowsieve.llm.minhash import Banding, choose_banding, sign
from rowsieve.llm.queries import near_duplicate_classes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame, shuffled_rows


def grams(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int, int]]:
    shingle_sets = list(map(grams, texts))
    neighbours = [[] for _ in texts]
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            if 5 * min(len(shingles), len(shingle_sets[j])) >= 4 * max(
                len(shingles), len(shingle_sets[j])
            ):
                if 9 * len(shingles & shingle_sets[j]) >= 4 * (
                    len(shingles) + len(shingle_sets[j])
                ):
                    neighbours[i].append(j)
                    neighbours[j].append(i)
    cluster_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root
                stack += neighbours[doc_id]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbours[doc_id]))
        for doc_id in range(len(texts))
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"typo{rng.randrange(10**6)}"
    return " ".join(words)


def test_chooses_strictest_banding_that_meets_target_recall():
    assert choose_banding(0.8, 0.999, 256) == Banding(bands=30, rows=7)
    assert Banding(29, 7).recall(0.8) < 0.999 > Banding(32, 8).recall(0.8)
    with pytest.raises(ValueError, match="can't reach"):
        choose_banding(0.1, 0.999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    words_by_doc = [
        [f"w{doc_id}_{position}" for position in range(104)] for doc_id in range(300)
    ]
    buckets = [
        np.array(
            sign(
                pa.array([" ".join(words[window]) for words in words_by_doc]),
                5,
                Banding(30, 7),
            )
            .field("buckets")
            .to_pylist()
        )
        for window in (slice(0, 94), slice(10, 104))
    ]
    assert np.mean(buckets[0] == buckets[1]) == pytest.approx(0.8**7, abs=0.015)


def test_clusters_and_degrees_match_brute_force_when_buckets_span_many_blocks(
    spark, either_join
):
    rng = random.Random(2)
    base_text = generate_text(200, seed=1)
    edit_chain = [generate_text(200, seed=2)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    near_duplicates = [
        apply_random_edits(base_text, rng.choice([0, 0, 1, 1, 2, 3, 6]), rng)
        for _ in range(80)
    ]
    partial_overlaps = [
        f"{base_text[:700]} {generate_text(40, seed)}" for seed in range(100, 130)
    ]
    texts = [
        *edit_chain,
        *near_duplicates,
        *partial_overlaps,
        base_text.upper(),
        "a b",
        "A  b",
        "b a",
        "a b c d e",
    ]
    rng.shuffle(texts)
    assert to_multiset(
        find_similarity_classes(documents(spark, texts), SimilarityConfig(block_size=9))
    ) == to_multiset(brute_force_clusters(texts))


def test_sample_dataset_matches_brute_force(spark, sample_dataset):
    texts = [
        row.text
        for row in read_table(spark, sample_dataset, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert to_multiset(near_duplicate_classes(spark, sample_dataset)) == to_multiset(
        brute_force_clusters(texts)
    )


def test_large_near_duplicate_cluster_avoids_quadratic_shuffle(spark):
    rng = random.Random(3)
    base_text = generate_text(140, seed=1)
    docs_df = documents(
        spark, [apply_random_edits(base_text, 1, rng) for _ in range(1_500)]
    )
    with shuffled_rows(spark) as get_shuffled_row_count:
        clusters = to_multiset(
            find_similarity_classes(docs_df, SimilarityConfig(block_size=5)).drop(
                "doc_id"
            )
        )
    assert clusters == {(0, 1_499): 1_500}
    assert get_shuffled_row_count() < 60 * 1_500


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        frame(spark, EDGE_CASE_ROWS, SCHEMAS["documents"])
    )
    expected_blank = [(doc_id, -(2**63), 2) for doc_id in (-(2**63), 2**63 - 1, 5)]
    expected_non_blank = [(1, 1, 1), (1, 1, 1), (1, 1, 0), (None, None, 0), (6, 6, 0)]
    assert to_multiset(find_similarity_classes(docs_df)) == to_multiset(
        expected_blank + expected_non_blank
    )
    assert find_similarity_classes(docs_df.limit(0)).collect() == []


def test_deduplication_breaks_id_and_text_ties_independently_of_row_order(spark):
    texts = [generate_text(40, seed=1)] * 3 + [generate_text(40, seed=2)] * 3
    docs_df = documents(
        spark, texts, doc_id=[1, 1, 1, 2, 2, 2], source=list("abccba")
    ).coalesce(1)
    deduplicated_df = drop_near_duplicates(
        docs_df.selectExpr("*", "map('from', source) AS extra")
    )
    assert to_multiset(
        deduplicated_df.select("doc_id", "source", "extra.from")
    ) == to_multiset([(1, "a", "a"), (2, "a", "a")])


def test_connected_components_are_merged_across_tasks(spark):
    edges_df = frame(
        spark,
        [(node, node - 2) for node in range(2, 60)] + [(70, 70)],
        "node bigint, root bigint",
    )
    labels_df = label_components(edges_df, most_edges=60, edges_per_task=10)
    assert to_multiset(labels_df) == to_multiset(
        [*((node, node % 2) for node in range(60)), (70, 70)]
    )
