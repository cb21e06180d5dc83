"""Tests for the cube method's sampling invariants and for source mixing against hand-computed targets."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsieve.llm.corpus import SCHEMAS
from rowsieve.llm.cube import run_flight_phase, draw_balanced_sample, is_undecided
from rowsieve.llm.mixing import plan_mix, assign_cyclic_weights
from rowsieve.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import to_multiset, frame

RNG = np.random.default_rng(3)
SIZES = RNG.lognormal(5, 1, 40).astype(int)
CHANCES = RNG.uniform(0.05, 0.95, 40)


def by_source(report_df) -> dict:
    rows_by_source = defaultdict(list)
    for row in report_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


@pytest.mark.parametrize(
    "sizes", [SIZES, np.full(40, 7), SIZES % 2], ids=["spread", "equal", "tied"]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    flight_results = np.array(
        [
            run_flight_phase(CHANCES, sizes, np.random.default_rng(seed))
            for seed in range(1_500)
        ]
    )
    assert is_undecided(flight_results).sum(axis=1).max() <= 2
    assert flight_results.sum(axis=1) == pytest.approx(CHANCES.sum())
    assert flight_results @ sizes == pytest.approx(CHANCES @ sizes)
    assert flight_results.mean(axis=0) == pytest.approx(CHANCES, abs=0.05)


def test_balanced_sampling_has_much_lower_error_than_independent_sampling():
    samples = np.array(
        [
            draw_balanced_sample(CHANCES, SIZES, np.random.default_rng(seed))
            for seed in range(200)
        ]
    )
    assert set(samples.ravel()) == {0, 1}
    assert abs(samples.sum(axis=1) - CHANCES.sum()).max() < 2
    assert np.sqrt(np.mean(((samples - CHANCES) @ SIZES) ** 2)) < 0.02 * np.sqrt(
        CHANCES * (1 - CHANCES) @ SIZES**2
    )


def test_landing_phase_after_per_block_flight_phases_approximates_count_and_size_totals():
    exceeds_tolerance = []
    for seed in range(500):
        rng = np.random.default_rng(seed)
        sizes = rng.lognormal(5, 1, 300).astype(int)
        probabilities = np.full(300, rng.uniform(0.1, 0.9))
        sample = probabilities.copy()
        for block in np.arange(30, 300).reshape(-1, 30):
            block = block[np.argsort(-sizes[block])]
            sample[block] = run_flight_phase(sample[block], sizes[block], rng)
        undecided = np.flatnonzero(is_undecided(sample))
        undecided = undecided[np.argsort(-sizes[undecided])]
        sample[undecided] = draw_balanced_sample(
            sample[undecided], sizes[undecided], rng
        )
        assert sample @ sizes == pytest.approx(
            probabilities @ sizes, abs=sizes.mean() / 2
        )
        exceeds_tolerance.append(
            abs(sum(sample - probabilities)) > 2
            or abs((sample - probabilities) @ sizes) > 30
        )
    assert np.mean(exceeds_tolerance) < 0.01


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(spark, [""] * 6, source=["a", None, "🏠", "B", "\uffff", "a"])
    assert to_multiset(assign_cyclic_weights(docs_df, (5, 2, 1))) == to_multiset(
        [("B", 5), ("a", 2), ("\uffff", 1), ("🏠", 5), (None, 2)]
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 100, "large": 890, "empty": 0, "unweighted": 0}
    docs_df = documents(
        spark, [""] * 5, source=list(sizes), n_chars=list(sizes.values())
    )
    weights_df = frame(
        spark,
        [("tiny", 5), ("small", 2), ("large", 1), ("empty", 1)],
        "source string, weight int",
    )
    report_df = plan_mix(docs_df, weights_df, size=F.col("n_chars")).report()
    expected_targets = {
        "tiny": 30,
        "small": 300,
        "large": 670,
        "empty": 0,
        "unweighted": 0,
    }
    assert {row.source: row.target for row in report_df.collect()} == pytest.approx(
        expected_targets
    )


def test_multi_block_source_meets_count_and_size_targets_regardless_of_partitioning(
    spark, either_join
):
    sizes = np.random.default_rng(1).lognormal(5, 1, 900).astype(int).tolist()
    docs_df = documents(
        spark, [""] * 900, source=["hot", "hot", None] * 300, n_chars=sizes
    )
    weights_df = frame(spark, [("hot", 1), (None, 3)], "source string, weight int")
    input_dfs = docs_df, docs_df.repartition(3)
    reports = [
        plan_mix(df, weights_df, F.col("n_chars"), block_size=30).report()
        for df in input_dfs
    ]
    assert to_multiset(reports[0]) == to_multiset(reports[1])
    for source, rows in by_source(reports[0]).items():
        assert rows[0].target == sum(sizes) * (0.25 if source else 0.75)
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, abs=30)
        assert sum(row.copies for row in rows) == pytest.approx(
            len(rows) * rows[0].target / rows[0].source_size, abs=2
        )


def test_sample_dataset_approximates_targets_even_for_small_sources(
    spark, sample_dataset
):
    source_groups = by_source(source_mix(spark, sample_dataset)).values()
    assert sum(rows[0].target for rows in source_groups) == pytest.approx(
        sum(row.size for rows in source_groups for row in rows)
    )
    for rows in source_groups:
        assert sum(row.taken for row in rows) == pytest.approx(
            rows[0].target, rel=0.005
        )
        assert all(
            row.taken == row.size * row.copies and row.copies <= 3 for row in rows
        )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        frame(spark, EDGE_CASE_ROWS, SCHEMAS["documents"])
    )
    report_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))).report()
    assert to_multiset(
        report_df.filter("source IS DISTINCT FROM 'books'").select(
            "doc_id", "size", "source_size", "taken"
        )
    ) == to_multiset(
        [
            *[(1, 80, 240, 240)] * 3,
            (None, 80, 80, 240),
            (-(2**63), 0, 0, 0),
            (2**63 - 1, 0, 240, 0),
            (5, 0, 240, 0),
        ]
    )
    empty_df = docs_df.limit(0)
    assert (
        plan_mix(empty_df, assign_cyclic_weights(empty_df, (5, 2, 1)))
        .report()
        .collect()
        == []
    )


def test_distinct_texts_with_null_or_duplicate_ids_are_sampled_separately(spark):
    docs_df = documents(
        spark, [f"text number {i}" for i in range(200)], doc_id=[None, 7] * 100
    )
    mix_plan = plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]), share=0.25)
    assert sum(row.taken for row in mix_plan.report().collect()) == 150
    assert mix_plan.take(docs_df).count() == 50
