"""Tests for ordering, sampling and quantiles, all of which must be independent of partitioning."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rowsieve.functions.draws import RowRandomGenerator
from rowsieve.operators.ordering import with_running_total
from rowsieve.operators.quantiles import exact_quantiles
from rowsieve.operators.sampling import (
    exact_sample,
    sample_per_group,
    with_random_position,
)
from rowsieve.settings import overriding
from tests.support import to_multiset, frame


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_running_totals_continue_across_partitions(spark):
    rng = random.Random(2)
    rows = sorted((f"{rng.random()}", rng.randint(-5, 50)) for _ in range(500))
    df = frame(spark, rng.sample(rows, len(rows)), "name string, amount int")
    expected = [
        (*row, total)
        for row, total in zip(rows, accumulate(amount for _, amount in rows))
    ]
    assert to_multiset(
        with_running_total(df, "total", F.col("amount"), ["name"])
    ) == to_multiset(expected)


def test_random_positions_are_permutation_determined_only_by_seed(spark):
    def get_positions(num_partitions, seed):
        with overriding(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            df = spark.range(1_000).repartition(num_partitions)
            return dict(
                with_random_position(
                    df, "position", RowRandomGenerator("id", seed)
                ).collect()
            )

    assert sorted(get_positions(2, seed=1).values()) == list(range(1, 1_001))
    assert (
        get_positions(2, seed=1) == get_positions(7, seed=1) != get_positions(7, seed=2)
    )


@pytest.mark.parametrize(
    ("row_count", "expected"), [(0, 0), (23, 0), (24, 1), (2_423, 100)]
)
def test_exact_sample_returns_expected_row_count(spark, row_count, expected):
    sample = to_multiset(
        exact_sample(spark.range(row_count), Fraction(1, 24), RowRandomGenerator("id"))
    )
    assert len(sample) == sample.total() == expected


def test_sample_per_group_is_independent_of_window_group_limit(spark):
    df = spark.range(900).withColumn(
        "kind", F.when(F.col("id") < 5, "rare").when(F.col("id") < 500, "common")
    )
    sample = to_multiset(sample_per_group(df, ["kind"], 20, RowRandomGenerator("id")))
    with overriding(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "-1"}):
        assert (
            to_multiset(sample_per_group(df, ["kind"], 20, RowRandomGenerator("id")))
            == sample
        )
    assert to_multiset([kind] for _, kind in sample) == {
        ("rare",): 5,
        ("common",): 20,
        (None,): 20,
    }


def test_exact_quantiles_match_sort_based_reference(spark, either_join):
    rng = random.Random(4)
    sizes = (1, 2, 4, 5, 333)
    groups = {
        str(size): sorted(rng.choice([7, rng.randint(-90, 90)]) for _ in range(size))
        for size in sizes
    }
    quantiles = {"low": Fraction(1, 4), "high": Fraction(3, 4), "top": Fraction(1)}
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("5", None),
        (None, 1),
    ]
    expected = [
        (name, *(v[math.ceil(q * len(v)) - 1] for q in quantiles.values()))
        for name, v in groups.items()
    ]
    df = frame(
        spark,
        [(key, *row) for key, row in enumerate(rows)],
        "key int, name string, value int",
    )
    result_df = exact_quantiles(df, "key", "name", "value", quantiles, band_width=10)
    assert to_multiset(result_df) == to_multiset(expected)
