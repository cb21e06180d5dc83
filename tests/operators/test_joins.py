"""Tests for the skew-aware many-to-one join."""

import pytest
from pyspark.sql import functions as F

from rowsieve.operators.joins import HOT_KEY_ROWS, lookup, lookup_aggregates
from rowsieve.settings import overriding
from tests.support import NO_BROADCASTS, to_multiset, frame, get_physical_plan

ROWS = 75 * HOT_KEY_ROWS


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one join key and another third have a null key."""
    row_id = F.col("id")
    return spark.range(ROWS).withColumn(
        "key", F.when(row_id % 3 == 0, 1).when(row_id % 3 == 1, row_id)
    )


@pytest.fixture
def table(spark):
    return frame(
        spark,
        [(1, "hot"), (4, "cold"), (-1, "unused"), (None, "null")],
        "key bigint, label string",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(either_join, skewed, table, how):
    assert to_multiset(lookup(skewed, table, ["key"], "id", how)) == to_multiset(
        skewed.join(table, "key", how)
    )


def test_hot_keys_are_spread_across_partitions(spark, skewed, table):
    with overriding(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(skewed, table, ["key"], "id").select(
            F.spark_partition_id().alias("partition")
        )
        max_partition_size = (
            joined_df.groupBy("partition").count().agg(F.max("count")).first()[0]
        )
    assert max_partition_size < ROWS / 4


@pytest.mark.parametrize("kept", ["true", "id < 100"], ids=["hot keys", "no hot keys"])
def test_lookup_aggregates_matches_plain_join(skewed, table, kept):
    df = skewed.filter(kept)
    details_df = table.union(table)
    count_expr = F.count("*").alias("holders")
    expected_df = df.join(details_df.groupBy("key").agg(count_expr), "key")
    assert to_multiset(
        lookup_aggregates(df, details_df, ["key"], count_expr)
    ) == to_multiset(expected_df)


def test_lookup_aggregates_avoids_partition_skew_on_hot_keys(spark, skewed, table):
    with overriding(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_aggregates(
            skewed.repartition(8, "id"), table, ["key"], F.count("*").alias("holders")
        )
        partition_sizes_df = (
            joined_df.select(F.spark_partition_id().alias("partition"))
            .groupBy("partition")
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < ROWS / 8


def test_broadcast_decision_uses_uncompressed_size(spark, skewed, table):
    wide_df = spark.range(2_000).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 10_000).alias("label")
    )
    assert "SortMergeJoin" not in get_physical_plan(
        lookup(skewed, table, ["key"], "id")
    )
    assert "SortMergeJoin" in get_physical_plan(lookup(skewed, wide_df, ["key"], "id"))
