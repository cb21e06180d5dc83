"""Tests for frequent-value detection when cardinality far exceeds the number of counters."""

from fractions import Fraction

from pyspark.sql import functions as F

from rowsieve.operators.profiling import frequent_values
from tests.support import to_multiset


def test_includes_values_at_threshold_and_excludes_values_below(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 100 == 0, "evenly spread")
        .when((row_id % 100 == 1) & (row_id > 1), "one short")
        .when(row_id < 2_000, "only at the start")
        .when(row_id % 3 > 0, row_id.cast("string"))
    )
    df = spark.range(100_000).select(
        value.alias("code"), F.lit(None).cast("string").alias("unused")
    )
    result_df = frequent_values(df, ["code", "unused"], Fraction(1, 100))
    assert to_multiset(result_df) == to_multiset(
        [("code", "evenly spread", 1_000), ("code", "only at the start", 1_961)]
    )
