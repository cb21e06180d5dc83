"""Profiling for string columns. Each operator shares its scans across all requested columns."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.text import shape_of
from rowsieve.operators.reshape import unpivot_columns, create_small_dataframe
from rowsieve.settings import get_shuffle_partitions


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null, blank, padded and distinct counts, maximum length and mode."""
    value, trimmed = F.col("value"), F.trim("value")
    counts_df = _pad_with_null_rows(
        unpivot_columns(df, columns).groupBy("column_name", "value").count(), columns
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("count")).alias("rank"), value))
    )
    return counts_df.groupBy("column_name").agg(
        _count_where(value.isNull()).alias("null_values"),
        _count_where(trimmed == "").alias("blank_values"),
        _count_where((trimmed != "") & (trimmed != value)).alias("padded_values"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_count"),
    )


def profile_formats(df: DataFrame, columns: Sequence[str], order_col: str) -> DataFrame:
    """Count the formats of each column's non-null values, with the earliest value of each format as an example."""
    values_df = unpivot_columns(df, columns, keep=[order_col]).filter(
        F.col("value").isNotNull()
    )
    return values_df.groupBy("column_name", shape_of("value").alias("shape")).agg(
        F.count("*").alias("records"), F.min_by("value", order_col).alias("example")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: Fraction
) -> DataFrame:
    """Return ``column_name``, ``value`` and the exact ``count`` of each value in at least ``min_support`` of the rows.

    The first scan finds candidates using a fixed number of counters per column, with no false negatives. The second
    scan counts only those candidates, so the long tail of rare values is never shuffled.
    """
    hashes_df = df.select(*(F.xxhash64(name).alias(name) for name in columns))
    # A single task merges every partition's counters, so cap the partition count regardless of table size.
    hashes_df = hashes_df.coalesce(get_shuffle_partitions(df.sparkSession))
    frequent_hashes = hashes_df.stat.freqItems(
        list(columns), support=float(min_support / 2)
    ).first()
    candidates = (
        (name, value_hash)
        for name, value_hashes in zip(columns, frequent_hashes)
        for value_hash in value_hashes
    )
    candidates_df = create_small_dataframe(
        df.sparkSession, candidates, "column_name string, value_hash bigint"
    )

    values_df = (
        unpivot_columns(df, columns)
        .dropna()
        .withColumn("value_hash", F.xxhash64("value"))
    )
    matched_df = values_df.join(
        F.broadcast(candidates_df), ["column_name", "value_hash"], "left_semi"
    )
    row_count = df.agg(F.count("*")).scalar()
    counts_df = matched_df.groupBy("column_name", "value").count()
    return counts_df.filter(
        F.col("count") * min_support.denominator >= row_count * min_support.numerator
    )


def compare_distributions(
    new_df: DataFrame, old_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return, per column, the total variation ``distance`` between two tables and counts of values unique to each.

    The distance ranges from 0 (identical distributions) to 1 (disjoint values), and is null if either table is empty.
    It is summed as integers and divided once, so the result doesn't depend on row order.
    """
    combined_df = unpivot_columns(new_df, columns).withColumn("is_new", F.lit(True))
    combined_df = combined_df.unionByName(
        unpivot_columns(old_df, columns).withColumn("is_new", F.lit(False))
    )
    counts_df = combined_df.groupBy("column_name", "value").agg(
        F.count_if("is_new").alias("in_new"),
        F.count_if(~F.col("is_new")).alias("in_old"),
    )
    row_count = F.count("*").cast("decimal(16,0)")
    table_counts = {
        "new_rows": new_df.agg(row_count).scalar(),
        "old_rows": old_df.agg(row_count).scalar(),
    }
    new_count, old_count, new_total, old_total = map(
        F.col, ("in_new", "in_old", "new_rows", "old_rows")
    )
    abs_diff_sum = F.sum(F.abs(new_count * old_total - old_count * new_total)).cast(
        "double"
    )
    return (
        _pad_with_null_rows(counts_df.withColumns(table_counts), columns)
        .groupBy("column_name")
        .agg(
            F.try_divide(
                abs_diff_sum, 2 * F.max(new_total * old_total).cast("double")
            ).alias("distance"),
            F.count_if(old_count == 0).alias("new_values"),
            F.count_if(new_count == 0).alias("lost_values"),
        )
    )


def _count_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))


def _pad_with_null_rows(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column name, so that an empty table still produces one output row per column."""
    names_df = create_small_dataframe(
        counts_df.sparkSession, ([name] for name in columns), "column_name string"
    )
    return counts_df.unionByName(names_df, allowMissingColumns=True)
