"""Duplicate detection across all micro-batches of a stream.

The stream is unioned with an aggregation of itself. In update mode, each batch then contains its input rows plus
the cumulative aggregates for the keys in that batch. Processing cost therefore scales with the batch size rather
than the full history, and the state stores a few numbers per key instead of entire rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.operators.firsts import explode_keys


def with_first_positions(
    stream_df: DataFrame, position_col: str, keys: Mapping[str, Column]
) -> DataFrame:
    """Union the stream with first-occurrence markers for :func:`flag_duplicates_in_batch`.

    A key value's first occurrence is the row with the lowest ``position_col`` in the first batch that contains it. It
    is never reassigned, even if a later batch has a lower position. In a streaming query, ``current_timestamp``
    returns the batch timestamp, which stays the same when the batch is replayed.
    """
    keys_df = explode_keys(stream_df, keys, keep=[position_col]).withColumn(
        "batch_time", F.current_timestamp()
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    seen_df = keys_df.groupBy("key_no", "key").agg(
        F.min(position_col).alias(position_col), is_new.alias("is_new")
    )
    return stream_df.unionByName(
        seen_df.filter("is_new").select("key_no", position_col),
        allowMissingColumns=True,
    )


def flag_duplicates_in_batch(
    batch_df: DataFrame, position_col: str, flag_cols: Sequence[str]
) -> DataFrame:
    """Return the batch's input rows with one flag per key, true if an earlier row in the stream had the same value."""
    row_window = Window.partitionBy(position_col)
    flag_exprs = {
        name: F.count_if(F.col("key_no") == i).over(row_window) == 0
        for i, name in enumerate(flag_cols)
    }
    return batch_df.withColumns(flag_exprs).filter(F.isnull("key_no")).drop("key_no")


def with_delivery_counts(stream_df: DataFrame, key: str) -> DataFrame:
    """Add running counts per ``key`` for :func:`deduplicate_batch`. Rows with the same key must be identical."""
    rows_df = stream_df.select(key, F.struct("*").alias("row"))
    return rows_df.unionByName(
        stream_df.groupBy(key).agg(F.count("*").alias("deliveries")),
        allowMissingColumns=True,
    )


def deduplicate_batch(batch_df: DataFrame, key: str) -> DataFrame:
    """Return one row per new key. A key is new if its count in this batch equals its running count.

    ``dropDuplicates`` returns the same rows, but on a stream it shuffles all duplicates of a row to a single task.
    """
    is_new = F.count("row") == F.max("deliveries")
    grouped_df = batch_df.groupBy(key).agg(
        F.first("row", ignorenulls=True).alias("row"), is_new.alias("is_new")
    )
    return grouped_df.filter("is_new").select("row.*")
