"""Global running totals, row numbers and forward fills without a single-partition sort.

Rows are range-partitioned into numbered slices. Each slice is summed independently, then offset by the total of the
preceding slices.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.operators.joins import lookup
from rowsieve.operators.reshape import create_small_dataframe
from rowsieve.workspace import snapshot

SLICE = "_slice"
OFFSET = "_offset"


def with_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition the rows into similarly sized slices and add ``_slice``, non-decreasing along ``order_by``.

    Spark resamples the range boundaries for every job, so the result is materialized to keep them stable.
    """
    partitioned_df = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return snapshot(
        partitioned_df.withColumn(SLICE, F.spark_partition_id()), "slices"
    ).frame


def with_slice_offsets(sliced_df: DataFrame, amount: Column) -> tuple[DataFrame, int]:
    """Add ``_offset``, the sum of ``amount`` over all preceding slices, and also return the grand total.

    One total per slice is collected and broadcast, so this scales with the shuffle partition count, not the row count.
    """
    totals = dict(sorted(sliced_df.groupBy(SLICE).agg(F.sum(amount)).collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    offsets_df = create_small_dataframe(
        sliced_df.sparkSession, offsets, f"{SLICE} bigint, {OFFSET} bigint"
    )
    return sliced_df.join(F.broadcast(offsets_df), SLICE), sum(totals.values())


def running_total(amount: Column, order_by: Sequence[Column | str]) -> Column:
    """Return the sum of ``amount`` through the current row, for use on the output of :func:`with_slice_offsets`."""
    cumulative_window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.col(OFFSET) + F.sum(amount).over(cumulative_window)


def with_previous_non_null(
    sliced_df: DataFrame, output_col: str, value: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add the last non-null ``value`` before each row. ``sliced_df`` must come from :func:`with_range_slices`."""
    sort_key = F.when(value.isNotNull(), F.struct(*order_by))
    last_values_df = sliced_df.groupBy(SLICE).agg(
        F.max_by(value, sort_key).alias("_last")
    )
    # This unpartitioned window only processes one row per slice.
    preceding_slices = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = last_values_df.select(
        SLICE,
        F.last("_last", ignorenulls=True).over(preceding_slices).alias("_incoming"),
    )
    preceding_rows = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_value = F.coalesce(
        F.last(value, ignorenulls=True).over(preceding_rows), "_incoming"
    )
    return (
        lookup(sliced_df, carryover_df, [SLICE], spread_by=None)
        .withColumn(output_col, previous_value)
        .drop("_incoming")
    )


def with_running_total(
    df: DataFrame, output_col: str, amount: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the global running total of an integer ``amount`` through the current row. ``order_by`` must have no ties."""
    sliced_df, _ = with_slice_offsets(with_range_slices(df, order_by), amount)
    return sliced_df.select(
        *df.columns, running_total(amount, order_by).alias(output_col)
    )


def with_position(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties."""
    return with_running_total(df, output_col, F.lit(1), order_by)
