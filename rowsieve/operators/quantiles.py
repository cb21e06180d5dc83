"""Exact quantiles per group, for groups too large to sort in one task."""

import operator
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.operators.joins import lookup


def exact_quantiles(
    df: DataFrame,
    key: str,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    band_width: int,
) -> DataFrame:
    """Return one row per group, with the value at rank ``ceil(q * n)`` of its ``n`` values for each quantile.

    The first pass builds a histogram with bins of ``band_width`` to locate the bin containing each quantile. The
    second pass counts each distinct value in those bins only. The sort size therefore depends on the range and
    precision of the values, not on the row count. Rows with a null group or value are excluded.
    """
    bin_index = F.floor(F.col(value_col).cast("double") / band_width)
    binned_df = df.dropna(subset=[group_col, value_col]).withColumn("_band", bin_index)

    def reaches_quantile(rank: Column, q: Fraction) -> Column:
        return rank * q.denominator >= F.col("_total") * q.numerator

    group_window = Window.partitionBy(group_col)
    totals = {
        "_through": F.sum("count").over(group_window.orderBy("_band")),
        "_total": F.sum("count").over(group_window),
    }
    histogram_df = binned_df.groupBy(group_col, "_band").count().withColumns(totals)
    prior_count = F.col("_through") - F.col("count")
    running_count = F.col("_through")
    has_quantile = reduce(
        operator.or_,
        (
            reaches_quantile(running_count, q) & ~reaches_quantile(prior_count, q)
            for q in quantiles.values()
        ),
    )
    target_bins_df = histogram_df.filter(has_quantile).select(
        group_col, "_band", "_total", prior_count.alias("_below")
    )

    candidates_df = lookup(
        binned_df, target_bins_df, [group_col, "_band"], spread_by=key, how="inner"
    )
    rank = F.col("_below") + F.sum("count").over(
        Window.partitionBy(group_col, "_band").orderBy(value_col)
    )
    ranked_df = (
        candidates_df.groupBy(*target_bins_df.columns, value_col)
        .count()
        .withColumn("_through", rank)
    )
    return ranked_df.groupBy(group_col).agg(
        *(
            F.min(F.when(reaches_quantile(running_count, q), F.col(value_col))).alias(
                name
            )
            for name, q in quantiles.items()
        )
    )
