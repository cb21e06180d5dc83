"""Deterministic random ordering and sampling, independent of input order and partitioning."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.functions.draws import RowRandomGenerator
from rowsieve.operators.ordering import OFFSET, SLICE, running_total, with_slice_offsets
from rowsieve.settings import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 8


def with_random_position(
    df: DataFrame, output_col: str, rng: RowRandomGenerator
) -> DataFrame:
    """Add a random permutation of the numbers from 1 to the row count."""
    sliced_df, position, _ = _random_order(df, rng, "position")
    return sliced_df.select(*df.columns, position.alias(output_col))


def exact_sample(
    df: DataFrame, fraction: Fraction, rng: RowRandomGenerator
) -> DataFrame:
    """Return a uniform random sample of exactly ``floor(fraction * n)`` of the ``n`` rows.

    The sample is a prefix of a random ordering. Slices beyond that prefix are filtered out before the shuffle.
    """
    sliced_df, position, row_count = _random_order(df, rng, "sample")
    sample_size = int(fraction * row_count)
    ranked_df = sliced_df.filter(F.col(OFFSET) < sample_size).withColumn(
        "_position", position
    )
    return ranked_df.filter(F.col("_position") <= sample_size).select(*df.columns)


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, rng: RowRandomGenerator
) -> DataFrame:
    """Return ``sample_size`` random rows per group, or all rows of a smaller group.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each scan task before the shuffle. Larger samples
    are first taken from salted subgroups, so that a large group is still never processed by a single task.
    """
    spark = df.sparkSession

    def limit_by_random_rank(input_df: DataFrame, *salts: Column) -> DataFrame:
        window = Window.partitionBy(*group_cols, *salts).orderBy(
            rng.uniform("group sample"), rng.key
        )
        return (
            input_df.withColumn("_rank", F.row_number().over(window))
            .filter(F.col("_rank") <= sample_size)
            .drop("_rank")
        )

    if sample_size > int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_by_random_rank(
            df, rng.integer("group part", 1, get_shuffle_partitions(spark))
        )
    return limit_by_random_rank(df)


def _random_order(
    df: DataFrame, rng: RowRandomGenerator, stream_name: str
) -> tuple[DataFrame, Column, int]:
    """Return the sliced DataFrame, an expression for each row's position in a random ordering, and the row count.

    The random values are uniform, so equal-width slices are balanced and need no sampling pass to find boundaries.
    """
    random_value = rng.uniform(stream_name)
    num_slices = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sliced_df, row_count = with_slice_offsets(
        df.withColumn(SLICE, F.floor(random_value * num_slices)), F.lit(1)
    )
    return sliced_df, running_total(F.lit(1), [random_value, rng.key]), row_count
