"""A many-to-one join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.settings import get_broadcast_threshold, get_shuffle_partitions
from rowsieve.workspace import Snapshot, snapshot

HOT_KEY_ROWS = 2_000
_ROWS_PER_SALT_BUCKET = 250
_SAMPLE_FRACTION = 0.01


def lookup(
    df: DataFrame,
    table: DataFrame | Snapshot,
    on: Sequence[str],
    spread_by: str | None,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has one row per join key. Null keys never match.

    The table is materialized first to measure its size. If it fits ``spark.sql.autoBroadcastJoinThreshold``, it is
    broadcast and ``df`` isn't shuffled. Otherwise both sides are shuffled, with hot keys salted by ``spread_by``: a
    column that distinguishes rows with the same key, or None if the keys are unique. ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``.

    Hot key detection takes an extra pass, so materialize ``df`` first if it is expensive to compute.
    """
    if isinstance(table, DataFrame):
        table = snapshot(table, "lookup")
    if table.size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(table.frame), list(on), how)
    if spread_by is None:
        return df.join(table.frame.hint("merge"), list(on), how)
    return _salted_join(df, table.frame, list(on), spread_by, how)


def lookup_aggregates(
    df: DataFrame, detail_df: DataFrame, on: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``detail_df`` by join key and inner join ``df`` to the result, dropping unmatched rows.

    Unlike with :func:`lookup`, the aggregates are neither materialized nor reshuffled: ``df`` is shuffled to match
    their partitioning. Aggregates for the few hot keys are broadcast, so rows with those keys avoid the shuffle.
    Both inputs are scanned more than once.
    """
    on = list(on)

    def aggregate_by_key(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(on).agg(*aggregates)

    hot_keys = _find_hot_keys(df, on)
    if hot_keys.rows == 0:
        return df.join(aggregate_by_key(detail_df).hint("merge"), on)
    hot_keys_df = F.broadcast(hot_keys.frame)
    is_hot = F.xxhash64(*on) == F.col("_key_hash")
    non_skewed_df = df.join(hot_keys_df, is_hot, "left_anti").join(
        aggregate_by_key(detail_df).hint("merge"), on
    )
    return non_skewed_df.union(
        df.join(
            F.broadcast(
                aggregate_by_key(detail_df.join(hot_keys_df, is_hot, "left_semi"))
            ),
            on,
        )
    )


def _find_hot_keys(df: DataFrame, on: list[str]) -> Snapshot:
    """Return the ``_key_hash`` of each hot key and its number of salt buckets, ``_parts``.

    Only the most frequent keys are returned, capped at the number of shuffle partitions. This bounds the broadcast
    size, and any key past the cap has fewer rows than an average partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*on).alias("_key_hash")
    # Estimated counts are good enough here: they only affect partitioning, not the join result.
    estimated_count = (F.count("*") / _SAMPLE_FRACTION).alias("count")
    hot_keys_df = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash)
        .agg(estimated_count)
        .filter(F.col("count") > HOT_KEY_ROWS)
    )
    num_buckets = F.least(
        F.ceil(F.col("count") / _ROWS_PER_SALT_BUCKET), F.lit(4 * num_partitions)
    ).alias("_parts")
    return snapshot(
        hot_keys_df.orderBy(F.desc("count"))
        .limit(num_partitions)
        .select("_key_hash", num_buckets),
        "hot-keys",
    )


def _salted_join(
    df: DataFrame, table: DataFrame, on: list[str], spread_by: str, how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating its lookup row per salt bucket."""
    hot_keys = _find_hot_keys(df, on)
    key_hash = F.xxhash64(*on).alias("_key_hash")
    if hot_keys.rows == 0:
        return df.join(table.hint("merge"), on, how)

    def with_bucket_count(input_df: DataFrame) -> DataFrame:
        joined_df = input_df.select("*", key_hash).join(
            F.broadcast(hot_keys.frame), "_key_hash", "left"
        )
        return joined_df.withColumn("_parts", F.coalesce("_parts", F.lit(1)))

    row_salt = F.pmod(F.xxhash64(spread_by), "_parts").alias("_part")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")
    salted_df = with_bucket_count(df).select(*df.columns, row_salt)
    replicated_df = with_bucket_count(table).select(*table.columns, all_salts)
    return salted_df.join(replicated_df.hint("merge"), [*on, "_part"], how).drop(
        "_part"
    )
