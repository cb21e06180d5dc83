"""Reduce a change data capture (CDC) feed to the latest row per key, or to an SCD Type 2 version history."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.operators.joins import HOT_KEY_ROWS
from rowsieve.operators.ordering import SLICE, with_range_slices
from rowsieve.settings import get_shuffle_partitions
from rowsieve.workspace import snapshot


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order`` of each key. Each task reduces its own rows before the shuffle."""
    return _one_per_key(df, keys, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value per key."""
    return _one_per_key(df, keys, order_by, F.min_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(payload, F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def build_version_history(
    changes: DataFrame,
    key: str,
    time_col: str,
    seq_col: str,
    state: Column,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return each key's SCD Type 2 history: ``version_no``, ``valid_from``, ``valid_to`` and the fields of ``state``.

    ``state`` is a struct of the tracked values, or null for a deletion. Changes with the same ``time_col`` are
    deduplicated by highest ``seq_col``, and no-op changes don't create a version. The hottest keys with more than
    ``hot_key_rows`` changes are split into time slices that are processed by separate tasks.
    """
    events = changes.select(
        F.col(key).alias("key"),
        F.col(time_col).alias("time"),
        seq_col,
        state.alias("state"),
    )
    # Any key outside the top few has fewer changes than an average partition, so the list can be capped and broadcast.
    hot_key_counts = (
        events.groupBy("key")
        .count()
        .filter(F.col("count") > hot_key_rows)
        .orderBy(F.desc("count"))
    )
    hot_keys = snapshot(
        hot_key_counts.limit(get_shuffle_partitions(changes.sparkSession)).select(
            "key"
        ),
        "busy-keys",
    )

    def deduplicate_events(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["key", "time"], [seq_col]).drop(seq_col)

    regular_df, hot_df = (
        events.join(F.broadcast(hot_keys.frame), "key", how)
        for how in ("left_anti", "left_semi")
    )
    versions = _build_versions(deduplicate_events(regular_df.repartition("key")))
    if hot_keys.rows:
        versions = versions.unionByName(
            _build_versions_in_slices(deduplicate_events(hot_df))
        )
    return versions.filter(F.col("state").isNotNull()).select(
        F.col("key").alias(key),
        F.col("version_no").cast("int"),
        F.col("time").alias("valid_from"),
        "valid_to",
        "state.*",
    )


def _build_versions(events: DataFrame) -> DataFrame:
    key_window = Window.partitionBy("key").orderBy("time")
    transitions = events.withColumn("before", F.lag("state").over(key_window)).filter(
        ~F.equal_null("state", "before")
    )
    return transitions.select(
        "key",
        "time",
        "state",
        F.count("state").over(key_window).alias("version_no"),
        F.lead("time").over(key_window).alias("valid_to"),
    )


def _build_versions_in_slices(events: DataFrame) -> DataFrame:
    """Like :func:`_build_versions`, but for hot keys: each window covers one slice, or one summary row per slice."""
    slice_window = Window.partitionBy("key", SLICE).orderBy("time")
    sliced = with_range_slices(
        events, ["key", "time"], 4 * get_shuffle_partitions(events.sparkSession)
    )
    # Whether a slice's first event changes the state depends on the previous slice, so its ``moves`` flag is left null.
    changed = F.when(
        F.row_number().over(slice_window) > 1,
        ~F.equal_null("state", F.lag("state").over(slice_window)),
    )
    flagged = sliced.withColumn("moves", changed)

    summaries = flagged.groupBy("key", SLICE).agg(
        F.min("time").alias("first_time"),
        F.min_by("state", "time").alias("first_state"),
        F.max_by("state", "time").alias("last_state"),
        F.min(F.when(F.col("moves"), F.col("time"))).alias("first_inner_move"),
        F.count(F.when(F.col("moves"), F.col("state"))).alias("inner_versions"),
    )
    key_window = Window.partitionBy("key").orderBy(SLICE)
    summaries = summaries.withColumn(
        "first_moves",
        ~F.equal_null("first_state", F.lag("last_state").over(key_window)),
    )
    version_count = F.col("inner_versions") + (
        F.col("first_moves") & F.col("first_state").isNotNull()
    ).cast("int")
    first_change_time = F.when(F.col("first_moves"), F.col("first_time")).otherwise(
        F.col("first_inner_move")
    )
    slice_context = summaries.select(
        "key",
        SLICE,
        "first_moves",
        (F.sum(version_count).over(key_window) - version_count).alias(
            "versions_before"
        ),
        F.min(first_change_time)
        .over(
            Window.partitionBy("key")
            .orderBy(F.desc(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("next_move"),
    )

    transitions = flagged.join(slice_context, ["key", SLICE]).filter(
        F.coalesce("moves", "first_moves")
    )
    return transitions.select(
        "key",
        "time",
        "state",
        (F.col("versions_before") + F.count("state").over(slice_window)).alias(
            "version_no"
        ),
        F.coalesce(F.lead("time").over(slice_window), "next_move").alias("valid_to"),
    )
