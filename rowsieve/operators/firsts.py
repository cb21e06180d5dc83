"""Keep-first duplicate detection over several keys at once.

A ``row_number`` window per key would sort all rows with a placeholder value in one task, and shuffle full rows once
per key. Instead, only keys and positions are aggregated, which collapses a hot key before the shuffle. The first
occurrences are then joined back on the unique position, so full rows are shuffled once and without skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.joins import lookup


def explode_keys(
    df: DataFrame, keys: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and key, with ``key_no`` (its index in ``keys``) and ``key`` (its string value)."""
    values = F.array(*(key.cast("string") for key in keys.values()))
    return df.select(*keep, F.posexplode(values).alias("key_no", "key"))


def flag_duplicates(
    df: DataFrame,
    position: str,
    keys: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a flag named after each key, true if a row at a lower position has the same value. Nulls compare equal.

    Keys are evaluated independently: a duplicate on one key can still be the first occurrence of another. Values are
    only compared among rows with the same ``partition_by`` values. ``position`` must be unique and non-null.
    """
    exploded = explode_keys(df, keys, keep=[position, *partition_by])
    first_occurrences = exploded.groupBy(*partition_by, "key_no", "key").agg(
        F.min(position).alias(position)
    )
    is_first_exprs = (
        F.bool_or(F.col("key_no") == key_no).alias(flag)
        for key_no, flag in enumerate(keys)
    )
    first_flags = first_occurrences.groupBy(position).agg(*is_first_exprs)
    # Force a sort-merge join: this side has about as many rows as the input, but is so narrow that the planner would
    # be likely to broadcast it.
    joined = df.join(first_flags.hint("merge"), position, "left")
    return joined.select(
        *df.columns, *((~F.col(flag).eqNullSafe(True)).alias(flag) for flag in keys)
    )


def find_duplicate_keys(
    df: DataFrame, position: str, keys: Mapping[str, Column]
) -> DataFrame:
    """Return ``position``, ``key_no`` and the ``first`` position for each occurrence of a duplicated non-null value."""
    exploded = explode_keys(df, keys, keep=[position]).filter(F.col("key").isNotNull())
    key_stats = exploded.groupBy("key_no", "key").agg(
        F.min(position).alias("first"), F.count("*").alias("holders")
    )
    duplicate_keys = key_stats.filter(F.col("holders") > 1).drop("holders")
    matched = lookup(
        exploded, duplicate_keys, ["key_no", "key"], spread_by=position, how="inner"
    )
    return matched.select(position, "key_no", "first")


def find_later_duplicates(
    df: DataFrame, position: str, keys: Mapping[str, Column]
) -> DataFrame:
    """Like :func:`find_duplicate_keys`, but excluding the first occurrence of each value."""
    return find_duplicate_keys(df, position, keys).filter(
        F.col("first") < F.col(position)
    )
