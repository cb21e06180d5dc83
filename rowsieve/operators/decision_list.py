"""A decision list classifier that counts labels per context and predicts from the highest-confidence match.

A context is a set of feature columns. Each of its values predicts its most frequent label, scored by the lower
confidence bound of that label's proportion. A specific context thus overrides a general one only with enough support.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.text import fingerprint
from rowsieve.operators.joins import lookup

Context = Sequence[str]

CONFIDENCE_SIGMAS = 3.0


def suggest_labels(
    train_df: DataFrame,
    df: DataFrame,
    key: str,
    label: str,
    tiers: Sequence[Sequence[Context]],
) -> DataFrame:
    """Return ``key`` and a ``suggestion`` for each row that matches any context seen in training.

    Later tiers are fallbacks, used only if no earlier tier matches. Contexts containing a null never match, and the
    empty context matches every row.
    """
    counts = (
        _explode_contexts(train_df.filter(F.isnotnull(label)), label, tiers)
        .groupBy("context", label)
        .count()
    )
    top_label = F.min(F.struct((-F.col("count")).alias("rank"), label))
    rules = counts.groupBy("context").agg(
        top_label[label].alias("suggestion"),
        _wilson_lower_bound(-top_label["rank"], F.sum("count")).alias("strength"),
    )
    matched = lookup(
        _explode_contexts(df, key, tiers),
        rules,
        ["context"],
        spread_by=key,
        how="inner",
    )
    best_rule = F.min(
        F.struct("tier", (-F.col("strength")).alias("weakness"), "suggestion")
    )
    return matched.groupBy(key).agg(best_rule["suggestion"].alias("suggestion"))


def _explode_contexts(
    df: DataFrame, keep_col: str, tiers: Sequence[Sequence[Context]]
) -> DataFrame:
    contexts = [
        F.struct(F.lit(tier).alias("tier"), fingerprint(columns).alias("context"))
        for tier, contexts in enumerate(tiers)
        for columns in contexts
    ]
    return df.select(keep_col, F.inline(F.array(*contexts))).filter(
        F.isnotnull("context")
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    successes = successes.cast("double")
    trials = trials.cast("double")
    z_squared = CONFIDENCE_SIGMAS**2
    margin = CONFIDENCE_SIGMAS * F.sqrt(
        successes * (trials - successes) / trials + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
