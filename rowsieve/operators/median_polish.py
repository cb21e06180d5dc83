"""An additive model of categorical factors, fitted with medians for robustness to outliers.

Implements Tukey's median polish: each factor in turn is fitted to the median residuals of the other factors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.joins import lookup
from rowsieve.workspace import Snapshot, snapshot


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: the overall median (None if there was no training data) and an effects table per factor."""

    overall: int | None
    effects: Mapping[str, Snapshot]

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``prediction`` column. Null or unseen factor levels contribute zero."""
        predictions_df = df.withColumn("prediction", F.lit(self.overall).cast("bigint"))
        for factor, effects in self.effects.items():
            joined_df = lookup(predictions_df, effects, [factor], spread_by=key)
            predictions_df = joined_df.withColumn(
                "prediction", F.col("prediction") + F.coalesce("_effect", F.lit(0))
            )
            predictions_df = predictions_df.drop("_effect")
        return predictions_df


def median_polish(
    df: DataFrame, key: str, target: str, factors: Sequence[str], shrinkage: float = 0.2
) -> AdditiveModel:
    """Fit the factors in the given order. List a factor twice to refit it after the others.

    ``target`` must be an integer column with a limited range, because exact medians keep a counter per distinct
    value. Each effect is scaled by ``n / (n + shrinkage)`` for a level with ``n`` rows, which regularizes rare levels.
    """
    training_df = df.filter(F.isnotnull(target))
    overall = training_df.agg(F.median(target).cast("bigint")).first()[0]
    effects: dict[str, Snapshot] = {}
    for factor in factors:
        if factor in effects:
            effects.pop(factor).discard()
        predictions_df = AdditiveModel(overall, effects).predict(
            training_df.filter(F.isnotnull(factor)), key
        )
        effect = (
            F.median(F.col(target) - F.col("prediction"))
            * F.count("*")
            / (F.count("*") + shrinkage)
        )
        effects_df = predictions_df.groupBy(factor).agg(
            F.round(effect).cast("bigint").alias("_effect")
        )
        effects[factor] = snapshot(effects_df, "effects")
    return AdditiveModel(overall, effects)
