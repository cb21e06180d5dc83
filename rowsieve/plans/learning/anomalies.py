"""Anomaly scoring for employee records, based on value co-occurrence counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.dates import years_between
from rowsieve.functions.text import fold
from rowsieve.operators.joins import lookup
from rowsieve.operators.median_polish import median_polish
from rowsieve.operators.ordering import with_position
from rowsieve.plans.learning.imputation import log_salary_bucket
from rowsieve.workspace import cached, snapshot

_FEATURE_COLUMNS = (
    "employee_id",
    "department",
    "city",
    "state",
    "zip_code",
    "birth_date",
    "hire_date",
    "status",
)
_SALARY_BUCKET_STEP = 0.2
_AGE_BUCKET_YEARS = 5
# Values up to this many times rarer than the mode count as normal variation.
_RARITY_THRESHOLD = 10


def _build_features() -> dict[str, tuple[Column, Column]]:
    """Map each feature name to its value and the context it is conditioned on.

    Salary is taken relative to the title's median, so that rare titles can use the distribution pooled over all titles.
    """
    title, global_context = F.col("title"), F.lit("")
    age_at_hire = F.floor(
        years_between("birth_date", F.col("hire_date")) / _AGE_BUCKET_YEARS
    )
    return {
        "salary_for_title": (
            F.when(title.isNotNull(), F.col("pay") - F.col("prediction")),
            global_context,
        ),
        "salary_without_title": (F.when(title.isNull(), F.col("pay")), global_context),
        "department_for_title": (F.col("department"), title),
        "state_for_city": (fold("state"), fold("city")),
        "city_for_zip_code": (fold("city"), F.substring_index("zip_code", "-", 1)),
        "age_at_hire": (age_at_hire, global_context),
        "hire_year": (F.year("hire_date"), global_context),
        "status": (F.col("status"), global_context),
    }


def rank_anomalies(employees: DataFrame) -> DataFrame:
    """Return each employee's ``anomaly_score``, top-scoring feature (``oddest_aspect``) and 1-based ``anomaly_rank``.

    A feature scores the log of how many times rarer its value is than the mode of its context, beyond the rarity
    threshold. The anomaly score is the sum over features. Null values score zero, as do contexts too small for any
    value to exceed the threshold.
    """
    features = employees.select(
        *_FEATURE_COLUMNS,
        fold("job_title").alias("title"),
        log_salary_bucket("salary", _SALARY_BUCKET_STEP).alias("pay")
    )
    with cached(features):
        observations = _unpivot_features(
            median_polish(features, "employee_id", "pay", ["title"]).predict(
                features, "employee_id"
            )
        )
        outliers = lookup(
            observations,
            _score_rare_values(observations),
            ["context", "value"],
            "employee_id",
            how="inner",
        )
        scores = outliers.groupBy("employee_id").agg(
            F.sum("surprise").cast("double").alias("anomaly_score"),
            F.max(F.struct("surprise", "aspect"))["aspect"].alias("oddest_aspect"),
        )
        scored = (
            features.select("employee_id")
            .join(scores, "employee_id", "left")
            .fillna({"anomaly_score": 0.0})
        )
        return with_position(
            scored, "anomaly_rank", [F.desc("anomaly_score"), "employee_id"]
        )


def _unpivot_features(employees: DataFrame) -> DataFrame:
    """Return one row per employee and feature, with its ``context`` and ``value`` hashed."""
    feature_structs = [
        F.struct(
            F.lit(name).alias("aspect"),
            F.when(context.isNotNull(), F.xxhash64(F.lit(name), context)).alias(
                "context"
            ),
            F.when(value.isNotNull(), F.xxhash64(value)).alias("value"),
        )
        for name, (value, context) in _build_features().items()
    ]
    return employees.select("employee_id", F.inline(F.array(*feature_structs))).dropna()


def _score_rare_values(observations: DataFrame) -> DataFrame:
    """Return the values with a positive ``surprise`` score, cast to decimal so that sums are order-independent."""
    counts = snapshot(observations.groupBy("context", "value").count(), "counts").frame
    mode_counts = (
        counts.groupBy("context")
        .agg(F.max("count").alias("usual"))
        .filter(F.col("usual") > _RARITY_THRESHOLD)
    )
    score = F.log(F.col("usual") / F.col("count") / _RARITY_THRESHOLD)
    joined = lookup(counts, mode_counts, ["context"], spread_by="value", how="inner")
    return joined.filter(score > 0).select(
        "context", "value", score.cast("decimal(8,4)").alias("surprise")
    )
