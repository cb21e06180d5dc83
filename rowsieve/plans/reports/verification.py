"""Read-only checks to run after a load."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.measures import exact_mean
from rowsieve.plans.reports.views import band_distribution, department_summary

MIN_PLAUSIBLE_AGE = 18
MAX_PLAUSIBLE_AGE = 80
SAMPLE_ROWS = 10


@dataclass(frozen=True)
class VerificationResult:
    """The results of all checks. Each DataFrame is evaluated lazily."""

    summary: DataFrame
    reject_breakdown: DataFrame
    salary_bands: DataFrame
    departments: DataFrame
    repeated_ids: DataFrame
    sample: DataFrame


def verify_tables(
    clean_df: DataFrame, rejected_df: DataFrame, as_of: date
) -> VerificationResult:
    """Check the clean and rejected rows. A valid load has no future hire dates or duplicate ids."""
    duplicates_df = repeated_ids(clean_df)
    metrics_df = clean_df.agg(
        F.count("*").alias("total_clean"),
        F.count_if(F.col("hire_date") > F.lit(as_of)).alias("future_hires"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        exact_mean("age", "decimal(10,0)").cast("int").alias("avg_age"),
        F.min("tenure_years").alias("min_tenure"),
        F.max("tenure_years").alias("max_tenure"),
        exact_mean("tenure_years", "decimal(3,1)").alias("avg_tenure"),
    )
    total_clean, future_hires, *range_cols = metrics_df.columns
    summary_df = metrics_df.select(
        total_clean,
        rejected_df.agg(F.count("*")).scalar().alias("total_rejected"),
        future_hires,
        duplicates_df.agg(F.count("*")).scalar().alias("repeated_ids"),
        *range_cols,
    )
    return VerificationResult(
        summary=summary_df,
        reject_breakdown=count_by_reason(rejected_df),
        salary_bands=band_distribution(clean_df),
        departments=department_summary(clean_df),
        repeated_ids=duplicates_df,
        sample=preview(clean_df),
    )


def count_by_reason(rejected_df: DataFrame) -> DataFrame:
    """Count rejected records per reason, most frequent first."""
    counts_df = rejected_df.groupBy("reject_reason").agg(F.count("*").alias("cnt"))
    return counts_df.orderBy(F.desc("cnt"), F.asc_nulls_last("reject_reason"))


def repeated_ids(employees_df: DataFrame) -> DataFrame:
    """Return duplicate employee ids with their row counts. Null counts as an id."""
    return (
        employees_df.groupBy("employee_id")
        .agg(F.count("*").alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


def preview(employees_df: DataFrame, num_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return the enriched employees with the lowest ids as a deterministic sample."""
    identity_cols = ["employee_id", "full_name", "email", "email_domain"]
    detail_cols = [
        "salary",
        "salary_band",
        "age",
        "tenure_years",
        "department",
        "status",
    ]
    return (
        employees_df.orderBy("employee_id")
        .limit(num_rows)
        .select(*identity_cols, *detail_cols)
    )


def build_date_checks(as_of: date) -> dict[str, Column]:
    """Build the date sanity checks for enriched employees. Each condition is true when its check fails."""
    return {
        "future_hire": F.col("hire_date") > F.lit(as_of),
        "too_young": F.col("age") < MIN_PLAUSIBLE_AGE,
        "too_old": F.col("age") > MAX_PLAUSIBLE_AGE,
        "hired_before_birth": F.col("hire_date") < F.col("birth_date"),
    }
