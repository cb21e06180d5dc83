"""Named queries that report on the stored employees."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsieve.employees.cleaning import clean_employees, enrich, salary_band
from rowsieve.functions.measures import exact_quotient, first_matching_label
from rowsieve.functions.text import fold
from rowsieve.operators.joins import lookup
from rowsieve.operators.quantiles import exact_quantiles
from rowsieve.plans.reports.verification import (
    count_by_reason,
    build_date_checks,
    preview,
    verify_tables,
)
from rowsieve.plans.reports.views import (
    band_distribution,
    department_summary,
    publish_view,
)
from rowsieve.sources import dataset
from rowsieve.sources.dataset import DEFAULT_AS_OF

PERCENTILES = (10, 25, 50, 75, 90, 99)
PERCENTILE_ACCURACY = 1_000
QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
OUTLIER_IQR_MULTIPLIER = 3


def dept_salary_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish and return the department view: headcount, mean and range of salary, and mean tenure."""
    return publish_view(
        department_summary(_read_enriched_employees(spark, data_dir, as_of)),
        "dept_salary_summary",
    )


def salary_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the salary band view: employee count and percentage of the total per band."""
    return publish_view(
        band_distribution(_read_employees_with_salary_band(spark, data_dir)),
        "salary_band_distribution",
    )


def clean_to_department_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Clean the raw export and build the department summary without loading a table."""
    return department_summary(
        clean_employees(dataset.read_raw_export(spark, data_dir), as_of)
    )


def verify_loaded_data(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Verify the stored tables and return one row of totals, failed checks, and age and tenure ranges.

    Each verification report is also registered as a temp view, such as ``verification_sample``.
    """
    verification = verify_tables(
        _read_enriched_employees(spark, data_dir, as_of),
        dataset.reject_archive(spark, data_dir),
        as_of,
    )
    for name, report_df in vars(verification).items():
        report_df.createOrReplaceTempView(f"verification_{name}")
    return verification.summary


def reject_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived rejects per reason, most frequent first."""
    return count_by_reason(dataset.reject_archive(spark, data_dir))


def preview_loaded_rows(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten stored employees with the lowest ids, including derived columns."""
    return preview(_read_enriched_employees(spark, data_dir, as_of))


def implausible_dates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the employees that fail date checks, one row per employee and failed check."""
    date_checks = build_date_checks(as_of)
    checked_df = _read_enriched_employees(spark, data_dir, as_of).withColumns(
        date_checks
    )
    results_df = checked_df.unpivot(
        ["employee_id", "hire_date", "birth_date", "age"],
        list(date_checks),
        "problem",
        "failed",
    )
    return results_df.filter("failed").select(
        "employee_id", "problem", "hire_date", "birth_date", "age"
    )


def headcount_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount and salary by department, salary band and status, including all subtotals.

    The ``all_`` flags distinguish subtotals from groups with a null key. The data is pre-aggregated at the finest
    grain because the cube expands each input row into eight.
    """
    grouping_flags = {
        "department": "all_departments",
        "salary_band": "all_bands",
        "status": "all_statuses",
    }
    aggregates = [
        F.count("*").alias("rows"),
        F.count("salary").alias("salaries"),
        F.sum("salary").alias("pay"),
    ]
    preaggregated_df = (
        _read_employees_with_salary_band(spark, data_dir)
        .groupBy(*grouping_flags)
        .agg(*aggregates)
    )
    salary_total = F.sum("pay").cast("decimal(20,2)")
    return preaggregated_df.cube(*grouping_flags).agg(
        *((F.grouping(name) == 1).alias(flag) for name, flag in grouping_flags.items()),
        F.sum("rows").alias("headcount"),
        salary_total.alias("salary_total"),
        exact_quotient(salary_total, F.sum("salaries"), "decimal(10,2)").alias(
            "avg_salary"
        ),
    )


def hires_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each department's hires per month, how many of them are still active, and the running total."""
    cohorts_df = (
        dataset.read_stored_employees(spark, data_dir)
        .groupBy("department", F.trunc("hire_date", "month").alias("hire_month"))
        .agg(
            F.count("*").alias("hires"),
            F.count_if(F.col("status") == "Active").alias("still_active"),
        )
    )
    cumulative_window = Window.partitionBy("department").orderBy("hire_month")
    return cohorts_df.withColumn(
        "hires_to_date", F.sum("hires").over(cumulative_window)
    )


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: salaries more than 3 * IQR below Q1 or above Q3 for their job title."""
    stored_df = dataset.read_stored_employees(spark, data_dir).filter(
        F.isnotnull("job_title") & F.isnotnull("salary")
    )
    salaries_df = stored_df.select(
        "employee_id", fold("job_title").alias("title"), "salary"
    )
    quartiles = exact_quantiles(
        salaries_df, "employee_id", "title", "salary", QUARTILES, band_width=1_000
    )
    salary = F.col("salary")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = OUTLIER_IQR_MULTIPLIER * (q3 - q1)
    side = first_matching_label(
        {"low": salary < q1 - margin, "high": salary > q3 + margin}
    )
    joined_df = lookup(
        salaries_df, quartiles, ["title"], spread_by="employee_id", how="inner"
    )
    return joined_df.select(
        "employee_id", "title", salary, q1, q3, side.alias("side")
    ).filter(F.isnotnull("side"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per department, within 0.1% rank error, for evaluating the band boundaries."""
    estimates = F.percentile_approx(
        "salary", [pct / 100 for pct in PERCENTILES], PERCENTILE_ACCURACY
    )
    salaries_df = dataset.read_stored_employees(spark, data_dir).filter(
        F.isnotnull("salary")
    )
    percentiles_df = salaries_df.groupBy("department").agg(
        F.count("*").alias("salaries"), estimates.alias("estimates")
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    ).alias("pct", "salary")
    return percentiles_df.select("department", "salaries", percentile_entries).select(
        "department", "pct", "salaries", "salary"
    )


def _read_enriched_employees(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return enrich(dataset.read_stored_employees(spark, data_dir), as_of)


def _read_employees_with_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.read_stored_employees(spark, data_dir).withColumn(
        "salary_band", salary_band(F.col("salary"))
    )
