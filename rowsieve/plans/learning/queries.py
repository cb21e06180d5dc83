"""Named queries for imputation, record linkage and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.employees.cleaning import enrich
from rowsieve.employees.validation import validate_row_level_rules
from rowsieve.functions.measures import first_matching_label
from rowsieve.operators.rules import CLEAN
from rowsieve.plans.learning.anomalies import rank_anomalies
from rowsieve.plans.learning.imputation import estimate_salaries, suggest_departments
from rowsieve.plans.learning.linkage import link_records
from rowsieve.plans.reports.verification import build_date_checks
from rowsieve.sources import dataset
from rowsieve.sources.dataset import DEFAULT_AS_OF

HOLDOUT_MODULUS = 5


def impute_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every stored employee's salary from job, state and hire year, and impute the missing salaries."""
    imputed = F.coalesce("salary", F.col("estimate").cast("decimal(10,2)")).alias(
        "filled_salary"
    )
    estimated = estimate_salaries(_with_holdout_flag(spark, data_dir))
    return estimated.select("employee_id", "held_out", "salary", "estimate", imputed)


def impute_missing_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every stored employee's department from title, salary and state, and impute the missing departments."""
    imputed = F.coalesce("department", "suggestion").alias("filled_department")
    suggested = suggest_departments(_with_holdout_flag(spark, data_dir))
    return suggested.select(
        "employee_id", "held_out", "department", "suggestion", imputed
    )


def learned_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link export records to stored employees by name, birth date and address, even if id, email or spelling differ."""
    return link_records(
        dataset.read_raw_export(spark, data_dir),
        dataset.read_stored_employees(spark, data_dir),
    )


def record_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank the stored employees who pass the row-level rules and date checks by anomaly score."""
    validated = validate_row_level_rules(
        enrich(dataset.read_stored_employees(spark, data_dir), as_of), as_of
    )
    return rank_anomalies(
        validated.filter(
            (F.col("outcome") == CLEAN)
            & first_matching_label(build_date_checks(as_of)).isNull()
        )
    )


def _with_holdout_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored employees and flag a fifth as ``held_out``, excluded from training for model evaluation."""
    return dataset.read_stored_employees(spark, data_dir).withColumn(
        "held_out", F.col("employee_id") % HOLDOUT_MODULUS == 0
    )
