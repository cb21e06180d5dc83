"""Named queries that generate dirty data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowsieve.employees.schema import FIELDS
from rowsieve.functions.draws import DEFAULT_SEED, RowRandomGenerator
from rowsieve.operators.sampling import with_random_position
from rowsieve.plans.synthetic.defects import (
    NULL_RATES,
    add_duplicates,
    blank_values,
    corrupt_text,
)
from rowsieve.plans.synthetic.generator import dirty_export, generate_employees
from rowsieve.sources import dataset
from rowsieve.sources.dataset import DEFAULT_AS_OF


def inject_nulls(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the stored employees with nulls injected into each optional column at its configured rate."""
    nulled_df = blank_values(
        dataset.read_stored_employees(spark, data_dir),
        RowRandomGenerator("employee_id", seed),
    )
    return nulled_df.select("employee_id", "email", *NULL_RATES)


def inject_text_defects(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the stored employees' names, emails, salaries and hire dates as dirty strings, labelling each defect."""
    corrupted_df = corrupt_text(
        dataset.read_stored_employees(spark, data_dir),
        RowRandomGenerator("employee_id", seed),
        as_of,
    )
    label_cols = ["name_form", "email_form", "salary_form", "hire_form"]
    return corrupted_df.select(
        "employee_id", "first_name", "email", "salary", "hire_date", *label_cols
    )


def inject_duplicates(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Duplicate one in 24 of the stored employees, giving each duplicate a new random salary."""
    return add_duplicates(
        dataset.read_stored_employees(spark, data_dir).select(*FIELDS),
        RowRandomGenerator("employee_id", seed),
    )


def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the raw records a reproducible random arrival order, in which a duplicate can precede its original."""
    shuffled_df = with_random_position(
        dataset.read_raw_export(spark, data_dir),
        "new_position",
        RowRandomGenerator("row_no", seed),
    )
    return shuffled_df.select("row_no", "new_position", "employee_id", "email")


def generate_dirty_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a full-size test export without personal data: a synthetic dirty record for each stored ID."""
    return dirty_export(
        generate_employees(dataset.read_stored_employees(spark, data_dir), as_of, seed),
        as_of,
        seed,
    )
