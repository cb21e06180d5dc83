"""Named queries for the load and its stages."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.employees.cleaning import clean_employees, enrich, standardise
from rowsieve.employees.schema import (
    CLEAN,
    FIELDS,
    REJECTED,
    TRACED_REJECTED,
    TYPED,
    UNDECIDED,
)
from rowsieve.employees.validation import filter_by_outcome
from rowsieve.operators import rules
from rowsieve.operators.reshape import create_small_dataframe
from rowsieve.plans.loading.history import LoadHistory
from rowsieve.plans.loading.recovery import simulate_failure_and_recovery
from rowsieve.sources import dataset
from rowsieve.sources.database import Database, DatabaseTable
from rowsieve.sources.dataset import DEFAULT_AS_OF, start_of_day
from rowsieve.sources.export_archive import extract_file_id, restore_files
from rowsieve.sources.warehouse import Warehouse
from rowsieve.spec import Field, TableSpec
from rowsieve.workspace import discarding_snapshots, new_scratch_path

log = logging.getLogger(__name__)


def database_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload a database table with the stored employees, and return its contents.

    The table is loaded twice, because only overwriting existing rows verifies that the user has permission to do so.
    """
    (table,) = _open_scratch_tables(spark, TYPED)
    for _ in range(2):
        table.replace(dataset.read_stored_employees(spark, data_dir))
    return table.read()


def standardise_records(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every raw record typed and standardised, including those that would be rejected."""
    return enrich(standardise(dataset.read_raw_export(spark, data_dir)), as_of).select(
        "row_no",
        "employee_id",
        "first_name",
        "last_name",
        "email",
        "hire_date",
        "department",
        "salary",
        "salary_band",
        "manager_id",
        "birth_date",
        "age",
        "tenure_years",
        "status",
    )


def refresh_derived_columns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the stored employees with their derived columns recomputed for ``as_of``, and return those columns."""
    table = Warehouse.scratch(spark).table(CLEAN)
    table.replace(enrich(dataset.read_stored_employees(spark, data_dir), as_of))
    return table.read().select(
        "employee_id", "full_name", "email_domain", "salary_band", "age", "tenure_years"
    )


def undecided_records(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write and return the records that are neither clean nor rejected, because only their hire date is unparseable."""
    table = Warehouse.scratch(spark).table(UNDECIDED)
    table.replace(
        filter_by_outcome(
            dataset.read_raw_export(spark, data_dir), as_of, rules.UNDECIDED
        )
    )
    return table.read().select("row_no", "employee_id", "email", "hire_date")


def _open_scratch_tables(spark: SparkSession, *specs: TableSpec) -> list[DatabaseTable]:
    """Open ``trial_``-prefixed tables in the configured database, or in an embedded one if none is configured."""
    database = Database.from_settings(spark) or Database.embedded(spark)
    return [database.table(spec.extended(f"trial_{spec.name}")) for spec in specs]
