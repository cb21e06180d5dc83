"""Named queries for incremental loads and history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.employees.cleaning import clean_employees
from rowsieve.employees.schema import REJECTED, STORED
from rowsieve.functions.measures import first_matching_label, sum_or_zero
from rowsieve.functions.text import fold
from rowsieve.plans.incremental.history import (
    HISTORY,
    build_employee_history,
    headcount_by_day,
)
from rowsieve.plans.incremental.merging import (
    apply_changes,
    find_email_conflicts,
    get_latest_changes,
    deduplicate_by_id,
    upsert_export,
)
from rowsieve.plans.incremental.reconciling import classify_changes, find_stale_records
from rowsieve.sources import dataset
from rowsieve.sources.dataset import DEFAULT_AS_OF, start_of_day
from rowsieve.sources.partitioned import ValuePartitionedTable
from rowsieve.sources.warehouse import Warehouse
from rowsieve.spec import Field


def reload_diff(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Dry-run a reload: report whether the cleaned export would add, remove or change each employee."""
    compared = F.struct(
        "salary",
        "hire_date",
        fold("department").alias("department"),
        fold("status").alias("status"),
    )
    cleaned = clean_employees(dataset.read_raw_export(spark, data_dir), as_of)
    export = deduplicate_by_id(
        cleaned.select("employee_id", "row_no", compared.alias("new"))
    )
    stored = dataset.read_stored_employees(spark, data_dir).select(
        "employee_id", compared.alias("old")
    )
    old, new = F.col("old"), F.col("new")
    diff_conditions = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "changed": old != new,
    }
    outcome = first_matching_label(diff_conditions, otherwise="unchanged")
    return export.join(stored, "employee_id", "full").select(
        "employee_id",
        outcome.alias("outcome"),
        old["salary"].alias("old_salary"),
        new["salary"].alias("new_salary"),
    )


def upsert_clean_export(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Upsert the cleaned export into the stored table, preserving ``created_at`` and employees not in the export."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table_holding(
        dataset.read_stored_employees(spark, data_dir), STORED
    )
    upsert_export(
        dataset.read_raw_export(spark, data_dir),
        table,
        warehouse.table(REJECTED),
        as_of,
        start_of_day(as_of),
    )
    return table.read().select(
        "employee_id", "email", "hire_date", "salary", "created_at", "updated_at"
    )


def merge_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's upserts and deletes to the stored table and return the result."""
    table = Warehouse.scratch(spark).table_holding(
        dataset.read_stored_employees(spark, data_dir), STORED
    )
    apply_changes(get_latest_changes(dataset.employee_changes(spark, data_dir)), table)
    return table.read()


def merge_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the change merge: list the employees who would violate a database's unique constraint on email."""
    return find_email_conflicts(
        dataset.read_stored_employees(spark, data_dir),
        dataset.employee_changes(spark, data_dir),
    )


def change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feed's producer: classify each change as insert, update, delete or no-op, and list changed columns."""
    return classify_changes(
        dataset.read_stored_employees(spark, data_dir),
        dataset.employee_changes(spark, data_dir),
    )


def stale_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export records that, if reloaded, would reinsert a deleted employee or revert a change from the feed."""
    return find_stale_records(
        dataset.read_raw_export(spark, data_dir),
        dataset.employee_changes(spark, data_dir),
    )


def replace_department_partitions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Overwrite only the department partitions present in the staged rows, and summarise the result by department."""
    spec = STORED.extended("employees_by_department", Field("origin", "string"))
    table = ValuePartitionedTable(Warehouse.scratch(spark), spec, "department")
    for origin, df in (
        ("stored", dataset.read_stored_employees(spark, data_dir)),
        ("staged", dataset.read_staged_employees(spark, data_dir)),
    ):
        table.replace_divisions(
            df.withColumn("origin", F.lit(origin)), start_of_day(as_of)
        )
    return (
        table.read()
        .groupBy("department")
        .agg(
            F.every(F.col("origin") == "staged").alias("replaced"),
            F.count("*").alias("row_count"),
            sum_or_zero("salary").alias("salary_total"),
        )
    )


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each employee's department, salary and status."""
    table = Warehouse.scratch(spark).table(HISTORY)
    table.replace(build_employee_history(dataset.employee_changes(spark, data_dir)))
    return table.read()


def daily_headcount(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild daily headcount and payroll per department for the quarter to date, ending the day before ``as_of``."""
    last_day = as_of - timedelta(days=1)
    first_day = date(last_day.year, last_day.month - (last_day.month - 1) % 3, 1)
    stored = dataset.read_stored_employees(spark, data_dir)
    changes = dataset.employee_changes(spark, data_dir)
    return headcount_by_day(stored, changes, first_day, last_day)
