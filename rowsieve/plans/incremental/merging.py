"""Idempotent merges of exports and change feeds into an employee table."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.employees.cleaning import ready_to_write
from rowsieve.employees.validation import validate_records
from rowsieve.functions.dates import timestamp_ntz_literal
from rowsieve.operators.changes import earliest_per_key, latest_per_key
from rowsieve.operators.joins import lookup
from rowsieve.plans.loading.job import with_reject_id
from rowsieve.sources.warehouse import ParquetTable
from rowsieve.workspace import discarding_snapshots, snapshot

# Sort columns that order an employee's changes from earliest to latest.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return a predicate that matches deletes. All other change types carry the full new row."""
    return F.col("change_type") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per employee, regardless of arrival order. Stateful across batches when streaming."""
    return latest_per_key(changes, ["employee_id"], CHANGE_ORDER)


def apply_changes(latest_changes: DataFrame, table: ParquetTable) -> None:
    """Merge upserts and deletes into the table. Expects at most one change per employee."""
    _merge(latest_changes, table, F.col("changed_at"), is_delete())


def find_email_conflicts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return employees who would share an email after the merge, with its ``holders`` count and an ``is_new`` flag."""
    before = stored.select("employee_id", F.col("email").alias("stored_email"))
    latest = get_latest_changes(
        changes.select("employee_id", "email", "change_type", *CHANGE_ORDER)
    )
    email = F.when(F.isnull("change_type"), F.col("stored_email")).when(
        ~is_delete(), F.col("email")
    )
    is_new = ~F.equal_null(email, "stored_email")
    after = before.join(latest, "employee_id", "full").select(
        "employee_id", email, is_new
    )
    emails = snapshot(
        after.toDF("employee_id", "email", "is_new").dropna(), "emails"
    ).frame
    duplicates = (
        emails.groupBy("email")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return lookup(emails, duplicates, ["email"], spread_by="employee_id", how="inner")


def deduplicate_by_id(employees: DataFrame) -> DataFrame:
    """Prepare cleaned records for a merge: drop null ids and keep the first record per ``employee_id``."""
    return earliest_per_key(
        employees.filter(F.isnotnull("employee_id")), ["employee_id"], ["row_no"]
    )


@discarding_snapshots()
def upsert_export(
    raw: DataFrame,
    table: ParquetTable,
    quarantine: ParquetTable,
    as_of: date,
    loaded_at: datetime,
) -> None:
    """Upsert an export's clean records into the table and append its rejects to the quarantine. Never deletes rows."""
    with ready_to_write(validate_records(raw, as_of), as_of) as outputs:
        target_columns = (
            name for name in outputs.clean.columns if name in table.spec.columns
        )
        _merge(
            deduplicate_by_id(outputs.clean.select("row_no", *target_columns)),
            table,
            timestamp_ntz_literal(loaded_at),
            F.lit(False),
        )
        _append_rejects(with_reject_id(outputs.rejected, raw), quarantine, loaded_at)


def _append_rejects(
    rejected: DataFrame, quarantine: ParquetTable, loaded_at: datetime
) -> None:
    """Append rejects with ids above the current maximum, skipping those already written for this ``loaded_at``."""
    existing = quarantine.read()
    join_keys = ["raw_data", "reject_reason"]
    max_id = existing.agg(F.max("reject_id")).first()[0]
    if max_id is not None:
        written = (
            existing.filter(F.col("rejected_at") == timestamp_ntz_literal(loaded_at))
            .select(join_keys)
            .distinct()
        )
        rejected = lookup(
            rejected, written, join_keys, spread_by="reject_id", how="left_anti"
        )
        rejected = rejected.withColumn("reject_id", F.col("reject_id") + max(max_id, 0))
    quarantine.append(rejected, loaded_at)


def _merge(
    changes: DataFrame,
    table: ParquetTable,
    changed_at: Column,
    delete_condition: Column,
) -> None:
    table.merge(
        changes.withColumns({"created_at": changed_at, "updated_at": changed_at}),
        delete_condition,
    )
