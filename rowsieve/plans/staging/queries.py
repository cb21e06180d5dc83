"""Named queries for the staged uploads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.employees.cleaning import with_name_and_domain
from rowsieve.employees.schema import CLEAN, STORED
from rowsieve.functions.measures import sum_or_zero
from rowsieve.operators.reshape import create_small_dataframe
from rowsieve.plans.reports.verification import repeated_ids
from rowsieve.plans.staging import admission
from rowsieve.sources import dataset
from rowsieve.sources.dataset import DEFAULT_AS_OF, start_of_day
from rowsieve.sources.warehouse import Warehouse
from rowsieve.spec import Field
from rowsieve.workspace import snapshot


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate employee ids in the staged rows."""
    return repeated_ids(dataset.read_staged_employees(spark, data_dir))


def apply_column_defaults(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Insert the staged and stored rows into one table, applying defaults for columns missing from the uploads."""
    spec = STORED.extended(
        "employees_combined", Field("origin", "string"), Field("source_id", "bigint")
    )
    table = Warehouse.scratch(spark).table(spec.unconstrained())
    for origin, source_df, id_col in (
        ("staged", dataset.read_staged_employees(spark, data_dir), "stage_id"),
        ("stored", dataset.read_stored_employees(spark, data_dir), "employee_id"),
    ):
        table.append(
            source_df.withColumns(
                {"origin": F.lit(origin), "source_id": F.col(id_col)}
            ),
            start_of_day(as_of),
        )
    return table.read().select(
        "origin",
        "source_id",
        "employee_id",
        "email",
        "status",
        "created_at",
        "updated_at",
    )


def quarantine_constraint_violations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load the staged rows that satisfy the constraints, quarantine the rest, and return one row per violation."""
    warehouse = Warehouse.scratch(spark)
    quarantine = warehouse.table(admission.CONSTRAINT_VIOLATIONS)
    staged_df = dataset.read_staged_employees(spark, data_dir)
    admission.reload_sound_rows(
        staged_df, warehouse.table(STORED), quarantine, start_of_day(as_of)
    )
    return quarantine.read().select("stage_id", F.inline("breaches"), "batch_id")


def gate_staged_batches(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load or reject each batch as a whole, and return its violation counts and number of rows loaded."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.table(admission.UPLOADED)
    quarantine = warehouse.table(admission.REFUSED)
    staged_df = dataset.read_staged_employees(spark, data_dir)
    batch_results_df = admission.reload_valid_batches(
        staged_df, target, quarantine, start_of_day(as_of)
    )
    loaded_counts_df = (
        target.read().groupBy("batch_id").agg(F.count("*").alias("loaded_rows"))
    )
    return batch_results_df.join(loaded_counts_df, "batch_id", "left").fillna(
        {"loaded_rows": 0}
    )


def append_new_employees(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Append staged rows with a new id and email to the stored table, and return every row's outcome."""
    table = Warehouse.scratch(spark).table(STORED)
    table.replace(dataset.read_stored_employees(spark, data_dir))
    return admission.append_new(
        dataset.read_staged_employees(spark, data_dir), table, start_of_day(as_of)
    )
