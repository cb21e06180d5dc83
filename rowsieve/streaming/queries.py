"""Named queries that backfill the streaming jobs from a dataset, stopping and resuming them between batches."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.employees.schema import CHANGES, STORED
from rowsieve.employees.validation import CRITICAL_FIELDS
from rowsieve.functions.text import any_blank
from rowsieve.operators.rules import CLEAN, UNDECIDED
from rowsieve.sources import dataset
from rowsieve.sources.dataset import DEFAULT_AS_OF, start_of_day
from rowsieve.sources.export_archive import restore_files
from rowsieve.sources.partitioned import BatchTable
from rowsieve.sources.warehouse import Warehouse
from rowsieve.streaming import changes, records
from rowsieve.streaming.backfill import backfill, split_into_batches
from rowsieve.streaming.runner import StreamRunner
from rowsieve.workspace import new_scratch_path


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived CSV files as they reach an input directory, and count total and incomplete records per file."""
    landing_table = BatchTable(Warehouse.scratch(spark), records.LANDED)
    input_dir = new_scratch_path(spark, "drop")
    runner = StreamRunner(new_scratch_path(spark, "progress"))
    for batch_df in split_into_batches(
        dataset.export_files(spark, data_dir), "file_id"
    ):
        restore_files(batch_df, input_dir)
        records.land_files(spark, input_dir, runner, landing_table)
    incomplete = F.count_if(any_blank(*CRITICAL_FIELDS))
    return (
        landing_table.read()
        .groupBy("file_id")
        .agg(F.count("*").alias("records"), incomplete.alias("incomplete_records"))
    )


def stream_clean_and_load(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load the raw export as a stream, and return each record's outcome based on the table it was written to."""
    targets = records.set_up_stream_targets(Warehouse.scratch(spark))
    job = partial(records.start_loading, targets=targets, loaded_at=start_of_day(as_of))
    backfill(dataset.read_raw_export(spark, data_dir), "row_no", job)
    clean_df = targets.clean.read().select("row_no", F.lit(CLEAN).alias("outcome"))
    rejected_df = targets.rejected.read().select("row_no", "reject_reason")
    return clean_df.union(rejected_df).union(
        targets.undecided.read().select("row_no", F.lit(UNDECIDED))
    )


def stream_quality_windows(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the raw export into hourly counts of incomplete, malformed and future-dated records per source."""
    updates = BatchTable(Warehouse.scratch(spark), records.HOURLY_QUALITY)
    job = partial(records.start_quality_monitor, updates=updates, as_of=as_of)
    backfill(dataset.read_raw_export(spark, data_dir), "row_no", job)
    return records.current_hourly_quality(updates)


def stream_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deduplicated change feed into on-time and late tables, and return their union."""
    warehouse = Warehouse.scratch(spark)
    timely, late = (
        BatchTable(warehouse, CHANGES.extended(name))
        for name in ("timely_changes", "late_changes")
    )
    job = partial(changes.start_sorting_out_late, timely=timely, late=late)
    backfill(dataset.employee_changes(spark, data_dir), "received_at", job)
    union_df = (
        timely.read()
        .withColumn("is_late", F.lit(False))
        .union(late.read().withColumn("is_late", F.lit(True)))
    )
    return union_df.select(
        "change_id", "employee_id", "change_type", "changed_at", "is_late"
    )


def stream_department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the stored employee table, and return the live department report."""
    warehouse = Warehouse.scratch(spark)
    employees = warehouse.table_holding(
        dataset.read_stored_employees(spark, data_dir), STORED
    )
    report_view = changes.publish_live_report(warehouse, employees)
    backfill(
        dataset.employee_changes(spark, data_dir),
        "received_at",
        partial(changes.start_merging, table=employees),
    )
    return spark.table(report_view)
