"""Named queries for CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.employees.schema import FIELDS
from rowsieve.operators.firsts import find_later_duplicates
from rowsieve.plans.files.audit import audit_files
from rowsieve.sources import dataset
from rowsieve.sources.csv_files import read_csv, read_written_csv, write_csv
from rowsieve.sources.csv_pieces import as_whole_file_splits
from rowsieve.sources.export_archive import extract_file_id, restore_files
from rowsieve.workspace import new_scratch_path, snapshot


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files and read their records as strings, with file id and record number."""
    scratch_dir = new_scratch_path(spark, "exports")
    restore_files(dataset.export_files(spark, data_dir), scratch_dir)
    return read_csv(spark, scratch_dir, FIELDS).select(
        extract_file_id("file_path").alias("file_id"), "record_no", *FIELDS
    )


def write_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records to CSV files, then read them back and return the result."""
    scratch_dir = new_scratch_path(spark, "export")
    columns = ["row_no", *FIELDS]
    write_csv(dataset.read_raw_export(spark, data_dir), scratch_dir, columns)
    return read_written_csv(spark, scratch_dir, columns).select(
        F.col("row_no").cast("bigint"), *FIELDS
    )


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived file for header drift and wrong field counts, which the CSV reader would mask."""
    return audit_files(
        as_whole_file_splits(dataset.export_files(spark, data_dir), "content"),
        "file_id",
        FIELDS,
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates of earlier files and count their records, all of which are avoidable rejects."""
    files_df = dataset.export_files(spark, data_dir).select(
        "file_id", F.sha2("content", 256).alias("digest"), "content"
    )
    file_stats_df = as_whole_file_splits(files_df, "content").select(
        "file_id", "digest", (F.size("records") - 1).cast("bigint")
    )
    nonempty_df = snapshot(
        file_stats_df.toDF("file_id", "digest", "records"), "digests"
    ).frame.filter(F.col("records") > 0)
    duplicates_df = find_later_duplicates(
        nonempty_df, "file_id", {"content": F.col("digest")}
    )
    return duplicates_df.join(nonempty_df, "file_id").select(
        "file_id", F.col("first").alias("first_file_id"), "records"
    )
