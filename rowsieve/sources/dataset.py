"""Read and write a dataset: a directory of eight Parquet tables holding the employee data as of one date.

The named queries take such a directory. Schemas are explicit, so opening a table triggers no schema inference job.
"""

from collections.abc import Mapping
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from rowsieve.employees.schema import (
    CHANGES,
    REJECTED,
    ROW_NO,
    STAGED,
    STORED,
    TEXT_FIELDS,
)
from rowsieve.operators.reshape import create_small_dataframe
from rowsieve.spec import Field, TableSpec

# The default reference date, which the named queries use as the current date.
DEFAULT_AS_OF = date(2026, 1, 1)

_SOURCE_SYSTEM = Field("source_system", "string")
RAW = TableSpec(
    "employees_raw",
    (ROW_NO, _SOURCE_SYSTEM, Field("exported_at", "timestamp_ntz"), *TEXT_FIELDS),
)
EXPORT_FILES = TableSpec(
    "export_files",
    (
        Field("file_id", "bigint"),
        _SOURCE_SYSTEM,
        Field("received_at", "timestamp_ntz"),
        Field("content", "string"),
    ),
)
REJECT_ARCHIVE = REJECTED.extended("reject_archive")
DAILY_EXPORTS = RAW.extended("daily_exports")
FILE_DELIVERIES = EXPORT_FILES.extended("file_deliveries")
TABLES = (
    RAW,
    EXPORT_FILES,
    STORED,
    STAGED,
    CHANGES,
    REJECT_ARCHIVE,
    DAILY_EXPORTS,
    FILE_DELIVERIES,
)


def start_of_day(day: date) -> datetime:
    """Return midnight on ``day``. Named queries use it as the load timestamp, so results depend only on the date."""
    return datetime.combine(day, time.min)


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest raw export: unvalidated string records, numbered in arrival order."""
    return _read_table(spark, data_dir, RAW)


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per file."""
    return _read_table(spark, data_dir, EXPORT_FILES)


def read_stored_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current employee table, reflecting previous loads and edits."""
    return _read_table(spark, data_dir, STORED)


def read_staged_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed rows staged from uploads for the employee table, before constraint validation."""
    return _read_table(spark, data_dir, STAGED)


def employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employee change feed of upserts and deletes, including late-arriving and duplicate rows."""
    return _read_table(spark, data_dir, CHANGES)


def reject_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records rejected by previous loads."""
    return _read_table(spark, data_dir, REJECT_ARCHIVE)


def daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read several weeks of raw exports. Each source system sends at most one per day."""
    return _read_table(spark, data_dir, DAILY_EXPORTS)


def file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually uploaded CSV files, one row per file. Their headers vary widely."""
    return _read_table(spark, data_dir, FILE_DELIVERIES)


def write_dataset(
    spark: SparkSession, data_dir: str, tables: Mapping[TableSpec, DataFrame]
) -> None:
    """Write a new dataset. Omitted tables are written empty, and existing tables are never overwritten."""
    for spec in TABLES:
        df = (
            spec.conform(tables[spec])
            if spec in tables
            else create_small_dataframe(spark, [], spec.schema)
        )
        df.write.parquet(_table_path(data_dir, spec))


def _read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(_table_path(data_dir, spec))


def _table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"
