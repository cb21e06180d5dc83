"""Capture an export and the loaded tables as a dataset that the named queries can run against."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.employees.schema import FIELDS, STORED
from rowsieve.operators.constraints import breaching_positions
from rowsieve.operators.joins import lookup
from rowsieve.sources import dataset
from rowsieve.sources.csv_files import read_csv, with_arrival_order
from rowsieve.workspace import discarding_snapshots

log = logging.getLogger(__name__)


@discarding_snapshots()
def capture_dataset(
    spark: SparkSession,
    export: str,
    clean: DataFrame,
    rejected: DataFrame,
    data_dir: str,
) -> None:
    """Write a new dataset from a CSV export and the rows of the clean and rejected tables.

    Each file is treated as a separate source system. The queries assume that stored employees satisfy the table
    constraints, so rows that were loaded despite a violation are excluded and their count is logged.
    """
    records = with_arrival_order(read_csv(spark, export, FIELDS), "row_no")
    raw = records.withColumn("source_system", F.substring_index("file_path", "/", -1))
    # Use email as the row key: the duplicate rule makes emails unique even where ids aren't.
    violations = breaching_positions(clean, STORED, "email")
    if violations.rows:
        log.warning(
            "Left out %d stored employees that break a constraint", violations.rows
        )
    stored = lookup(clean, violations, ["email"], spread_by=None, how="left_anti")
    dataset.write_dataset(
        spark,
        data_dir,
        {dataset.RAW: raw, STORED: stored, dataset.REJECT_ARCHIVE: rejected},
    )
