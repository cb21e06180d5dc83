"""Streaming jobs for export records: CSV ingestion, loading and data quality monitoring."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsieve.employees import schema
from rowsieve.employees.cleaning import ready_to_write
from rowsieve.employees.validation import (
    counts_by_reason,
    dedup_keys,
    validate_row_level_rules,
    reject_rules,
)
from rowsieve.operators.changes import latest_per_key
from rowsieve.operators.rules import apply_rules
from rowsieve.settings import listing_defaults, using_defaults
from rowsieve.sources.csv_files import stream_file_paths, read_listed_files
from rowsieve.sources.export_archive import extract_file_id
from rowsieve.sources.partitioned import BatchTable
from rowsieve.sources.warehouse import Warehouse
from rowsieve.spec import Field, TableSpec
from rowsieve.streaming.repeats import flag_duplicates_in_batch, with_first_positions
from rowsieve.streaming.runner import StreamRunner

LANDED = TableSpec(
    "employees_landed",
    (
        Field("file_path", "string"),
        Field("file_id", "bigint"),
        Field("record_no", "bigint"),
        *schema.TEXT_FIELDS,
    ),
)
HOURLY_DEFECTS = ("missing", "bad_email", "future")
HOURLY_QUALITY = TableSpec(
    "hourly_quality_updates",
    (
        Field("source_system", "string"),
        Field("window_start", "timestamp_ntz"),
        *(Field(name, "bigint") for name in ("records", *HOURLY_DEFECTS)),
    ),
)


@dataclass(frozen=True)
class StreamTargets:
    """The target tables that the streaming load appends to. Each retains the source ``row_no``."""

    clean: BatchTable
    rejected: BatchTable
    undecided: BatchTable


def set_up_stream_targets(warehouse: Warehouse) -> StreamTargets:
    """Open the target tables for the streaming load, creating them if they do not exist."""
    return StreamTargets(
        BatchTable(warehouse, schema.CLEAN.extended("streamed_clean", schema.ROW_NO)),
        BatchTable(
            warehouse, schema.REJECTED.extended("streamed_rejected", schema.ROW_NO)
        ),
        BatchTable(warehouse, schema.UNDECIDED.extended("streamed_undecided")),
    )


def land_files(
    spark: SparkSession, input_dir: str, runner: StreamRunner, landing_table: BatchTable
) -> None:
    """Ingest each CSV file that arrives under ``input_dir`` into a ``LANDED`` table exactly once.

    Blocks until the streaming query terminates.
    """

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        records_df = read_listed_files(files_df, schema.FIELDS)
        landing_table.write_batch(
            records_df.withColumn("file_id", extract_file_id("file_path")), batch_id
        )

    with using_defaults(spark, listing_defaults(spark)):
        runner.start(
            stream_file_paths(spark, input_dir), ingest_batch
        ).awaitTermination()


def start_loading(
    raw: DataFrame,
    runner: StreamRunner,
    targets: StreamTargets,
    loaded_at: datetime | None = None,
) -> StreamingQuery:
    """Validate and load raw records as they arrive, deduplicating ids and emails across batches.

    If ``row_no`` increases across batches, the outcomes match a single batch load of all the records. Each batch is
    validated as of its processing date, unless ``loaded_at`` overrides the load timestamp.
    """
    keys, row_no = dedup_keys(), F.col("row_no")
    # Row numbers below 1 count down from the maximum bigint, keeping ids positive and unique across batches.
    reject_id = F.when(row_no > 0, row_no).otherwise(row_no + (2**63 - 1))

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        now = loaded_at or datetime.now()
        validated_df = apply_rules(
            flag_duplicates_in_batch(batch_df, "row_no", list(keys)),
            reject_rules(now.date()),
        )
        with ready_to_write(validated_df, now.date()) as outputs:
            targets.clean.write_batch(outputs.clean, batch_id, now)
            targets.rejected.write_batch(
                outputs.rejected.withColumn("reject_id", reject_id), batch_id, now
            )
            targets.undecided.write_batch(outputs.undecided, batch_id)

    return runner.start(with_first_positions(raw, "row_no", keys), load_batch)


def start_quality_monitor(
    raw: DataFrame, runner: StreamRunner, updates: BatchTable, as_of: date
) -> StreamingQuery:
    """Count records and validation failures per source and hourly export window, writing updated windows each batch."""
    failure_counts = counts_by_reason()
    hourly_df = (
        validate_row_level_rules(raw, as_of)
        .groupBy("source_system", F.window("exported_at", "1 hour"))
        .agg(
            F.count("*").alias("records"),
            *(failure_counts[name].alias(name) for name in HOURLY_DEFECTS)
        )
    )
    return runner.start(
        hourly_df.withColumn("window_start", F.col("window.start")), updates.write_batch
    )


def current_hourly_quality(updates: BatchTable) -> DataFrame:
    """Return the latest counts for each source and hourly window in an ``HOURLY_QUALITY`` table."""
    return latest_per_key(
        updates.read(), ["source_system", "window_start"], ["batch_no"]
    ).drop("batch_no")
