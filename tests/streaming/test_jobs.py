"""Tests for streaming jobs across micro-batches, restarts and failures."""

import os
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rowsieve.employees.schema import CHANGES, STORED
from rowsieve.employees.validation import DUPLICATE, INVALID_EMAIL
from rowsieve.sources.dataset import RAW
from rowsieve.sources.partitioned import BatchTable
from rowsieve.streaming import changes, records
from rowsieve.streaming.backfill import backfill
from rowsieve.streaming.runner import (
    STATE_STORE_DEFAULTS,
    StreamRunner,
    read_parquet_stream,
)
from tests.support import (
    NOW,
    TODAY,
    to_multiset,
    make_change,
    employee,
    frame,
    make_raw_df,
    record,
)


@pytest.fixture
def runner(tmp_path):
    return StreamRunner(str(tmp_path / "progress"))


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, inbox, runner):
    """Append rows to the source directory, then run a job from its checkpoint until all input is processed."""

    def append_and_run(job, schema_ddl: str, *rows):
        frame(spark, rows, schema_ddl).write.mode("append").parquet(inbox)
        query = job(spark.readStream.schema(schema_ddl).parquet(inbox), runner)
        query.awaitTermination()
        return query

    return append_and_run


class FailAfterWriteTable:
    """Table wrapper that writes a batch, then raises before the stream can commit it to the checkpoint."""

    def __init__(self, table: BatchTable):
        self.table = table

    def write_batch(self, *args):
        self.table.write_batch(*args)
        raise OSError("crashed")


def test_deduplication_state_survives_restart_and_crash(spark, warehouse, deliver):
    targets = records.set_up_stream_targets(warehouse)
    job = partial(records.start_loading, targets=targets, loaded_at=NOW)
    failing_job = partial(
        job, targets=replace(targets, clean=FailAfterWriteTable(targets.clean))
    )

    deliver(job, RAW.schema, record(1), record(2, email="bad"))
    with pytest.raises(StreamingQueryException, match="crashed"):
        deliver(
            failing_job,
            RAW.schema,
            record(3),
            record(4, employee_id="2"),
            record(5, hire_date="soon"),
        )
    last_query = deliver(
        job, RAW.schema, record(6, email="ANA5@example.com"), record(7)
    )

    assert to_multiset(
        targets.clean.read().select("row_no", "full_name")
    ) == to_multiset((row_no, "Ana Ito") for row_no in (1, 3, 7))
    rejected_df = targets.rejected.read().select("row_no", "reject_reason")
    assert to_multiset(rejected_df) == to_multiset(
        [(2, INVALID_EMAIL), (4, DUPLICATE), (6, DUPLICATE)]
    )
    assert to_multiset(
        targets.undecided.read().select("row_no", "hire_date")
    ) == to_multiset([(5, "soon")])
    assert any(
        name.startswith("rocksdb")
        for name in last_query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_load_resumes_after_backfill_and_rejects_late_duplicate(
    spark, warehouse, deliver, runner, inbox
):
    targets = records.set_up_stream_targets(warehouse)
    job = partial(records.start_loading, targets=targets, loaded_at=NOW)
    backfill(
        make_raw_df(spark, map(record, (10, 11, 12))),
        "row_no",
        job,
        inbox,
        runner,
        deliveries=2,
    )
    deliver(job, RAW.schema, record(1, employee_id="11"), record(2))
    assert to_multiset(
        targets.clean.read().select("row_no", "batch_no")
    ) == to_multiset([(10, 0), (11, 0), (12, 1), (2, 2)])
    assert to_multiset(
        targets.rejected.read().select("row_no", "reject_reason")
    ) == to_multiset([(1, DUPLICATE)])


def test_files_are_ingested_exactly_once_regardless_of_name_or_age(
    spark, warehouse, runner, tmp_path
):
    source_dir = tmp_path / "drop"
    landing_table = BatchTable(warehouse, records.LANDED)
    source_dir.mkdir()
    (source_dir / "north [1] 100%.csv").write_text("email,employee_id\na,1\n")
    with pytest.raises(StreamingQueryException, match="crashed"):
        records.land_files(
            spark, str(source_dir), runner, FailAfterWriteTable(landing_table)
        )
    records.land_files(spark, str(source_dir), runner, landing_table)

    (source_dir / "sent again.csv").write_text("employee_id,email\n1,a\n2,b\n")
    os.utime(source_dir / "sent again.csv", (1, 1))
    for _ in range(2):
        records.land_files(spark, str(source_dir), runner, landing_table)
    assert to_multiset(landing_table.read().select("employee_id", "email")) == {
        ("1", "a"): 2,
        ("2", "b"): 1,
    }


def test_late_record_updates_its_hourly_window(warehouse, deliver):
    updates_table = BatchTable(warehouse, records.HOURLY_QUALITY)
    job = partial(records.start_quality_monitor, updates=updates_table, as_of=TODAY)
    january = datetime(2025, 1, 1, 9)
    december = datetime(2025, 12, 1, 9)
    deliver(
        job,
        RAW.schema,
        record(1, exported_at=january),
        record(2, exported_at=december),
        record(3),
    )
    deliver(
        job, RAW.schema, record(4, exported_at=january.replace(minute=59), email="bad")
    )
    hourly_df = records.current_hourly_quality(updates_table)
    assert to_multiset(hourly_df) == to_multiset(
        [(None, january, 2, 0, 1, 0), (None, december, 1, 0, 0, 0)]
    )


def test_redelivered_changes_are_written_exactly_once(warehouse, deliver):
    on_time_table, late_table = (
        BatchTable(warehouse, CHANGES.extended(name)) for name in ("timely", "late")
    )
    job = partial(changes.start_sorting_out_late, timely=on_time_table, late=late_table)
    on_time_change = make_change(1, 1, day=1)
    late_change = make_change(2, 1, day=1, received_at=datetime(2025, 12, 1))
    deliver(job, CHANGES.schema, on_time_change, on_time_change)
    with pytest.raises(StreamingQueryException, match="crashed"):
        deliver(
            partial(job, timely=FailAfterWriteTable(on_time_table)),
            CHANGES.schema,
            on_time_change,
            late_change,
            make_change(3, 1, day=2),
        )
    deliver(job, CHANGES.schema, late_change, on_time_change)
    assert to_multiset(on_time_table.read().select("change_id")) == to_multiset(
        [(1,), (3,)]
    )
    assert to_multiset(late_table.read().select("change_id")) == to_multiset([(2,)])


def test_report_updates_each_batch_and_stale_changes_do_not_restore_deleted_rows(
    spark, warehouse, deliver
):
    initial_rows = [
        employee(1, department="IT", salary=Decimal(10)),
        employee(2, department="IT", salary=Decimal(21)),
    ]
    employees = warehouse.table_holding(
        frame(spark, initial_rows, STORED.schema), STORED
    )
    report_view = changes.publish_live_report(warehouse, employees)
    job = partial(changes.start_merging, table=employees)
    assert to_multiset(spark.table(report_view)) == to_multiset(
        [("IT", 2, 15.5, 10, 21)]
    )

    deliver(job, CHANGES.schema, make_change(5, 2, day=5, change_type="delete"))
    assert to_multiset(spark.table(report_view)) == to_multiset([("IT", 1, 10, 10, 10)])

    deliver(
        job,
        CHANGES.schema,
        make_change(4, 2, day=4, department="IT"),
        make_change(6, 1, day=6, salary=None),
    )
    assert to_multiset(spark.table(report_view)) == to_multiset(
        [(None, 1, None, None, None)]
    )
    assert to_multiset(employees.read().select("employee_id")) == to_multiset([(1,)])


def test_merging_batch_does_not_rewrite_table(spark, warehouse, deliver):
    employees = warehouse.table_holding(
        frame(spark, map(employee, range(100)), STORED.schema), STORED
    )
    files_before = spark.read.parquet(employees.location).inputFiles()
    report_view = changes.publish_live_report(warehouse, employees)
    deliver(
        partial(changes.start_merging, table=employees),
        CHANGES.schema,
        make_change(1, 7, day=1, department="IT"),
    )
    assert to_multiset(
        spark.table(report_view).select("department", "headcount")
    ) == to_multiset([("IT", 1), (None, 99)])
    assert spark.read.parquet(employees.location).inputFiles() == files_before


def test_backlog_is_split_into_micro_batches(spark, inbox, runner, monkeypatch):
    monkeypatch.setattr("rowsieve.streaming.runner.BATCH_BYTES_PER_PARTITION", 1)
    spark.range(30, numPartitions=3).write.parquet(inbox)
    batch_sizes = []
    stream_df = read_parquet_stream(spark, inbox, "id bigint")
    runner.start(
        stream_df, lambda batch_df, batch_no: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert batch_sizes == [10, 10, 10]


def test_streaming_reject_ids_are_positive_regardless_of_row_number(warehouse, deliver):
    targets = records.set_up_stream_targets(warehouse)
    deliver(
        partial(records.start_loading, targets=targets),
        RAW.schema,
        *(record(row_no, email="") for row_no in (-1, 0, 1))
    )
    assert to_multiset(
        targets.rejected.read().select("row_no", "reject_id")
    ) == to_multiset([(-1, 2**63 - 2), (0, 2**63 - 1), (1, 1)])
