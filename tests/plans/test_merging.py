"""Tests for merging change feeds and upserting exports into the stored employees table."""

from datetime import datetime

import pytest

from rowsieve.employees.schema import CHANGES, REJECTED, STORED
from rowsieve.employees.validation import INVALID_EMAIL
from rowsieve.plans.incremental.merging import (
    apply_changes,
    get_latest_changes,
    upsert_export,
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
    shuffled_rows,
)

CREATED_AT = datetime(2025, 9, 1)


@pytest.fixture
def table(spark, warehouse):
    rows = [
        employee(1, created_at=CREATED_AT),
        employee(2),
        employee(3, created_at=CREATED_AT),
    ]
    return warehouse.table_holding(frame(spark, rows, STORED.schema), STORED)


def merge(spark, table, *changes):
    apply_changes(get_latest_changes(frame(spark, changes, CHANGES.schema)), table)


def test_merge_applies_latest_change_and_is_idempotent(spark, table):
    changes = [
        make_change(2, 1, day=5, city="Later"),
        make_change(1, 1, day=5, city="Tied"),
        make_change(9, 1, day=4, change_type="delete"),
        make_change(3, 2, day=5),
        make_change(4, 3, day=1, change_type="delete"),
        make_change(5, 4, day=5),
        make_change(6, 99, day=1, change_type="delete"),
    ]
    changed_at = datetime(2025, 10, 5)
    for _ in range(2):
        merge(spark, table, *changes)
        assert to_multiset(
            table.read().select("employee_id", "city", "created_at", "updated_at")
        ) == to_multiset(
            [
                (1, "Later", CREATED_AT, changed_at),
                (2, None, None, changed_at),
                (4, None, changed_at, changed_at),
            ]
        )


def test_deleting_all_rows_empties_table(spark, table):
    merge(
        spark,
        table,
        *(
            make_change(employee_id, employee_id, day=1, change_type="delete")
            for employee_id in (1, 2, 3)
        ),
    )
    assert table.read().count() == 0


def test_small_merge_does_not_shuffle_unchanged_rows_or_rewrite_files(spark, table):
    table.replace(frame(spark, map(employee, range(20_000)), STORED.schema))
    files_before = spark.read.parquet(table.location).inputFiles()
    with shuffled_rows(spark) as get_shuffled_row_count:
        merge(
            spark,
            table,
            *(make_change(i, 7 * i, day=1, city="Moved") for i in range(50)),
        )
        assert spark.read.parquet(table.location).inputFiles() == files_before
        assert to_multiset(table.read().select("city")) == {
            ("Moved",): 50,
            (None,): 19_950,
        }
        table.compact()
    assert 0 < get_shuffled_row_count() < 500
    assert to_multiset(spark.read.parquet(table.location).select("city")) == {
        ("Moved",): 50,
        (None,): 19_950,
    }


def test_uncompacted_edits_preserve_created_at_unless_row_is_reinserted(spark, table):
    table.replace(
        frame(
            spark,
            (employee(employee_id, created_at=CREATED_AT) for employee_id in range(20)),
            STORED.schema,
        )
    )
    merge(
        spark,
        table,
        make_change(1, 1, day=1),
        make_change(2, 2, day=1, change_type="delete"),
        make_change(3, 30, day=1),
    )
    merge(
        spark,
        table,
        make_change(4, 1, day=2),
        make_change(5, 2, day=2),
        make_change(6, 30, day=2),
    )
    assert table.edits().count() == 6
    updated_df = (
        table.read()
        .filter("updated_at IS NOT NULL")
        .select("employee_id", "created_at")
    )
    assert to_multiset(updated_df) == to_multiset(
        [(1, CREATED_AT), (2, datetime(2025, 10, 2)), (30, datetime(2025, 10, 1))]
    )


def test_upsert_export_updates_and_inserts_without_deleting(spark, warehouse, table):
    records = [
        record(1, department="hr"),
        record(2, email="x"),
        record(4),
        record(5, employee_id="04", department="b"),
    ]
    quarantine = warehouse.table(REJECTED)
    for _ in range(2):
        upsert_export(make_raw_df(spark, records), table, quarantine, TODAY, NOW)
        assert to_multiset(
            table.read().select("employee_id", "department", "created_at", "updated_at")
        ) == to_multiset(
            [
                (1, "Hr", CREATED_AT, NOW),
                (2, None, None, None),
                (3, None, CREATED_AT, None),
                (4, None, NOW, NOW),
            ]
        )
        assert to_multiset(
            quarantine.read().select("reject_id", "reject_reason")
        ) == to_multiset([(2, INVALID_EMAIL)])


def test_upsert_export_preserves_existing_rejects(spark, warehouse, table):
    existing_rejects_df = frame(
        spark,
        [(40, "2|ana|ito|x|2020-01-01|60000|1990-06-15", INVALID_EMAIL, CREATED_AT)],
        REJECTED.schema,
    )
    quarantine = warehouse.table_holding(existing_rejects_df, REJECTED)
    upsert_export(
        make_raw_df(spark, [record(2, email="x")]), table, quarantine, TODAY, NOW
    )
    assert to_multiset(
        quarantine.read().select("reject_id", "rejected_at")
    ) == to_multiset([(40, CREATED_AT), (42, NOW)])
