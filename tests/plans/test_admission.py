"""Tests for the table contents produced by each admission policy."""

import pytest

from rowsieve.employees.schema import STAGED, STORED
from rowsieve.plans.staging import admission
from tests.support import NOW, to_multiset, employee, frame


def staged(spark, *batches):
    """Build a staging DataFrame from one list of employees per batch, assigning stage IDs in input order."""
    rows = [
        row | {"batch_id": batch_id}
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    return frame(
        spark,
        [row | {"stage_id": stage_id} for stage_id, row in enumerate(rows)],
        STAGED.schema,
    )


def ids(table) -> list[int]:
    return sorted(row.employee_id for row in table.read().collect())


@pytest.fixture
def target(spark, warehouse):
    table = warehouse.table(STORED)
    table.replace(frame(spark, [employee(100)], STORED.schema))
    return table


def test_single_invalid_row_aborts_reload_and_reports_violations(spark, target):
    result = admission.reload_if_valid(
        staged(spark, [employee(1), employee(2, state="CAL", email=None)]), target, NOW
    )
    assert (result.loaded, result.offered_rows, result.breaching_rows) == (False, 2, 1)
    assert result.breaches == {("length", "state"): 1, ("not_null", "email"): 1}
    assert ids(target) == [100]


def test_valid_rows_overwrite_table_with_defaults_applied(spark, target):
    assert admission.reload_if_valid(
        staged(spark, [employee(1, state="CA  ", last_name="")]), target, NOW
    ).loaded
    assert to_multiset(
        target.read().select("employee_id", "status", "updated_at")
    ) == to_multiset([(1, "Active", NOW)])


def test_invalid_rows_are_quarantined_intact_and_count_in_uniqueness_checks(
    spark, either_join, warehouse, target
):
    staged_df = staged(spark, [employee(1, hire_date=None), employee(1), employee(2)])
    quarantine = warehouse.table(admission.CONSTRAINT_VIOLATIONS)
    admission.reload_sound_rows(staged_df, target, quarantine, NOW)
    assert ids(target) == [2]
    assert to_multiset(quarantine.read().drop("breaches")) == to_multiset(
        staged_df.filter("employee_id = 1")
    )


def test_batches_are_accepted_or_rejected_independently(
    spark, either_join, warehouse, target
):
    staged_df = staged(
        spark,
        [employee(1), employee(2)],
        [employee(1)],
        [employee(3), employee(4), employee(4)],
    )
    rejected = warehouse.table(admission.REFUSED)
    admission.reload_valid_batches(staged_df, target, rejected, NOW)
    assert (ids(target), ids(rejected)) == ([1, 1, 2], [3, 4, 4])


def test_append_inserts_only_new_rows_and_is_idempotent(spark, either_join, target):
    incoming = [
        employee(1),
        employee(1),
        employee(2, email=" ANA100@example.com"),
        employee(3, email=None),
        employee(3),
    ]
    first_run_df = admission.append_new(staged(spark, incoming), target, NOW)
    second_run_df = admission.append_new(staged(spark, incoming), target, NOW)
    outcomes = [row.outcome for row in first_run_df.orderBy("stage_id").collect()]
    assert outcomes == [
        "inserted",
        "repeated",
        "already_stored",
        "incomplete",
        "repeated",
    ]
    assert second_run_df.filter("outcome = 'inserted'").count() == 0
    assert ids(target) == [1, 100]
