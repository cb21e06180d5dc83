"""Tests for named queries, using small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rowsieve.catalog import get_named_queries
from tests.support import to_multiset, make_change, employee, record, write_dataset

MISSING = "Missing critical field"
DUPLICATE = "Duplicate employee_id or email"
FUTURE = "Future hire date"
JANUARY = {day: date(2025, 1, day) for day in (1, 8, 15)}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_named_queries()[name](
        spark, write_dataset(tmp_path, **tables)
    )


def records(column: str, *values) -> list[dict]:
    return [
        record(row_no, **{column: value})
        for row_no, value in enumerate(values, start=1)
    ]


def make_reject_rows(*rows) -> list[tuple]:
    """Build reject rows from (raw text, reason, day of January 2025) tuples, with IDs starting at 1."""
    return [
        (reject_id, text, reason, day and datetime(2025, 1, day))
        for reject_id, (text, reason, day) in enumerate(rows, start=1)
    ]


def test_column_profile(run):
    profile_df = run(
        "column_profile",
        employees_raw=records(
            "city", "Oslo", "Bern", " Bern", "Oslo", "Bern", " ", None
        ),
    )
    assert profile_df.count() == 15
    assert to_multiset(
        profile_df.filter("column_name IN ('city', 'state')")
    ) == to_multiset(
        [("city", 1, 1, 1, 4, 5, "Bern", 2), ("state", 7, 0, 0, 0, None, None, 0)]
    )


def test_value_shape_profile(run):
    shapes_df = run(
        "value_shape_profile",
        employees_raw=records("salary", "$75,000", "n/a", "$10,500", "", None),
    )
    assert to_multiset(
        shapes_df.filter("column_name = 'salary'").drop("column_name")
    ) == to_multiset([("$99,999", 2, "$75,000"), ("A/A", 1, "n/a"), ("", 1, "")])


def test_category_variants(run):
    variants_df = run(
        "category_variants",
        employees_raw=records("status", "on leave", " ON LEAVE", "on leave", None),
    )
    assert to_multiset(variants_df) == to_multiset(
        [
            ("status", "on leave", "On Leave", 2, Decimal("66.67")),
            ("status", " ON LEAVE", "On Leave", 1, Decimal("33.33")),
        ]
    )


def test_export_drift(run):
    stored = [employee(1, state="CA"), employee(2, state="TX")]
    drift_df = run(
        "export_drift",
        employees_raw=records("state", "ca", " CA", "CA", "NY"),
        employees_stored=stored,
    )
    no_drift_rows = [
        (column, 0, 0, 0) for column in ("department", "job_title", "status")
    ]
    assert to_multiset(drift_df) == to_multiset([("state", 0.5, 1, 1), *no_drift_rows])


def test_daily_headcount(run):
    stored = [
        employee(1, department="IT", salary=Decimal(10)),
        employee(2, department="IT", salary=Decimal(20)),
    ]
    changes = [
        make_change(1, 1, day=2, department="HR", salary=None),
        make_change(2, 2, day=4, change_type="delete"),
    ]
    start_date = date(2025, 10, 1)
    it_rows = [
        (start_date, "IT", 2, 30),
        (date(2025, 10, 2), "IT", 1, 20),
        (date(2025, 10, 3), "IT", 1, 20),
    ]
    hr_rows = [(start_date + timedelta(days), "HR", 1, 0) for days in range(1, 92)]
    assert to_multiset(
        run("daily_headcount", employees_stored=stored, employee_changes=changes)
    ) == to_multiset(it_rows + hr_rows)


def test_reload_diff(run):
    raw = [
        record(1, department=" it"),
        record(2, salary="$61,000"),
        record(3, email="bad"),
        record(4),
    ]
    stored = [employee(1, department="IT"), employee(2), employee(3)]
    assert to_multiset(
        run("reload_diff", employees_raw=raw, employees_stored=stored)
    ) == to_multiset(
        [
            (1, "unchanged", 60_000, 60_000),
            (2, "changed", 60_000, 61_000),
            (3, "removed", 60_000, None),
            (4, "added", None, 60_000),
        ]
    )


def test_headcount_cube(run):
    stored = [
        employee(1, department="IT", salary=Decimal("0.01")),
        employee(2, salary=Decimal("0.02")),
    ]
    aggregates = [
        ("IT", False, 1, "0.01", "0.01"),
        (None, False, 1, "0.02", "0.02"),
        (None, True, 2, "0.03", "0.02"),
    ]
    assert to_multiset(run("headcount_cube", employees_stored=stored)) == to_multiset(
        (
            department,
            band,
            None,
            all_departments,
            band is None,
            all_statuses,
            headcount,
            Decimal(total),
            Decimal(mean),
        )
        for department, all_departments, headcount, total, mean in aggregates
        for band in ("Junior", None)
        for all_statuses in (False, True)
    )


def test_hires_by_month(run):
    hires = [
        (date(2020, 1, 31), "Active"),
        (date(2020, 1, 1), "active"),
        (date(2020, 3, 5), None),
    ]
    stored = [
        employee(employee_id, hire_date=hire_date, status=status)
        for employee_id, (hire_date, status) in enumerate(hires)
    ]
    assert to_multiset(run("hires_by_month", employees_stored=stored)) == to_multiset(
        [(None, date(2020, 1, 1), 2, 1, 2), (None, date(2020, 3, 1), 1, 0, 3)]
    )


def test_manager_spans(run):
    stored = [
        employee(1, manager_id=1, status="Active"),
        employee(2, manager_id=1),
        employee(3, manager_id=9),
    ]
    assert to_multiset(
        run("manager_spans", employees_stored=[*stored, employee(4)])
    ) == to_multiset([(1, 2, True, "Active", True), (9, 1, False, None, False)])


def test_reject_trend(run):
    archive = make_reject_rows(
        ("a", MISSING, 1),
        ("b", MISSING, 1),
        ("c", FUTURE, 1),
        ("d", FUTURE, 15),
        ("e", None, 8),
    )
    assert to_multiset(run("reject_trend", reject_archive=archive)) == to_multiset(
        [
            (JANUARY[1], MISSING, 2, Decimal("66.67"), None),
            (JANUARY[1], FUTURE, 1, Decimal("33.33"), None),
            (JANUARY[15], MISSING, 0, 0, -2),
            (JANUARY[15], FUTURE, 1, 100, 0),
        ]
    )


def test_recurring_rejects(run):
    archive = make_reject_rows(
        ("a", MISSING, 8),
        ("a", MISSING, 1),
        ("a", DUPLICATE, 8),
        ("b", FUTURE, 1),
        ("b", FUTURE, 1),
    )
    assert to_multiset(run("recurring_rejects", reject_archive=archive)) == to_multiset(
        [(1, "a", 2, 3, JANUARY[1], JANUARY[8], DUPLICATE)]
    )


def test_replay_matured_rejects(run):
    suffixes = {
        "1": "ANA1@example.com|2030-01-01",
        "2": "b|2026-01-01",
        "3": "c|2026-01-02",
        "4": "d|soon",
        "5": "e",
    }
    archive = make_reject_rows(
        ("2|a|b|b|2031-01-01", FUTURE, 1),
        *(
            (f"{employee_id}|a|b|{suffix}", FUTURE, 1)
            for employee_id, suffix in suffixes.items()
        ),
    )
    assert to_multiset(
        run(
            "replay_matured_rejects",
            reject_archive=archive,
            employees_stored=[employee(1)],
        )
    ) == to_multiset(
        [
            ("1", 2, "ana1@example.com", date(2030, 1, 1), "loaded"),
            ("2", 3, "b", date(2026, 1, 1), "due"),
            ("3", 4, "c", date(2026, 1, 2), "waiting"),
            ("4", 5, "d", None, "unreadable"),
        ]
    )


def test_unresolved_rejects(run):
    archive = make_reject_rows(
        ("1|ana|ito|ana@|2020-01-01", DUPLICATE, 1),
        ("2|ben|ito|ben@x.test|2030-01-01", FUTURE, 1),
        ("02|ito|ben@x.test|2020-01-01", MISSING, 8),
        ("3|cy|ito|2020-01-01|Clerk|IT", MISSING, 1),
        ("75000|2001|Active", MISSING, 1),
        ("75000|2001|1980-01-01|Active", MISSING, 1),
    )
    assert to_multiset(
        run(
            "unresolved_rejects", reject_archive=archive, employees_stored=[employee(1)]
        )
    ) == to_multiset(
        [(2, 2, datetime(2025, 1, 8), MISSING), (3, 1, datetime(2025, 1, 1), MISSING)]
    )


def test_duplicate_conflicts(run):
    shared_keys = {"employee_id": "7", "email": "a@x.test"}
    raw = [
        record(1, city="Ayr", **shared_keys),
        record(2, city=" AYR", salary="$60,000", **shared_keys),
        record(3, city="", **shared_keys),
    ]
    assert to_multiset(run("duplicate_conflicts", employees_raw=raw)) == to_multiset(
        [("7", "salary", 2, 3)]
    )


def test_merge_duplicate_records(run):
    raw = [
        record(row_no, employee_id="7", city=city)
        for row_no, city in [(5, "Bern"), (3, " "), (4, " oslo")]
    ]
    merged_df = run(
        "merge_duplicate_records", employees_raw=[*raw, record(6, employee_id=" ")]
    )
    assert to_multiset(
        merged_df.select(
            "employee_id", "email", "city", "state", "records", "first_row_no"
        )
    ) == to_multiset([("7", "ana3@example.com", " oslo", None, 3, 3)])


def test_displaced_valid_records(run):
    raw = [
        record(1, hire_date=None),
        record(2, employee_id="1"),
        record(3, employee_id="1"),
        record(4),
        record(5, employee_id="4"),
        record(6, email="ANA4@example.com"),
    ]
    assert to_multiset(
        run("displaced_valid_records", employees_raw=raw)
    ) == to_multiset([("1", 2, 2, "id"), ("6", 6, 1, "email")])


def test_typed_id_collisions(run):
    raw = records("employee_id", "8", "8", "07", "7 ", "7.9", "07", "E7")
    assert to_multiset(run("typed_id_collisions", employees_raw=raw)) == to_multiset(
        [(7, 3, 4, 3)]
    )


def test_resent_files(run):
    contents = [
        "a,b\n",
        'a,b\n1,"2\n"\n3,4\n',
        "a,b\n",
        "a,b\n1,2\n",
        'a,b\n1,"2\n"\n3,4\n',
        "",
        "",
    ]
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents, start=1)
    ]
    assert to_multiset(run("resent_files", export_files=files)) == to_multiset(
        [(5, 2, 2)]
    )


def test_merge_email_conflicts(run):
    changes = [
        make_change(1, 2, day=1, email="ana1@example.com"),
        make_change(2, 5, day=1, email="ana3@example.com"),
        make_change(3, 3, day=2, change_type="delete"),
    ]
    conflicts_df = run(
        "merge_email_conflicts",
        employees_stored=map(employee, (1, 2, 3)),
        employee_changes=changes,
    )
    assert to_multiset(
        conflicts_df.select("employee_id", "email", "is_new", "holders")
    ) == to_multiset(
        [(1, "ana1@example.com", False, 2), (2, "ana1@example.com", True, 2)]
    )


def test_change_effects(run):
    update = make_change(4, 1, day=2, city="Oslo", salary=None)
    changes = [
        *(
            make_change(9, 1, day=1),
            update,
            update,
            make_change(5, 1, day=2, change_type="delete"),
        ),
        *(
            make_change(2, 1, day=3, change_type="delete"),
            make_change(1, 1, day=4),
            make_change(7, 2, day=1),
        ),
    ]
    assert to_multiset(
        run(
            "change_effects",
            employees_stored=[employee(1), employee(3)],
            employee_changes=changes,
        )
    ) == to_multiset(
        [
            (9, 1, "nothing", None),
            (4, 1, "update", "salary,city"),
            (5, 1, "delete", None),
            (2, 1, "delete_unknown", None),
            (1, 1, "insert", None),
            (7, 2, "insert", None),
        ]
    )


def test_stale_export_records(run):
    changes = [
        *[make_change(1, 7, day=2, department="IT")] * 2,
        make_change(2, 7, day=4, change_type="delete"),
        make_change(3, 8, 1),
    ]
    exports = [
        ("7", 1, "IT"),
        ("07", 2, " it"),
        ("7", 3, "HR"),
        ("7", 4, "IT"),
        ("8", 9, ""),
        ("9", 9, "IT"),
    ]
    raw = [
        record(
            row_no,
            employee_id=employee_id,
            exported_at=datetime(2025, 10, day),
            department=department,
        )
        for row_no, (employee_id, day, department) in enumerate(exports, start=1)
    ]
    assert to_multiset(
        run(
            "stale_export_records",
            employees_raw=[*raw, record(7)],
            employee_changes=changes,
        )
    ) == to_multiset(
        [
            (1, 7, "overtaken", None, 2),
            (2, 7, "overtaken", 1, 1),
            (3, 7, "outdated", 1, 1),
            (4, 7, "deleted", 2, 0),
        ]
    )
