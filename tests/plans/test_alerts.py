"""Tests for quarantining exports that fail the quality gate. The records and their errors are synthetic."""

from datetime import date, datetime

from rowsieve.plans.quality.alerts import apply_quality_gate
from rowsieve.sources.dataset import RAW
from tests.support import TODAY, to_multiset, make_raw_df, record


def export(day: int, row_count: int, invalid_count: int) -> list[dict]:
    """Build a daily export. Employees recur across days but are not duplicates, as each export is checked separately."""
    records = (
        record(i, **({"email": f"bad{i}"} if i < invalid_count else {}))
        for i in range(row_count)
    )
    return [
        row | {"row_no": 100 * day + i, "exported_at": datetime(2025, 11, day)}
        for i, row in enumerate(records)
    ]


def test_quarantines_only_large_exports_with_error_rate_far_above_historical_median(
    spark, warehouse
):
    exports = [
        export(1, 10, 1),
        export(2, 20, 20),
        export(3, 10, 0),
        export(4, 20, 7),
        export(5, 19, 19),
    ]
    raw_df = make_raw_df(spark, [row for rows in exports for row in rows])
    passed, quarantine = (
        warehouse.table(RAW.extended(name)) for name in ("passed", "held_back")
    )
    assert to_multiset(
        apply_quality_gate(raw_df, passed, quarantine, TODAY).drop("source_system")
    ) == to_multiset(
        [
            (date(2025, 11, 1), 10, 1, 10, None, False),
            (date(2025, 11, 2), 20, 20, 100, None, False),
            (date(2025, 11, 3), 10, 0, 0, None, False),
            (date(2025, 11, 4), 20, 7, 35, 10, True),
            (date(2025, 11, 5), 19, 19, 100, 10, False),
        ]
    )
    assert to_multiset(quarantine.read()) == to_multiset(make_raw_df(spark, exports[3]))
    assert to_multiset(passed.read()) + to_multiset(quarantine.read()) == to_multiset(
        raw_df
    )
