"""Tests for report behaviour not covered by the SQL parity tests: row order, views and error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from rowsieve.catalog import get_named_queries
from rowsieve.employees.cleaning import enrich
from rowsieve.employees.schema import REJECTED, TYPED
from rowsieve.plans.loading.queries import refresh_derived_columns
from rowsieve.plans.quality.queries import approx_distinct_keys
from rowsieve.plans.reports import queries
from rowsieve.plans.reports.verification import verify_tables
from rowsieve.sql_files import read_sql
from tests.support import TODAY, to_multiset, employee, frame, run_sql, write_dataset


@pytest.fixture(params=["sample_dataset", "awkward_dataset"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name", ["dept_salary_summary", "salary_band_distribution", "reject_breakdown"]
)
def test_report_row_order_matches_sql(spark, data_dir, name):
    assert (
        get_named_queries()[name](spark, data_dir).toArrow().to_pylist()
        == run_sql(read_sql(name), data_dir).to_pylist()
    )


def test_report_replaces_existing_view(spark, sample_dataset, empty_dataset):
    report_df = queries.dept_salary_summary(spark, sample_dataset)
    assert to_multiset(spark.sql("SELECT * FROM dept_salary_summary")) == to_multiset(
        report_df
    )
    queries.dept_salary_summary(spark, empty_dataset)
    assert spark.table("dept_salary_summary").count() == 0 < report_df.count()


def test_verification_registers_report_and_sample_views(spark, sample_dataset):
    queries.verify_loaded_data(spark, sample_dataset)
    view_queries = {
        "reject_breakdown": "reject_breakdown",
        "salary_bands": "salary_band_distribution",
        "departments": "dept_salary_summary",
        "sample": "preview_loaded_rows",
    }
    for view_suffix, query_name in view_queries.items():
        assert to_multiset(spark.table(f"verification_{view_suffix}")) == to_multiset(
            run_sql(read_sql(query_name), sample_dataset)
        )


def test_verification_detects_injected_defects_and_rounds_avg_age_half_up(spark):
    birth_date_age_40 = date(1985, 6, 1)
    birth_date_age_41 = date(1984, 6, 1)
    rows = [
        employee(1, birth_date=birth_date_age_40),
        employee(1, birth_date=birth_date_age_41),
        employee(2, hire_date=date(2026, 1, 2)),
    ]
    clean_df = enrich(frame(spark, rows, TYPED.schema), TODAY)
    verification = verify_tables(clean_df, frame(spark, [], REJECTED.schema), TODAY)
    summary = verification.summary.first()
    assert (summary.future_hires, summary.repeated_ids, summary.avg_age) == (1, 1, 41)
    assert to_multiset(verification.repeated_ids) == to_multiset([(1, 2)])


def test_derived_columns_use_as_of_date(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, employees_stored=[employee(1, birth_date=date(1990, 6, 15))]
    )
    refreshed = refresh_derived_columns(spark, data_dir, date(2030, 7, 1)).first()
    assert (refreshed.age, refreshed.tenure_years) == (40, 10.5)


def test_approx_salary_quantiles_are_within_rank_tolerance(spark, data_dir):
    salaries_sql = "SELECT department, list(salary ORDER BY salary) FROM employees_stored WHERE salary NOT NULL GROUP BY ALL"
    salaries_by_dept = dict(zip(*run_sql(salaries_sql, data_dir).to_pydict().values()))
    estimates = queries.approx_salary_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        (name, pct) for name in salaries_by_dept for pct in queries.PERCENTILES
    )
    for department, pct, count, estimate in estimates:
        salaries = salaries_by_dept[department]
        target_rank = count * pct / 100
        tolerance = 0.001 * count + 1
        assert count == len(salaries)
        assert estimate in salaries
        assert (
            bisect_left(salaries, estimate) + 1 - tolerance
            <= target_rank
            <= bisect_right(salaries, estimate) + tolerance
        )


def test_approx_distinct_keys_are_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        """SELECT source_system, count(*), count(DISTINCT employee_id) FILTER (trim(employee_id, ' ') <> ''),
                  count(DISTINCT nullif(lower(trim(email, ' ')), ''))
           FROM employees_raw GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        source: counts
        for source, *counts in approx_distinct_keys(spark, data_dir).collect()
    }
    assert estimates == {
        source: [
            record_count,
            pytest.approx(id_count, rel=0.03, abs=1),
            pytest.approx(email_count, rel=0.03, abs=1),
        ]
        for source, record_count, id_count, email_count in to_multiset(exact_counts)
    }
