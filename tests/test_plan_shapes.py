"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from rowsieve.catalog import get_named_queries
from rowsieve.employees.validation import validate_records
from rowsieve.sources import dataset
from rowsieve.sources.csv_pieces import collect_file_paths, read_splits
from tests.support import TODAY, get_physical_plan


@pytest.fixture
def plan_of(spark, sample_dataset):
    return lambda name: get_physical_plan(
        get_named_queries()[name](spark, sample_dataset)
    )


def get_shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle exchange."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_validation_shuffles_full_records_once_without_window_or_broadcast(
    spark, sample_dataset
):
    plan = get_physical_plan(
        validate_records(dataset.read_raw_export(spark, sample_dataset), TODAY)
    )
    assert sum("address" in columns for columns in get_shuffled_columns(plan)) == 1
    assert not re.search("Window|Broadcast|Python", plan)


@pytest.mark.parametrize(
    "name", ["quality_flags", "clean_to_department_summary", "displaced_valid_records"]
)
def test_validation_only_string_columns_are_not_shuffled(plan_of, name):
    assert not any(
        "first_name" in columns for columns in get_shuffled_columns(plan_of(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "standardise_records",
        "parse_failures",
        "implausible_dates",
        "inject_text_defects",
        "preview_loaded_rows",
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert get_shuffled_columns(plan_of(name)) == []


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("salary_band_distribution", {"salary"}),
        ("dept_salary_summary", {"department", "salary", "hire_date"}),
        (
            "quality_flags",
            {"row_no", "employee_id", "first_name", "last_name", "email", "hire_date"},
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name)) == columns


def test_review_sample_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 50, Partial", plan_of("sample_rejects_for_review")
    )


def test_large_csv_file_is_scanned_once(spark, tmp_path):
    (tmp_path / "export.csv").write_text("a\n1\n")
    splits_df = read_splits(
        collect_file_paths(spark, str(tmp_path)), small_file_bytes=0
    )
    splits_df.collect()
    assert "ReusedExchange" in get_physical_plan(splits_df)
