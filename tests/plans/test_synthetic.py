"""Tests for synthetic dirty-data generation: each defect matches its label and occurs at the expected rate."""

import math
import re
from collections import Counter
from datetime import date
from itertools import pairwise
from statistics import correlation, median

import pytest
from pyspark.sql import functions as F

from rowsieve.employees.schema import FIELDS
from rowsieve.employees.validation import (
    DUPLICATE,
    FUTURE_HIRE,
    INVALID_EMAIL,
    validate_records,
)
from rowsieve.operators.rules import CLEAN
from rowsieve.plans.synthetic import queries
from rowsieve.plans.synthetic.generator import (
    dirty_export,
    generate_employees,
    generate_ids,
)
from rowsieve.sources import dataset
from tests.support import TODAY, to_multiset


def collect_by_key(df, key: str = "employee_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def approx_count(expected: float):
    return pytest.approx(expected, abs=4 * math.sqrt(expected) + 2)


@pytest.fixture(params=["sample_dataset", "awkward_dataset"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stored(spark, data_dir):
    return collect_by_key(
        dataset.read_stored_employees(spark, data_dir).select(*FIELDS)
    )


def test_nulls_are_injected_independently_at_expected_rates(spark, data_dir, stored):
    dirty_rows = collect_by_key(queries.inject_nulls(spark, data_dir))
    assert dirty_rows.keys() == stored.keys()
    rates = {
        "email": 0,
        "salary": 0.02,
        "department": 0.03,
        "birth_date": 0.03,
        "address": 0.05,
        "manager_id": 0.10,
    }
    nulled_ids = {}
    for column, rate in (
        rates | dict.fromkeys(["job_title", "city", "state", "zip_code"], 0.04)
    ).items():
        nulled_ids[column] = {
            key for key, row in stored.items() if dirty_rows[key][column] != row[column]
        }
        assert all(dirty_rows[key][column] is None for key in nulled_ids[column])
        assert len(nulled_ids[column]) == approx_count(
            rate * sum(row[column] is not None for row in stored.values())
        )
    assert not nulled_ids["email"]
    assert len(nulled_ids["city"] & nulled_ids["state"]) == approx_count(
        len(nulled_ids["city"]) * len(nulled_ids["state"]) / len(stored)
    )


def test_text_defects_match_their_labels(spark, data_dir, stored):
    dirty_rows = collect_by_key(queries.inject_text_defects(spark, data_dir))
    assert dirty_rows.keys() == stored.keys()
    for key, row in dirty_rows.items():
        name, email, salary, hire_date = (
            stored[key][field]
            for field in ("first_name", "email", "salary", "hire_date")
        )
        assert (
            row["first_name"]
            == {"upper": name.upper(), "lower": name.lower(), "kept": name}[
                row["name_form"]
            ]
        )
        email_variants = {
            "no_at": email.replace("@", ""),
            "double_at": email.replace("@", "@@"),
            "kept": email,
        }
        assert (
            row["email"]
            == (email_variants | {"no_domain": "".join(email.partition("@")[:2])})[
                row["email_form"]
            ]
        )
        salary_format = {
            "plain": "{:.2f}",
            "dollar": "${:.2f}",
            "comma": "{:,.2f}",
            "both": "${:,.2f}",
        }[row["salary_form"]]
        assert row["salary"] == (
            None if salary is None else salary_format.format(salary)
        )
        output_date = date.fromisoformat(row["hire_date"])
        assert (
            output_date == hire_date
            if row["hire_form"] == "kept"
            else 30 <= (output_date - TODAY).days <= 730
        )


def test_text_defects_occur_at_expected_rates(spark, sample_dataset):
    rows = queries.inject_text_defects(spark, sample_dataset).collect()
    rates = {
        "name_form": {"upper": 0.15, "lower": 0.1275, "kept": 0.7225},
        "email_form": {
            "no_at": 1 / 6,
            "no_domain": 1 / 6,
            "double_at": 1 / 6,
            "kept": 0.5,
        },
        "salary_form": dict.fromkeys(["plain", "dollar", "comma", "both"], 0.25),
        "hire_form": {"future": 0.05, "kept": 0.95},
    }
    for column, label_rates in rates.items():
        expected = {
            label: approx_count(rate * len(rows)) for label, rate in label_rates.items()
        }
        assert Counter(row[column] for row in rows) == expected


def test_duplicates_are_sampled_across_table_and_differ_only_in_salary(
    spark, data_dir, stored
):
    result_df = queries.inject_duplicates(spark, data_dir)
    duplicates = collect_by_key(result_df.filter("is_copy").drop("is_copy"))
    assert collect_by_key(result_df.filter("NOT is_copy").drop("is_copy")) == stored
    assert result_df.count() - len(stored) == len(duplicates) == len(stored) // 24
    for key, duplicate in duplicates.items():
        assert duplicate == stored[key] | {"salary": duplicate["salary"]}
        assert duplicate["salary"] in range(30_000, 150_001)
    assert sum(key < median(stored) for key in duplicates) == approx_count(
        len(duplicates) / 2
    )


def test_shuffle_rows_preserves_records_and_randomises_order(spark, data_dir):
    shuffled_df = queries.shuffle_rows(spark, data_dir)
    columns = ["row_no", "employee_id", "email"]
    assert to_multiset(shuffled_df.select(columns)) == to_multiset(
        dataset.read_raw_export(spark, data_dir).select(columns)
    )
    positions = [row.new_position for row in shuffled_df.orderBy("row_no").collect()]
    assert sorted(positions) == list(range(1, len(positions) + 1))
    assert abs(correlation(positions, sorted(positions))) < 4 / math.sqrt(
        len(positions)
    )
    assert sum(abs(a - b) == 1 for a, b in pairwise(positions)) < 12


@pytest.mark.parametrize(
    "query",
    [queries.inject_nulls, queries.inject_duplicates, queries.generate_dirty_export],
)
def test_different_seed_produces_different_rows(spark, sample_dataset, query):
    assert to_multiset(query(spark, sample_dataset)) != to_multiset(
        query(spark, sample_dataset, seed=1)
    )


def test_generated_employees_pass_validation(spark):
    generated_df = generate_employees(generate_ids(spark, 3_000), TODAY)
    raw_df = generated_df.select(
        F.col("employee_id").alias("row_no"),
        *(F.col(name).cast("string") for name in FIELDS),
    )
    assert to_multiset(validate_records(raw_df, TODAY).select("outcome")) == {
        (CLEAN,): 3_000
    }


def test_generated_values_cover_expected_ranges(spark):
    generated = (
        generate_employees(generate_ids(spark, 20_000), TODAY).toArrow().to_pydict()
    )
    assert sorted(generated["employee_id"]) == list(range(1_001, 21_001))
    assert set(generated["manager_id"]) == set(range(2_001, 2_051))
    ranges = {
        "salary": (30_000, 150_000),
        "hire_date": (date(2000, 1, 1), date(2026, 1, 1)),
        "birth_date": (date(1960, 1, 1), date(2002, 12, 31)),
    }
    for column, (low, high) in ranges.items():
        margin = (high - low) / 500
        assert low <= min(generated[column]) < low + margin
        assert high - margin < max(generated[column]) <= high
    assert Counter(map(str.lower, generated["status"])) == {
        "active": approx_count(12_000),
        "inactive": approx_count(8_000),
    }


def test_generated_salaries_are_integers_in_four_formats(spark):
    salaries = (
        dirty_export(generate_employees(generate_ids(spark, 1_000), TODAY), TODAY)
        .select("salary")
        .dropna()
        .collect()
    )
    formats = {re.sub(r"\d+", "9", salary) for (salary,) in salaries}
    assert formats == {"9", "$9", "9,9", "$9,9"}


def test_validation_detects_defects_in_generated_export(spark):
    export_df = dirty_export(
        generate_employees(generate_ids(spark, 12_000), TODAY), TODAY
    )
    outcome_counts = dict(
        validate_records(export_df, TODAY).groupBy("outcome").count().collect()
    )
    assert outcome_counts == {
        DUPLICATE: 500,
        INVALID_EMAIL: approx_count(6_000),
        FUTURE_HIRE: approx_count(300),
        CLEAN: approx_count(5_700),
    }
