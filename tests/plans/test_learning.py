"""Tests that evaluate the models on held-out rows. The perturbed and corrupted rows are synthetic."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from statistics import fmean, median

import pytest

from rowsieve.employees.schema import STORED
from rowsieve.plans.learning import queries
from rowsieve.plans.learning.anomalies import rank_anomalies
from rowsieve.plans.learning.linkage import link_records
from rowsieve.settings import overriding
from rowsieve.sources import dataset
from tests.support import (
    NO_BROADCASTS,
    to_raw_fields,
    to_multiset,
    employee,
    frame,
    make_raw_df,
    shuffled_rows,
    write_dataset,
)


@pytest.fixture(scope="module")
def staff(spark, sample_dataset) -> list[dict]:
    return (
        dataset.read_stored_employees(spark, sample_dataset)
        .orderBy("employee_id")
        .toArrow()
        .to_pylist()
    )


def predict_baseline_by_title(staff, column, agg_func) -> dict[int, object]:
    """Return a baseline prediction for each held-out employee by aggregating training values for their job title."""
    values_by_title = defaultdict(list)
    for row in staff:
        if row["employee_id"] % 5 and row[column] is not None:
            for title in {
                None,
                row["job_title"] and row["job_title"].strip(" ").lower(),
            }:
                values_by_title[title].append(row[column])
    predictions = {title: agg_func(values) for title, values in values_by_title.items()}
    held_out = [
        row for row in staff if row["employee_id"] % 5 == 0 and row[column] is not None
    ]
    return {
        row["employee_id"]: predictions.get(
            (row["job_title"] or "").strip(" ").lower(), predictions[None]
        )
        for row in held_out
    }


def test_salary_imputation_outperforms_median_baseline(spark, sample_dataset, staff):
    rows = {
        row.employee_id: row
        for row in queries.impute_missing_salary(spark, sample_dataset).collect()
    }
    baseline = predict_baseline_by_title(staff, "salary", median)
    error = median(
        abs(float(rows[key].salary) - rows[key].estimate) for key in baseline
    )
    assert error < 0.8 * float(
        median(
            abs(rows[key].salary - prediction) for key, prediction in baseline.items()
        )
    )
    assert len(rows) == len(staff)
    for row in rows.values():
        assert row.held_out == (row.employee_id % 5 == 0)
        assert row.filled_salary == (
            round(Decimal(row.estimate), 2) if row.salary is None else row.salary
        )


def test_department_imputation_matches_mode_baseline_accuracy(
    spark, sample_dataset, staff
):
    rows = {
        row.employee_id: row
        for row in queries.impute_missing_department(spark, sample_dataset).collect()
    }
    baseline = predict_baseline_by_title(
        staff, "department", lambda values: Counter(values).most_common(1)[0][0]
    )
    accuracy = fmean(rows[key].suggestion == rows[key].department for key in baseline)
    assert (
        accuracy
        > fmean(
            prediction == rows[key].department for key, prediction in baseline.items()
        )
        - 0.01
    )
    assert len(rows) == len(staff)
    for row in rows.values():
        assert (
            row.filled_department
            == (row.suggestion if row.department is None else row.department)
            is not None
        )


@pytest.mark.parametrize(
    ("query", "answer"),
    [
        (queries.impute_missing_salary, "estimate"),
        (queries.impute_missing_department, "suggestion"),
    ],
)
class TestImputation:
    def test_held_out_values_do_not_leak_into_predictions(
        self, spark, sample_dataset, staff, tmp_path, query, answer
    ):
        overrides = (
            {"salary": Decimal(1)}
            if answer == "estimate"
            else {"department": "Nowhere"}
        )
        corrupted = [
            row | overrides if row["employee_id"] % 5 == 0 else row for row in staff
        ]
        predictions_df = query(
            spark, write_dataset(tmp_path, employees_stored=corrupted)
        ).select("employee_id", answer)
        assert to_multiset(predictions_df) == to_multiset(
            query(spark, sample_dataset).select("employee_id", answer)
        )

    def test_predicts_null_without_training_rows(self, spark, tmp_path, query, answer):
        rows = [employee(5, department="IT"), employee(6, salary=None)]
        assert to_multiset(
            query(spark, write_dataset(tmp_path, employees_stored=rows)).select(answer)
        ) == {(None,): 2}

    def test_predicts_value_for_all_edge_case_rows(
        self, spark, awkward_dataset, query, answer
    ):
        for (value,) in query(spark, awkward_dataset).select(answer).collect():
            assert isinstance(value, str) or math.isfinite(value)


def test_linkage_tolerates_changed_identifiers_and_typos_without_linking_new_employees(
    spark, staff
):
    dob_city_counts = Counter((row["birth_date"], row["city"]) for row in staff)
    employees = [
        row
        for row in staff
        if row["birth_date"] and dob_city_counts[row["birth_date"], row["city"]] == 1
    ]
    new_employees = employees[:500]
    perturbed = employees[500:1_400]
    stored = employees[500:]
    perturbations = [
        lambda row: {"last_name": row["last_name"][:2] + row["last_name"][3:]},
        lambda row: {"first_name": f" {row['first_name'].upper()}e"},
        lambda row: {"address": "1 New Street", "zip_code": "99999"},
    ]
    exported = new_employees + employees[1_400:]
    # Also perturb some records that keep their ID and email, so the model has inexact matches to train on.
    exported = [
        row | perturbations[i % 3](row) if i % 10 == 0 else row
        for i, row in enumerate(exported)
    ]
    records = [to_raw_fields(row) | {"row_no": row["employee_id"]} for row in exported]
    placeholders = {"employee_id": "TBD", "email": "none@example.com"}
    for i, row in enumerate(perturbed):
        records.append(
            to_raw_fields(row)
            | perturbations[i % 3](row)
            | placeholders
            | {"row_no": row["employee_id"]}
        )

    links_df = link_records(
        make_raw_df(spark, records), frame(spark, stored, STORED.schema)
    )
    links_by_row_no = {row.row_no: row for row in links_df.collect()}
    matches = [
        links_by_row_no[row["employee_id"]]
        for row in perturbed
        if row["employee_id"] in links_by_row_no
    ]
    assert len(matches) > 0.97 * len(perturbed)
    assert all(
        link.employee_id == link.row_no and not link.same_id and not link.same_email
        for link in matches
    )
    assert sum(
        row["employee_id"] in links_by_row_no for row in new_employees
    ) < 0.01 * len(new_employees)


def test_linkage_does_not_match_on_high_frequency_values(spark, staff):
    placeholder = {
        "first_name": "Temp",
        "birth_date": date(1900, 1, 1),
        "zip_code": "99999",
        "address": None,
    }
    known_records = [
        to_raw_fields(row) | {"row_no": row["employee_id"]} for row in staff
    ]
    partial_record = to_raw_fields(staff[0] | placeholder) | {
        "row_no": -1,
        "employee_id": None,
        "last_name": None,
    }

    def get_match_probability(frequency: int) -> float:
        candidates = [
            employee(-i, last_name=f"N{i}", **placeholder)
            for i in range(1, frequency + 1)
        ]
        links_df = link_records(
            make_raw_df(spark, [*known_records, partial_record]),
            frame(spark, staff + candidates, STORED.schema),
        )
        return sum(
            row.match_probability for row in links_df.filter("row_no = -1").collect()
        )

    assert get_match_probability(frequency=1) > 0.99
    assert get_match_probability(frequency=5_000) == 0


def test_linkage_shuffles_each_key_once_and_skips_records_matched_by_id_and_email(
    spark, staff
):
    raw_df = make_raw_df(
        spark, [to_raw_fields(row) | {"row_no": row["employee_id"]} for row in staff]
    )
    with overriding(spark, NO_BROADCASTS), shuffled_rows(spark) as count_shuffled_rows:
        links = to_multiset(
            link_records(raw_df, frame(spark, staff, STORED.schema)).select(
                "row_no", "employee_id"
            )
        )
        # There are 36 field combinations, and not all are strong enough to establish a match.
        assert count_shuffled_rows() < 40 * len(staff)
    assert links == to_multiset((row["employee_id"],) * 2 for row in staff)


def test_link_describes_matched_employee_when_id_is_duplicated(spark, staff):
    matched = next(
        row for row in staff if row["birth_date"] and row["address"] and row["zip_code"]
    )
    same_id_rows = [
        employee(-i) | {"employee_id": matched["employee_id"]} for i in (1, 2)
    ]
    records = [to_raw_fields(row) | {"row_no": row["employee_id"]} for row in staff]
    records.append(to_raw_fields(matched) | {"row_no": -1, "employee_id": None})
    links_df = link_records(
        make_raw_df(spark, records),
        frame(spark, [same_id_rows[0], *staff, same_id_rows[1]], STORED.schema),
    )
    result_df = links_df.filter("row_no = -1").select(
        "employee_id", "same_id", "same_email", "same_name"
    )
    assert to_multiset(result_df) == to_multiset(
        [(matched["employee_id"], False, True, True)]
    )


def test_injected_anomalies_rank_near_top_with_correct_reason(spark, staff):
    title, department = Counter(
        (row["job_title"], row["department"]) for row in staff
    ).most_common(1)[0][0]
    peers = sorted(
        (row for row in staff if row["job_title"] == title and row["salary"]),
        key=lambda row: row["salary"],
    )
    base_row = peers[len(peers) // 2] | {"department": department}
    # Each injected value is common across the table, so it is only anomalous in combination with the job title.
    anomalies = [
        {"employee_id": -1, "salary": base_row["salary"] * 3},
        {"employee_id": -2, "department": "Qa"},
    ]
    injected = [base_row | anomaly for anomaly in anomalies]
    ranked = {
        row.employee_id: row
        for row in rank_anomalies(
            frame(spark, staff + injected, STORED.schema)
        ).collect()
    }
    assert sorted(row.anomaly_rank for row in ranked.values()) == list(
        range(1, len(ranked) + 1)
    )
    assert (ranked[-1].oddest_aspect, ranked[-2].oddest_aspect) == (
        "salary_for_title",
        "department_for_title",
    )
    assert max(ranked[-1].anomaly_rank, ranked[-2].anomaly_rank) < 0.02 * len(ranked)
