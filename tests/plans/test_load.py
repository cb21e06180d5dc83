"""Tests for the load pipeline, using synthetic records with hand-computed expected results."""

import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowsieve.employees import schema
from rowsieve.employees.cleaning import clean_employees, standardise
from rowsieve.employees.validation import (
    DUPLICATE,
    FUTURE_HIRE,
    INVALID_EMAIL,
    MISSING_FIELD,
    validate_records,
)
from rowsieve.operators.rules import CLEAN, UNDECIDED
from rowsieve.settings import overriding
from rowsieve.sources import dataset
from rowsieve.sources.database import Database
from rowsieve.sources.warehouse import Warehouse
from tests.support import TODAY, to_multiset, make_raw_df, record

MIXED_RECORDS = [
    record(1),
    record(2, email="ana"),
    record(3, hire_date="soon"),
    record(4, employee_id="1"),
    record(5),
]
VIOLATING_RECORDS = [
    record(7),
    record(8, employee_id="07"),
    record(9, employee_id="abc"),
    record(10, state="CAL"),
]


@pytest.fixture(
    params=[Warehouse.scratch, Database.embedded], ids=["warehouse", "database"]
)
def store(request, spark):
    return request.param(spark)


def read_target_rows(targets):
    return to_multiset(targets.clean.read()), to_multiset(targets.rejected.read())


@pytest.mark.parametrize(
    "records_and_outcomes",
    [
        [
            ({"employee_id": " "}, MISSING_FIELD),
            ({"first_name": ""}, MISSING_FIELD),
            ({"last_name": "\t"}, CLEAN),
        ],
        [
            ({"email": None}, MISSING_FIELD),
            ({"email": None}, MISSING_FIELD),
            ({"hire_date": None}, MISSING_FIELD),
        ],
        [
            ({"employee_id": "9"}, CLEAN),
            ({"employee_id": "9"}, DUPLICATE),
            ({"employee_id": "9 "}, CLEAN),
        ],
        [({"email": "a@x.test"}, CLEAN), ({"email": " A@X.TEST"}, DUPLICATE)],
        [({"email": "a@"}, INVALID_EMAIL), ({"employee_id": "0"}, DUPLICATE)],
        [
            ({}, CLEAN),
            ({"employee_id": "0", "email": "b@x.test"}, DUPLICATE),
            ({"email": "b@x.test"}, DUPLICATE),
        ],
        [
            ({"email": email}, INVALID_EMAIL)
            for email in ("ax.test", "a@@x.test", "a@x.test ", "b@x.test\n")
        ],
        [
            ({"hire_date": "2026-01-01"}, CLEAN),
            ({"hire_date": "2026-1-2 00:00"}, FUTURE_HIRE),
        ],
        [
            ({"hire_date": "2020-02-30"}, UNDECIDED),
            ({"hire_date": "unknown", "email": "a@"}, INVALID_EMAIL),
        ],
        [
            (
                {"last_name": None, "email": "a@", "hire_date": "2030-01-01"},
                MISSING_FIELD,
            )
        ],
    ],
    ids=[
        "blank fields",
        "missing comes before duplicate",
        "ids compare as exact text",
        "emails compare folded",
        "a bad record still claims its id",
        "a loser on id still claims its email",
        "malformed emails",
        "today is not the future",
        "unreadable hire dates",
        "first reason wins",
    ],
)
def test_validation_outcomes(spark, records_and_outcomes):
    records = [
        record(row_no, **overrides)
        for row_no, (overrides, _) in enumerate(records_and_outcomes)
    ]
    validated_df = validate_records(make_raw_df(spark, records[::-1]), TODAY).orderBy(
        "row_no"
    )
    assert [row.outcome for row in validated_df.collect()] == [
        outcome for _, outcome in records_and_outcomes
    ]


def test_valid_record_is_standardised_and_enriched(spark):
    dirty_fields = {
        "last_name": " smith-LEE",
        "email": "A.B@EXAMPLE.COM",
        "department": "IT ",
        "manager_id": "12.7",
    }
    cleaned = clean_employees(
        make_raw_df(spark, [record(1, job_title=" analyst", **dirty_fields)]), TODAY
    ).first()
    assert cleaned.full_name == "Ana Smith-lee"
    assert (cleaned.email, cleaned.email_domain) == ("a.b@example.com", "example.com")
    assert (
        cleaned.department,
        cleaned.job_title,
        cleaned.manager_id,
        cleaned.status,
    ) == ("It", " analyst", 12, None)
    assert (cleaned.hire_date, cleaned.age, cleaned.tenure_years) == (
        date(2020, 1, 1),
        35,
        Decimal("6.0"),
    )


def test_salary_band_boundaries(spark):
    bands = {
        "49999.99": "Junior",
        "49999.995": "Mid",
        "$80,000": "Mid",
        "80000.01": "Senior",
        "n/a": "Senior",
    }
    raw_df = make_raw_df(
        spark, [record(row_no, salary=salary) for row_no, salary in enumerate(bands)]
    )
    assert to_multiset(
        clean_employees(raw_df, TODAY).select("row_no", "salary_band")
    ) == to_multiset(enumerate(bands.values()))


def test_casts_match_spark_non_ansi_casts_and_legacy_date_parser_on_sample(
    spark, sample_dataset
):
    lenient_casts = {
        name: F.to_date(name, "yyyy-MM-dd") for name in ("hire_date", "birth_date")
    }
    lenient_casts |= {
        name: F.col(name).cast("bigint") for name in ("employee_id", "manager_id")
    }
    lenient_casts["salary"] = F.translate("salary", "$, \t", "").cast("decimal(10,2)")
    with overriding(
        spark,
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.legacy.timeParserPolicy": "LEGACY",
        },
    ):
        raw_df = dataset.read_raw_export(spark, sample_dataset)
        assert to_multiset(
            standardise(raw_df).select("row_no", *lenient_casts)
        ) == to_multiset(raw_df.select("row_no", *lenient_casts.values()))
