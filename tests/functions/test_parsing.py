"""Tests for parsing dirty strings into typed values. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from rowsieve.functions.parsing import parse_date, parse_id, parse_money
from rowsieve.settings import overriding
from tests.support import apply_column_function


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(request, spark):
    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_id_accepts_valid_input(spark):
    cases = {
        "7": 7,
        "007": 7,
        " +7 ": 7,
        "-7": -7,
        "12.7": 12,
        "-0.9": 0,
        "7.": 7,
        "0" * 30 + "7": 7,
    }
    cases[str(2**63 - 1)] = 2**63 - 1
    assert apply_column_function(spark, parse_id, cases) == list(cases.values())


def test_parse_id_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        " ",
        "E7",
        "7e1",
        ".5",
        "7 7",
        "7.0.0",
        "\t7",
        "7\n",
        "٧",
        "--7",
        str(2**63),
    ]
    assert apply_column_function(spark, parse_id, texts) == [None] * len(texts)


def test_parse_date_accepts_valid_input(spark):
    texts = [
        "2020-01-05",
        "2020-1-5",
        "  2020-01-5 10:00",
        "2020-01-05T00:00:00Z",
        "2020-01-05x",
        "2020-01-05-07",
    ]
    assert apply_column_function(spark, parse_date, texts) == [date(2020, 1, 5)] * len(
        texts
    )


def test_parse_date_ignores_characters_after_two_digit_day(spark):
    assert apply_column_function(
        spark, parse_date, ["2020-01-0510:00", "2020-01-155"]
    ) == [date(2020, 1, 5), date(2020, 1, 15)]


def test_parse_date_returns_null_for_invalid_input(spark):
    nonexistent_dates = [
        "2021-02-29",
        "2020-13-01",
        "2020-00-10",
        "0000-01-01",
        "2020-01-45",
    ]
    texts = [
        None,
        "",
        "unknown",
        "2020",
        "2020-01",
        "20200105",
        "05/01/2020",
        "20-1-5",
        "\t2020-01-05",
        *nonexistent_dates,
    ]
    assert apply_column_function(spark, parse_date, texts) == [None] * len(texts)


def test_parse_money_accepts_valid_input(spark):
    cases = {
        "$75,000": "75000",
        " $ 80 000\t\n": "80000",
        "49999.995": "50000",
        "-$0.005": "-0.01",
        "1.15E+05": "115000",
        ".5": "0.5",
        "5.": "5",
        "99999999.994": "99999999.99",
        "1e-999999999": "0",
        "0e99": "0",
    }
    assert apply_column_function(spark, parse_money, cases) == list(
        map(Decimal, cases.values())
    )


def test_parse_money_returns_null_for_invalid_input(spark):
    overflow_amounts = ["99999999.995", "1e8", "1e999999999"]
    texts = [
        None,
        "",
        "$",
        "n/a",
        "62k",
        "€48.500,00",
        "NaN",
        "1\N{NO-BREAK SPACE}000",
        "٧",
        *overflow_amounts,
    ]
    assert apply_column_function(spark, parse_money, texts) == [None] * len(texts)
