"""Tests for elapsed years, means and percentages."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rowsieve.functions.dates import whole_years, rounded_years_between
from rowsieve.functions.measures import exact_mean, sum_or_zero, percentage
from tests.support import TODAY, apply_column_function, frame


def test_elapsed_years_match_exact_arithmetic_over_two_centuries(spark):
    day_offsets = range(-37_000, 37_000)
    start_dates = [TODAY - timedelta(days=offset) for offset in day_offsets]
    exact_years = [Fraction(4 * offset, 1461) for offset in day_offsets]
    rounded_tenths = [round(10 * value) for value in exact_years]
    assert apply_column_function(
        spark, lambda start: whole_years(start, TODAY), start_dates, "date"
    ) == [value // 1 for value in exact_years]
    assert apply_column_function(
        spark, lambda start: rounded_years_between(start, TODAY), start_dates, "date"
    ) == [
        Decimal(value) / 10 if abs(value) < 1_000 else None for value in rounded_tenths
    ]


def test_age_can_be_one_year_low_on_birthday(spark):
    assert apply_column_function(
        spark,
        lambda birth_date: whole_years(birth_date, TODAY),
        [date(2001, 1, 1), None],
        "date",
    ) == [24, None]


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        (["0.01", "0.02", None], "0.02"),
        (["-0.01", "-0.02"], "-0.02"),
        (["0.01"] * 10_000 + ["0"] * 10_001, "0.00"),
        ([None], None),
    ],
)
def test_exact_mean_rounds_half_away_from_zero_without_double_rounding(
    spark, amounts, mean
):
    df = frame(
        spark,
        [(amount and Decimal(amount),) for amount in amounts],
        "amount decimal(10,2)",
    )
    assert df.agg(exact_mean("amount", "decimal(10,2)")).first()[0] == (
        mean and Decimal(mean)
    )


def test_sum_or_zero_returns_zero_for_all_nulls(spark):
    assert (
        frame(spark, [(None,)], "amount decimal(10,2)")
        .agg(sum_or_zero("amount"))
        .first()[0]
        == 0
    )


def test_percentage_rounds_half_up(spark):
    percentages = apply_column_function(
        spark, lambda total: percentage(F.lit(1), total), [1, 3, 800, 0], "bigint"
    )
    assert percentages == [Decimal(100), Decimal("33.33"), Decimal("0.13"), None]
