"""Realistic defect injection for typed employees. Output is deterministic per seed, regardless of partitioning."""

from collections.abc import Mapping
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.draws import RowRandomGenerator
from rowsieve.operators.sampling import exact_sample

# How often each defect occurs.
NULL_RATES = {
    "job_title": 0.04,
    "department": 0.03,
    "salary": 0.02,
    "manager_id": 0.10,
    "address": 0.05,
    "city": 0.04,
    "state": 0.04,
    "zip_code": 0.04,
    "birth_date": 0.03,
}
CASE_VARIANTS = {"upper": 0.15, "lower": 0.1275}
EMAIL_VARIANTS = {"no_at": 1 / 6, "no_domain": 1 / 6, "double_at": 1 / 6}
SALARY_VARIANTS = ("plain", "dollar", "comma", "both")
HIRE_DATE_VARIANTS = {"future": 0.05}
DUPLICATE_FRACTION = Fraction(1, 24)

# Ranges for random replacement values.
SALARY_RANGE = (30_000, 150_000)
DAYS_AHEAD_RANGE = (30, 730)

UNCHANGED = "kept"


def blank_values(
    df: DataFrame, rng: RowRandomGenerator, null_rates: Mapping[str, float] = NULL_RATES
) -> DataFrame:
    """Inject nulls into each column at its configured rate, independently per row and column."""
    masked_cols = {
        name: F.when(rng.uniform(f"blank {name}") >= rate, F.col(name))
        for name, rate in null_rates.items()
    }
    return df.withColumns(masked_cols)


def add_duplicates(
    employees_df: DataFrame,
    rng: RowRandomGenerator,
    fraction: Fraction = DUPLICATE_FRACTION,
) -> DataFrame:
    """Append duplicates of an exact fraction of the employees, with a new random salary and ``is_copy`` set."""
    salary = rng.integer("copy salary", *SALARY_RANGE).cast(
        employees_df.schema["salary"].dataType
    )
    duplicates_df = exact_sample(employees_df, fraction, rng).withColumns(
        {"salary": salary, "is_copy": F.lit(True)}
    )
    return employees_df.withColumn("is_copy", F.lit(False)).unionByName(duplicates_df)


def corrupt_text(
    employees_df: DataFrame,
    rng: RowRandomGenerator,
    as_of: date,
    salary_decimals: int = 2,
) -> DataFrame:
    """Convert first name, email, salary and hire date to dirty strings, recording the variants in ``_form`` columns."""
    labelled_df = employees_df.withColumns(
        {
            "name_form": rng.label("name form", CASE_VARIANTS, UNCHANGED),
            "email_form": rng.label("email form", EMAIL_VARIANTS, UNCHANGED),
            "salary_form": rng.choice("salary form", SALARY_VARIANTS),
            "hire_form": rng.label("hire form", HIRE_DATE_VARIANTS, UNCHANGED),
        }
    )
    future_date = rng.day(
        "future hire", *(as_of + timedelta(days=days) for days in DAYS_AHEAD_RANGE)
    )
    return labelled_df.withColumns(
        {
            "first_name": apply_case_variant(F.col("first_name"), F.col("name_form")),
            "email": _corrupt_email(F.col("email"), F.col("email_form")),
            "salary": _format_salary(
                F.col("salary"), F.col("salary_form"), salary_decimals
            ),
            "hire_date": F.when(F.col("hire_form") == UNCHANGED, F.col("hire_date"))
            .otherwise(future_date)
            .cast("string"),
        }
    )


def apply_case_variant(text: Column, variant: Column) -> Column:
    """Apply one of the ``CASE_VARIANTS`` to the text. Any other variant leaves it unchanged."""
    return (
        F.when(variant == "upper", F.upper(text))
        .when(variant == "lower", F.lower(text))
        .otherwise(text)
    )


def _corrupt_email(email: Column, variant: Column) -> Column:
    return (
        F.when(variant == "no_at", F.replace(email, F.lit("@")))
        .when(variant == "no_domain", F.regexp_replace(email, "(?s)@.*", "@"))
        .when(variant == "double_at", F.replace(email, F.lit("@"), F.lit("@@")))
        .otherwise(email)
    )


def _format_salary(salary: Column, variant: Column, decimals: int) -> Column:
    plain_amount = F.round(salary, decimals).cast("string")
    amount = F.when(
        variant.isin("comma", "both"), F.format_number(salary, decimals)
    ).otherwise(plain_amount)
    return F.concat(F.when(variant.isin("dollar", "both"), "$").otherwise(""), amount)
