"""Transform raw export strings into typed, standardised and enriched employee records."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.employees.schema import FIELDS
from rowsieve.employees.validation import filter_by_outcome
from rowsieve.functions.dates import whole_years, rounded_years_between
from rowsieve.functions.measures import first_matching_label
from rowsieve.functions.parsing import parse_date, parse_id, parse_money
from rowsieve.functions.text import fold, proper_case, text_after
from rowsieve.operators.rules import CLEAN, RoutedRows, route_by_outcome
from rowsieve.workspace import cached

# Parser or normaliser for each field. Job titles and addresses are left unchanged.
FIELD_NORMALISERS = {
    "employee_id": parse_id,
    "first_name": proper_case,
    "last_name": proper_case,
    "email": fold,
    "hire_date": parse_date,
    "department": proper_case,
    "salary": parse_money,
    "manager_id": parse_id,
    "birth_date": parse_date,
    "status": proper_case,
}

# Inclusive bounds of the Mid salary band.
MID_BAND_MIN = 50_000
MID_BAND_MAX = 80_000


def standardise(df: DataFrame) -> DataFrame:
    """Parse and normalise the string fields. Unparseable values become null."""
    return df.withColumns(
        {name: normalise(name) for name, normalise in FIELD_NORMALISERS.items()}
    )


def salary_band(salary: Column) -> Column:
    """Classify a salary as ``Junior``, ``Mid`` or ``Senior``. A null salary falls through to ``Senior``."""
    return first_matching_label(
        {"Junior": salary < MID_BAND_MIN, "Mid": salary <= MID_BAND_MAX},
        otherwise="Senior",
    )


def with_name_and_domain(employees: DataFrame) -> DataFrame:
    """Add ``full_name`` and ``email_domain``."""
    return employees.withColumns(
        {
            "full_name": F.concat_ws(" ", "first_name", "last_name"),
            "email_domain": text_after("email", "@"),
        }
    )


def enrich(employees: DataFrame, as_of: date) -> DataFrame:
    """Add or recompute the five derived columns on typed employee records."""
    return with_name_and_domain(employees).withColumns(
        {
            "salary_band": salary_band(F.col("salary")),
            "age": whole_years("birth_date", as_of),
            "tenure_years": rounded_years_between("hire_date", as_of),
        }
    )


def clean_employees(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Return the records that pass all rules, standardised and enriched, with their ``row_no``."""
    return enrich(
        standardise(filter_by_outcome(raw_df.select("row_no", *FIELDS), as_of, CLEAN)),
        as_of,
    )


def get_raw_columns(df: DataFrame) -> Sequence[str]:
    """Return the source columns for a reject's ``raw_data``: that column if present, else the 15 export fields."""
    return ["raw_data"] if "raw_data" in df.columns else FIELDS


@contextmanager
def ready_to_write(judged: DataFrame, as_of: date) -> Iterator[RoutedRows]:
    """Route validated records by outcome, caching them so that multiple writes share one computation.

    Clean records are standardised and enriched, including in ``outcomes``. All other records keep their raw values.
    """
    is_clean = F.col("outcome") == CLEAN
    raw_struct = F.when(
        ~is_clean, F.struct(*dict.fromkeys([*FIELDS, *get_raw_columns(judged)]))
    ).alias("delivered")
    projected_df = judged.select(
        "row_no",
        "outcome",
        raw_struct,
        *(F.when(is_clean, F.col(name)).alias(name) for name in FIELDS),
    )
    with cached(enrich(standardise(projected_df), as_of)) as enriched_df:
        routes = route_by_outcome(
            enriched_df.select("row_no", "outcome", "delivered.*"),
            get_raw_columns(judged),
        )
        outcomes = enriched_df.drop("delivered")
        yield replace(routes, clean=outcomes.filter(is_clean), outcomes=outcomes)
