"""The four validation rules for employee records. They run on raw strings, so rejects keep their original values."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.parsing import parse_date
from rowsieve.functions.text import any_blank, fold, is_full_match
from rowsieve.operators.firsts import flag_duplicates
from rowsieve.operators.rules import RejectRule, apply_rules

# Required fields and the valid email format.
CRITICAL_FIELDS = ("employee_id", "first_name", "last_name", "email", "hire_date")
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Reject reasons written to the quarantine table, in order of precedence.
MISSING_FIELD = "Missing critical field"
DUPLICATE = "Duplicate employee_id or email"
INVALID_EMAIL = "Invalid email format"
FUTURE_HIRE = "Future hire date"


def dedup_keys() -> dict[str, Column]:
    """The values that may stand only once in an export, by the flag that marks a repeat. Ids compare as exact text."""
    return {"repeated_id": F.col("employee_id"), "repeated_email": fold("email")}


def is_duplicate() -> Column:
    """Return true if either flag from :func:`dedup_keys` is set."""
    return F.col("repeated_id") | F.col("repeated_email")


def reject_rules(as_of: date) -> list[RejectRule]:
    """Return the rules in order of precedence. The duplicate rule requires the flags from :func:`dedup_keys`."""
    return [
        RejectRule("missing_critical", MISSING_FIELD, any_blank(*CRITICAL_FIELDS)),
        RejectRule("is_duplicate", DUPLICATE, is_duplicate()),
        RejectRule(
            "invalid_email",
            INVALID_EMAIL,
            ~is_full_match(F.col("email"), EMAIL_PATTERN),
        ),
        RejectRule(
            "future_hire_date", FUTURE_HIRE, parse_date("hire_date") > F.lit(as_of)
        ),
    ]


def validate_row_level_rules(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Add rule flags and ``outcome``, skipping the duplicate rule so that each row is validated independently."""
    return apply_rules(
        raw_df, [rule for rule in reject_rules(as_of) if rule.reason != DUPLICATE]
    )


def validate_records(
    raw_df: DataFrame, as_of: date, within: Sequence[str] = ()
) -> DataFrame:
    """Add all rule flags and ``outcome`` to raw records, which must have a unique ``row_no``.

    The duplicate rule checks against all earlier records with the same ``within`` values, including rejected ones.
    The other rules are evaluated first, so columns that only they need can be pruned before the shuffle.
    """
    rules = reject_rules(as_of)
    row_checks = {rule.name: rule.broken for rule in rules if rule.reason != DUPLICATE}
    flagged_df = flag_duplicates(
        raw_df.withColumns(row_checks), "row_no", dedup_keys(), within
    )
    return apply_rules(
        flagged_df,
        [
            replace(rule, broken=F.col(rule.name)) if rule.name in row_checks else rule
            for rule in rules
        ],
    )


def filter_by_outcome(raw_df: DataFrame, as_of: date, outcome: str) -> DataFrame:
    """Return just the ``clean`` or just the ``undecided`` records, dropping most others before the shuffle."""
    flagged_df = flag_duplicates(
        validate_row_level_rules(raw_df, as_of), "row_no", dedup_keys()
    )
    return flagged_df.filter((F.col("outcome") == outcome) & ~is_duplicate()).select(
        raw_df.columns
    )


def counts_by_reason() -> dict[str, Column]:
    """Return aggregates that count validated records per reject reason, keyed by scorecard metric name."""
    reasons = {
        "missing": MISSING_FIELD,
        "duplicate": DUPLICATE,
        "bad_email": INVALID_EMAIL,
        "future": FUTURE_HIRE,
    }
    return {
        name: F.count_if(F.col("outcome") == reason) for name, reason in reasons.items()
    }
