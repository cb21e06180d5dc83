"""Row validation against an ordered list of reject rules, and routing by outcome."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.measures import first_matching_label

CLEAN = "clean"
UNDECIDED = "undecided"
RAW_DATA_SEPARATOR = "|"


@dataclass(frozen=True, eq=False)
class RejectRule:
    """A validation rule. ``broken`` is true for rows that violate it, and null where the result is unknown."""

    name: str
    reason: str
    broken: Column


@dataclass(frozen=True)
class RoutedRows:
    """Validated rows split into three disjoint DataFrames, plus the ``outcomes`` of all rows."""

    clean: DataFrame
    rejected: DataFrame
    undecided: DataFrame
    outcomes: DataFrame


def apply_rules(df: DataFrame, rules: Sequence[RejectRule]) -> DataFrame:
    """Add one flag column per rule and an ``outcome`` column, without dropping any rows.

    The outcome is the reason of the first violated rule. A row with no violations is ``undecided`` if any rule is
    null, and ``clean`` otherwise. Filtering on the flags and their negation would silently drop the undecided rows.
    """
    flagged_df = df.withColumns({rule.name: rule.broken for rule in rules})
    cases = {rule.reason: F.col(rule.name) for rule in rules}
    if len(cases) < len(rules) or {CLEAN, UNDECIDED} & cases.keys():
        raise ValueError(
            f"Each rule needs a reason of its own, other than '{CLEAN}' and '{UNDECIDED}'."
        )
    has_null_flag = reduce(operator.or_, (flag.isNull() for flag in cases.values()))
    return flagged_df.withColumn(
        "outcome",
        first_matching_label({**cases, UNDECIDED: has_null_flag}, otherwise=CLEAN),
    )


def is_rejected() -> Column:
    """Return a predicate that is true for rows whose ``outcome`` is a rule violation."""
    return ~F.col("outcome").isin(CLEAN, UNDECIDED)


def route_by_outcome(validated_df: DataFrame, raw_columns: Sequence[str]) -> RoutedRows:
    """Split rows by ``outcome``, adding the quarantine columns to rejected rows."""
    outcome = F.col("outcome")
    return RoutedRows(
        clean=validated_df.filter(outcome == CLEAN),
        rejected=with_quarantine_columns(
            validated_df.filter(is_rejected()), raw_columns, outcome
        ),
        undecided=validated_df.filter(outcome == UNDECIDED),
        outcomes=validated_df.drop(*raw_columns),
    )


def with_quarantine_columns(
    df: DataFrame, raw_columns: Sequence[str], reason: Column
) -> DataFrame:
    """Add ``reject_reason`` and ``raw_data``, which concatenates the non-null ``raw_columns`` without escaping."""
    return df.withColumns(
        {
            "raw_data": F.concat_ws(RAW_DATA_SEPARATOR, *raw_columns),
            "reject_reason": reason,
        }
    )
