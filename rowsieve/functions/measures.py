"""Report metrics, computed with decimal arithmetic so that results don't depend on partitioning."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_quotient(total: Column, count: Column, result_type: str) -> Column:
    """Divide an integer or decimal by a count, rounding once (half away from zero). Null if the count is zero."""
    return F.try_divide(total, count.cast("decimal(19,0)")).cast(result_type)


def exact_mean(value: Column | str, result_type: str) -> Column:
    """Aggregate integers or decimals to their mean, rounding once (half away from zero). Null if there are no values.

    Spark's ``avg`` keeps only four more digits than its input, so rounding it again can cause a double rounding error.
    """
    return exact_quotient(F.sum(value), F.count(value), result_type)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning zero if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half-up to two decimal places."""
    return exact_quotient(count * 100, total, "decimal(5,2)")


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    (label, condition), *rest = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
