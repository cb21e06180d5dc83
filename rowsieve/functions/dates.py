"""Date arithmetic. The end date is always passed explicitly, so reruns are deterministic."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def years_between(start: Column | str, end: Column | date) -> Column:
    """Return the number of 365.25-day years from ``start`` to ``end``, as a double."""
    return F.datediff(F.lit(end), start) / DAYS_PER_YEAR


def whole_years(start: Column | str, end: Column | date) -> Column:
    """Return the number of full 365.25-day years. On an anniversary this can be one less than the calendar count."""
    return F.floor(years_between(start, end)).cast("int")


def rounded_years_between(start: Column | str, end: Column | date) -> Column:
    """Return :func:`years_between` rounded to one decimal place, or null outside -99.9 to 99.9."""
    return years_between(start, end).try_cast("decimal(3,1)")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
