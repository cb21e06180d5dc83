"""Parse dirty strings into typed values. Invalid input returns null and never fails a job, regardless of ANSI mode.

Each parser validates the format before casting: Spark's casts are more lenient than these formats, and a failed cast
costs an exception per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsieve.functions.text import is_full_match

_INTEGER_PART = r"\A *[+-]?\d+(?=(?:\.\d*)? *\z)"
_LEADING_DATE = r"\A *(?!0000)\d{4}-\d\d?-\d\d?"
_CURRENCY_FORMATTING = r"[$,\s]+"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
# The cost of rescaling a decimal grows with its exponent, so extreme exponents are handled without a cast.
_CASTABLE_NUMBER = rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?"
_ZERO_OR_UNDERFLOW_NUMBER = (
    rf"{_MANTISSA}[eE]-0*+\d{{5,}}|[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d+"
)


def parse_id(text: Column | str) -> Column:
    """Parse an optionally signed number as bigint, truncating any fraction: ``007`` and ``7.0`` both return 7."""
    return F.regexp_substr(text, F.lit(_INTEGER_PART)).try_cast("bigint")


def parse_date(text: Column | str) -> Column:
    """Parse a leading year-month-day date. Zero padding is optional, and trailing text is ignored."""
    return F.regexp_substr(text, F.lit(_LEADING_DATE)).try_cast("date")


def parse_money(text: Column | str, money_type: str = "decimal(10,2)") -> Column:
    """Parse an amount such as ``$75,000`` or ``1.15E+05``, rounding half-up. Return null on overflow."""
    number = F.regexp_replace(text, _CURRENCY_FORMATTING, "")
    amount = F.regexp_substr(number, F.lit(rf"\A{_CASTABLE_NUMBER}\z")).try_cast(
        money_type
    )
    return F.coalesce(
        amount,
        F.when(
            is_full_match(number, _ZERO_OR_UNDERFLOW_NUMBER), F.lit(0).cast(money_type)
        ),
    )
