"""String predicates and normalisation. Trimming removes only spaces; tabs and non-breaking spaces are preserved."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only spaces. Never returns null."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def any_blank(*columns: Column | str) -> Column:
    """Return true if any of the columns is blank. Never returns null."""
    return reduce(operator.or_, map(is_blank, columns))


def null_if_blank(text: Column) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return F.when(F.trim(text) != "", text)


def fold(text: Column | str) -> Column:
    """Trim and lowercase text for comparisons that ignore case and padding."""
    return F.lower(F.trim(text))


def proper_case(text: Column | str) -> Column:
    """Trim, then capitalise each space-separated word: ``smith-LEE`` becomes ``Smith-lee``.

    Uses Unicode title case, which differs from upper case for a few digraphs: ``ǆon`` becomes ``ǅon``.
    """
    return F.initcap(F.trim(text))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true if the pattern matches the entire text. Unlike ``$``, this doesn't ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def text_after(text: Column | str, separator: str) -> Column:
    """Return the substring after the first separator, or an empty string if there is none."""
    return F.substr(
        text, F.length(F.substring_index(text, separator, 1)) + len(separator) + 1
    )


def stored_length(text: Column | str) -> Column:
    """Return the length without trailing spaces, since ``VARCHAR(n)`` truncates excess ones instead of failing."""
    return F.length(F.rtrim(text))


def shape_of(text: Column | str) -> Column:
    """Return a value's format pattern: each digit becomes ``9`` and each run of ASCII letters a single ``A``."""
    return F.regexp_replace(
        F.translate(text, "012345678", "999999999"), "[A-Za-z]+", "A"
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash the column names and values into a 64-bit composite join key. Return null if any value is null."""
    all_not_null = reduce(operator.and_, map(F.isnotnull, columns), F.lit(True))
    return F.when(all_not_null, F.xxhash64(F.lit(",".join(columns)), *columns))
