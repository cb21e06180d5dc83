"""Split CSV text into records and fields, which Spark's CSV functions leave to the caller.

A double quote opens a quoted value only at the start of a field. An escaped (doubled) quote needs no special case:
it matches as two adjacent quoted segments. The regexes don't backtrack, so they use linear time and constant stack.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_RUN = r'(?>"[^"]*(?:"|\z))'
_RECORD = rf'(?>[^"\r\n]+|(?<![^,\n]){_QUOTED_RUN}++|"|\r(?!\n|\z))++'
_FIELD_AFTER_COMMA = rf",({_QUOTED_RUN}*+[^,]*)"


def normalise_file_content(content: Column) -> Column:
    """Strip the byte order mark and final line feed, to match reading the file by line and joining the lines."""
    bom_length = content.startswith("\N{ZERO WIDTH NO-BREAK SPACE}").cast("int")
    return F.substr(
        content,
        bom_length + 1,
        F.length(content) - bom_length - content.endswith("\n").cast("int"),
    )


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, including the header, without line terminators. Empty lines are skipped."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column | str) -> Column:
    """Return the first record that :func:`split_records` would produce, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def record_continuation(text: Column | str) -> Column:
    """Return the rest of the record, up to its terminating line feed, for text that starts inside a quoted value."""
    return F.substr(
        F.regexp_substr(F.concat(F.lit('"'), text), F.lit(rf"{_RECORD}\r?")), F.lit(2)
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Fields with malformed quoting are left unchanged."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unquoted).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def field_indices(header: Column, columns: Sequence[str]) -> Column:
    """Return the zero-based index of each column in the header, or -1 if it is missing."""
    return F.transform(
        F.lit(list(columns)),
        lambda column: (F.array_position(header, column) - 1).cast("int"),
    )
