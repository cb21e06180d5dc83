"""Checks for structural errors in CSV files that the reader would silently mask."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.csv_text import split_fields


def audit_files(
    splits_df: DataFrame, file_col: str, columns: Sequence[str]
) -> DataFrame:
    """For each file, count records with the wrong number of fields and validate the header against ``columns``.

    Records are classified as short or long relative to their own file's header.
    """
    header_names = F.coalesce(
        split_fields(F.col("header")), F.array().cast("array<string>")
    )
    expected_names = F.lit(list(columns))
    header_checks = {
        "missing_columns": F.size(F.array_except(expected_names, "names")),
        "extra_columns": F.size(F.filter("names", lambda name: ~name.isin(*columns))),
        "header_ok": F.col("names") == expected_names,
    }
    checked_df = splits_df.withColumn("names", header_names).withColumns(
        {**header_checks, "width": F.size("names")}
    )
    records_df = checked_df.select(
        "*", F.posexplode_outer("records").alias("index", "record")
    )
    field_count_diff = F.size(split_fields(F.col("record"))) - F.col("width")
    diffs_df = records_df.withColumn(
        "surplus",
        F.when(F.col("records_before") + F.col("index") > 0, field_count_diff),
    )
    return diffs_df.groupBy(file_col).agg(
        F.count("surplus").alias("records"),
        F.count_if(F.col("surplus") < 0).alias("short_records"),
        F.count_if(F.col("surplus") > 0).alias("long_records"),
        *(F.max(name).alias(name) for name in header_checks),
    )
