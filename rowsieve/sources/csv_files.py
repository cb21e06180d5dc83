"""Read and write directories of CSV files with headers.

Source systems reorder, add and omit columns. Spark's CSV source applies one schema to a whole directory and would
silently misalign such columns, so this module parses records and fields itself and maps each file by its own header.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.folders import glob_names, escape_glob
from rowsieve.functions.csv_text import field_indices, split_fields
from rowsieve.operators.joins import lookup
from rowsieve.operators.ordering import with_running_total
from rowsieve.settings import FILE_AGE_OPTIONS
from rowsieve.sources.csv_pieces import collect_file_paths, listed_paths, read_splits
from rowsieve.workspace import snapshot

FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_EXPORT_FILE = re.compile(r"part-.*\.csv|_SUCCESS|_temporary")

# Quotes inside a quoted value are escaped by doubling. There is no other escape character.
_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_csv(
    spark: SparkSession, paths: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Read UTF-8 CSV files as ``file_path``, ``record_no`` (1-based per file) and the given string columns.

    ``paths`` names files or directories, which are searched recursively. Fields are matched by exact header name.
    Empty and missing fields are null, unknown and extra ones are dropped, and spaces and quoted line breaks are kept.
    """
    return parse_splits(read_splits(collect_file_paths(spark, paths)), columns)


def parse_splits(
    splits_df: DataFrame, columns: Sequence[str], with_values: bool = False
) -> DataFrame:
    """Parse the records of each split.

    ``with_values`` adds ``values``: the record's non-empty fields for all columns in its file's header, known or not,
    in header order. Names that start with an underscore mark a source system's internal columns and are excluded.
    """
    with_names_df = splits_df.withColumn("names", split_fields(F.col("header")))
    is_public = F.transform("names", lambda name: ~name.startswith("_"))
    indexed_df = with_names_df.withColumns(
        {"places": field_indices(F.col("names"), columns), "is_public": is_public}
    )
    # The inner variant of posexplode would add a filter for empty arrays, which evaluates the record split twice.
    records_df = indexed_df.select(
        "*", F.posexplode_outer("records").alias("index", "record")
    )
    data_df = records_df.withColumn(
        "record_no", F.col("records_before") + F.col("index")
    ).filter(F.col("record_no") > 0)

    output_cols = [
        F.expr(f"nullif(get(fields, places[{index}]), '')").alias(name)
        for index, name in enumerate(columns)
    ]
    if with_values:
        output_cols.append(
            F.filter(
                "fields", lambda field, i: F.get("is_public", i) & (field != "")
            ).alias("values")
        )
    return data_df.withColumn("fields", split_fields(F.col("record"))).select(
        "file_path", "record_no", *output_cols
    )


def missing_columns(
    files_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Return the columns missing from each file's header. The result is bounded by the size of the file listing."""
    header_names = F.coalesce(split_fields(F.col("header")), F.array())
    headers_df = read_splits(files_df).filter(F.col("records_before") == 0)
    arrow_table = headers_df.select(
        "file_path", F.array_except(F.lit(list(columns)), header_names).alias("missing")
    ).toArrow()
    missing_by_path = dict(
        zip(arrow_table["file_path"].to_pylist(), arrow_table["missing"].to_pylist())
    )
    # Spark returns no rows for empty files, so they appear only in the listing.
    return {
        path: list(columns)
        for path in listed_paths(files_df)
        if path not in missing_by_path
    } | missing_by_path


def stream_file_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each new file under ``input_dir``. Producers must move files there once fully written."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch, **FILE_AGE_OPTIONS
    )
    return reader.load(input_dir, "binaryFile", _BINARY_FILE_SCHEMA).select("path")


def read_listed_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Call :func:`read_csv` on one micro-batch of :func:`stream_file_paths`, which bounds the number of paths."""
    paths = [escape_glob(row.path) for row in files_df.collect()]
    return read_csv(files_df.sparkSession, paths, columns)


def with_arrival_order(
    records_df: DataFrame, output_col: str, file_order: Column | None = None
) -> DataFrame:
    """Add a 1-based row number across all files to the records from :func:`read_csv`.

    Files are sorted by ``file_order``, an expression over ``file_path``. The default is natural sort order, so
    ``export-9.csv`` comes before ``export-10.csv``. The records are parsed once and materialized in the shared
    directory, from which later steps read only the columns they need.
    """
    snapshot_df = snapshot(records_df, "landed").frame
    sort_key = _natural_sort_key("file_path") if file_order is None else file_order
    file_counts_df = (
        snapshot_df.groupBy("file_path").count().withColumn("order", sort_key)
    )
    totals_df = with_running_total(
        file_counts_df,
        "total",
        F.col("count"),
        [F.asc_nulls_last("order"), "file_path"],
    )
    offsets_df = totals_df.select(
        "file_path", (F.col("total") - F.col("count")).alias("_records_before")
    )
    row_number = (F.col("_records_before") + F.col("record_no")).alias(output_col)
    return lookup(snapshot_df, offsets_df, ["file_path"], spread_by="record_no").select(
        *snapshot_df.columns, row_number
    )


def write_csv(df: DataFrame, output_dir: str, columns: Sequence[str]) -> None:
    """Write UTF-8 CSV files with headers. They round-trip through :func:`read_csv`, except empty strings become null.

    Overwrites any previous export in the directory. Raises ``FileExistsError`` if it contains anything else.
    """
    existing_names = list(glob_names(df.sparkSession, f"{escape_glob(output_dir)}/*"))
    for name in existing_names:
        if not _EXPORT_FILE.fullmatch(name):
            raise FileExistsError(
                f"{output_dir} holds {name}, which isn't part of an export."
            )
    df.select(*columns).write.csv(
        output_dir,
        mode="overwrite" if existing_names else "append",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
        **_QUOTE_OPTIONS,
    )


def read_written_csv(
    spark: SparkSession, input_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch.

    These files share one schema and each was written by a single task, so Spark's faster built-in reader is sufficient.
    """
    schema = _string_schema(columns)
    return spark.read.csv(
        input_dir,
        schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep="\n",
        **_QUOTE_OPTIONS,
    )


def _string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in columns)


def _natural_sort_key(column: str) -> Column:
    """Zero-pad every run of digits to the same width so that numbers sort by value."""
    return F.regexp_replace(
        F.regexp_replace(column, r"\d+", "0" * 20 + "$0"), r"0*(\d{20,})", "$1"
    )
