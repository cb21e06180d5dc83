"""Split CSV files on record boundaries so that files of any size can be parsed in parallel.

Spark reads a multi-line CSV file in a single task, because a task that starts mid-file can't know whether it is inside
a quoted value. This module reads a large file as plain lines, groups them into chunks, and parses each chunk for both
initial quote states. A small summary per chunk is then enough to resolve its actual initial state. If a chunk starts
inside a quoted value, the remainder of that record is appended to the split in which the record began.

The same input produces the same records, or the same error, whether or not it is read in chunks.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rowsieve.folders import escape_glob
from rowsieve.functions.csv_text import (
    normalise_file_content,
    first_record,
    record_continuation,
    split_records,
)
from rowsieve.settings import (
    estimate_heap_per_task,
    listing_defaults,
    using_defaults,
    get_shuffle_partitions,
)

LINES_PER_CHUNK = 250
# A longer record fails the read. The cause is nearly always an unclosed quote that consumes the following records.
MAX_RECORD_BYTES = 16 * 1024 * 1024

_COMPRESSED_FILE = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
# A whole-file read uses about 16 times the file size in heap, and a row can't exceed 2 GB.
_HEAP_PER_FILE_BYTE = 32
_MAX_WHOLE_FILE_BYTES = 512 * 1024 * 1024
# Spark counts every file as at least 4 MB when sizing partitions, so tiny files leave tasks underutilised.
_TINY_FILE_BYTES = 64 * 1024
_TINY_FILES_PER_TASK = 1_000
_BLOCK_KEYS = ["file_path", "block"]
_CHUNK_KEYS = ["chunk", *_BLOCK_KEYS]
_PROBE_LINE = "."


def collect_file_paths(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Recursively list the files at the given paths, as input for :func:`read_splits`."""
    with using_defaults(spark, listing_defaults(spark)):
        return spark.read.load(paths, "binaryFile", recursiveFileLookup=True)


def listed_paths(files_df: DataFrame) -> list[str]:
    """Return the ``file_path`` of each listed file, avoiding the JVM call per path that ``inputFiles`` makes."""
    mapper = files_df.sparkSession._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    return [
        uri.replace(":///", ":/", 1)
        for uri in json.loads(mapper.writeValueAsString(files_df._jdf.inputFiles()))
    ]


def read_splits(
    files_df: DataFrame,
    small_file_bytes: int | None = None,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Return one row per split: ``file_path``, ``records``, the file's ``header`` and the ``records_before`` offset.

    The header counts as a record and belongs to the first split. A small file is a single split and needs no shuffle.
    Unless ``small_file_bytes`` is given, a file is small if it is uncompressed and fits comfortably in task memory.
    """
    spark = files_df.sparkSession
    if small_file_bytes is None:
        small_file_bytes = min(
            estimate_heap_per_task(spark) // _HEAP_PER_FILE_BYTE, _MAX_WHOLE_FILE_BYTES
        )
    is_large = (F.col("_metadata.file_size") > small_file_bytes) | F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_FILE)
    is_tiny = F.col("_metadata.file_size") <= _TINY_FILE_BYTES
    tiny_files_df, small_files_df = (
        files_df.filter(~is_large & size_filter).select(
            "_metadata.file_path", F.col("content").cast("string")
        )
        for size_filter in (is_tiny, ~is_tiny)
    )
    num_partitions = max(
        get_shuffle_partitions(spark),
        len(files_df._jdf.inputFiles()) // _TINY_FILES_PER_TASK,
    )
    splits_df = as_whole_file_splits(
        small_files_df.union(tiny_files_df.coalesce(num_partitions)), "content"
    )
    # Collecting these paths is safe because the driver already holds the file listing.
    if large_file_paths := [
        escape_glob(row.path)
        for row in files_df.filter(is_large).select("path").collect()
    ]:
        return splits_df.unionByName(
            _build_splits_from_lines(
                spark.read.text(large_file_paths, lineSep="\n"), lines_per_chunk
            )
        )
    return splits_df


def as_whole_file_splits(files_df: DataFrame, content: str) -> DataFrame:
    """Convert each row to one split. The first column identifies the file, and column ``content`` holds its text."""
    text = normalise_file_content(F.col(content))
    split_cols = {
        "records": _checked_records(text, files_df.columns[0]),
        "header": first_record(text),
    }
    return files_df.withColumns(
        {**split_cols, "records_before": F.lit(0).cast("bigint")}
    ).drop(content)


def _checked_records(text: Column, file_col: str) -> Column:
    return F.transform(
        split_records(text),
        lambda record: _enforce_max_record_size(
            F.octet_length(record), file_col, record
        ),
    )


def _enforce_max_record_size(
    record_bytes: Column, file_col: str, value: Column
) -> Column:
    error_message = F.format_string(
        f"A record of %s has over {MAX_RECORD_BYTES} bytes. Is a quote left open?",
        file_col,
    )
    return F.when(
        record_bytes > MAX_RECORD_BYTES, F.raise_error(error_message)
    ).otherwise(value)


def _build_splits_from_lines(lines_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    numbered_df = lines_df.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        # These IDs preserve line order within a block and are stable across task retries.
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("text"),
    )
    # A non-nullable join key avoids inferred null filters, so all uses of the chunks share one scan and shuffle.
    chunk_id = F.expr(f"coalesce(line_no div {lines_per_chunk}, 0)")
    chunks_df = (
        numbered_df.withColumn("chunk", chunk_id)
        .groupBy(_CHUNK_KEYS)
        .agg(_concat_ordered_lines("line_no"))
    )
    offsets_df = _resolve_chunk_offsets(_evaluate_quote_states(chunks_df))

    def assemble_splits(
        chunk_offsets_df: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        joined_df = chunks_df.join(chunk_offsets_df.hint("shuffle_hash"), _CHUNK_KEYS)
        joined_df = joined_df.withColumn(
            "handed_back", F.when(F.col("starts_inside"), record_continuation("text"))
        )
        new_split_text = F.when(
            F.col("begins_piece"),
            F.substr("text", F.coalesce(F.length("handed_back"), F.lit(0)) + 1),
        )
        fragments = F.stack(
            F.lit(2),
            "pieces_before",
            "handed_back",
            F.col("pieces_before") + 1,
            new_split_text,
        )
        fragments_df = joined_df.select(
            *_CHUNK_KEYS, *passthrough_cols, fragments.alias("piece", "text")
        ).filter(F.isnotnull("text"))
        min_aggs = (F.min(name).alias(name) for name in passthrough_cols)
        return fragments_df.groupBy("file_path", "piece").agg(
            *min_aggs, _concat_ordered_lines("block", "chunk")
        )

    first_splits_df = assemble_splits(
        offsets_df.filter(F.col("pieces_before") <= 1)
    ).filter(F.col("piece") == 1)
    headers_df = first_splits_df.select(
        "file_path", first_record("text").alias("header")
    )
    splits_df = assemble_splits(
        offsets_df.join(headers_df, "file_path"), "header", "records_before"
    )
    return splits_df.withColumn(
        "records", _checked_records(F.col("text"), "file_path")
    ).drop("piece", "text")


def _concat_ordered_lines(*order_cols: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_cols, "text")))["text"], "\n"
    ).alias("text")


def _evaluate_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Summarise each chunk for both initial quote states, as input for :func:`_propagate_quote_state`.

    The summaries are ``if_outside`` and ``if_inside``. A probe line is appended to detect the final state: it parses
    as a separate record unless a quote is still open.
    """
    probed_text = F.concat("text", F.lit(f"\n{_PROBE_LINE}"))
    parsed_df = chunks_df.select(
        *_CHUNK_KEYS,
        split_records(probed_text).alias("outside"),
        split_records(F.concat(F.lit('"'), probed_text)).alias("inside"),
    )

    def summarise_chunk(records: str, continuation_count: int) -> Column:
        ends_outside = F.element_at(records, -1) == _PROBE_LINE
        new_record_count = (
            F.size(records) - ends_outside.cast("int") - continuation_count
        )
        return _build_parse_summary(
            new_record_count, (new_record_count > 0).cast("int"), ~ends_outside
        )

    continued_bytes = F.octet_length(F.get("inside", 0)) - len(f'"\n{_PROBE_LINE}')
    return parsed_df.select(
        *_CHUNK_KEYS,
        summarise_chunk("outside", 0).alias("if_outside"),
        summarise_chunk("inside", 1).alias("if_inside"),
        continued_bytes.alias("continued_bytes"),
    )


def _build_parse_summary(
    records: Column, splits: Column, ends_inside: Column
) -> Column:
    """Build a struct with the number of records and splits that start in a text segment, and its final quote state."""
    return F.struct(
        records.alias("records"),
        splits.alias("pieces"),
        ends_inside.alias("ends_inside"),
    )


def _propagate_quote_state(
    segments_df: DataFrame, window: WindowSpec, first_starts_inside: Column
) -> DataFrame:
    """Add each consecutive segment's initial quote state, ``actual`` parse summary, and record and split offsets.

    A segment preserves the quote state, flips it, or resets it to a fixed value. Its initial state is therefore the
    value of the last reset, with all flips since then applied.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_outside = F.col("if_outside.ends_inside")
    end_if_inside = F.col("if_inside.ends_inside")
    unflipped_reset_state = F.when(
        end_if_outside == end_if_inside, end_if_inside != F.col("flipped")
    )
    base_state = F.coalesce(
        F.last(unflipped_reset_state, ignorenulls=True).over(preceding_window),
        first_starts_inside,
    )
    running_totals = {
        name: F.coalesce(F.sum(f"actual.{name}").over(preceding_window), F.lit(0))
        for name in ("records", "pieces")
    }
    return (
        segments_df.withColumn(
            "flipped",
            F.count_if(end_if_outside & ~end_if_inside).over(preceding_window) % 2 == 1,
        )
        .withColumn("starts_inside", base_state != F.col("flipped"))
        .withColumn(
            "actual",
            F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
                F.col("if_outside")
            ),
        )
        .withColumns(
            {f"{name}_before": total for name, total in running_totals.items()}
        )
    )


def _resolve_chunk_offsets(chunk_summaries_df: DataFrame) -> DataFrame:
    """Return each chunk's initial quote state, whether it starts a split, and its record and split offsets.

    The quote state is propagated through each block's chunks for both initial states, producing two summaries per
    block. Only these block summaries then need a window over the whole file.
    """
    both_states_df = chunk_summaries_df.withColumn(
        "block_inside", F.explode(F.lit([False, True]))
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS, "block_inside").orderBy("chunk")
    chunks_df = _propagate_quote_state(
        both_states_df, block_window, F.col("block_inside")
    )

    def summarise_block(starts_inside: bool) -> Column:
        summary, chunk_id = (
            F.when(F.col("block_inside") == starts_inside, F.col(name))
            for name in ("actual", "chunk")
        )
        return _build_parse_summary(
            F.sum(summary["records"]),
            F.sum(summary["pieces"]),
            F.max_by(summary["ends_inside"], chunk_id),
        )

    block_summaries_df = chunks_df.groupBy(_BLOCK_KEYS).agg(
        summarise_block(False).alias("if_outside"),
        summarise_block(True).alias("if_inside"),
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    blocks_df = _propagate_quote_state(
        block_summaries_df, file_window, F.lit(False)
    ).select(
        *_BLOCK_KEYS,
        F.col("starts_inside").alias("block_inside"),
        F.struct("records_before", "pieces_before").alias("offsets"),
    )

    file_offsets = {
        name: F.col(f"offsets.{name}") + F.col(name)
        for name in ("records_before", "pieces_before")
    }
    resolved_df = chunks_df.join(blocks_df, [*_BLOCK_KEYS, "block_inside"]).withColumns(
        file_offsets
    )
    # Fail on oversized records using byte counts alone, before any task materialises their text.
    record_window = Window.partitionBy("file_path", "pieces_before")
    record_bytes = F.sum(F.when(F.col("starts_inside"), F.col("continued_bytes"))).over(
        record_window
    )
    starts_inside = _enforce_max_record_size(
        record_bytes, "file_path", F.col("starts_inside")
    ).alias("starts_inside")
    return resolved_df.select(
        *_CHUNK_KEYS,
        *file_offsets,
        starts_inside,
        (F.col("actual.pieces") > 0).alias("begins_piece"),
    )
