"""Restore archived CSV deliveries from table rows to input files for the load."""

import os
import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.folders import full_uri
from rowsieve.settings import get_shuffle_partitions

# At or above this size, writing the content outweighs Spark's per-file create and commit overhead.
LARGE_FILE_BYTES = 4 * 1024 * 1024


def restore_files(archive_df: DataFrame, output_dir: str) -> None:
    """Write each ``content`` plus a newline to its own file under ``output_dir``, with the ``file_id`` in its path.

    Spark's writer creates a directory and a checksum file per file, may spawn a process to set permissions on each,
    and then moves the directories sequentially. On a mounted file system, tasks write small files directly instead.
    """
    spark = archive_df.sparkSession
    files_df = archive_df.select(
        "file_id", F.coalesce("content", F.lit("")).alias("content")
    )
    scheme, _, path = full_uri(spark, output_dir).partition(":")
    is_mounted = scheme == "file"
    is_direct_write = F.lit(is_mounted) & (F.octet_length("content") < LARGE_FILE_BYTES)

    def repartition_by_file(df: DataFrame) -> DataFrame:
        # Most files take longer to create than to write, so balance partitions by file count rather than size.
        return df.repartition(get_shuffle_partitions(spark), "file_id")

    repartition_by_file(files_df.filter(~is_direct_write)).write.mode(
        "append"
    ).partitionBy("file_id").text(output_dir)
    if is_mounted:
        _write_directly(repartition_by_file(files_df.filter(is_direct_write)), path)


def extract_file_id(path: Column | str) -> Column:
    """Return the file ID from a restored file's path, or null if the path has none."""
    file_id = F.regexp_extract(path, r"/file_id=(-?\d+)(?:\.csv|/[^/]*)\z", 1)
    return F.nullif(file_id, F.lit("")).try_cast("bigint")


def _write_directly(files_df: DataFrame, output_dir: str) -> None:
    """Stage each partition in a hidden directory and rename it atomically, so readers see no partial or duplicate files."""
    write_id = uuid.uuid4().hex[:12]

    # This function references nothing else in the package, so executors don't need the package installed.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staging_dir = f"{output_dir}/.{uuid.uuid4().hex}"
        final_dir = f"{output_dir}/{write_id}-{TaskContext.get().partitionId()}"
        os.mkdir(staging_dir)
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                with open(f"{staging_dir}/file_id={file_id}.csv", "ab") as file:
                    file.writelines([content.as_buffer(), b"\n"])
        try:
            os.rename(staging_dir, final_dir)
        except OSError:
            if not os.path.isdir(final_dir):
                raise
            # Another attempt of this task has already committed the same files.
            shutil.rmtree(staging_dir)
        return iter(())

    files_df.mapInArrow(write_partition, "file_id bigint").collect()
