"""Schemas and readers for a corpus, the directory of Parquet tables used by the training-data queries."""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.folders import get_fs_and_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}
# Spark's minimum file split size, which is a lot of work per task for text operators.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. It has at least the columns in ``SCHEMAS``, though its ID columns may have another type."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for Spark to create a split per core."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    file_system, path = get_fs_and_path(spark, f"{data_dir}/documents.parquet")
    size_bytes = file_system.getContentSummary(path).getLength()
    n_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        docs.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < parallelism * _MIN_SPLIT_BYTES
        else docs
    )
