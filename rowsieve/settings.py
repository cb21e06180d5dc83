"""Helpers for reading Spark session configuration and applying temporary overrides and library defaults."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# A file moved into a watched directory keeps its modification time, and Spark skips files older than maxFileAge.
FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_SIZE_UNITS = "bkmgtp"
_ASSUMED_CORES = 32


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes. It is negative if automatic broadcast joins are disabled."""
    return _bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def estimate_heap_per_task(spark: SparkSession) -> int:
    """Estimate the heap available per task in bytes, using conservative defaults for unset executor settings."""
    if is_local_mode(spark):
        return (
            spark._jvm.Runtime.getRuntime().maxMemory()
            // spark.sparkContext.defaultParallelism
        )
    memory = spark.conf.get("spark.executor.memory", None) or "1g"
    cores = spark.conf.get("spark.executor.cores", None) or _ASSUMED_CORES
    return _bytes(memory, usual_unit="m") // int(cores)


def listing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism. Spark's one task per directory costs more than the listing."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        )
    }


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def using_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`overriding`, but only for keys that are not already set in the session."""
    return overriding(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    )


def _bytes(size: str, usual_unit: str = "b") -> int:
    number, unit = re.fullmatch(r"(-?\d+)([a-z]?)i?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit or usual_unit)
