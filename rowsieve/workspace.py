"""Scratch space on storage shared by all executors.

Intermediate results are materialized as Parquet under ``spark.checkpoint.dir``. This truncates their lineage, lets
them survive executor loss, and collects size metrics so later steps can choose a join strategy based on actual size.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rowsieve.folders import get_fs_and_path
from rowsieve.settings import using_defaults, is_local_mode

_SLOT_BYTES = 8
_CACHE_DEFAULTS = {
    # The cache is read only a few times, so compression would cost more time than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # A task retains its last 100 batches while writing or reading them, outside Spark's memory accounting.
    "spark.sql.inMemoryColumnarStorage.batchSize": "500",
    # Without this, small partitions aren't coalesced, and each becomes a small file in every output table.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, because the fallback temporary directory is visible to just one machine.
    """
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rowsieve-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's shared scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/rowsieve/{app_id}/{label}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate result and the metrics collected while writing it. Created by :func:`snapshot`."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]
    _folder: str

    def select(self, *columns: Column | str) -> "Snapshot":
        """Select and rename columns without rewriting the data. The measured size is kept as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def discard(self) -> None:
        """Delete the files written by :func:`snapshot`. Call only when they will not be read again."""
        file_system, path = get_fs_and_path(self.frame.sparkSession, self._folder)
        file_system.delete(path, True)


_pending_cleanup: ContextVar[list[Snapshot]] = ContextVar("snapshots_to_discard")


def snapshot(frame: DataFrame, label: str, **metrics: Column) -> Snapshot:
    """Materialize ``frame`` to a new scratch directory, evaluating the aggregates in ``metrics`` in the same job."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    observation = Observation()
    frame.observe(
        observation,
        F.count("*").alias("_rows"),
        F.sum(_row_bytes(frame.schema)).alias("_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).write.parquet(path)
    observed_metrics = dict(observation.get)
    row_count = observed_metrics.pop("_rows")
    size_bytes = observed_metrics.pop("_bytes") or 0
    result = Snapshot(
        spark.read.schema(frame.schema).parquet(path),
        row_count,
        size_bytes,
        observed_metrics,
        path,
    )
    _pending_cleanup.get([]).append(result)
    return result


@contextmanager
def discarding_snapshots() -> Iterator[Callable[[Snapshot], Snapshot]]:
    """Delete the snapshots created in the block on exit. DataFrames derived from them must not be read afterwards.

    Yields a function that excludes a snapshot from this cleanup and transfers it to the enclosing block, if any.
    """
    scope_snapshots: list[Snapshot] = []
    parent_snapshots = _pending_cleanup.get([])

    def retain(result: Snapshot) -> Snapshot:
        scope_snapshots[:] = [
            tracked for tracked in scope_snapshots if tracked is not result
        ]
        parent_snapshots.append(result)
        return result

    token = _pending_cleanup.set(scope_snapshots)
    try:
        yield retain
    finally:
        _pending_cleanup.reset(token)
        for tracked in scope_snapshots:
            tracked.discard()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` to executor disks for the duration of the context. Lost partitions are recomputed."""
    with using_defaults(frame.sparkSession, _CACHE_DEFAULTS):
        frame.persist(StorageLevel.DISK_ONLY)
        try:
            yield frame
        finally:
            frame.unpersist()


def _row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed row size, since file sizes understate the memory needed for a broadcast."""
    leaf_fields = dict(_iter_leaf_fields(schema))
    size = F.lit(_SLOT_BYTES * (len(leaf_fields) + 1)).cast("long")
    for path, data_type in leaf_fields.items():
        if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
            size += F.coalesce(F.octet_length(F.col(path).cast("string")), F.lit(0))
    return size


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{path}.")
        else:
            yield path, field.dataType
