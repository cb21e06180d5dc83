"""Run streaming jobs with checkpointing so they can be stopped and resumed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowsieve.settings import (
    FILE_AGE_OPTIONS,
    overriding,
    using_defaults,
    get_shuffle_partitions,
)

BATCH_BYTES_PER_PARTITION = 64 * 1024 * 1024

# State is unbounded, so keep it off the heap and avoid uploading a full snapshot after every batch.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a directory, splitting any backlog into batches sized for the shuffle partitions."""
    batch_bytes = BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, **FILE_AGE_OPTIONS)
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamRunner:
    """Runs one streaming job, checkpointing to ``progress_folder``, which must be on shared storage.

    With a trigger ``interval`` such as ``"5 minutes"``, the job keeps running. Without one, it processes all available
    data and stops. An interrupted batch is replayed with the same batch id, so handlers must be idempotent.

    ``partitions`` overrides the session's shuffle partition count for this job. A stateful job keeps the count from
    its first run, and each partition adds overhead to every batch.
    """

    progress_folder: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each batch's new or updated rows and its batch id."""
        spark = stream_df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with using_defaults(spark, STATE_STORE_DEFAULTS), overriding(
            spark, shuffle_conf
        ):
            return writer.start(checkpointLocation=self.progress_folder)
