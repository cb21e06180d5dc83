"""Backfill a streaming job by replaying an existing table through it."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsieve.settings import get_shuffle_partitions
from rowsieve.streaming.runner import StreamRunner, read_parquet_stream
from rowsieve.workspace import new_scratch_path

DEFAULT_NUM_BATCHES = 3
ROWS_PER_PARTITION = 1_000_000


def split_into_batches(
    df: DataFrame, order_col: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into similarly sized batches over consecutive ranges of ``order_col``, which must be non-null."""
    quantiles = [i / deliveries for i in range(deliveries)]
    _, *boundaries = df.agg(F.percentile_approx(order_col, quantiles)).first()[0] or [
        None
    ]
    for boundary in boundaries:
        # Pass the boundary as a string to avoid a time zone shift on timestamp_ntz values.
        upper_bound = F.lit(str(boundary)).cast(df.schema[order_col].dataType)
        yield df.filter(F.col(order_col) <= upper_bound)
        df = df.filter(F.col(order_col) > upper_bound)
    yield df


def backfill(
    df: DataFrame,
    order_col: str,
    start_job: Callable[[DataFrame, StreamRunner], StreamingQuery],
    input_dir: str | None = None,
    runner: StreamRunner | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Write ``df`` to ``input_dir`` in batches. After each, the job resumes from its checkpoint, catches up and stops.

    Pass the ``input_dir`` and ``runner`` that the job will use later so it continues from the backfilled state.
    Without them, the backfill is a trial run in the shared scratch directory.
    """
    spark = df.sparkSession
    input_dir = input_dir or new_scratch_path(spark, "inbox")
    runner = runner or _create_scratch_runner(df)
    for batch_df in split_into_batches(df, order_col, deliveries):
        batch_df.write.mode("append").parquet(input_dir)
        start_job(
            read_parquet_stream(spark, input_dir, df.schema), runner
        ).awaitTermination()


def _create_scratch_runner(df: DataFrame) -> StreamRunner:
    """Create a runner with a scratch checkpoint. State partitions are sized for ``df``, as no more rows will arrive."""
    spark = df.sparkSession
    needed = max(
        spark.sparkContext.defaultParallelism, df.count() // ROWS_PER_PARTITION
    )
    return StreamRunner(
        new_scratch_path(spark, "progress"),
        partitions=min(needed, get_shuffle_partitions(spark)),
    )
