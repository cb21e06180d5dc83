"""Parquet tables updated by partition overwrite, partitioned by batch or by column value."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.sources.warehouse import CatalogTable, Warehouse
from rowsieve.spec import Field, TableSpec


class BatchTable(CatalogTable):
    """A table partitioned by batch. Rewriting a batch overwrites its partition, so stream retries are idempotent.

    Batch numbers come from a stream's checkpoint, so a table belongs to one stream and its checkpoint directory.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(warehouse, spec, Field("batch_no", "bigint"))

    def write_batch(
        self, df: DataFrame, batch_no: int, loaded_at: datetime | None = None
    ) -> None:
        """Write one batch, overwriting its partition if it exists."""
        self._insert(self._placed(df, F.lit(batch_no), loaded_at), overwrite=True)


class ValuePartitionedTable(CatalogTable):
    """A table with one partition per value of a string column, so that values can be reloaded independently.

    Partitioning on the column itself would merge null with the empty string, and values that differ in case on some
    file systems. Partitions are named with a readable prefix and a hash of the exact value instead.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec, column: str):
        super().__init__(warehouse, spec, Field(f"{column}_partition", "string"))
        self._column = column

    def replace_divisions(
        self, df: DataFrame, loaded_at: datetime | None = None
    ) -> None:
        """Overwrite the partitions for the values in ``df`` and leave all others untouched."""
        prefix = F.regexp_extract(F.lower(self._column), "[a-z0-9]{1,24}", 0)
        partition_value = F.coalesce(
            F.concat(prefix, F.lit("-"), F.sha2(self._column, 224)), F.lit("none")
        )
        # Rebalancing coalesces small partitions into few files and still splits a skewed one across many tasks.
        self._insert(
            self._placed(df, partition_value, loaded_at).hint(
                "rebalance", self.partition
            ),
            overwrite=True,
        )
