"""Parquet tables stored in a directory and registered in the Spark catalog.

The tables are external and have fixed locations, so a session without a persistent metastore can recover their
data by reopening them.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowsieve.folders import full_uri, make_folder, glob_names
from rowsieve.spec import Field, TableSpec
from rowsieve.workspace import new_scratch_path

# Compact a table once its pending edits exceed this fraction of its rows, or after this many merges.
COMPACTION_RATIO_THRESHOLD = 0.5
COMPACTION_MERGE_THRESHOLD = 100

_SINGLE_PARTITION_FIELD = Field("part", "int")
_EDIT_FIELDS = (Field("edit_no", "int"), Field("deleted", "boolean"))
# Only base rows with a pending edit are shuffled, provided the edit log is small enough for Spark to broadcast.
_MERGE_ON_READ_SQL = """(
    WITH stored AS (SELECT * FROM {table} WHERE part = 0),
    edits AS (SELECT * FROM {edits} WHERE part = 0),
    versions AS (
        SELECT {columns}, edit_no, deleted FROM edits
        UNION ALL
        SELECT {columns}, 0, false FROM stored LEFT SEMI JOIN edits USING ({key})
    ),
    marked AS (SELECT *, max(if(deleted, edit_no, -1)) OVER (PARTITION BY {key}) AS last_delete FROM versions)
    SELECT {columns} FROM stored LEFT ANTI JOIN edits USING ({key})
    UNION ALL
    SELECT {merged} FROM marked WHERE edit_no > last_delete GROUP BY {key}
)"""


class Warehouse:
    """A catalog database whose tables are stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, database: str = "rowsieve"):
        self.spark = spark
        self.folder = full_uri(spark, folder)
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(self.folder)}"
        )
        catalog_uri = unquote(spark.catalog.getDatabase(f"`{database}`").locationUri)
        if catalog_uri != self.folder:
            raise ValueError(
                f"The catalog keeps {database} in {catalog_uri}; choose another name for {folder}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"rowsieve_{uuid.uuid4().hex[:12]}",
        )

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the catalog or was written to storage by an earlier session."""
        in_catalog = self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")
        return in_catalog or any(glob_names(self.spark, f"{self.folder}/{name}"))

    def table(self, spec: TableSpec) -> ParquetTable:
        """Open a table, creating it if it does not exist."""
        return ParquetTable(self, spec)

    def table_holding(self, df: DataFrame, spec: TableSpec) -> ParquetTable:
        """Open a table and overwrite its contents with ``df``."""
        table = self.table(spec)
        table.replace(df)
        return table

    def publish_view(self, name: str, query: str, source: ParquetTable) -> str:
        """Create or replace a view and return its qualified name. ``{source}`` in ``query`` expands to the table."""
        view = f"`{self.database}`.`{name}`"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {query.format(source=source.as_sql())}"
        )
        return view


class CatalogTable:
    """A partitioned warehouse table, created on open if it does not exist.

    New files replace the old ones only when a write commits. A write that fails before committing therefore leaves
    the table unchanged, and a write can read from the table it overwrites.
    """

    enforces_constraints = False

    def __init__(self, warehouse: Warehouse, spec: TableSpec, partition: Field):
        self.spark = warehouse.spark
        self.spec = spec
        self.partition = partition.name
        self.name = f"`{warehouse.database}`.`{spec.name}`"
        self.location = f"{warehouse.folder}/{spec.name}"
        make_folder(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(map(_column_definition, spec.fields))}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({_column_definition(partition)}) "
            f"LOCATION {_quote_sql_string(self.location)}"
        )
        if any(glob_names(self.spark, f"{self.location}/{partition.name}=*")):
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.spark.table(self.name)

    def count(self) -> int:
        """Return the number of rows."""
        return self.read().count()

    def _placed(
        self, df: DataFrame, partition_value: Column, loaded_at: datetime | None
    ) -> DataFrame:
        return df.select(
            *self.spec.values_from(df, loaded_at), partition_value.alias(self.partition)
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        # insertInto matches columns by position, and an existing table may have a different column order.
        df.select(*self.spark.table(self.name).columns).write.insertInto(
            self.name, overwrite=overwrite
        )
        # A streaming query writes through its own session, so this session needs an explicit refresh.
        self.spark.catalog.refreshTable(self.name)


class ParquetTable(CatalogTable):
    """A table that supports overwrite, append and merge. Using a single partition makes full overwrites safe.

    The table is merge-on-read: a merge only appends to a separate edit log, so its cost scales with the number of
    edits. Reads apply the pending edits, and periodic compaction writes them into the base table.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(warehouse, spec, _SINGLE_PARTITION_FIELD)
        self._warehouse = warehouse
        self._edits_spec = spec.unconstrained().extended(
            f"{spec.name}_edits", *_EDIT_FIELDS
        )
        self._edits: ParquetTable | None = None
        self._stored_rows: int | None = None

    def read(self) -> DataFrame:
        """Return the table's current rows, with pending edits applied."""
        return (
            self.spark.sql(f"FROM {self.as_sql()}")
            if self._takes_edits()
            else super().read().drop(self.partition)
        )

    def as_sql(self) -> str:
        """Return a ``FROM`` clause expression that reads the table with pending edits applied."""
        if not self._takes_edits():
            return self.name
        merge_exprs = (
            f"{'min' if f.set_once else 'max'}_by(`{f.name}`, edit_no)"
            for f in self.spec.fields
        )
        return _MERGE_ON_READ_SQL.format(
            table=self.name,
            edits=self.edits().name,
            key=f"`{self.spec.key}`",
            columns=", ".join(f"`{name}`" for name in self.spec.columns),
            merged=", ".join(merge_exprs),
        )

    def replace(self, df: DataFrame, loaded_at: datetime | None = None) -> None:
        """Overwrite all rows, preserving the table definition."""
        metrics = Observation()
        self._insert(
            self._placed(df, F.lit(0), loaded_at).observe(
                metrics, F.count("*").alias("n")
            ),
            overwrite=True,
        )
        if not metrics.get["n"]:
            self._clear()
        if self._takes_edits():
            self.edits()._clear()
        self._stored_rows = metrics.get["n"]

    def append(self, df: DataFrame, loaded_at: datetime | None = None) -> None:
        """Append rows. They become visible only after the entire write succeeds."""
        if self._takes_edits():
            self.merge(self.spec.conform(df, loaded_at), deleted=F.lit(False))
        else:
            self._insert(self._placed(df, F.lit(0), loaded_at), overwrite=False)
            self._stored_rows = None

    def merge(self, edits_df: DataFrame, deleted: Column) -> None:
        """Upsert or delete one row per edit. Idempotent, and requires at most one edit per key."""
        edit_log = self.edits()
        edit_no = (edit_log.read().agg(F.max("edit_no")).first()[0] or 0) + 1
        metadata_cols = F.lit(edit_no).alias("edit_no"), deleted.eqNullSafe(True).alias(
            "deleted"
        )
        edit_log.append(
            edits_df.select(*self.spec.values_from(edits_df), *metadata_cols)
        )
        if self._stored_rows is None:
            self._stored_rows = super().read().count()
        if (
            edit_no >= COMPACTION_MERGE_THRESHOLD
            or edit_log.count() > COMPACTION_RATIO_THRESHOLD * self._stored_rows
        ):
            self.compact()

    def compact(self) -> None:
        """Write pending edits into the base table, making them visible to tools that read its files directly."""
        if self._takes_edits() and not self.edits().read().isEmpty():
            self.replace(self.read())

    def edits(self) -> ParquetTable:
        """Open the edit log table. Only views published after its creation include pending edits."""
        if self.spec.key is None:
            raise ValueError(f"{self.spec.name} needs a primary key to be merged into.")
        self._edits = self._edits or ParquetTable(self._warehouse, self._edits_spec)
        return self._edits

    def _takes_edits(self) -> bool:
        return bool(
            self.spec.key
            and (self._edits or any(glob_names(self.spark, f"{self.location}_edits")))
        )

    def _clear(self) -> None:
        empty_query = (
            f"SELECT {', '.join('NULL' for _ in self.spec.fields)} WHERE false"
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({self.partition} = 0) {empty_query}"
        )


def _column_definition(field: Field) -> str:
    default_clause = (
        "" if field.default is None else f" DEFAULT {_quote_sql_string(field.default)}"
    )
    return f"`{field.name}` {field.type}{default_clause}"


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
