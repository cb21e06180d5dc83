"""Tables in a relational database, written and read by the executors over JDBC."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from rowsieve.folders import full_uri
from rowsieve.operators.joins import lookup
from rowsieve.settings import is_local_mode
from rowsieve.sources.dialects import dialect_for
from rowsieve.spec import TableSpec
from rowsieve.workspace import discarding_snapshots, new_scratch_path, snapshot

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.rowsieve.jdbc."
DEFAULT_CONNECTIONS = 8
_JDBC_BATCH_SIZE = 5_000
_SAMPLED_KEYS_PER_CONNECTION = 200
_UNIQUE_VIOLATION = "23505"


@dataclass(frozen=True)
class Database:
    """A database at a JDBC URL. ``connections`` is the maximum number of concurrent connections per read or write."""

    spark: SparkSession
    url: str
    login: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def from_settings(
        cls, spark: SparkSession, environment: Mapping[str, str] = os.environ
    ) -> Database | None:
        """Return the configured database, or None if there is none.

        The session's ``spark.rowsieve.jdbc.url``, ``.user``, ``.password`` and ``.connections`` take precedence over the
        PostgreSQL environment variables ``PG_HOST``, ``PG_PORT``, ``PG_DB``, ``PG_USER`` and ``PG_PASSWORD``.
        """

        def get_setting(name: str, fallback: str | None = None) -> str | None:
            return spark.conf.get(SETTING_PREFIX + name, None) or fallback

        url = get_setting("url")
        if not url and "PG_HOST" in environment:
            host = environment["PG_HOST"]
            port = environment.get("PG_PORT", "5432")
            url = f"jdbc:postgresql://{host}:{port}/{environment.get('PG_DB', 'employee_db')}"
        if not url:
            return None
        credentials = {
            name: get_setting(name, environment.get(f"PG_{name.upper()}"))
            for name in ("user", "password")
        }
        connections = int(get_setting("connections") or DEFAULT_CONNECTIONS)
        return cls(
            spark,
            url,
            {name: value for name, value in credentials.items() if value},
            connections,
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an empty embedded Derby database, visible only to the driver, to test a load without a server."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors can't reach an embedded database. Set {SETTING_PREFIX}url."
            )
        # Derby would otherwise write a log file to the working directory. Its errors are still raised as exceptions.
        properties = spark._jvm.System.getProperties()
        properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        scheme, _, path = full_uri(
            spark, new_scratch_path(spark, "database")
        ).partition(":")
        location = (
            f"directory:{path}" if scheme == "file" else f"memory:{uuid.uuid4().hex}"
        )
        return cls(spark, f"jdbc:derby:{location};create=true")

    @property
    def options(self) -> dict[str, str]:
        """The options that Spark's JDBC source needs to connect to this database."""
        driver_class = self._connector().getClass().getName()
        properties = {**dialect_for(self.url).connection_properties, **self.login}
        return {
            "url": self.url,
            "driver": driver_class,
            "preferTimestampNTZ": "true",
            **properties,
        }

    def table(self, spec: TableSpec) -> DatabaseTable:
        """Open a table, creating it with its constraints and indexes if it does not exist."""
        if spec.key is None:
            raise ValueError(
                f"{spec.name} needs a primary key, or a retried task could insert its rows twice."
            )
        if not self.has_table(spec.name):
            self.execute(*dialect_for(self.url).create_statements(spec))
        return DatabaseTable(self, spec)

    def publish_view(self, name: str, query: str, source: DatabaseTable) -> str:
        """Create or replace a view and return its full name. In ``query``, ``{source}`` is the table placeholder."""
        if dialect_for(self.url).hosts_report_views:
            self.execute(
                f"CREATE OR REPLACE VIEW {name} AS {query.format(source=source.name)}"
            )
        else:
            self.spark.sql(query, source=source.read()).createOrReplaceTempView(name)
        return name

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            for sql in statements:
                jdbc_statement.execute(sql)

    def number(self, query: str) -> int | None:
        """Return the integer result of a scalar query, or None if it returns no rows."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(query)
            return result_set.getLong(1) if result_set.next() else None

    def has_table(self, name: str) -> bool:
        """Return whether a table with this name exists."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), stored_name, None)
            ) as matches:
                return matches.next()

    def _connector(self) -> JavaObject:
        """Find the JDBC driver for the URL. ``DriverManager`` wouldn't see drivers added with ``--jars``."""
        java = self.spark._jvm.java
        for driver in java.util.ServiceLoader.load(
            java.lang.Class.forName("java.sql.Driver")
        ).iterator():
            if driver.acceptsURL(self.url):
                return driver
        url_prefix = ":".join(self.url.split(":")[:2])
        raise RuntimeError(
            f"No JDBC library for {url_prefix} was found. Add its jar with --jars."
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.login.items():
            properties.setProperty(name, value)
        with closing(self._connector().connect(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


class DatabaseTable:
    """A table whose constraints the database enforces."""

    enforces_constraints = True

    def __init__(self, database: Database, spec: TableSpec):
        self.database = database
        self.spec = spec
        self.name = spec.name
        self._dialect = dialect_for(database.url)
        self._dates = [column.name for column in spec.fields if column.type == "date"]

    def read(self) -> DataFrame:
        """Read the table's current rows over parallel connections, partitioned by primary key range."""
        properties = {**self.database.options, "fetchsize": str(_JDBC_BATCH_SIZE)}
        columns = (
            self._dialect.date_to_select(c) if c in self._dates else f'"{c}"'
            for c in self.spec.columns
        )
        subquery = f"(SELECT {', '.join(columns)} FROM {self.name}) AS source_rows"
        reader = self.database.spark.read
        df = reader.jdbc(
            self.database.url,
            subquery,
            predicates=self._key_ranges(),
            properties=properties,
        )
        return self.spec.conform(
            df.withColumns(
                {name: self._dialect.date_received(name) for name in self._dates}
            )
        )

    def count(self) -> int:
        """Return the row count, computed by the database."""
        return self.database.number(f"SELECT COUNT(*) FROM {self.name}")

    @discarding_snapshots()
    def replace(self, df: DataFrame, loaded_at: datetime | None = None) -> None:
        """Truncate the table and insert the rows, preserving its constraints, indexes and dependent views.

        Each task inserts in one transaction, so a failed task writes nothing unless it fails just after its commit.
        Its retry then violates the primary key, and the load resumes with the keys that are still missing.
        Duplicate keys or unique values in the input fail the load once a retry makes no progress.
        """
        source_df = self.spec.conform(df, loaded_at)
        # Spark's overwrite mode would drop the table in any database whose dialect it doesn't recognize.
        self.database.execute(f"TRUNCATE TABLE {self.name}")
        unique_violation = self._insert(source_df)
        inserted_count = 0
        while unique_violation:
            existing_keys = snapshot(self.read().select(self.spec.key), "inserted-keys")
            if existing_keys.rows == source_df.count():
                return
            if existing_keys.rows == inserted_count:
                raise unique_violation
            log.warning(
                "Rows collided in %s; going on from the %d that it holds",
                self.name,
                existing_keys.rows,
            )
            missing_df = lookup(
                source_df,
                existing_keys,
                [self.spec.key],
                spread_by=None,
                how="left_anti",
            )
            # Recount even if this insert succeeds: the anti join silently skips duplicates of an existing key.
            unique_violation = self._insert(missing_df) or unique_violation
            inserted_count = existing_keys.rows

    def _insert(self, df: DataFrame) -> Py4JJavaError | None:
        """Insert the rows. Return a primary key or unique constraint violation, and raise any other error."""
        output_df = df.withColumns(
            {name: self._dialect.date_to_send(name) for name in self._dates}
        )
        # The writer's numPartitions option would coalesce, which also reduces upstream parallelism.
        writer = (
            output_df.repartition(self.database.connections)
            .write.format("jdbc")
            .mode("append")
        )
        try:
            writer.save(
                dbtable=self.name, batchsize=_JDBC_BATCH_SIZE, **self.database.options
            )
        except Py4JJavaError as error:
            if _UNIQUE_VIOLATION not in self._sql_states(error.java_exception):
                raise
            return error
        return None

    def _sql_states(self, error: JavaObject | None) -> Iterator[str]:
        sql_exception_class = self.database.spark._jvm.java.lang.Class.forName(
            "java.sql.SQLException"
        )
        while error is not None:
            if sql_exception_class.isInstance(error):
                yield error.getSQLState()
            error = error.getCause()

    def _key_ranges(self) -> list[str]:
        """Return predicates for roughly balanced key ranges, using quantiles of a small database-side sample.

        IDs are clustered, so equal-width ranges would skew most rows onto one connection.
        """
        database = self.database
        key = f'"{self.spec.key}"'
        fraction = min(
            1.0,
            _SAMPLED_KEYS_PER_CONNECTION * database.connections / max(1, self.count()),
        )
        query = f"SELECT {key} FROM {self._dialect.sample_of(self.name, fraction)}"
        sample_df = database.spark.read.load(
            format="jdbc", query=query, **database.options
        )
        sampled_keys = sorted(value for (value,) in sample_df.collect())
        step = len(sampled_keys) // database.connections + 1
        boundaries = sampled_keys[step::step]
        if not boundaries:
            return ["1 = 1"]
        inner_ranges = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
        )
        return [f"{key} < {boundaries[0]}", *inner_ranges, f"{key} >= {boundaries[-1]}"]
