"""Tests for JDBC tables, using an embedded database. All addresses and passwords are fake."""

from datetime import date, datetime

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from rowsieve.employees.cleaning import enrich
from rowsieve.employees.schema import CLEAN, REJECTED, TYPED
from rowsieve.settings import overriding
from rowsieve.sources.database import Database, DatabaseTable
from tests.support import TODAY, to_multiset, employee, frame


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def make_typed_df(spark, *employees):
    return frame(spark, employees, TYPED.schema)


def test_replace_overwrites_rows_and_matches_columns_by_name(spark, database):
    table = database.table(TYPED)
    table.replace(make_typed_df(spark, employee(1), employee(2)))
    df = make_typed_df(
        spark,
        employee(3, email="a@x.test", address=""),
        employee(4, email="a@x.test ", city="🏠" * 50),
    )
    table.replace(df.select(df.columns[::-1]))
    assert to_multiset(database.table(TYPED).read()) == to_multiset(df)


@pytest.mark.parametrize(
    "defect", [{"employee_id": 1}, {"email": "ana1@example.com"}, {"hire_date": None}]
)
def test_replace_preserves_constraints(spark, database, defect):
    table = database.table(TYPED)
    table.replace(make_typed_df(spark, employee(1)))
    with pytest.raises(Py4JJavaError, match="duplicate key|cannot accept a NULL"):
        table.replace(make_typed_df(spark, employee(1), employee(2, **defect)))


def test_load_recovers_from_repeated_task_failures_after_commit(
    spark, database, monkeypatch
):
    df = make_typed_df(spark, *map(employee, range(200)))
    original_insert = DatabaseTable._insert
    failures = iter(range(3))

    def insert_after_partial_commit(table, pending_df):
        if next(failures, None) is not None:
            original_insert(table, pending_df.limit(1))
        return original_insert(table, pending_df)

    monkeypatch.setattr(DatabaseTable, "_insert", insert_after_partial_commit)
    table = database.table(TYPED)
    table.replace(df)
    assert to_multiset(table.read()) == to_multiset(df)


def test_read_partitions_are_balanced_with_skewed_keys(spark, database):
    df = make_typed_df(spark, *map(employee, [-(2**63), *range(77), 2**63 - 1]))
    table = database.table(TYPED)
    table.replace(df)
    assert sorted(
        to_multiset(table.read().select(F.spark_partition_id())).values()
    ) == [9] + [10] * (database.connections - 1)
    assert to_multiset(table.read()) == to_multiset(df)


def test_count_is_pushed_down_to_database(spark, database):
    table = database.table(TYPED)
    table.replace(make_typed_df(spark, *map(employee, range(5))))
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    assert table.count() == 5
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup()) == max(
        jobs_before
    )


def test_dates_in_julian_gregorian_gap_round_trip(spark, database):
    gap_start = date(1582, 10, 5)
    gap_end = date(1582, 10, 14)
    dates = [
        (gap_start, None),
        (gap_start, gap_end),
        (date(1582, 10, 4), gap_end),
        (date(1, 1, 1), date(9999, 12, 31)),
    ]
    df = make_typed_df(
        spark,
        *(
            employee(i, hire_date=hire_date, birth_date=birth_date)
            for i, (hire_date, birth_date) in enumerate(dates)
        )
    )
    table = database.table(TYPED)
    table.replace(df)
    assert to_multiset(table.read()) == to_multiset(df)


def test_load_timestamp_is_independent_of_session_time_zone(spark, database):
    loaded_at = datetime(2025, 3, 9, 2, 30, 0, 123456)
    with overriding(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        table = database.table(CLEAN)
        table.replace(
            enrich(make_typed_df(spark, employee(1)), TODAY).drop("status"), loaded_at
        )
        assert to_multiset(table.read().select("status", "created_at")) == to_multiset(
            [("Active", loaded_at)]
        )


def test_from_settings_returns_none_when_unconfigured(spark):
    assert Database.from_settings(spark, {}) is None


def test_from_settings_reads_postgresql_env_vars(spark):
    database = Database.from_settings(
        spark, {"PG_HOST": "db.test", "PG_USER": "loader", "PG_PASSWORD": "made-up"}
    )
    assert database.url == "jdbc:postgresql://db.test:5432/employee_db"
    assert database.login == {"user": "loader", "password": "made-up"}
    assert "made-up" not in repr(database)


def test_missing_jdbc_driver_raises_descriptive_error(spark):
    with pytest.raises(RuntimeError, match="No JDBC library for jdbc:unknown was"):
        Database(spark, "jdbc:unknown://db.test/x?password=made-up").table(TYPED)


def test_session_conf_takes_precedence_over_env_vars(spark):
    with overriding(
        spark,
        {
            "spark.rowsieve.jdbc.url": "jdbc:other:db",
            "spark.rowsieve.jdbc.connections": "2",
        },
    ):
        database = Database.from_settings(spark, {"PG_HOST": "db.test"})
    assert (database.url, database.connections) == ("jdbc:other:db", 2)
