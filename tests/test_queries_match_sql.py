"""Check that every query with an exact result matches its reference SQL in rows, column names and types."""

import pytest

from rowsieve.catalog import get_named_queries
from rowsieve.settings import overriding
from rowsieve.sql_files import has_sql, read_sql
from tests.support import NO_BROADCASTS, to_multiset, run_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = sorted(filter(has_sql, QUERIES))
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - set(QUERIES_WITH_SQL))
QUERIES_EMPTY_ON_SAMPLE = {"merge_email_conflicts"}

NON_DEFAULT_SESSION_CONF = {
    **NO_BROADCASTS,
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "3",
}


def assert_matches_sql(spark, name, data_dir):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(read_sql(name), data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
    return actual


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dataset, name):
    result = assert_matches_sql(spark, name, sample_dataset)
    assert (result.num_rows == 0) == (name in QUERIES_EMPTY_ON_SAMPLE)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_non_default_session_conf(
    spark, awkward_dataset, name
):
    with overriding(spark, NON_DEFAULT_SESSION_CONF):
        assert assert_matches_sql(spark, name, awkward_dataset).num_rows > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dataset, name):
    assert_matches_sql(spark, name, empty_dataset)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_tables(
    spark, empty_dataset, name
):
    assert QUERIES[name](spark, empty_dataset).collect() == []


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_are_independent_of_session_conf(
    spark, awkward_dataset, name
):
    baseline = to_multiset(QUERIES[name](spark, awkward_dataset))
    with overriding(spark, NON_DEFAULT_SESSION_CONF):
        assert to_multiset(QUERIES[name](spark, awkward_dataset)) == baseline
    assert baseline
