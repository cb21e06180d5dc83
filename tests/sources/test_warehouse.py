"""Tests for Parquet warehouse tables."""

import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowsieve.settings import overriding
from rowsieve.sources.partitioned import BatchTable, ValuePartitionedTable
from rowsieve.sources.warehouse import Warehouse
from rowsieve.spec import Field, TableSpec
from tests.support import NOW, to_multiset, frame

NOTES = TableSpec(
    "notes",
    (Field("id", "bigint", required=True), Field("text", "string", default="it's new")),
    key="id",
)


def notes(spark, *rows):
    return frame(spark, rows, NOTES.schema)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory, simulating a new session without a persistent catalog."""
    return Warehouse(warehouse.spark, warehouse.folder, f"later_{uuid.uuid4().hex}")


def test_append_matches_columns_by_name_and_defaults_only_missing_columns(
    spark, warehouse
):
    table = warehouse.table(
        NOTES.extended("dated", Field("at", "timestamp_ntz", stamped=True))
    )
    table.append(
        frame(
            spark,
            [(None, None, "x", 1)],
            "at timestamp_ntz, text string, other string, id int",
        ),
        NOW,
    )
    table.append(frame(spark, [(2,)], "id bigint"), NOW)
    assert to_multiset(table.read()) == to_multiset(
        [(1, None, None), (2, "it's new", NOW)]
    )


def test_load_timestamp_defaults_to_current_time(spark, warehouse):
    table = warehouse.table(
        NOTES.extended("dated", Field("at", "timestamp_ntz", stamped=True))
    )
    table.append(notes(spark, (1, "a")))
    assert abs(table.read().first().at - datetime.now()) < timedelta(minutes=5)


def test_missing_required_column_fails_before_deleting_rows(spark, warehouse):
    table = warehouse.table(NOTES)
    table.replace(notes(spark, (1, "a")))
    with pytest.raises(ValueError, match="id is required"):
        table.replace(frame(spark, [("b",)], "text string"))
    assert to_multiset(table.read()) == to_multiset([(1, "a")])


def test_view_reflects_replaced_rows(spark, warehouse):
    table = warehouse.table(NOTES)
    view = warehouse.publish_view(
        "total", "SELECT sum(id) AS total FROM {source}", table
    )
    for note_id in (1, 2):
        table.replace(notes(spark, (note_id, "a")))
        assert spark.table(view).first().total == note_id


def test_rows_and_pending_edits_persist_across_sessions(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's a folder"), f"first_{uuid.uuid4().hex}"
    )
    assert not warehouse.has_table("notes")
    table = warehouse.table_holding(notes(spark, (1, "a"), (2, "b")), NOTES)
    assert reopen_warehouse(warehouse).has_table("notes")
    assert to_multiset(reopen_warehouse(warehouse).table(NOTES).read()) == to_multiset(
        [(1, "a"), (2, "b")]
    )
    table.merge(notes(spark, (2, "c")), deleted=F.lit(False))
    assert to_multiset(reopen_warehouse(warehouse).table(NOTES).read()) == to_multiset(
        [(1, "a"), (2, "c")]
    )


def test_rejects_database_name_registered_at_another_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="choose another name"):
        Warehouse(spark, str(tmp_path), warehouse.database)


def test_write_batch_is_idempotent(spark, warehouse):
    table = BatchTable(warehouse, NOTES)
    for batch_no, row in [(0, (1, "a")), (1, (2, "b")), (1, (2, "b"))]:
        table.write_batch(notes(spark, row), batch_no)
    assert to_multiset(table.read()) == to_multiset([(1, "a", 0), (2, "b", 1)])


def test_partition_overwrite_distinguishes_edge_case_values_and_preserves_other_files(
    spark, warehouse
):
    values = [None, "", " ", "it", "IT", "none", "a/b", "é" * 400]
    table = ValuePartitionedTable(warehouse, NOTES, "text")
    table.replace_divisions(notes(spark, *((1, value) for value in values)))
    files_before = to_multiset(table.read().select(F.input_file_name()))
    for _ in range(2):
        table.replace_divisions(notes(spark, (2, None), (2, "it")))
    assert to_multiset(table.read().select("id", "text")) == to_multiset(
        (2 if value in (None, "it") else 1, value) for value in values
    )
    assert (
        len(files_before & to_multiset(table.read().select(F.input_file_name())))
        == len(values) - 2
    )


def test_only_skewed_partition_is_split_across_write_tasks(spark, warehouse):
    skewed_df = spark.range(200_000, numPartitions=8).withColumn(
        "text", F.when(F.col("id") % 1_000 > 0, "dominant")
    )
    table = ValuePartitionedTable(warehouse, NOTES, "text")
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.replace_divisions(skewed_df)
    file_counts = to_multiset(
        table.read().select("text", F.input_file_name()).distinct().select("text")
    )
    assert file_counts == {("dominant",): 8, (None,): 1}


def test_replace_discards_existing_rows_and_pending_edits(spark, warehouse):
    table = warehouse.table_holding(spark.range(100), NOTES)
    table.merge(notes(spark, (200, "b")), deleted=F.lit(False))
    table.replace(notes(spark, (1, "a")))
    assert to_multiset(table.read()) == to_multiset([(1, "a")])
    table.replace(notes(spark))
    assert table.count() == 0


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table_holding(notes(spark, (1, "a")), NOTES)
    for df in (table.read(), spark.range(5)):
        with pytest.raises(PySparkException, match="no text"):
            table.replace(df.withColumn("text", F.raise_error("no text")))
        assert to_multiset(table.read()) == to_multiset([(1, "a")])


def test_pending_edits_are_compacted_at_threshold(spark, warehouse):
    table = warehouse.table_holding(
        notes(spark, *((note_id, "old") for note_id in range(4))), NOTES
    )
    pending_counts = []
    for edit in [(0, "new"), (1, None), (9, "added")]:
        table.merge(notes(spark, edit), deleted=F.isnull("text"))
        pending_counts.append(table.edits().count())
    assert pending_counts == [1, 2, 0]
    base_df = spark.read.parquet(table.location).select("id", "text")
    assert (
        to_multiset(base_df)
        == to_multiset(table.read())
        == to_multiset([(0, "new"), (2, "old"), (3, "old"), (9, "added")])
    )
