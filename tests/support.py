"""Test data builders and result comparison helpers. All personal data in the tests is fictional."""

import io
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsieve.employees import schema
from rowsieve.sources import dataset

TODAY = date(2026, 1, 1)
NOW = datetime(2026, 1, 1)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def record(row_no: int, **changes) -> dict:
    """Build a raw record whose defaults pass every validation rule. Keyword arguments override fields."""
    return {
        "row_no": row_no,
        "employee_id": str(row_no),
        "first_name": "ana",
        "last_name": "ito",
        "email": f"ana{row_no}@example.com",
        "hire_date": "2020-01-01",
        "salary": "60000",
        "birth_date": "1990-06-15",
    } | changes


def employee(number: int, **changes) -> dict:
    """Build a typed employee whose defaults satisfy every constraint. Keyword arguments override fields."""
    return {
        "employee_id": number,
        "first_name": "Ana",
        "last_name": "Ito",
        "email": f"ana{number}@example.com",
        "hire_date": date(2020, 1, 1),
        "salary": Decimal(60_000),
    } | changes


def to_raw_fields(typed_record: dict) -> dict:
    """Convert a typed employee's fields to raw export strings, preserving nulls."""
    return {
        name: None if typed_record[name] is None else str(typed_record[name])
        for name in schema.FIELDS
    }


def make_change(
    change_id: int, employee_id: int, day: int, change_type: str = "upsert", **changes
) -> dict:
    """Build a change event that occurred and was received on the given day of October 2025."""
    event_time = datetime(2025, 10, day)
    fields = (
        {"employee_id": employee_id}
        if change_type == "delete"
        else employee(employee_id)
    )
    metadata = {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": event_time,
        "received_at": event_time,
    }
    return metadata | fields | changes


def make_arrow_table(rows, columns: str) -> pa.Table:
    spark_schema = StructType.fromDDL(columns)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema=to_arrow_schema(spark_schema))


def frame(spark, rows, columns: str):
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(
        make_arrow_table(rows, columns), StructType.fromDDL(columns)
    )


def make_raw_df(spark, records):
    return frame(spark, records, dataset.RAW.schema)


def write_dataset(data_dir: Path, **tables) -> str:
    """Write each dataset table as Parquet and return the directory. Omitted tables are written empty."""
    for spec in dataset.TABLES:
        pq.write_table(
            make_arrow_table(tables.get(spec.name, []), spec.schema),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in dataset.TABLES:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or iterable to a multiset of rows, ignoring order but counting duplicates."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(tuple, rows))


def apply_column_function(spark, function, values, value_type: str = "string") -> list:
    """Apply a column function to each of the values."""
    df = frame(spark, [(value,) for value in values], f"value {value_type}")
    return [
        result
        for (result,) in df.coalesce(1).select(function(F.col("value"))).collect()
    ]


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def shuffled_rows(spark):
    """Yield a function that counts the shuffle records written by jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def count_shuffle_records() -> int:
        tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
        jvm_sc.listenerBus().waitUntilEmpty()
        status_store = jvm_sc.statusStore()
        records_by_stage = {}
        for job_id in tracker.getJobIdsForGroup(job_group):
            completed_stages = 0
            for stage_id in tracker.getJobInfo(job_id).stageIds:
                # In long sessions the status store evicts skipped stages first, even recent ones. They wrote no records.
                with suppress(Py4JJavaError):
                    attempt = status_store.lastStageAttempt(stage_id)
                    records_by_stage[stage_id] = attempt.shuffleWriteRecords()
                    completed_stages += attempt.status().name() == "COMPLETE"
            assert (
                completed_stages >= status_store.job(job_id).numCompletedStages()
            ), "A stage that ran is missing from the count."
        return sum(records_by_stage.values())

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield count_shuffle_records
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
