"""History reconstruction from the change feed, since the employee table only stores current state."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.employees.schema import CLEAN
from rowsieve.functions.measures import sum_or_zero
from rowsieve.operators.changes import latest_per_key, build_version_history
from rowsieve.plans.incremental.merging import CHANGE_ORDER, is_delete
from rowsieve.spec import Field, TableSpec

TRACKED_COLUMNS = ("department", "salary", "status")

HISTORY = TableSpec(
    "employee_history",
    (
        Field("employee_id", "bigint", required=True),
        Field("version_no", "int", required=True),
        Field("valid_from", "timestamp_ntz", required=True),
        Field("valid_to", "timestamp_ntz"),
        *CLEAN.pick(*TRACKED_COLUMNS),
    ),
)


def build_employee_history(changes_df: DataFrame) -> DataFrame:
    """Return each employee's SCD Type 2 history of the tracked columns. The current version has a null ``valid_to``."""
    return build_version_history(
        changes_df,
        "employee_id",
        *CHANGE_ORDER,
        state=F.when(~is_delete(), F.struct(*TRACKED_COLUMNS))
    )


def headcount_by_day(
    employees_df: DataFrame, changes_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each department's end-of-day headcount and payroll for every day on which it had employees.

    To avoid one row per employee per day, each assignment contributes a positive delta on its first day and a negative
    delta after its last. Only the departments' running totals are exploded to daily rows.
    """
    totals_df = (
        _build_assignment_intervals(employees_df, changes_df, start_date, end_date)
        .groupBy("department", "day", "left_on")
        .agg(F.count("*").alias("heads"), sum_or_zero("salary").alias("pay"))
    )
    signed_deltas = F.stack(
        F.lit(2), "day", "heads", "pay", "left_on", -F.col("heads"), -F.col("pay")
    )
    deltas_df = (
        totals_df.select("department", signed_deltas.alias("day", "heads", "pay"))
        .filter(F.isnotnull("day"))
        .groupBy("department", F.greatest("day", F.lit(start_date)).alias("day"))
        .agg(F.sum("heads").alias("heads"), F.sum("pay").alias("pay"))
    )
    window = Window.partitionBy("department").orderBy("day")
    running_totals_df = deltas_df.select(
        "department",
        F.sequence(
            "day",
            F.coalesce(F.date_sub(F.lead("day").over(window), 1), F.lit(end_date)),
        ).alias("days"),
        F.sum("heads").over(window).alias("headcount"),
        F.sum("pay").over(window).cast("decimal(20,2)").alias("salary_total"),
    )
    staffed_df = running_totals_df.filter(F.col("headcount") > 0)
    return staffed_df.select(
        F.explode("days").alias("report_day"), "department", "headcount", "salary_total"
    )


def _build_assignment_intervals(
    employees_df: DataFrame, changes_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each employee's department and salary intervals, from ``day`` (inclusive) to ``left_on`` (exclusive).

    Changes are first deduplicated to the latest per employee and day of the period, which bounds the size of each
    window partition.
    """
    day = F.greatest(F.col("changed_at").cast("date"), F.lit(start_date)).alias("day")
    assignment_cols = ["employee_id", "department", "salary"]
    dated_df = changes_df.select(
        *assignment_cols, day, is_delete().alias("absent"), *CHANGE_ORDER
    )
    in_period_df = dated_df.filter(F.col("day") <= F.lit(end_date))
    daily_df = latest_per_key(in_period_df, ["employee_id", "day"], CHANGE_ORDER).drop(
        *CHANGE_ORDER
    )
    initial_df = employees_df.select(
        *assignment_cols,
        F.lit(start_date - timedelta(days=1)).alias("day"),
        F.lit(False).alias("absent")
    )
    interval_end = F.lead("day").over(Window.partitionBy("employee_id").orderBy("day"))
    return (
        initial_df.unionByName(daily_df)
        .withColumn("left_on", interval_end)
        .filter(~F.col("absent"))
    )
