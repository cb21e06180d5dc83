"""Reconciliation of the change feed against the stored table and against an export.

Both jobs sort all events globally by employee and time, then compare each with the preceding event. The events are
range-partitioned into equal slices to avoid skew, so an employee with many changes is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.employees.schema import FIELDS
from rowsieve.functions.measures import first_matching_label
from rowsieve.functions.parsing import parse_id
from rowsieve.functions.text import fold
from rowsieve.operators.ordering import (
    with_range_slices,
    running_total,
    with_previous_non_null,
    with_slice_offsets,
)
from rowsieve.plans.incremental.merging import CHANGE_ORDER, is_delete

_DETAIL_FIELDS = tuple(name for name in FIELDS if name != "employee_id")


def classify_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each distinct change's ``effect`` when replayed in order, plus ``changed_columns`` for updates."""
    details = F.struct(*_DETAIL_FIELDS)
    change_events = changes.select(
        "employee_id", *CHANGE_ORDER, F.when(~is_delete(), details).alias("state")
    )
    affected = stored.join(
        changes.select("employee_id").distinct(), "employee_id", "left_semi"
    )
    initial_state = affected.select("employee_id", details.alias("state"))
    events = change_events.dropDuplicates(["change_id"]).unionByName(
        initial_state, allowMissingColumns=True
    )
    order = ["employee_id", *CHANGE_ORDER]
    lagged = with_previous_non_null(
        with_range_slices(events, order),
        "previous",
        F.struct("employee_id", "state"),
        order,
    )

    before = _event_if_same_employee("previous").state
    after = F.col("state")
    effect_conditions = {
        "delete_unknown": after.isNull() & before.isNull(),
        "delete": after.isNull(),
        "insert": before.isNull(),
        "update": before != after,
    }
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~before[name].eqNullSafe(after[name]), name)
            for name in _DETAIL_FIELDS
        )
    )
    return lagged.filter(F.isnotnull("change_id")).select(
        "change_id",
        "employee_id",
        first_matching_label(effect_conditions, otherwise="nothing").alias("effect"),
        F.when(effect_conditions["update"], changed_columns).alias("changed_columns"),
    )


def find_stale_records(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return records that conflict with the change feed as of their export time, or that it has since superseded.

    ``problem`` is ``deleted`` or ``outdated`` (department or status differs) relative to the change in effect at export
    time, identified by ``change_id``. Otherwise it is ``overtaken``, meaning the record has ``later_changes``.
    """
    compared = F.struct(
        *(F.coalesce(fold(name), F.lit("")) for name in ("department", "status"))
    ).alias("terms")
    records = raw.select(
        parse_id("employee_id"), "exported_at", "row_no", compared, F.lit(0)
    )
    records = records.toDF(
        "employee_id", "changed_at", "row_no", "terms", "pending"
    ).dropna()
    feed = changes.select(
        "employee_id", *CHANGE_ORDER, compared, is_delete().alias("deletes")
    ).distinct()
    # Seed each employee's running total with their change count; each change then decrements it.
    change_counts = feed.groupBy("employee_id").agg(F.count("*").alias("pending"))
    events = records
    for df in (feed.withColumn("pending", F.lit(-1)), change_counts):
        events = events.unionByName(df, allowMissingColumns=True)

    # Nulls sort first, so a change precedes export records with the same timestamp.
    order = ["employee_id", "changed_at", "row_no", "change_id"]
    sliced, _ = with_slice_offsets(with_range_slices(events, order), F.col("pending"))
    change = F.when(
        F.isnotnull("change_id"),
        F.struct("employee_id", "change_id", "terms", "deletes"),
    )
    lagged = with_previous_non_null(sliced, "latest", change, order)
    lagged = lagged.withColumn("later_changes", running_total(F.col("pending"), order))

    effective_change = _event_if_same_employee("latest")
    stale_conditions = {
        "deleted": effective_change.deletes,
        "outdated": effective_change.terms != F.col("terms"),
        "overtaken": F.col("later_changes") > 0,
    }
    labelled = lagged.withColumns(
        {
            "problem": first_matching_label(stale_conditions),
            "change_id": effective_change.change_id,
        }
    )
    stale = labelled.filter(F.isnotnull("row_no") & F.isnotnull("problem"))
    return stale.select(
        "row_no", "employee_id", "problem", "change_id", "later_changes"
    )


def _event_if_same_employee(event_col: str) -> Column:
    return F.when(
        F.col(event_col).employee_id == F.col("employee_id"), F.col(event_col)
    )
