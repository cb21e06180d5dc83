"""Quality gate that quarantines exports whose reject rate is far above the baseline for their source system."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.employees.validation import validate_records
from rowsieve.functions.measures import percentage
from rowsieve.operators.joins import lookup
from rowsieve.operators.rules import is_rejected
from rowsieve.sources.store import Table
from rowsieve.workspace import snapshot

# Minimums for an alert: prior exports, records in the export, and percentage points above the baseline reject rate.
MIN_HISTORY = 3
MIN_RECORDS = 20
ALERT_THRESHOLD_POINTS = 25


def apply_quality_gate(
    raw_df: DataFrame, target: Table, quarantine: Table, as_of: date
) -> DataFrame:
    """Validate each source's daily export independently and quarantine entire exports that trigger an alert.

    Returns the metrics and ``alert`` flag for each export. A source's baseline is the lower median of its reject
    rates on prior days, so later days never change a result.
    """
    export_key = F.struct(
        "source_system", F.col("exported_at").cast("date").alias("export_day")
    )
    keyed_df = raw_df.withColumn("export", export_key)
    validated_df = validate_records(keyed_df, as_of, within=["export"])
    counts_df = validated_df.groupBy("export").agg(
        F.count("*").alias("records"), F.count_if(is_rejected()).alias("rejected")
    )
    alerts_snapshot = snapshot(_with_alerts(counts_df), "verdicts")

    flagged_df = lookup(
        keyed_df,
        alerts_snapshot.select("export", "alert"),
        ["export"],
        spread_by="row_no",
        how="inner",
    )
    quarantine.replace(flagged_df.filter(F.col("alert")))
    target.replace(flagged_df.filter(~F.col("alert")))
    return alerts_snapshot.frame.select(
        "export.*", "records", "rejected", "reject_pct", "usual_pct", "alert"
    )


def _with_alerts(counts_df: DataFrame) -> DataFrame:
    export_day = F.col("export.export_day")
    # Window size is bounded by the number of days, regardless of how many records a source sends.
    source_window = Window.partitionBy(
        "export.source_system", export_day.isNull()
    ).orderBy(export_day)
    history = F.sort_array(
        F.collect_list("reject_pct").over(
            source_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    lower_median = F.get("history", F.expr("int((size(history) - 1) div 2)"))
    should_alert = (F.col("records") >= MIN_RECORDS) & (
        F.col("reject_pct") >= F.col("usual_pct") + ALERT_THRESHOLD_POINTS
    )
    return (
        counts_df.withColumn(
            "reject_pct", percentage(F.col("rejected"), F.col("records"))
        )
        .withColumn("history", history)
        .withColumn("usual_pct", F.when(F.size("history") >= MIN_HISTORY, lower_median))
        .withColumn("alert", should_alert.eqNullSafe(True))
        .drop("history")
    )
