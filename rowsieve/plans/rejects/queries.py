"""Named queries for the reject archive."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsieve.employees.schema import FIELDS
from rowsieve.employees.validation import DUPLICATE, FUTURE_HIRE, INVALID_EMAIL
from rowsieve.functions.draws import DEFAULT_SEED, RowRandomGenerator
from rowsieve.functions.measures import first_matching_label, percentage
from rowsieve.functions.parsing import parse_date, parse_id
from rowsieve.operators.changes import latest_per_key
from rowsieve.operators.joins import lookup
from rowsieve.operators.rules import RAW_DATA_SEPARATOR
from rowsieve.operators.sampling import sample_per_group
from rowsieve.sources import dataset
from rowsieve.sources.dataset import DEFAULT_AS_OF

SAMPLE_PER_REASON = 50


def reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejects per reason and load day, with the share of the daily total and change from the previous load."""
    counts_df = (
        dataset.reject_archive(spark, data_dir)
        .filter(F.isnotnull("rejected_at") & F.isnotnull("reject_reason"))
        .groupBy(F.col("rejected_at").cast("date").alias("load_day"), "reject_reason")
        .agg(F.count("*").alias("cnt"))
    )
    # Zero-fill days on which a reason doesn't occur. Both lists are bounded by the number of days, not of rejects.
    daily_totals = (
        counts_df.groupBy("load_day")
        .agg(F.sum("cnt").alias("day_total"))
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    counts_by_day = F.map_from_entries(
        F.collect_list(F.struct("load_day", "cnt"))
    ).alias("by_day")
    grid_df = (
        counts_df.groupBy("reject_reason")
        .agg(counts_by_day)
        .withColumn("days", daily_totals)
        .select("*", F.inline_outer("days"))
    )
    filled_df = grid_df.withColumn(
        "cnt", F.coalesce(F.try_element_at("by_day", "load_day"), F.lit(0))
    )
    previous_count = F.lag("cnt").over(
        Window.partitionBy("reject_reason").orderBy("load_day")
    )
    return filled_df.select(
        "load_day",
        "reject_reason",
        "cnt",
        percentage(F.col("cnt"), F.col("day_total")).alias("share_pct"),
        (F.col("cnt") - previous_count).alias("cnt_change"),
    )


def recurring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records rejected with identical raw data on two or more days."""
    load_day = F.col("rejected_at").cast("date")
    stats_df = (
        dataset.reject_archive(spark, data_dir)
        .filter(F.isnotnull("raw_data") & F.isnotnull("rejected_at"))
        .groupBy("raw_data")
        .agg(
            F.min("reject_id").alias("first_reject_id"),
            # A distinct count would shuffle raw_data a second time. The set is bounded by the number of days.
            F.size(F.collect_set(load_day)).cast("bigint").alias("load_days"),
            F.count("*").alias("rejections"),
            F.min(load_day).alias("first_day"),
            F.max(load_day).alias("last_day"),
            _last_reason(),
        )
    )
    raw_data, first_reject_id, *metric_cols = stats_df.columns
    return stats_df.filter(F.col("load_days") > 1).select(
        first_reject_id, raw_data, *metric_cols
    )


def replay_matured_rejects(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each employee's latest future-hire reject as ``loaded``, ``unreadable``, ``due`` or ``waiting``.

    ``raw_data`` omits null fields, but these records passed the missing-field rule, so the first five aren't shifted.
    """
    tokens = F.split("raw_data", re.escape(RAW_DATA_SEPARATOR))
    fields = [
        F.get(tokens, FIELDS.index(name)).alias(name)
        for name in ("employee_id", "email", "hire_date")
    ]
    rejects_df = (
        dataset.reject_archive(spark, data_dir)
        .filter(F.col("reject_reason") == FUTURE_HIRE)
        .select("reject_id", *fields)
        .filter(F.isnotnull("hire_date"))
        .withColumns({"email": F.lower("email"), "hire_date": parse_date("hire_date")})
    )
    latest_df = latest_per_key(rejects_df, ["employee_id"], ["reject_id"])
    stored_df = dataset.read_stored_employees(spark, data_dir).select(
        "email", F.lit(True).alias("loaded")
    )
    loaded_df = stored_df.join(
        rejects_df.select("email").distinct(), "email", "left_semi"
    )
    conditions = {
        "loaded": F.col("loaded"),
        "unreadable": F.isnull("hire_date"),
        "due": F.col("hire_date") <= F.lit(as_of),
    }
    outcome = first_matching_label(conditions, otherwise="waiting").alias("outcome")
    return lookup(latest_df, loaded_df, ["email"], spread_by="reject_id").select(
        *latest_df.columns, outcome
    )


def unresolved_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected employees who have a parseable id and are still missing from the stored table."""
    tokens = F.split("raw_data", re.escape(RAW_DATA_SEPARATOR))
    rejected_employees_df = (
        dataset.reject_archive(spark, data_dir)
        .filter(
            F.col("reject_reason").isin(DUPLICATE, INVALID_EMAIL, FUTURE_HIRE)
            | _starts_before_hire_date(tokens)
        )
        .groupBy(parse_id(F.get(tokens, 0)).alias("employee_id"))
        .agg(
            F.count("*").alias("rejections"),
            F.max("rejected_at").alias("last_rejected_at"),
            _last_reason(),
        )
        .filter(F.isnotnull("employee_id"))
    )
    return rejected_employees_df.join(
        dataset.read_stored_employees(spark, data_dir), "employee_id", "left_anti"
    )


def sample_rejects_for_review(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Take a stratified sample of up to 50 rejects per reason, so that manual review also covers rare reasons."""
    archive_df = dataset.reject_archive(spark, data_dir).select(
        "reject_id", "reject_reason", "raw_data", "rejected_at"
    )
    return sample_per_group(
        archive_df,
        ["reject_reason"],
        SAMPLE_PER_REASON,
        RowRandomGenerator("reject_id", seed),
    )


def _starts_before_hire_date(tokens: Column) -> Column:
    """Check that the leading number of a record that may lack its id can't be a salary or a later field.

    ``raw_data`` omits null fields, so look for an email or hire date shortly after the first token. Dates in the last
    two tokens are ignored because they could be the birth date.
    """
    max_email_index = FIELDS.index("email")
    max_date_index = F.least(F.lit(FIELDS.index("hire_date")), F.size(tokens) - 3)
    has_email = F.exists(
        F.slice(tokens, 2, max_email_index), lambda token: token.contains("@")
    )
    date_candidates = F.slice(tokens, 2, F.greatest(max_date_index, F.lit(0)))
    return has_email | F.exists(
        date_candidates, lambda token: parse_date(token).isNotNull()
    )


def _last_reason() -> Column:
    return F.max_by("reject_reason", F.struct("rejected_at", "reject_id")).alias(
        "last_reason"
    )
