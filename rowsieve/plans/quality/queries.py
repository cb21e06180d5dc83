"""Named queries for profiling the raw export and checking its data quality."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsieve.employees import validation
from rowsieve.employees.cleaning import FIELD_NORMALISERS
from rowsieve.employees.schema import FIELDS
from rowsieve.employees.validation import EMAIL_PATTERN, validate_records, reject_rules
from rowsieve.functions.measures import first_matching_label, percentage
from rowsieve.functions.text import (
    fold,
    is_blank,
    proper_case,
    text_after,
    null_if_blank,
    is_full_match,
)
from rowsieve.operators import profiling
from rowsieve.operators.reshape import unpivot_columns
from rowsieve.plans.quality.alerts import apply_quality_gate
from rowsieve.plans.quality.repairs import find_likely_typos, repair_records
from rowsieve.sources import dataset
from rowsieve.sources.dataset import DEFAULT_AS_OF
from rowsieve.sources.warehouse import Warehouse

TYPED_FIELDS = ("employee_id", "manager_id", "salary", "hire_date", "birth_date")
PLACEHOLDER_MIN_FREQUENCY = Fraction(1, 1_000)
# A HyperLogLog sketch with 2**15 registers has a standard error of about 0.6%.
SKETCH_BITS = 15


def quality_flags(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag the rules each raw record violates. A flag is null when its rule can't be evaluated."""
    return validate_records(dataset.read_raw_export(spark, data_dir), as_of).select(
        "row_no",
        "missing_critical",
        "repeated_id",
        "repeated_email",
        "is_duplicate",
        "invalid_email",
        "future_hire_date",
    )


def rule_overlap_counts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count records per combination of violated rules. The quarantine shows only the first violation."""
    violation_flags = [
        F.col(rule.name).eqNullSafe(True).alias(rule.name)
        for rule in reject_rules(as_of)
    ]
    return (
        validate_records(dataset.read_raw_export(spark, data_dir), as_of)
        .groupBy(violation_flags)
        .agg(F.count("*").alias("records"))
    )


def quality_by_source_day(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the record count, reject counts by reason and reject rate per source system and day."""
    reason_counts = validation.counts_by_reason()
    counts_df = (
        validate_records(dataset.read_raw_export(spark, data_dir), as_of)
        .groupBy("source_system", F.col("exported_at").cast("date").alias("export_day"))
        .agg(
            F.count("*").alias("records"),
            *(count.alias(name) for name, count in reason_counts.items()),
        )
    )
    return counts_df.withColumn(
        "reject_pct", percentage(sum(map(F.col, reason_counts)), F.col("records"))
    )


def quality_alerts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Quarantine daily exports with a reject rate far above their source's baseline and return per-export metrics."""
    warehouse = Warehouse.scratch(spark)
    target, quarantine = (
        warehouse.table(dataset.RAW.extended(name))
        for name in ("exports_to_load", "exports_held")
    )
    return apply_quality_gate(
        dataset.daily_exports(spark, data_dir), target, quarantine, as_of
    )


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-blank raw values that become null when parsed to their target type."""
    unparseable_values = [
        F.when(FIELD_NORMALISERS[name](name).isNull(), null_if_blank(F.col(name)))
        for name in TYPED_FIELDS
    ]
    field_entries = F.explode(
        F.map_from_arrays(F.lit(list(TYPED_FIELDS)), F.array(*unparseable_values))
    )
    values_df = dataset.read_raw_export(spark, data_dir).select(
        "row_no", field_entries.alias("column_name", "raw_value")
    )
    return values_df.filter(F.isnotnull("raw_value"))


def email_defect_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per source system and email defect type to explain the email rejections."""
    email = F.col("email")
    domain = text_after(email, "@")
    defect_conditions = {
        "missing": is_blank(email),
        "none": is_full_match(email, EMAIL_PATTERN),
        "padded": is_full_match(F.trim(email), EMAIL_PATTERN),
        "no_at": ~email.contains("@"),
        "many_at": domain.contains("@"),
        "no_domain": is_blank(domain),
    }
    defect = first_matching_label(defect_conditions, otherwise="other").alias("defect")
    return (
        dataset.read_raw_export(spark, data_dir)
        .groupBy("source_system", defect)
        .agg(F.count("*").alias("records"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the export: nulls, blanks, padding, distinct values, length and most frequent value."""
    return profiling.profile_columns(dataset.read_raw_export(spark, data_dir), FIELDS)


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of raw ids, dates, salaries and codes, with a count and first example per format."""
    return profiling.profile_formats(
        dataset.read_raw_export(spark, data_dir),
        [*TYPED_FIELDS, "state", "zip_code"],
        "row_no",
    )


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw variants of each standardised department and status, with their share of its records."""
    variants_df = (
        unpivot_columns(
            dataset.read_raw_export(spark, data_dir), ["department", "status"]
        )
        .dropna()
        .groupBy("column_name", F.col("value").alias("raw_value"))
        .agg(F.count("*").alias("records"))
        .select(
            "column_name",
            "raw_value",
            proper_case("raw_value").alias("standard_value"),
            "records",
        )
    )
    category_total = F.sum("records").over(
        Window.partitionBy("column_name", "standard_value")
    )
    return variants_df.withColumn(
        "share_pct", percentage(F.col("records"), category_total)
    )


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the export and the stored table for department, title, state and status."""
    columns = ["department", "job_title", "state", "status"]
    normalised_cols = [
        F.coalesce(fold(name), F.lit("")).alias(name) for name in columns
    ]
    export_df = dataset.read_raw_export(spark, data_dir)
    stored_df = dataset.read_stored_employees(spark, data_dir)
    return profiling.compare_distributions(
        export_df.select(normalised_cols), stored_df.select(normalised_cols), columns
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct id and email counts per source to gauge duplication without shuffling the keys."""
    keys = {
        "distinct_ids": null_if_blank(F.col("employee_id")),
        "distinct_emails": null_if_blank(fold("email")),
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(key, SKETCH_BITS)).alias(name)
        for name, key in keys.items()
    ]
    return (
        dataset.read_raw_export(spark, data_dir)
        .groupBy("source_system")
        .agg(F.count("*").alias("records"), *estimates)
    )


def frequent_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholders: employee ids, emails and manager ids that occur in at least 0.1% of records."""
    columns = ["employee_id", "email", "manager_id"]
    keys_df = dataset.read_raw_export(spark, data_dir).select(
        [F.nullif(fold(name), F.lit("")).alias(name) for name in columns]
    )
    return profiling.frequent_values(keys_df, columns, PLACEHOLDER_MIN_FREQUENCY).toDF(
        "column_name", "key_value", "records"
    )


def repairable_records(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List records whose email or hire date can be repaired unambiguously, with the resulting validation outcome."""
    raw_df = dataset.read_raw_export(spark, data_dir)
    with_originals_df = raw_df.withColumns(
        {"sent_email": F.col("email"), "sent_hire_date": F.col("hire_date")}
    )
    validated_df = validate_records(repair_records(with_originals_df), as_of)
    is_unchanged = F.equal_null("email", "sent_email") & F.equal_null(
        "hire_date", "sent_hire_date"
    )
    return validated_df.filter(~is_unchanged).select(
        "row_no", "sent_email", "email", "sent_hire_date", "hire_date", "outcome"
    )


def misspelt_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for rare departments, titles and statuses that would form separate report groups."""
    return find_likely_typos(
        dataset.read_raw_export(spark, data_dir), ["department", "job_title", "status"]
    )
