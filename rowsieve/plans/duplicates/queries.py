"""Named queries for duplicate records."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.employees.schema import FIELDS
from rowsieve.employees.validation import (
    dedup_keys,
    is_duplicate,
    validate_row_level_rules,
)
from rowsieve.functions.parsing import parse_id
from rowsieve.functions.text import fold, is_blank, null_if_blank
from rowsieve.operators.components import connected_components
from rowsieve.operators.firsts import (
    find_later_duplicates,
    flag_duplicates,
    find_duplicate_keys,
)
from rowsieve.operators.joins import lookup
from rowsieve.operators.reshape import unpivot_columns
from rowsieve.operators.rules import CLEAN
from rowsieve.operators.similarity import find_similar_pairs
from rowsieve.sources import dataset
from rowsieve.sources.dataset import DEFAULT_AS_OF
from rowsieve.workspace import discarding_snapshots, snapshot

DETAIL_FIELDS = tuple(name for name in FIELDS if name != "employee_id")
MAX_NAME_EDITS = 2


def duplicate_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each duplicate record, return the row numbers where its id and its email first occurred."""
    first_row_exprs = [
        F.max(F.when(F.col("key_no") == key_no, F.col("first"))).alias(name)
        for key_no, name in enumerate(["first_by_id", "first_by_email"])
    ]
    duplicates_df = find_later_duplicates(
        dataset.read_raw_export(spark, data_dir), "row_no", _nonblank_dedup_keys()
    )
    return duplicates_df.groupBy("row_no").agg(*first_row_exprs)


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records linked directly or transitively by id or email, using the lowest ``row_no`` as the cluster id.

    Each duplicated key value is a node, identified by its first row. Each record is an edge between its duplicated
    key values.
    """
    raw_df = dataset.read_raw_export(spark, data_dir)
    with discarding_snapshots() as retain:
        duplicate_keys_df = find_duplicate_keys(
            raw_df, "row_no", _nonblank_dedup_keys()
        )
        edges_df = duplicate_keys_df.groupBy("row_no").agg(
            F.min("first").alias("one_value"), F.max("first").alias("other_value")
        )
        components_df = retain(
            snapshot(
                connected_components(edges_df, "row_no", "one_value", "other_value"),
                "clusters",
            )
        ).frame
    return raw_df.join(components_df, "row_no", "left").select(
        "row_no",
        F.coalesce("component", "row_no").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields with conflicting values among records with the same id, ignoring case and padding."""
    records_df = _filter_nonblank_ids(dataset.read_raw_export(spark, data_dir))
    duplicate_ids_df = (
        records_df.groupBy("employee_id")
        .agg(F.count("*").alias("records"))
        .filter(F.col("records") > 1)
    )
    duplicates_df = lookup(
        records_df, duplicate_ids_df, ["employee_id"], spread_by="row_no", how="inner"
    )
    return (
        unpivot_columns(duplicates_df, DETAIL_FIELDS, keep=["employee_id", "records"])
        .filter(~is_blank("value"))
        .groupBy("employee_id", "column_name", "records")
        .agg(F.count_distinct(fold("value")).alias("distinct_values"))
        .filter(F.col("distinct_values") > 1)
        .select("employee_id", "column_name", "distinct_values", "records")
    )


def merge_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge records into one per id, taking the earliest non-blank value of each field."""
    first_nonblank = [
        F.min_by(name, F.when(~is_blank(name), F.col("row_no"))).alias(name)
        for name in DETAIL_FIELDS
    ]
    return (
        _filter_nonblank_ids(dataset.read_raw_export(spark, data_dir))
        .groupBy("employee_id")
        .agg(
            *first_nonblank,
            F.count("*").alias("records"),
            F.min("row_no").alias("first_row_no")
        )
    )


def displaced_valid_records(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find employees lost to keep-first deduplication: all their valid records duplicate an earlier id or email."""
    flagged_df = flag_duplicates(
        dataset.read_raw_export(spark, data_dir), "row_no", dedup_keys()
    )
    per_employee_df = (
        validate_row_level_rules(flagged_df, as_of)
        .filter(F.col("outcome") == CLEAN)
        .groupBy("employee_id")
        .agg(
            F.min("row_no").alias("row_no"),
            F.count("*").alias("valid_records"),
            F.when(F.min_by("repeated_id", "row_no"), "id")
            .otherwise("email")
            .alias("cause"),
            F.every(is_duplicate()).alias("all_displaced"),
        )
    )
    return per_employee_df.filter("all_displaced").drop("all_displaced")


def typed_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids such as 7 and 07 that pass deduplication as strings but collide in the numeric primary key."""
    raw_df = dataset.read_raw_export(spark, data_dir)
    parsed_df = raw_df.select(
        "row_no",
        F.col("employee_id").alias("spelling"),
        parse_id("employee_id").alias("employee_id"),
    )
    id_counts_df = parsed_df.groupBy("employee_id").agg(
        F.count_distinct("spelling").alias("spellings"),
        F.count("*").alias("records"),
        F.min("row_no").alias("first_row_no"),
    )
    return id_counts_df.filter(F.isnotnull("employee_id") & (F.col("spellings") > 1))


def near_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate employees: the same birth date and postal code, and names at most two edits apart."""
    full_name = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    employees_df = dataset.read_stored_employees(spark, data_dir)
    return find_similar_pairs(
        employees_df,
        "employee_id",
        ["birth_date", "zip_code"],
        full_name,
        MAX_NAME_EDITS,
    )


def _filter_nonblank_ids(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(~is_blank("employee_id"))


def _nonblank_dedup_keys() -> dict[str, Column]:
    """Return the deduplication keys with blanks converted to null, since a blank value doesn't identify a person."""
    return {name: null_if_blank(key) for name, key in dedup_keys().items()}
