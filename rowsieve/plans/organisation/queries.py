"""Named queries for the reporting hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.operators import hierarchy
from rowsieve.sources import dataset

CHAIN_END_LABELS = {
    hierarchy.ROOT: "top",
    hierarchy.DANGLING: "unknown_manager",
    hierarchy.CYCLE: "loop",
}


def manager_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manager's direct reports, and flag whether the manager exists in the table."""
    stored = dataset.read_stored_employees(spark, data_dir)
    spans = (
        stored.filter(F.isnotnull("manager_id"))
        .groupBy("manager_id")
        .agg(F.count("*").alias("direct_reports"))
    )
    managers = stored.select(
        F.col("employee_id").alias("manager_id"),
        F.lit(True).alias("manager_known"),
        F.col("status").alias("manager_status"),
        (F.col("manager_id") == F.col("employee_id")).alias("self_managed"),
    )
    return spans.join(managers, "manager_id", "left").fillna(
        False, ["manager_known", "self_managed"]
    )


def management_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each employee's management chain to the root, flagging dangling references and cycles."""
    chains = hierarchy.trace_ancestor_paths(
        dataset.read_stored_employees(spark, data_dir), "employee_id", "manager_id"
    )
    return chains.replace(CHAIN_END_LABELS, subset="end").select(
        F.col("node").alias("employee_id"),
        F.col("end").alias("chain_end"),
        F.col("last").alias("top_id"),
        F.col("steps").cast("int").alias("depth"),
    )


def org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and payroll over each manager's direct and indirect reports."""
    stored = dataset.read_stored_employees(spark, data_dir)
    teams = hierarchy.descendant_totals(stored, "employee_id", "manager_id", "salary")
    return teams.select(
        F.col("node").alias("employee_id"),
        F.col("children").alias("direct_reports"),
        F.col("descendants").alias("team_size"),
        F.col("total").cast("decimal(20,2)").alias("team_salary"),
    )
