"""Streaming jobs for the change feed, which has at-least-once delivery and no ordering guarantee."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsieve.employees.cleaning import enrich
from rowsieve.plans.incremental.merging import apply_changes, get_latest_changes
from rowsieve.sources.partitioned import BatchTable
from rowsieve.sources.store import Store
from rowsieve.sources.warehouse import ParquetTable
from rowsieve.streaming.repeats import deduplicate_batch, with_delivery_counts
from rowsieve.streaming.runner import StreamRunner
from rowsieve.workspace import cached

LATENESS_THRESHOLD = timedelta(hours=1)

_LIVE_REPORT_SQL = """
    SELECT department,
           count(*) AS headcount,
           CAST(sum(salary) / nullif(count(salary), 0) AS decimal(10, 2)) AS avg_salary,
           min(salary) AS min_salary,
           max(salary) AS max_salary
    FROM {source}
    GROUP BY department
"""


def publish_live_report(store: Store, employees: ParquetTable) -> str:
    """Publish a view of headcount and salary by department and return its name. It reflects each merge immediately."""
    employees.edits()
    return store.publish_view("live_department_summary", _LIVE_REPORT_SQL, employees)


def start_merging(
    changes: DataFrame, runner: StreamRunner, table: ParquetTable
) -> StreamingQuery:
    """Merge the change feed into an employee table. Apart from compaction, cost scales with the size of each batch.

    The job keeps each employee's latest change in state, including deletes, so stale or duplicate changes can't
    overwrite it. Only ``created_at`` depends on batch boundaries: it is the timestamp of the change that inserted the
    row. Any derived columns are computed as of the processing date.
    """

    def merge_batch(latest_df: DataFrame, batch_id: int) -> None:
        apply_changes(enrich(latest_df, date.today()), table)

    return runner.start(get_latest_changes(changes), merge_batch)


def start_sorting_out_late(
    changes: DataFrame, runner: StreamRunner, timely: BatchTable, late: BatchTable
) -> StreamingQuery:
    """Write each change exactly once: to ``late`` if it took over an hour to arrive, and otherwise to ``timely``."""
    is_late = F.col("received_at") > F.col("changed_at") + F.lit(LATENESS_THRESHOLD)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_batch(batch_df, "change_id")) as deduplicated_df:
            timely.write_batch(deduplicated_df.filter(~is_late), batch_id)
            late.write_batch(deduplicated_df.filter(is_late), batch_id)

    return runner.start(with_delivery_counts(changes, "change_id"), route_batch)
