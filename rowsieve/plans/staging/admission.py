"""Four strategies for loading staged rows into a table: all-or-nothing, per row, per batch, and insert-only.

Each staged row has a unique ``stage_id`` giving its arrival order, and the ``batch_id`` of its upload.
"""

import logging
import operator
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.employees.schema import STAGED, STORED
from rowsieve.functions.measures import first_matching_label
from rowsieve.functions.text import fold
from rowsieve.operators import constraints
from rowsieve.operators.constraints import BREACHES, breaks, is_sound, with_breaches
from rowsieve.operators.firsts import flag_duplicates, explode_keys
from rowsieve.operators.joins import lookup
from rowsieve.sources.store import Table
from rowsieve.sources.warehouse import ParquetTable
from rowsieve.workspace import discarding_snapshots, snapshot

log = logging.getLogger(__name__)

INSERTED = "inserted"

# The employee table extended with each row's upload batch id, and the quarantine tables for rejected rows.
UPLOADED = STORED.extended("employees_uploaded", *STAGED.pick("batch_id"))
REFUSED = STAGED.extended("employees_refused")
CONSTRAINT_VIOLATIONS = STAGED.extended("employees_breaching", BREACHES)


@dataclass(frozen=True)
class ReloadResult:
    """Result of an all-or-nothing reload. ``breaches`` counts any constraint violations that blocked it."""

    offered_rows: int
    breaching_rows: int
    breaches: constraints.BreachCounts

    @property
    def loaded(self) -> bool:
        return self.breaching_rows == 0


def reload_if_valid(
    staged: DataFrame, target: Table, loaded_at: datetime
) -> ReloadResult:
    """Overwrite the target if all rows satisfy its constraints; otherwise leave it unchanged."""
    # Safe to collect: one row per combination of violations, so the size is bounded by the number of constraints.
    combinations = (
        with_breaches(staged, target.spec, "stage_id")
        .groupBy(BREACHES.name)
        .count()
        .collect()
    )
    violation_counts: Counter[tuple[str, str]] = Counter()
    for violations, row_count in combinations:
        violation_counts.update(
            {tuple(violation): row_count for violation in violations}
        )
    result = ReloadResult(
        offered_rows=sum(row_count for _, row_count in combinations),
        breaching_rows=sum(
            row_count for violations, row_count in combinations if violations
        ),
        breaches=violation_counts,
    )
    if result.loaded:
        target.replace(staged, loaded_at)
    else:
        log.warning(
            "Refused to reload %s: %s",
            target.name,
            constraints.describe_breaches(violation_counts),
        )
    return result


@discarding_snapshots()
def reload_sound_rows(
    staged: DataFrame, target: Table, quarantine: Table, loaded_at: datetime
) -> None:
    """Overwrite the target with the rows that satisfy its constraints, and the quarantine table with the rest."""
    violations = constraints.breaching_positions(staged, target.spec, "stage_id")
    target.replace(
        lookup(staged, violations, ["stage_id"], spread_by=None, how="left_anti"),
        loaded_at,
    )
    quarantine.replace(
        lookup(staged, violations, ["stage_id"], spread_by=None, how="inner"), loaded_at
    )


def reload_valid_batches(
    staged: DataFrame, target: Table, quarantine: Table, loaded_at: datetime
) -> DataFrame:
    """Validate each batch independently, load those with no violations and quarantine the others in full.

    Returns the validation result for each batch.
    """
    validated_df = with_breaches(staged, target.spec, "stage_id", within=["batch_id"])
    counts_df = validated_df.groupBy("batch_id").agg(
        F.count("*").alias("offered_rows"),
        F.count_if(breaks(constraints.NOT_NULL)).alias("null_rows"),
        F.count_if(breaks(constraints.UNIQUE)).alias("repeat_rows"),
        F.count_if(breaks(constraints.LENGTH)).alias("long_rows"),
        F.every(is_sound()).alias("accepted"),
    )
    results_snapshot = snapshot(counts_df, "verdicts")
    flagged_df = lookup(
        staged, results_snapshot, ["batch_id"], spread_by="stage_id", how="inner"
    )
    target.replace(flagged_df.filter(F.col("accepted")), loaded_at)
    quarantine.replace(flagged_df.filter(~F.col("accepted")), loaded_at)
    return results_snapshot.frame


def append_new(
    staged: DataFrame, target: ParquetTable, loaded_at: datetime
) -> DataFrame:
    """Append rows with all required fields whose id and email are in neither the target nor an earlier staged row.

    Returns ``stage_id``, ``employee_id`` and ``outcome`` for every row. Idempotent: a rerun appends nothing.
    """
    keys = {"repeated_id": F.col("employee_id"), "repeated_email": fold("email")}
    staged_keys_df = explode_keys(staged, keys, keep=["stage_id"])
    existing_keys_df = (
        staged_keys_df.drop("stage_id")
        .distinct()
        .join(explode_keys(target.read(), keys).distinct(), ["key_no", "key"])
    )
    conflicts_df = lookup(
        staged_keys_df,
        existing_keys_df,
        ["key_no", "key"],
        spread_by="stage_id",
        how="left_semi",
    )
    already_stored_df = conflicts_df.select(
        "stage_id", F.lit(True).alias("already_stored")
    ).distinct()

    flagged_df = flag_duplicates(staged, "stage_id", keys).join(
        already_stored_df, "stage_id", "left"
    )
    conditions = {
        "incomplete": reduce(
            operator.or_,
            (F.isnull(field.name) for field in target.spec.fields if field.required),
        ),
        "already_stored": F.col("already_stored"),
        "repeated": F.col("repeated_id") | F.col("repeated_email"),
    }
    # Materialise the outcomes first, because the append modifies the table they are computed from.
    outcome = first_matching_label(conditions, otherwise=INSERTED).alias("outcome")
    outcomes_df = snapshot(
        flagged_df.select("stage_id", "employee_id", outcome), "outcomes"
    ).frame
    target.append(
        staged.join(
            outcomes_df.filter(F.col("outcome") == INSERTED), "stage_id", "left_semi"
        ),
        loaded_at,
    )
    return outcomes_df
