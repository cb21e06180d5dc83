"""Fault injection for the worst-case load failure: after one table is overwritten and before the other."""

import logging
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from rowsieve.plans.loading.job import LoadReport, Targets, load_employees

log = logging.getLogger(__name__)


class TableUnavailable(OSError):
    """Raised when a table can't be written."""


@dataclass(frozen=True)
class UnavailableTable:
    """A table stub that simulates a storage outage."""

    name: str

    def replace(self, df: DataFrame, loaded_at: datetime | None = None) -> None:
        raise TableUnavailable(f"{self.name} is unavailable")


def simulate_failure_and_recovery(
    raw: DataFrame, targets: Targets, as_of: date, loaded_at: datetime
) -> LoadReport:
    """Inject a failure between a load's two writes, then recover as an operator would, by rerunning the load."""
    try:
        load_employees(
            raw,
            replace(targets, rejected=UnavailableTable(targets.rejected.name)),
            as_of,
            loaded_at,
        )
    except TableUnavailable as exc:
        log.warning(
            "The load failed after replacing %s (%s); starting it again",
            targets.clean.name,
            exc,
        )
    else:
        raise RuntimeError(
            "The load reported success although it couldn't write the rejected table."
        )
    return load_employees(raw, targets, as_of, loaded_at)
