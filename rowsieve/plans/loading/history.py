"""Named loads with rollback support.

Each named load writes to its own tables, and an append-only journal records which load is active. A commit or rollback
appends a single journal row, so it switches the tables atomically, and no rows are ever copied or lost.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from rowsieve.employees import schema
from rowsieve.operators.reshape import create_small_dataframe
from rowsieve.plans.loading.job import Targets, set_up_store
from rowsieve.sources.warehouse import ParquetTable, Warehouse
from rowsieve.spec import Field, TableSpec

JOURNAL = TableSpec(
    "journal",
    (
        Field("entry_no", "int"),
        Field("load_name", "string"),
        Field("undone", "boolean"),
    ),
)


class HistoryConflict(Exception):
    """Raised when a load with the given name can't be created or rolled back."""


class LoadHistory:
    """A store that resolves tables to the active load, or to the warehouse's base tables if no load is active."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        entries = (
            sorted(warehouse.table(JOURNAL).read().collect())
            if warehouse.has_table(JOURNAL.name)
            else []
        )
        self._entries = [(entry.load_name, entry.undone) for entry in entries]

    @property
    def current(self) -> str | None:
        """The name of the active load: the latest one that hasn't been rolled back, if any."""
        return next(
            (
                name
                for name, undone in reversed(dict(self._entries).items())
                if not undone
            ),
            None,
        )

    def has_table(self, name: str) -> bool:
        """Return whether the table exists, without creating it."""
        return self._warehouse.has_table(_table_name(name, self.current))

    def table(self, spec: TableSpec) -> ParquetTable:
        """Open the active version of a table, creating it if it doesn't exist."""
        return self._table_of(self.current, spec)

    def publish_view(self, name: str, query: str, source: ParquetTable) -> str:
        """Create or replace a view and return its full name. ``{source}`` in ``query`` is the table placeholder."""
        return self._warehouse.publish_view(name, query, source)

    def tables_of(self, load_name: str) -> Targets:
        """Open the tables of a named load, even if it was rolled back."""
        return Targets(
            *(
                self._table_of(load_name, spec)
                for spec in (schema.CLEAN, schema.REJECTED, schema.UNDECIDED)
            )
        )

    @contextmanager
    def loading(self, name: str) -> Iterator[Targets]:
        """Yield the target tables for a new load, and make them active if the ``with`` block succeeds."""
        if not re.fullmatch("[a-z0-9_]+", name) or name in dict(self._entries):
            raise HistoryConflict(
                f"A load needs a new name of lower-case letters, digits and underscores, not {name}."
            )
        yield self.tables_of(name)
        self._note(name, undone=False)

    def undo(self, name: str) -> None:
        """Roll back the latest load, restoring the previous tables. Repeating a rollback is a no-op."""
        if dict(self._entries).get(name):
            return
        if name != self.current:
            raise HistoryConflict(
                f"Only the latest named load can be undone, and that isn't {name}."
            )
        self._note(name, undone=True)

    def _table_of(self, load_name: str | None, spec: TableSpec) -> ParquetTable:
        return self._warehouse.table(spec.extended(_table_name(spec.name, load_name)))

    def _note(self, load_name: str, undone: bool) -> None:
        entry_df = create_small_dataframe(
            self._warehouse.spark,
            [(len(self._entries), load_name, undone)],
            JOURNAL.schema,
        )
        self._warehouse.table(JOURNAL).append(entry_df)
        self._entries.append((load_name, undone))
        set_up_store(self)


def _table_name(table: str, load_name: str | None) -> str:
    return f"load_{load_name}_{table}" if load_name else table
