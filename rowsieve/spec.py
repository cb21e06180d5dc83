"""Storage-independent table definitions: columns, types, constraints and defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.dates import timestamp_ntz_literal


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is measured in code points.

    A ``stamped`` column defaults to the load timestamp. A ``set_once`` column keeps its value when a row is updated.
    """

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    default: str | None = None
    stamped: bool = False
    set_once: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``key`` is the primary key, and ``indexed`` lists the columns that reports filter on."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    indexed: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the given order, for reuse in another table definition."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def extended(self, name: str, *fields: Field) -> TableSpec:
        """Return a copy of this spec with a new name and ``fields`` appended."""
        return replace(self, name=name, fields=self.fields + fields)

    def unconstrained(self) -> TableSpec:
        """Return a spec with the same columns and defaults but no constraints."""
        relaxed_fields = (
            replace(field, required=False, unique=False, max_length=None)
            for field in self.fields
        )
        return TableSpec(self.name, tuple(relaxed_fields))

    def values_from(
        self, df: DataFrame, loaded_at: datetime | None = None
    ) -> list[Column | str]:
        """Return expressions that map ``df`` to the table's columns by name, like a SQL INSERT with a column list.

        Missing columns get their default. Supplied values are preserved, including nulls.
        """
        source_types = dict(df.dtypes)

        def resolve_column(field: Field) -> Column | str:
            if source_types.get(field.name) == field.type:
                return field.name
            source = (
                F.col(field.name)
                if field.name in source_types
                else _default_expression(field, loaded_at)
            )
            return source.cast(field.type).alias(field.name)

        return [resolve_column(field) for field in self.fields]

    def conform(self, df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema exactly."""
        return df.select(self.values_from(df, loaded_at))


def _default_expression(field: Field, loaded_at: datetime | None) -> Column:
    if field.stamped:
        return timestamp_ntz_literal(loaded_at) if loaded_at else F.localtimestamp()
    if field.required and field.default is None:
        raise ValueError(
            f"Column {field.name} is required and has no default, but the rows omit it."
        )
    return F.lit(field.default)
