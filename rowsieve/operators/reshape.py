"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format, returning the ``keep`` columns, ``column_name`` and ``value``."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def aggregate_into_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str]]
) -> DataFrame:
    """Aggregate ``df`` in one pass and return one row per spec, even if the input is empty.

    Each spec maps the same output column names to aggregate expressions or literal labels.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Using Arrow avoids running a Python job on the cluster."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(values) for values in columns], names=struct_type.names),
        struct_type,
    )
