"""Array helpers built on Spark's built-in functions and shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using the associative function ``combine``.

    The offset doubles on each pass (Hillis-Steele scan). Appending one element at a time would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return bind_once(values, scan)
