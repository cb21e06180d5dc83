"""Registry of named queries on employee data, discovered from each plan and streaming ``queries`` module."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from rowsieve import plans, streaming


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name. Each takes a SparkSession and a dataset directory."""
    packages = [
        package.name
        for package in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    queries = {}
    for module in (f"{package}.queries" for package in [*packages, streaming.__name__]):
        functions = inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        queries |= {
            name: f
            for name, f in functions
            if f.__module__ == module and not name.startswith("_")
        }
    return queries
