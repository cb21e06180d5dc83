"""Reference SQL for the queries, stored in ``.sql`` files next to their Spark implementations.

The SQL runs in DuckDB against views of the dataset's tables and shares no logic with the Spark code. Tests compare
the results of both. ``{{ name }}`` in a file includes the query from the file with that name.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{ (\w+) \}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists for ``name``. Random, approximate and ML-based queries have none."""
    return name in _find_sql_files()


def read_sql(name: str) -> str:
    """Return the named SQL statement with all includes expanded."""
    return _INCLUDE.sub(
        lambda match: f"(\n{read_sql(match[1])})",
        _find_sql_files()[name].read_text(encoding="utf-8"),
    )
