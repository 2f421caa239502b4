"""Independent DuckDB SQL implementations of the named queries, for validating results on small datasets.

The files live in the ``sql`` folders next to the code and expect each dataset as a view of the same name.
An ``${other}`` placeholder expands to the SQL for ``other`` as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query ``name`` has a SQL file."""
    return name in _SQL_FILES


def duckdb_sql(name: str) -> str:
    """Return the SQL for the query ``name``, with placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{duckdb_sql(match[1])})", template)
