"""Independent SQL reference implementations of the queries, for validating results with DuckDB.

Each file lives in the ``sql`` folder next to the code it validates and reads the input tables by
name. ``{{other_name}}`` inlines another definition as a subquery. Jobs never run these files.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the named definition as one SQL statement, expanding references recursively."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
