"""Independent DuckDB SQL reference queries that the tests use to verify job output.

Each query lives in the `sql` folder next to its job and is written for readability, not scale.
A `${name}` placeholder expands to the named reference query as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_reference_sql(name: str) -> bool:
    """Return whether a reference query exists for `name`."""
    return name in _SQL_FILES


def get_reference_sql(name: str) -> str:
    """Return the fully expanded query. Raw tables must be registered as views of the same name."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_reference_sql(match[1])})", template
    )
