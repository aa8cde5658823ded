"""Reference SQL for validating query results with DuckDB on small datasets.

Each package stores its statements in ``sql/NAME.sql``. They read the raw tables as views and reference
each other with ``${NAME}`` placeholders.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_check_sql(name: str) -> str:
    """Load the statement ``name``, recursively inlining the statements it references as subqueries."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_check_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
