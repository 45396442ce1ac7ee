"""DuckDB reference queries that define expected results independently of Spark.

Each statement is a ``.sql`` file next to the code it verifies and reads the input tables through
views of the same name. A ``{{name}}`` placeholder inlines another statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SUBQUERY_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether a reference query called ``name`` exists."""
    return name in _find_sql_files()


def expand_subqueries(statement: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its subquery."""
    return _SUBQUERY_PLACEHOLDER.sub(
        lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )


def load_expected_sql(name: str) -> str:
    """Load the reference query called ``name`` and expand its placeholders."""
    return expand_subqueries(_find_sql_files()[name].read_text(encoding="utf-8"))
