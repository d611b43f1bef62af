"""Load the reference SQL for each query, written for readability in the DuckDB dialect.

A query's SQL is in ``sql/<function name>.sql`` within its package and may reference views from any
``sql/views`` directory by file name. The tests run each statement and compare its result with the query's.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEW_FILES = sorted(Path(__file__).parent.glob("*/sql/views/*.sql"))


def get_query_sql(query: Callable) -> str | None:
    """Return the query's reference SQL with its views as CTEs, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    sql = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the views that ``sql`` depends on, directly or transitively, in topological order."""
    views = {}
    for path in _VIEW_FILES:
        if re.search(rf"\b(FROM|JOIN) {path.stem}\b", sql):
            view_sql = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(view_sql) | {path.stem: view_sql}
    return views
