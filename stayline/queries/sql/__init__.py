"""Reference DuckDB SQL that defines each query's expected result, independently of the Spark implementation.

``<query>.sql`` corresponds to the query of the same name. A ``-- uses: a, b as c`` directive prepends
``parts/a.sql`` and ``parts/b.sql`` as CTEs named ``a`` and ``c``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a query's SQL statement, including its dependencies as CTEs."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{body})"
        for cte_name, body in _resolve_dependencies(sql).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Map each CTE that a statement requires, directly or transitively, to its SQL, in dependency order."""
    dependencies = {}
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for entry in directive.split(", "):
            part_name, _, alias = entry.partition(" as ")
            body = (_SQL_DIR / "parts" / f"{part_name}.sql").read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(body) | {alias or part_name: body}
    return dependencies
