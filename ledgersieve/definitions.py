"""Reference SQL implementations of each query, used to verify results with DuckDB.

The statements live in ``sql`` directories next to the queries. They favour clarity over speed,
share no logic with the Spark code, and may reference the input tables and each other by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the raw SQL statements keyed by name, in dependency order."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8").strip() for path in paths
    }
    dependencies = {
        name: sorted(_find_referenced_tables(sql) & sql_by_name.keys())
        for name, sql in sql_by_name.items()
    }
    return {
        name: sql_by_name[name]
        for name in TopologicalSorter(dependencies).static_order()
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in execution order."""
    required_names = {name}
    for candidate, sql in reversed(statements().items()):
        if candidate in required_names:
            required_names |= _find_referenced_tables(sql)
    return [
        candidate
        for candidate in statements()
        if candidate in required_names and candidate != name
    ]


def build_standalone_sql(name: str) -> str:
    """Inline a statement's dependencies as CTEs so that it needs only the input tables."""
    ctes = (
        f"{cte_name} AS (\n{statements()[cte_name]}\n)"
        for cte_name in [*resolve_dependencies(name), name]
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _find_referenced_tables(sql: str) -> set[str]:
    return set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql))
