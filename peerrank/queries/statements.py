"""Load the reference DuckDB SQL that defines a query's expected output.

The statements are written independently of the Spark code, in the simplest way that works on
small data, and the tests compare the two. A statement reads the landed tables and may reference
other statements by file name. The directive `-- Here A means B.` substitutes B for every
reference to A in the statement and its dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_ALIAS_PATTERN = re.compile(r"^-- Here (\w+) means (\w+)\.", re.MULTILINE)


def statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_sources())


def render_statement(name: str) -> str:
    """Render the named statement as SQL that can run against the landed tables."""
    return with_dependencies(_load_sql_sources()[name])


def with_dependencies(sql: str, **overrides: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs.

    `overrides` maps statement names to replacement SQL.
    """
    aliased_sources = {
        name: _load_sql_sources()[target]
        for name, target in _TABLE_ALIAS_PATTERN.findall(sql)
    }
    sources = _load_sql_sources() | aliased_sources | overrides
    dependencies: dict[str, list[str]] = {}
    pending = _find_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_dependencies(sources[name])
            pending += dependencies[name]
    if not dependencies:
        return sql
    ordered_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sources[name]})" for name in ordered_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _find_dependencies(sql: str) -> list[str]:
    return sorted(
        set(_TABLE_REFERENCE_PATTERN.findall(sql)) & _load_sql_sources().keys()
    )


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
