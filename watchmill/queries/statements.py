"""DuckDB SQL reference implementations used to verify the query results.

Each ``.sql`` file is named after the result it computes. It references landed tables and the
results of other files by name.
"""

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    return sorted(_files())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes = (
        f"{dep} AS MATERIALIZED (\n{_files()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the query's transitive dependencies in topological order, followed by ``name``."""
    tables = re.findall(r"(?:FROM|JOIN)\s+(\w+)", _files()[name])
    deps = (
        dep
        for table in tables
        if table in _files()
        for dep in _resolve_dependencies(table)
    )
    return list(dict.fromkeys([*deps, name]))
