"""Reference SQL for each query, used as documentation and as a test oracle.

Each query has a DuckDB SQL file of the same name in the ``sql`` directory next to its code. These
files favor readability over performance, and no job runs them. A file declares its dependencies
with a ``-- uses: a, b`` line.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> set[str]:
    """Return the names of all definitions, including those used only as dependencies."""
    return set(_load_sql_files())


def sql(name: str) -> str:
    """Build a single SQL statement for a definition, with its dependencies as CTEs.

    Source tables must be registered under their own names.
    """
    ctes = ",\n".join(f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _steps(name))
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _steps(name: str) -> list[str]:
    lines = [
        line
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    dependencies = [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys([*(cte for dep in dependencies for cte in _steps(dep)), name])
    )
