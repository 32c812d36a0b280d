"""Reference implementations of the jobs in plain DuckDB SQL.

``<package>/sql/<job>.sql`` defines a job's expected output over views of the source tables and is not
optimized for scale. The tests compare each job with its reference query. A file declares dependencies
with a ``-- uses: a, b`` line; files in ``sql/parts`` are only used as dependencies. A ``-- repeats: a``
line inlines the full query ``a``, so that it runs again over tables that the file has redefined.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_defined_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Return a name-to-SQL mapping for ``name`` and its transitive dependencies, dependencies first."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/**/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    sql_by_name: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            sql_by_name |= _resolve_sql_dependencies(dependency)
    return sql_by_name | {
        name: re.sub(
            r"-- repeats: (\w+)", lambda match: build_reference_query(match[1]), sql
        )
    }


def build_reference_query(name: str) -> str:
    """Build a self-contained query that returns the expected output of the job ``name``."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
