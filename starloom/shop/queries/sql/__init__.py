"""DuckDB reference queries that produce expected results for tests. They share no code with the Spark jobs.

A file may start with ``-- uses: a, b`` to include other files as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a SQL file's direct and transitive dependencies in topological order."""
    header = re.match(r"-- uses: (.+)", _read_sql(name))
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            dep
            for direct in direct_deps
            for dep in [*_resolve_dependencies(direct), direct]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named file, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{table} AS (\n{_read_sql(table)})"
        for table in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
