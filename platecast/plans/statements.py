"""Reference DuckDB queries for the jobs expressible in SQL, used as executable specifications and test oracles.

Each statement is a ``.sql`` file next to its job. It reads the source tables by name, along with the results of
the statements listed as dependencies on its ``-- Uses:`` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Return the SQL for the named statement, with all of its dependencies prepended as CTEs."""
    sql = _text(name)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_text(name)})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_text(name)), name)
        )
    )


def _text(name: str) -> str:
    (path,) = Path(__file__).parents[1].rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
