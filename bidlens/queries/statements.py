"""Reference implementations of the queries in DuckDB SQL.

The statements in ``sql/`` favour readability over scalability, and the tests compare query results against
them. A statement declares its dependencies on a line starting with ``-- uses:``. On that line,
``a as b`` substitutes statement ``a`` wherever another CTE references ``b``.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return all statement names, including those used only as dependencies."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def _resolve_dependencies(
    name: str, ctes: dict[str, str], source: str | None = None
) -> dict[str, str]:
    """Recursively add a statement's dependencies to ``ctes``, then add the statement under ``name``."""
    if name not in ctes:
        sql = (_SQL_DIR / f"{source or name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE):
            for dependency in map(str.split, line.split(",")):
                _resolve_dependencies(dependency[-1], ctes, dependency[0])
        ctes[name] = sql
    return ctes


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the source tables."""
    definitions = ",\n".join(
        f"{cte} AS (\n{sql})" for cte, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH RECURSIVE {definitions}\nSELECT * FROM {name}"
