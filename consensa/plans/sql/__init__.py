"""Reference DuckDB SQL for each job's expected output. The tests compare the Spark jobs against these statements.

There is one file per result. A file declares its dependencies on other files in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies, ready to run against the input tables."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(sql: str) -> str:
    """Return ``sql`` with its direct and transitive dependencies prepended as common table expressions."""
    dependencies = dict.fromkeys(_resolve_dependencies(sql))
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{_read_sql_file(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_read_sql_file(dep)), dep)
    ]
