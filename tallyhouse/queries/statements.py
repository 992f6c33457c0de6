"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

Each `sql/<name>.sql` is one SELECT over the input tables, in which `@other` expands to `other.sql` as a subquery.
"""

import re
from collections.abc import Mapping
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return all SQL statements by name, with subquery references expanded."""
    raw_statements = read_statements(*extra_folders)
    return {
        name: expand_subqueries(statement, raw_statements)
        for name, statement in raw_statements.items()
    }


def read_statements(*extra_folders: Path) -> dict[str, str]:
    """Return all SQL statements by name, without expanding subquery references."""
    paths = [
        path
        for folder in (SQL_FOLDER, *extra_folders)
        for path in sorted(folder.glob("*.sql"))
    ]
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def expand_subqueries(statement: str, raw_statements: Mapping[str, str]) -> str:
    """Recursively replace each `@name` reference with its entry in `raw_statements`, as a subquery."""
    return re.sub(
        r"@(\w+)",
        lambda match: f"(\n{expand_subqueries(raw_statements[match[1]], raw_statements)})",
        statement,
    )
