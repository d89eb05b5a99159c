"""Reference SQL that defines each query's expected result, for validating Spark against DuckDB.

A query's SQL is stored in its own package, in ``sql/<query name>.sql``. A ``-- include: <name>``
line expands to the common table expressions in this package's ``sql/<name>.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def get_specification_sql(query: Callable) -> str | None:
    """Return the query's reference SQL, or None if it has none (no deterministic result set)."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        _expand_includes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_includes(sql: str) -> str:
    def resolve_include(match: re.Match[str]) -> str:
        include_file = files(__package__) / "sql" / f"{match[1]}.sql"
        return _expand_includes(include_file.read_text(encoding="utf-8"))

    return _INCLUDE_PATTERN.sub(resolve_include, sql).rstrip()
