"""Reference DuckDB SQL that the tests use to verify query results.

Each statement is stored in ``sql/<name>.sql`` and reads the archive tables as views. A
``-- uses:`` line declares dependencies on other statements, which it references as tables.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable


def exists(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return _sql_path(name).is_file()


def build_statement(name: str) -> str:
    """Build a self-contained statement for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = ", ".join(
        re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    )
    all_deps = [
        cte
        for dep in direct_deps.split(", ")
        if dep
        for cte in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def _read_sql(name: str) -> str:
    return _sql_path(name).read_text(encoding="utf-8")


def _sql_path(name: str) -> Traversable:
    return resources.files(__package__) / "sql" / f"{name}.sql"
