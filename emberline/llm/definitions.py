"""DuckDB reference SQL for testing the parts of the corpus queries that SQL can express."""

from importlib import resources


def read_sql_statement(name: str) -> str:
    """Read ``sql/<name>.sql``. The statement expects the corpus tables to exist as views."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
