"""SQL literals, CASE expressions, whitespace normalization and keyword matching."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date


def sql_literal(value: str | float | date | None) -> str:
    """Format ``value`` as a SQL literal. Floats become doubles; a bare ``0.25`` is a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def sql_literals(values: Iterable[str | float]) -> str:
    """Format ``values`` as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(sql_literal(value) for value in values)


def select_option(
    key_expr: str, options: Mapping[str, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that looks up the value of ``key_expr`` in ``options``."""
    branches = (
        f"WHEN {sql_literal(name)} THEN {value}" for name, value in options.items()
    )
    return f"CASE {key_expr} {' '.join(branches)} ELSE {otherwise} END"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return rf"regexp_replace({text}, r'(?U)^\s+|(?<!\s)\s+\z', '')"


def collapse_whitespace(text: str) -> str:
    """Trim ``text`` and collapse each run of Unicode whitespace into a single space."""
    return rf"trim(regexp_replace({text}, r'(?U)\s+', ' '))"


def keyword_match(
    text: str, include: Sequence[str], exclude: Sequence[str] = ()
) -> str:
    """Check that ``text`` contains any of ``include`` and none of ``exclude``, ignoring ASCII case."""

    def contains_any(keywords: Sequence[str]) -> str:
        pattern = "(?i)" + "|".join(re.escape(keyword) for keyword in keywords)
        return f"{text} RLIKE {sql_literal(pattern)}" if keywords else "false"

    return f"({contains_any(include)} AND NOT {contains_any(exclude)})"
