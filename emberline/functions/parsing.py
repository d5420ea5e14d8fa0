"""Lenient parsers for raw text that return null on malformed input instead of raising."""

import re
from collections.abc import Sequence

from emberline.functions.arithmetic import finite_or_null
from emberline.functions.text import sql_literal

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# The default date formats exclude two-digit years because the century is ambiguous.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM", "M/d/yyyy", "MMM d, yyyy")

# Supported date format fields and the regex that matches each one.
_DATE_FIELD_PATTERNS = {
    "yyyy": _YEAR,
    "yy": "[0-9]{2}",
    "MMMM": "[A-Za-z]+",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def _date_format_to_regex(date_format: str) -> str:
    tokens = [match[0] for match in re.finditer(r"(.)\1*", date_format)]
    if unknown := [
        token
        for token in tokens
        if token.isalpha() and token not in _DATE_FIELD_PATTERNS
    ]:
        raise ValueError(
            f"The date format {date_format!r} has the unknown field {unknown[0]!r}."
        )
    return "".join(
        _DATE_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens
    )


def _matches_pattern(text: str, pattern: str) -> str:
    return f"{text} RLIKE " + sql_literal(rf"\A{pattern}\z")


def parse_iso_date(text: str) -> str:
    """Parse ``text`` as a date in strict yyyy-MM-dd format."""
    return f"CASE WHEN {_matches_pattern(text, _ISO_DATE)} THEN try_cast({text} AS DATE) END"


def all_iso_dates(texts: str) -> str:
    """Check whether the array ``texts`` is non-empty and contains only valid yyyy-MM-dd dates."""
    # A single regex match on the joined array is much cheaper than one per element.
    all_match = _matches_pattern(
        f"concat(array_join({texts}, ','), ',')", f"(?:{_ISO_DATE},)++"
    )
    return f"({all_match} AND forall(try_cast({texts} AS ARRAY<DATE>), day -> day IS NOT NULL))"


def parse_date(text: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Parse ``text`` as a date using the first of ``formats`` that matches the entire string."""
    branches = (
        f"WHEN {_matches_pattern(text, _date_format_to_regex(pattern))} THEN try_to_date({text}, {sql_literal(pattern)})"
        for pattern in formats
    )
    return f"CASE {' '.join(branches)} END"


def parse_number(text: str, strip_commas: bool = False, padding: str = r"\s") -> str:
    """Parse ``text`` as a finite number with optional sign and exponent, ignoring ``padding``.

    A plain cast would also accept 'NaN', 'inf' and '1d'.
    """
    if strip_commas:
        text = f"replace({text}, ',', '')"
    pattern = sql_literal(rf"(?U)\A{padding}*+({_DECIMAL}){padding}*+\z")
    return finite_or_null(f"double(nullif(regexp_extract({text}, {pattern}), ''))")


def extract_number(text: str) -> str:
    """Strip commas from ``text`` and parse the first run of digits and dots, ignoring any sign."""
    return parse_number(f"regexp_extract(replace({text}, ',', ''), '[0-9.]+', 0)")
