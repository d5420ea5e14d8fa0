"""Read correction CSVs: one per market and side source, with header ``date,<source_name>``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.parsing import parse_iso_date, parse_number
from emberline.operators.relational import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    create_local_table,
)
from emberline.sources.landing import read_texts_by_source

# Fields are declared as strings because the CSV reader's own casts accept 'NaN' and '2024-1-5'.
LINE_SCHEMA = "date string, value string, _corrupt_record string"

_HEADER_EXPR = r"regexp_extract(csv_text, r'(?s)\A\x{FEFF}?(.*?)(?:\r?\n|\z)')"
IS_READABLE = f"coalesce(market_id IS NOT NULL AND {_HEADER_EXPR} = 'date,' || source_name, false)"

# Validate with a regex because the CSV parser accepts an unclosed quote in a truncated line.
_FIELD_PATTERN = '(?: *+"[^"]*+" *+|[^",]*+)'
_HAS_TWO_FIELDS = rf"line_text RLIKE r'\A{_FIELD_PATTERN},{_FIELD_PATTERN}\z'"


def read_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files at ``<folder>/<source_name>/<market_id>.csv``, ignoring missing folders."""
    return read_texts_by_source(spark, folder, "csv_id", "landed_at", "csv_text")


def scan_lines(csv_files: DataFrame) -> DataFrame:
    """Parse each non-empty line after a valid header into ``line_no``, values and ``status``.

    A line is 'ok' if it has a yyyy-MM-dd date and a finite or empty value, and nothing else.
    Otherwise it is 'malformed' and both values are null.
    """
    file_columns = ("csv_id", "market_id", "source_name", "landed_at")
    lines = csv_files.filter(IS_READABLE).selectExpr(
        *file_columns, r"posexplode(split(csv_text, r'\r?\n')) AS (line_idx, line_text)"
    )
    trimmed_line_expr = "trim(regexp_replace(line_text, ' *+, *+', ','))"
    parsed_df = with_columns_evaluated_once(
        lines.filter("line_idx > 0 AND line_text != ''"),
        fields=f"from_csv({trimmed_line_expr}, '{LINE_SCHEMA}')",
    )
    trimmed_df = with_columns(
        parsed_df, day="trim(fields.date)", value="nullif(trim(fields.value), '')"
    )
    number_expr = parse_number("value", padding=" ")
    typed_df = with_columns(
        trimmed_df, obs_date=parse_iso_date("day"), obs_value=number_expr
    )
    is_ok = (
        f"{_HAS_TWO_FIELDS} AND fields._corrupt_record IS NULL AND obs_date IS NOT NULL "
        "AND (value IS NULL OR obs_value IS NOT NULL)"
    )
    return with_columns(typed_df, is_ok=is_ok).selectExpr(
        *file_columns,
        "line_idx + 1 AS line_no",
        "line_text",
        "CASE WHEN is_ok THEN obs_date END AS obs_date",
        "CASE WHEN is_ok THEN obs_value END AS obs_value",
        "CASE WHEN is_ok THEN 'ok' ELSE 'malformed' END AS status",
    )


def source_presence(csv_files: DataFrame, expected_sources: Sequence[str]) -> DataFrame:
    """Report whether each expected or delivered source has a readable file, even if header-only."""
    zero_counts = create_local_table(
        csv_files.sparkSession,
        [(name, 0) for name in expected_sources],
        "source_name string, n int",
    )
    readable_counts = csv_files.selectExpr("source_name", f"int({IS_READABLE}) AS n")
    return aggregate(
        readable_counts.unionByName(zero_counts),
        ["source_name"],
        n_files="sum(n)",
        is_present="sum(n) > 0",
    )
