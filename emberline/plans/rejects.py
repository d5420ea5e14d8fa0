"""Rejected deliveries from all sources in a common schema, with reject reason and raw content."""

from pyspark.sql import DataFrame

from emberline.functions.text import sql_literal
from emberline.operators.relational import with_columns
from emberline.sources.corrections import IS_READABLE

_NO_MARKET = "'no_market'"


def clear_valid_content(validated: DataFrame, content_col: str) -> DataFrame:
    """Set ``content_col`` to null for valid deliveries to keep a cached copy small."""
    is_rejected = f"{_reject_reason_expr('reason')} IS NOT NULL"
    return with_columns(
        validated, **{content_col: f"CASE WHEN {is_rejected} THEN {content_col} END"}
    )


def payload_rejects(validated: DataFrame) -> DataFrame:
    """Return invalid payloads, deduplicating redeliveries."""
    rejected = validated.filter("reason IS NOT NULL")
    return _as_rejects(
        rejected, "api_payloads", "payload_id", "payload", "series_id"
    ).distinct()


def page_rejects(validated: DataFrame) -> DataFrame:
    """Return pages that lack a two-column first table or a market ID."""
    rejected = with_columns(validated, reason=_reject_reason_expr("reason")).filter(
        "reason IS NOT NULL"
    )
    return _as_rejects(rejected, "source_pages", "page_id", "html")


def workbook_rejects(layouts: DataFrame, selected: DataFrame) -> DataFrame:
    """Return selected workbooks that are unreadable or missing a header or column."""
    join_keys = ["file_id", "source_name"]
    rejected = layouts.filter("status != 'ok'").join(
        selected.select(*join_keys, "content"), join_keys
    )
    return _as_rejects(
        rejected, "workbook_files", "file_id", "content", reason="status"
    )


def misplaced_workbook_rejects(misplaced: DataFrame) -> DataFrame:
    """Convert uploads outside any market folder to reject records, including their content."""
    return _as_rejects(
        misplaced, "workbook_files", "file_id", "content", reason=_NO_MARKET
    )


def correction_rejects(csv_files: DataFrame) -> DataFrame:
    """Return correction files that are empty, have an invalid header or lack a market ID."""
    rejected = csv_files.filter(f"NOT {IS_READABLE}")
    reason = _reject_reason_expr("'bad_header'")
    return _as_rejects(rejected, "csv_files", "csv_id", "csv_text", reason=reason)


def _reject_reason_expr(reason: str) -> str:
    return f"if(market_id IS NULL, {_NO_MARKET}, {reason})"


def _as_rejects(
    df: DataFrame,
    source_table: str,
    id_col: str,
    content_col: str,
    source: str = "source_name",
    reason: str = "reason",
) -> DataFrame:
    return df.selectExpr(
        f"{sql_literal(source_table)} AS source_table",
        f"{id_col} AS delivery_id",
        f"{source} AS source_name",
        "market_id",
        f"{reason} AS reason",
        f"binary({content_col}) AS content",
    )
