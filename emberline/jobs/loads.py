"""Load raw deliveries from a landing directory into clean series, quarantining invalid ones.

A landing directory contains ``payloads``, ``pages``, ``workbooks``, ``grids`` and ``corrections``.
Only ``payloads`` is required, and only for the master tables. A valid delivery fully overwrites a
market's side series. If there is none, for any reason, the previously published data is retained.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from emberline import files
from emberline.functions.text import sql_literal
from emberline.operators.relational import union_all
from emberline.plans import ingest, rejects
from emberline.runtime import cached, materialize, run_concurrently
from emberline.series import PAGE_SOURCES, PANEL, SIDE_SOURCES, START_DATE
from emberline.sinks.merged import MergedTable
from emberline.sinks.outputs import (
    get_output_table,
    get_quarantine_table,
    write_series_csv,
)
from emberline.sinks.tables import StoredTable
from emberline.sources import corrections, workbooks
from emberline.sources.archive import TABLE_SCHEMAS
from emberline.sources.pages import validate_pages, read_pages
from emberline.sources.payloads import validate_payloads, read_payloads
from emberline.sources.xlsx import CELL_COLUMNS

LINE_KEY = "csv_id bigint, line_no int, market_id bigint, source_name string"


class RejectedDeliveriesError(RuntimeError):
    """Raised by a strict audit after the rejected deliveries have been quarantined."""


def unreadable_workbooks_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the quarantine table of workbooks that failed to decode, with their errors."""
    schema = "file_id bigint, error string"
    return StoredTable(spark, f"{output}/quarantine/unreadable_workbooks", schema)


def malformed_lines_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the quarantine table of malformed correction lines, with their raw text."""
    schema = f"{LINE_KEY}, line_text string"
    merge_key = ("csv_id", "line_no")
    return MergedTable(
        spark, f"{output}/quarantine/correction_lines", schema, merge_key
    )


def load_daily_master(
    spark: SparkSession,
    landing: str,
    output: str,
    start: date = START_DATE,
    catalog: DataFrame | None = None,
) -> None:
    """Publish ``daily_master`` from the landed JSON responses."""
    catalog = ingest.default_catalog(spark) if catalog is None else catalog
    quarantine_table = get_quarantine_table(spark, output, "payloads")
    validated_df = validate_payloads(read_payloads(spark, f"{landing}/payloads"))
    with cached(rejects.clear_valid_content(validated_df, "payload")) as validated_df:
        daily_df = ingest.daily_master(validated_df, catalog, start)
        run_concurrently(
            spark,
            lambda: quarantine_table.overwrite(rejects.payload_rejects(validated_df)),
            lambda: write_series_csv(daily_df, output, "daily_master"),
        )


def load_monthly_master(spark: SparkSession, output: str) -> None:
    """Publish ``monthly_master`` from the daily master table in the same output directory."""
    daily_df = get_output_table(spark, output, "daily_master").read()
    write_series_csv(ingest.monthly_master(daily_df), output, "monthly_master")


def load_masters(
    spark: SparkSession,
    landing: str,
    output: str,
    start: date = START_DATE,
    catalog: DataFrame | None = None,
) -> None:
    """Publish the daily and monthly master tables from the same landed JSON responses."""
    load_daily_master(spark, landing, output, start, catalog)
    load_monthly_master(spark, output)


class DeliveryResult(NamedTuple):
    """Parsed side source deliveries: month-end ``series`` and rejected deliveries (``refused``).

    ``usable`` lists each ``market_id`` and ``source_name`` with a readable delivery, even if it
    produced no rows.
    """

    series: DataFrame
    refused: DataFrame
    usable: DataFrame


def read_page_deliveries(
    spark: SparkSession,
    landing: str,
    sources: Sequence[str] = PAGE_SOURCES,
    date_formats: ingest.DateFormats | None = None,
) -> DeliveryResult:
    """Extract series from the latest valid page for each market and source."""
    validated_df = validate_pages(read_pages(spark, f"{landing}/pages", sources))
    validated_df = materialize(rejects.clear_valid_content(validated_df, "html"))
    valid_keys_df = (
        validated_df.filter("reason IS NULL")
        .select(*workbooks.SELECTION_KEY)
        .dropna()
        .distinct()
    )
    return DeliveryResult(
        ingest.extract_page_series(validated_df, date_formats),
        rejects.page_rejects(validated_df),
        valid_keys_df,
    )


def read_workbook_deliveries(
    spark: SparkSession,
    landing: str,
    rules: Sequence[workbooks.WorkbookRule] = workbooks.RULES,
    date_formats: ingest.DateFormats | None = None,
) -> DeliveryResult:
    """Extract series from the workbook selected for each market and source."""
    format_overrides = date_formats or {}
    rules = [
        replace(
            r, date_formats=tuple(format_overrides.get(r.source_name, r.date_formats))
        )
        for r in rules
    ]
    uploads_df = workbooks.list_workbooks(spark, f"{landing}/workbooks")
    grids = workbooks.read_grids(spark, f"{landing}/grids")
    selected_df = workbooks.with_content(
        workbooks.select_workbooks(uploads_df, rules), uploads_df
    )
    series_df, rejected_df = ingest.read_selected_workbooks(selected_df, grids, rules)
    valid_keys_df = selected_df.select(*workbooks.SELECTION_KEY).subtract(
        rejected_df.select(*workbooks.SELECTION_KEY)
    )
    misplaced_df = workbooks.ensure_content(
        workbooks.find_misplaced_uploads(uploads_df, rules).filter(
            "source_name IS NOT NULL"
        )
    )
    return DeliveryResult(
        series_df,
        rejected_df.union(rejects.misplaced_workbook_rejects(misplaced_df)),
        valid_keys_df,
    )


def load_page_series(
    spark: SparkSession,
    landing: str,
    output: str,
    sources: Sequence[str] = PAGE_SOURCES,
    date_formats: ingest.DateFormats | None = None,
) -> None:
    """Publish one month-end series per source from the landed web pages."""
    if files.exists(spark, f"{landing}/pages"):
        result = read_page_deliveries(spark, landing, sources, date_formats)
        _publish_sources(result, output, sources)


def load_workbook_series(
    spark: SparkSession,
    landing: str,
    output: str,
    rules: Sequence[workbooks.WorkbookRule] = workbooks.RULES,
    date_formats: ingest.DateFormats | None = None,
) -> None:
    """Publish one month-end series per source from each market's selected workbook."""
    if files.exists(spark, f"{landing}/workbooks"):
        result = read_workbook_deliveries(spark, landing, rules, date_formats)
        _publish_sources(result, output, [rule.source_name for rule in rules])


def _publish_sources(
    result: DeliveryResult, output: str, sources: Sequence[str]
) -> None:
    spark = result.series.sparkSession
    series_df = materialize(result.series) if len(sources) > 1 else result.series
    writes = []
    for source in sources:
        source_filter = f"source_name = {sql_literal(source)}"
        source_df = series_df.filter(source_filter).selectExpr(
            *PANEL.columns, f"obs_value AS {source}"
        )
        if (output_table := get_output_table(spark, output, source)).exists():
            replaced_keys_df = result.usable.filter(source_filter)
            source_df = source_df.unionByName(
                output_table.read().join(replaced_keys_df, "market_id", "left_anti")
            )
        writes.append(partial(write_series_csv, source_df, output, source))
        rejected_df = result.refused.filter(source_filter)
        writes.append(
            partial(get_quarantine_table(spark, output, source).overwrite, rejected_df)
        )
    run_concurrently(spark, *writes)


def decode_workbooks(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Store and return the cells of every landed workbook, and record the unreadable files."""
    uploads_df = workbooks.ensure_content(
        workbooks.list_workbooks(spark, f"{landing}/workbooks")
    )
    grids = workbooks.read_grids(spark, f"{landing}/grids")
    cells_table = StoredTable(
        spark, f"{output}/workbook_cells", f"file_id bigint, {CELL_COLUMNS}"
    )
    unreadable_table = unreadable_workbooks_table(spark, output)
    with cached(workbooks.workbook_cells(uploads_df, grids)) as decoded_df:
        valid_df = decoded_df.filter("error IS NULL")
        # A legacy workbook cannot be decoded, but is readable if its cell grid was also delivered.
        failed_df = decoded_df.filter("error IS NOT NULL")
        failed_df = failed_df.join(
            valid_df.select("file_id").distinct(), "file_id", "left_anti"
        )
        run_concurrently(
            spark,
            lambda: cells_table.overwrite(valid_df),
            lambda: unreadable_table.overwrite(failed_df),
        )
    return cells_table.read()


def quarantine_corrections(
    csv_files_df: DataFrame, lines_df: DataFrame, output: str
) -> None:
    """Merge rejected files and malformed lines into the quarantine tables without duplicates."""
    spark = csv_files_df.sparkSession
    files_table = get_quarantine_table(spark, output, "corrections")
    lines_table = malformed_lines_table(spark, output)
    run_concurrently(
        spark,
        lambda: files_table.merge(rejects.correction_rejects(csv_files_df)),
        lambda: lines_table.merge(lines_df.filter("status != 'ok'").hint("rebalance")),
    )


def scan_corrections(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Store and return the parsed correction lines, and record which sources are present."""
    lines_table = StoredTable(
        spark,
        f"{output}/correction_lines",
        f"{LINE_KEY}, obs_date date, obs_value double, status string",
    )
    sources_table = StoredTable(
        spark,
        f"{output}/correction_sources",
        "source_name string, n_files bigint, is_present boolean",
    )
    with cached(
        corrections.read_corrections(spark, f"{landing}/corrections")
    ) as csv_files_df:
        lines_df = corrections.scan_lines(csv_files_df)
        run_concurrently(
            spark,
            lambda: lines_table.overwrite(lines_df),
            lambda: sources_table.overwrite(
                corrections.source_presence(csv_files_df, SIDE_SOURCES)
            ),
            lambda: quarantine_corrections(csv_files_df, lines_df, output),
        )
    return lines_table.read()


def audit_deliveries(
    payloads_df: DataFrame,
    pages_df: DataFrame,
    uploads_df: DataFrame,
    grids: DataFrame,
    csv_files_df: DataFrame,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Quarantine and return every delivery that a loader would reject.

    For a workbook delivered as a grid, the cells are its raw content and are quarantined with it.
    """
    spark = payloads_df.sparkSession
    selected_df = workbooks.with_content(
        workbooks.select_workbooks(uploads_df), uploads_df
    )
    layouts_df = workbooks.detect_layouts(
        workbooks.read_selected_cells(selected_df, grids)
    )
    quarantine_table = get_quarantine_table(spark, output, "deliveries")
    quarantine_table.overwrite(
        union_all(
            [
                rejects.payload_rejects(validate_payloads(payloads_df)),
                rejects.page_rejects(validate_pages(pages_df)),
                rejects.workbook_rejects(layouts_df, selected_df),
                rejects.misplaced_workbook_rejects(
                    workbooks.ensure_content(
                        workbooks.find_misplaced_uploads(uploads_df)
                    )
                ),
                rejects.correction_rejects(csv_files_df),
            ]
        )
    )
    rejected_df = quarantine_table.read()
    grid_rejects_df = rejected_df.filter(
        "source_table = 'workbook_files' AND content IS NULL"
    )
    StoredTable(
        spark, f"{output}/quarantine/grids", TABLE_SCHEMAS["sheet_cells"]
    ).overwrite(
        grids.join(
            grid_rejects_df.selectExpr("delivery_id AS file_id"), "file_id", "left_semi"
        )
    )
    if strict and (n_rejected := rejected_df.count()):
        raise RejectedDeliveriesError(
            f"{n_rejected} deliveries were refused; see {quarantine_table.path}."
        )
    return rejected_df


def audit_landing(
    spark: SparkSession, landing: str, output: str, strict: bool = False
) -> DataFrame:
    """Quarantine landed deliveries that a loader would reject; in strict mode, raise if any exist."""
    has_payloads = files.exists(spark, f"{landing}/payloads")
    return audit_deliveries(
        read_payloads(spark, [f"{landing}/payloads"] if has_payloads else []),
        read_pages(spark, f"{landing}/pages"),
        workbooks.list_workbooks(spark, f"{landing}/workbooks"),
        workbooks.read_grids(spark, f"{landing}/grids"),
        corrections.read_corrections(spark, f"{landing}/corrections"),
        output,
        strict,
    )
