"""Transform validated source deliveries into clean daily and month-end series."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.dates import month_end
from emberline.functions.parsing import extract_number, parse_date, parse_number
from emberline.functions.text import select_option, trim_whitespace
from emberline.operators.panels import (
    align_outer,
    resample_last,
    select_series,
    filter_since,
)
from emberline.operators.relational import (
    aggregate,
    with_columns,
    create_local_table,
    top_rows,
)
from emberline.plans.rejects import workbook_rejects
from emberline.runtime import materialize, materialize_lookup, get_shuffle_partitions
from emberline.series import CATALOG, MASTER_SERIES, PANEL, START_DATE
from emberline.sources.pages import extract_first_table_rows
from emberline.sources.payloads import explode_observations
from emberline.sources.workbooks import (
    CELL_POSITION,
    RULES,
    WorkbookRule,
    per_rule_expr,
    extract_records,
    detect_layouts,
    read_selected_cells,
)

# Ordering columns for deduplicating observations; the highest row is kept.
LISTING_ORDER = ("fetched_at", "payload_id", "item_idx")

# Per-source overrides of the default date formats.
DateFormats = Mapping[str, Sequence[str]]


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of the nine master series."""
    return create_local_table(
        spark, CATALOG.items(), "series_id string, series_name string"
    )


def listed_values(
    payloads: DataFrame, catalog: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Extract observations of catalogued series from all valid payloads, from ``start`` onward."""
    valid_payloads = select_series(payloads.filter("reason IS NULL"), catalog)
    passthrough_cols = ("market_id", "series_name", "fetched_at", "payload_id")
    return filter_since(
        explode_observations(valid_payloads, passthrough_cols), "obs_date", start
    )


def daily_master(
    payloads: DataFrame, catalog: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Pivot the latest valid payload per market and series into the unfilled daily master."""
    valid_payloads = select_series(payloads.filter("reason IS NULL"), catalog)
    series_keys = ("market_id", "series_name")
    latest = top_rows(
        valid_payloads, series_keys, ["fetched_at DESC", "payload_id DESC"], 1
    )
    # At most one payload per market and series remains. Shuffle before exploding to avoid a reshuffle.
    observations = filter_since(
        explode_observations(latest.repartition(*PANEL.keys), series_keys),
        "obs_date",
        start,
    )
    return align_outer(
        observations, PANEL, "series_name", MASTER_SERIES, "max_by(obs_value, item_idx)"
    )


def monthly_master(daily: DataFrame) -> DataFrame:
    """Resample a daily master with unique dates to each series' last value per month."""
    return resample_last(daily, PANEL, MASTER_SERIES)


def extract_page_series(
    pages: DataFrame, date_formats: DateFormats | None = None
) -> DataFrame:
    """Extract month-end values from the latest valid page per market and source.

    Pages list the current month twice, so the row with the latest original date per month is kept.
    """
    source_keys = ("market_id", "source_name")
    valid_pages = pages.filter("reason IS NULL AND market_id IS NOT NULL")
    latest = top_rows(valid_pages, source_keys, ["fetched_at DESC", "page_id DESC"], 1)
    # Pages are small but expensive to parse, so fix the partition count to prevent AQE coalescing.
    latest = latest.repartition(get_shuffle_partitions(pages.sparkSession), *PANEL.keys)
    date_expr = parse_date("date_text")
    if date_formats:
        overrides = {
            name: parse_date("date_text", formats)
            for name, formats in date_formats.items()
        }
        date_expr = select_option("source_name", overrides, date_expr)
    parsed = with_columns(
        extract_first_table_rows(latest),
        day=date_expr,
        number=extract_number("value_text"),
    )
    # Drop incomplete rows after aggregating. An earlier filter would be pushed down below
    # the HTML entity decoding and evaluate it twice.
    monthly_values = aggregate(
        with_columns(
            parsed, obs_date=f"CASE WHEN number IS NOT NULL THEN {month_end('day')} END"
        ),
        [*source_keys, "obs_date"],
        obs_value="max_by(number, struct(day, row_no)) FILTER (WHERE obs_date IS NOT NULL)",
    )
    return monthly_values.filter("obs_value IS NOT NULL")


def workbook_series(
    records: DataFrame, rules: Sequence[WorkbookRule] = RULES
) -> DataFrame:
    """Resample workbook records to month end: the mean for weekly surveys, else the latest value."""
    latest_expr = "max_by(obs_value, struct(day, row_idx))"
    return aggregate(
        with_columns(records, day="obs_date", obs_date=month_end("obs_date")),
        ["market_id", "source_name", "obs_date", "file_id"],
        obs_value=per_rule_expr(
            rules, lambda rule: "avg(obs_value)" if rule.monthly_mean else latest_expr
        ),
    )


def read_selected_workbooks(
    selected_files: DataFrame, grids: DataFrame, rules: Sequence[WorkbookRule] = RULES
) -> tuple[DataFrame, DataFrame]:
    """Parse the selected workbooks' content and return the monthly series and rejected files."""
    cells = materialize(read_selected_cells(selected_files, grids, rules))
    layouts = materialize_lookup(detect_layouts(cells, rules))
    series = workbook_series(extract_records(layouts, cells, rules), rules)
    return series, workbook_rejects(layouts, selected_files)


def parse_cells(cells: DataFrame) -> DataFrame:
    """Parse each distinct cell with every date and number parser used by the loaders."""
    distinct_cells = cells.select(*CELL_POSITION, "cell_text").distinct()
    dated = with_columns(
        with_columns(distinct_cells, text=trim_whitespace("cell_text")),
        parsed_date=parse_date("text"),
    )
    return dated.selectExpr(
        *CELL_POSITION,
        "parsed_date",
        f"{month_end('parsed_date')} AS month_end",
        f"{parse_number('text')} AS plain_number",
        f"{parse_number('text', strip_commas=True)} AS grouped_number",
        f"{extract_number('text')} AS extracted_number",
    )
