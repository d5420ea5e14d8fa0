"""Queries that parse raw deliveries, load them and merge them into the master tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import loads, merges
from emberline.jobs.refresh import MonthlyRefresh
from emberline.plans import ingest
from emberline.plans.validation import validate_panels
from emberline.runtime import new_scratch_path, ensure_min_parallelism
from emberline.series import MASTER_SERIES, PANEL
from emberline.sinks.outputs import get_output_table
from emberline.sources import replay, workbooks
from emberline.sources.archive import read_table
from emberline.sources.corrections import read_corrections
from emberline.sources.pages import extract_first_table_rows, validate_pages
from emberline.sources.payloads import validate_payloads, explode_observations


def json_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid JSON payloads into typed observations. Non-numeric values become null."""
    payloads = read_table(spark, data_dir, "api_payloads").dropDuplicates(
        ["payload_id"]
    )
    request_cols = ("market_id", "series_id", "fetched_at")
    valid_payloads = validate_payloads(payloads).filter("reason IS NULL")
    observations = explode_observations(valid_payloads, ["payload_id", *request_cols])
    return observations.select(
        "payload_id", "item_idx", *request_cols, "obs_date", "obs_value"
    )


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data rows of each captured page's first table as cleaned text."""
    return extract_first_table_rows(
        validate_pages(
            ensure_min_parallelism(read_table(spark, data_dir, "source_pages"))
        )
    )


def series_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV corrections into typed rows, flagging malformed lines."""
    landing_dir, output_dir = replay.prepare_scratch_folders(
        spark, data_dir, replay.land_corrections
    )
    return loads.scan_corrections(spark, landing_dir, output_dir)


def workbook_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one upload per market for each of the margin, exposure and survey loaders."""
    selected = workbooks.select_workbooks(read_table(spark, data_dir, "workbook_files"))
    return selected.select(
        *workbooks.SELECTION_KEY, "file_id", "file_path", "n_candidates"
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of all uploaded workbooks as text."""
    landing_dir, output_dir = replay.prepare_scratch_folders(
        spark, data_dir, replay.land_workbooks
    )
    return loads.decode_workbooks(spark, landing_dir, output_dir)


def workbook_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each selected workbook's header and value columns, or report what is missing."""
    uploads = read_table(spark, data_dir, "workbook_files")
    selected = workbooks.with_content(workbooks.select_workbooks(uploads), uploads)
    cells = workbooks.read_selected_cells(
        selected, read_table(spark, data_dir, "sheet_cells")
    )
    return workbooks.detect_layouts(cells).withColumnRenamed("minus_col", "bearish_col")


def cell_value_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sheet cell as a date and as a number. Unparseable values become null."""
    return ingest.parse_cells(read_table(spark, data_dir, "sheet_cells"))


def daily_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each market's nine-series daily master from its latest valid payloads."""
    landing_dir, output_dir = replay.prepare_scratch_folders(
        spark, data_dir, replay.land_payloads
    )
    catalog = read_table(spark, data_dir, "series_catalog")
    loads.load_daily_master(spark, landing_dir, output_dir, catalog=catalog)
    return get_output_table(spark, output_dir, "daily_master").read()


def monthly_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both master tables and return the month-end master, which is the scoring input."""
    landing_dir, output_dir = replay.prepare_scratch_folders(
        spark, data_dir, replay.land_payloads
    )
    catalog = read_table(spark, data_dir, "series_catalog")
    loads.load_masters(spark, landing_dir, output_dir, catalog=catalog)
    return get_output_table(spark, output_dir, "monthly_master").read()


def valuation_series_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each market's month-end valuation ratio from its latest valid web page."""
    return _load_page_series(spark, data_dir, "cape")


def long_price_series_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each market's long-term month-end price history from its latest valid web page."""
    return _load_page_series(spark, data_dir, "sp500_long")


def margin_debt_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each market's month-end margin debt from the debit column of its margin workbook."""
    return _load_workbook_series(spark, data_dir, workbooks.MARGIN_DEBT)


def exposure_series_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each market's weekly manager exposure, averaged by month."""
    return _load_workbook_series(spark, data_dir, workbooks.MANAGER_EXPOSURE)


def survey_spread_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bull-bear spread from each market's weekly investor survey, averaged by month."""
    return _load_workbook_series(spark, data_dir, workbooks.BULL_BEAR_SPREAD)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries that fail validation, with the first applicable reject reason."""
    read_archive = partial(read_table, spark, data_dir)
    rejected = loads.audit_deliveries(
        ensure_min_parallelism(read_archive("api_payloads")),
        ensure_min_parallelism(read_archive("source_pages")),
        read_archive("workbook_files"),
        read_archive("sheet_cells"),
        read_archive("csv_files"),
        new_scratch_path(spark, "audit"),
    )
    return rejected.drop("content")


def panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null-date, duplicate, conflicting and out-of-order rows per master and market."""
    read_archive = partial(read_table, spark, data_dir)
    return validate_panels(read_archive("daily_panel"), read_archive("monthly_panel"))


def daily_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched payloads into the daily master cell by cell and return the result."""
    read_archive = partial(read_table, spark, data_dir)
    store_dir = new_scratch_path(spark, "store")
    merges.store_daily_master(read_archive("daily_panel"), store_dir)
    merges.merge_payloads(
        ensure_min_parallelism(read_archive("api_payloads")),
        read_archive("series_catalog"),
        store_dir,
    )
    merged = merges.daily_table(spark, store_dir).read()
    return merged.select(*PANEL.columns, *MASTER_SERIES, "change_kind")


def side_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV corrections into the stored side series and return the result."""
    landing_dir, store_dir = replay.prepare_scratch_folders(
        spark, data_dir, replay.land_corrections
    )
    merges.store_side_series(read_table(spark, data_dir, "side_series"), store_dir)
    merges.merge_corrections(
        read_corrections(spark, f"{landing_dir}/corrections"), store_dir
    )
    merged = merges.side_table(spark, store_dir).read().filter("obs_date IS NOT NULL")
    return merged.select(*merges.SIDE_KEY, "obs_value", "change_kind", "csv_id")


def side_series_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite side series from valid pages and workbooks and return all old and new values."""
    landing_dir, store_dir = replay.prepare_scratch_folders(
        spark, data_dir, replay.land_pages, replay.land_workbooks
    )
    merges.store_side_series(read_table(spark, data_dir, "side_series"), store_dir)
    return merges.refresh_side_series(spark, landing_dir, store_dir)


def monthly_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly refresh from raw deliveries and return one summary row per market."""
    landing_dir, output_dir = replay.prepare_scratch_folders(
        spark, data_dir, replay.land_payloads, replay.land_pages, replay.land_workbooks
    )
    catalog = read_table(spark, data_dir, "series_catalog")
    refresh = MonthlyRefresh(spark, landing_dir, output_dir, "replay", catalog=catalog)
    refresh.run()
    return refresh.summary()


def _load_page_series(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    landing_dir, output_dir = replay.prepare_scratch_folders(
        spark, data_dir, replay.land_pages
    )
    loads.load_page_series(spark, landing_dir, output_dir, [source])
    return get_output_table(spark, output_dir, source).read()


def _load_workbook_series(
    spark: SparkSession, data_dir: str, rule: workbooks.WorkbookRule
) -> DataFrame:
    landing_dir, output_dir = replay.prepare_scratch_folders(
        spark, data_dir, replay.land_workbooks
    )
    loads.load_workbook_series(spark, landing_dir, output_dir, [rule])
    return get_output_table(spark, output_dir, rule.source_name).read()
