"""Schemas and reader for the archive, a directory with one ``<name>.parquet`` table per dataset."""

from pyspark.sql import DataFrame, SparkSession

from emberline.series import MASTER_SERIES

_PANEL_SCHEMA = ", ".join(
    [
        "row_id bigint, market_id bigint, obs_date date",
        *(f"{s} double" for s in MASTER_SERIES),
    ]
)

TABLE_SCHEMAS = {
    "markets": "market_id bigint, market_name string, region_name string, venue_id bigint",
    "series_catalog": "series_id string, series_name string, frequency string",
    "observations": (
        "obs_id bigint, market_id bigint, series_id string, observed_at timestamp_ntz, "
        "obs_value double, received_at timestamp_ntz"
    ),
    "daily_panel": _PANEL_SCHEMA,
    "monthly_panel": _PANEL_SCHEMA,
    "side_series": (
        "row_id bigint, market_id bigint, source_name string, obs_date date, obs_value double"
    ),
    "api_payloads": (
        "payload_id bigint, market_id bigint, series_id string, fetched_at timestamp_ntz, "
        "http_status int, payload string"
    ),
    "source_pages": (
        "page_id bigint, market_id bigint, source_name string, fetched_at timestamp_ntz, "
        "html string"
    ),
    "workbook_files": (
        "file_id bigint, market_id bigint, file_path string, modified_at timestamp_ntz, "
        "content binary"
    ),
    "sheet_cells": (
        "file_id bigint, sheet_idx int, sheet_name string, row_idx int, col_idx int, "
        "cell_text string"
    ),
    "csv_files": (
        "csv_id bigint, market_id bigint, source_name string, landed_at timestamp_ntz, "
        "csv_text string"
    ),
    "publications": (
        "publication_id bigint, market_id bigint, series_name string, obs_date date, "
        "published_at timestamp_ntz, early_value double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the archived table ``name`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
