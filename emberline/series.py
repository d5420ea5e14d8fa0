"""Definitions of the series that every market reports, with their window keys and ordering."""

from datetime import date

from emberline.functions.windows import SeriesWindow

# Maps each master series' provider code to its column name.
CATALOG = {
    "SP500": "sp500",
    "VIXCLS": "vix",
    "UMCSENT": "consumer_sentiment",
    "DGS10": "us_10y_yield",
    "DGS2": "us_2y_yield",
    "T10YIE": "us_10y_breakeven",
    "NFCI": "nfci",
    "BAMLH0A0HYM2": "hy_oas",
    "BAA10Y": "baa_spread",
}
MASTER_SERIES = tuple(CATALOG.values())

# Credit spreads, in order of preference.
CREDIT_SERIES = ("baa_spread", "hy_oas")

# Optional monthly sources, grouped by delivery format.
PAGE_SOURCES = ("cape", "sp500_long")
WORKBOOK_SOURCES = ("margin_debt", "naaim", "aaii_spread")
SIDE_SOURCES = PAGE_SOURCES + WORKBOOK_SOURCES

START_DATE = date(1990, 1, 1)

# A panel has one row per market and date, so the date range bounds each window partition: a
# century of daily rows is under 3 MB, regardless of the raw input size.
PANEL = SeriesWindow(("market_id",), "obs_date")

# The feed has one observation per series and timestamp, so its window partitions are unbounded.
FEED = SeriesWindow(("market_id", "series_id"), "observed_at")
