"""Paths, formats and schemas of the published output tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from emberline.series import MASTER_SERIES, PANEL, SIDE_SOURCES
from emberline.sinks.merged import MergedTable
from emberline.sinks.tables import StoredTable


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return DDL that declares each of ``names`` as a double column."""
    return ", ".join(f"{name} double" for name in names)


PANEL_KEY = "market_id bigint, obs_date date"
MASTER_COLUMNS = f"{PANEL_KEY}, {double_columns_ddl(MASTER_SERIES)}"
SCORE_COLUMNS = (
    "valuation double, momentum double, sentiment double, credit_liq double, macro_gap double, "
    "heat_score double, regime string"
)
HISTORY_COLUMNS = f"{PANEL_KEY}, {SCORE_COLUMNS}"
REJECT_COLUMNS = (
    "source_table string, delivery_id bigint, source_name string, market_id bigint, "
    "reason string, content binary"
)

CSV_OUTPUTS = {
    "daily_master": MASTER_COLUMNS,
    "monthly_master": MASTER_COLUMNS,
    **{source: f"{PANEL_KEY}, {source} double" for source in SIDE_SOURCES},
    "heat_score_history": HISTORY_COLUMNS,
}
JSON_OUTPUTS = {
    "score_feed": (
        "market_id bigint, last_updated string, has_cape boolean, has_finra boolean, "
        f"has_naaim boolean, has_aaii boolean, records array<struct<date string, {SCORE_COLUMNS}>>"
    ),
    "tactical_reports": (
        "market_id bigint, as_of string, p_rally double, p_decline double, net double, "
        "auc_rally double, auc_decline double, contributions map<string, double>, "
        "n_samples bigint, history_start string, credit_series string"
    ),
}


def get_output_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """Return the output table ``name``: CSV for series, JSON Lines for per-market documents."""
    if name in JSON_OUTPUTS:
        return StoredTable(spark, f"{folder}/{name}", JSON_OUTPUTS[name], format="json")
    return StoredTable(spark, f"{folder}/{name}", CSV_OUTPUTS[name], format="csv")


def get_quarantine_table(spark: SparkSession, folder: str, name: str) -> MergedTable:
    """Return the table of deliveries rejected by job ``name``, with reasons and raw content."""
    key = ("source_table", "delivery_id", "source_name")
    return MergedTable(spark, f"{folder}/quarantine/{name}", REJECT_COLUMNS, key)


def write_series_csv(panel: DataFrame, folder: str, name: str) -> None:
    """Overwrite output ``name`` as date-sorted CSV with a header, ISO dates and nulls as blanks."""
    sorted_df = panel.repartition(*PANEL.keys).sortWithinPartitions(*PANEL.columns)
    get_output_table(panel.sparkSession, folder, name).overwrite(sorted_df)
