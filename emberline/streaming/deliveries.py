"""Streaming ingestion of raw API payloads and workbook uploads."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.dates import month_end
from emberline.operators.relational import with_columns, keep_latest
from emberline.plans import ingest, rejects
from emberline.runtime import cached, run_concurrently, repartition_by_keys
from emberline.series import START_DATE
from emberline.sinks.outputs import get_quarantine_table
from emberline.sources.payloads import validate_payloads, repartition_payloads
from emberline.sources.workbooks import (
    SELECTION_KEY,
    SELECTION_ORDER,
    find_candidates,
    with_content,
)
from emberline.streaming.base import StreamJob


class PayloadIngest(StreamJob):
    """Upsert values from API responses, keeping the latest record per market, series and date."""

    arrives = "api_payloads"
    KEY = ("market_id", "series_name", "obs_date")

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        catalog: DataFrame,
        start: date = START_DATE,
    ) -> None:
        super().__init__(spark, store)
        self.catalog = catalog
        self.first_date = start
        self.refused = get_quarantine_table(spark, store, "payloads")
        self.values = self.table(
            "series_values",
            "market_id bigint, series_name string, obs_date date, obs_value double, "
            "payload_id bigint, fetched_at timestamp_ntz, item_idx int",
            self.KEY,
            dated_by="obs_date",
        )
        # A record is only replaced by a newer one, so a superseded record is never the latest again.
        # Lookups can therefore read the same files as a log and skip deduplication.
        self.listings = replace(self.values, latest_by=ingest.LISTING_ORDER)

    def process(self, batch: DataFrame, version: int) -> None:
        batch, n_tasks = repartition_payloads(batch)
        n_live_writes = self.values.depth(before=version)
        # Scale the task count, since each live write can add one stored record per key.
        n_tasks = n_tasks and n_tasks * max(n_live_writes, 1)
        with cached(
            rejects.clear_valid_content(validate_payloads(batch), "payload")
        ) as validated:
            incoming = ingest.listed_values(validated, self.catalog, self.first_date)
            series_key = ["market_id", "series_name"]
            stored = self.listings.read_touched(
                incoming, series_key, version, month_end("obs_date")
            )
            upserts = _get_rows_to_upsert(
                incoming, stored, self.KEY, ingest.LISTING_ORDER, n_tasks
            )
            writes = (
                lambda: self.refused.merge(rejects.payload_rejects(validated), version),
                lambda: self.values.merge(upserts, version),
            )
            if n_live_writes:
                run_concurrently(self.spark, *writes)
            else:
                # No lookup has populated the cache, so concurrent writes would each parse the batch.
                for write in writes:
                    write()

    def result(self) -> DataFrame:
        return self.values.read().drop("fetched_at", "item_idx")


class WorkbookIntake(StreamJob):
    """Replace a market's workbook series when an upload supersedes the currently selected file."""

    arrives = "workbook_files"

    def __init__(self, spark: SparkSession, store: str, grids: DataFrame) -> None:
        super().__init__(spark, store)
        self.grids = grids
        key_ddl = "market_id bigint, source_name string"
        self.refused = get_quarantine_table(spark, store, "workbooks")
        self.picks = self.table(
            "picks",
            f"{key_ddl}, file_path string, modified_at timestamp_ntz, file_id bigint",
            SELECTION_KEY,
        )
        self.series = self.table(
            "workbook_series",
            f"{key_ddl}, obs_date date, obs_value double, file_id bigint",
            SELECTION_KEY,
        )

    def process(self, batch: DataFrame, version: int) -> None:
        stored = self.picks.read_touched(batch, ["market_id"], before=version)
        upserts = _get_rows_to_upsert(
            find_candidates(batch), stored, SELECTION_KEY, SELECTION_ORDER
        )
        selected = with_content(upserts, batch)
        series, rejected = ingest.read_selected_workbooks(selected, self.grids)
        run_concurrently(
            self.spark,
            lambda: self.picks.merge(selected, version),
            lambda: self.series.merge(series, version, cleared=selected),
            lambda: self.refused.merge(rejected, version),
        )

    def result(self) -> DataFrame:
        return self.series.read()


def _get_rows_to_upsert(
    incoming: DataFrame,
    stored: DataFrame,
    key: tuple[str, ...],
    order_by: tuple[str, ...],
    n_tasks: int | None = None,
) -> DataFrame:
    """Return the latest incoming row per key, unless a stored row is as recent by ``order_by``."""
    df = with_columns(incoming, is_stored="false").unionByName(
        with_columns(stored, is_stored="true")
    )
    df = repartition_by_keys(df, n_tasks, *key)
    return (
        keep_latest(df, key, [*order_by, "is_stored"])
        .filter("NOT is_stored")
        .drop("is_stored")
    )
