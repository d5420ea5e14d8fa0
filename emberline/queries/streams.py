"""Queries that run each streaming job by replaying the archive in micro-batches."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.text import sql_literal
from emberline.jobs import training
from emberline.runtime import new_scratch_path
from emberline.sources import replay
from emberline.sources.archive import read_table
from emberline.streaming import deliveries, feed, panels
from emberline.streaming.base import StreamJob

MODEL_CUTOFF_DATE = date(2025, 7, 1)


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value for each series and date as JSON responses arrive."""
    catalog = read_table(spark, data_dir, "series_catalog")
    return _replay(spark, data_dir, deliveries.PayloadIngest, catalog)


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three workbook series whenever a higher-priority file is uploaded."""
    sheet_cells = read_table(spark, data_dir, "sheet_cells")
    return _replay(spark, data_dir, deliveries.WorkbookIntake, sheet_cells)


def stream_month_end_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each series' month-end value, handling late-arriving rows and revisions."""
    return _replay(spark, data_dir, feed.MonthEndPanel)


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, duplicate, invalid and late feed rows per series and day."""
    return _replay(spark, data_dir, feed.DeliveryMonitor)


def stream_curve_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ten-year minus two-year yield spread and flag inversions."""
    return _replay(spark, data_dir, feed.CurveSpread)


def stream_current_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each series' latest value within its full history."""
    return _replay(spark, data_dir, feed.CurrentPercentile)


def stream_barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each day's rally and decline labels once 63 subsequent closes have arrived."""
    return _replay(spark, data_dir, feed.BarrierLabels)


def stream_regime_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each month in which a market changes regime."""
    side_series = read_table(spark, data_dir, "side_series")
    return _replay(spark, data_dir, panels.RegimeAlerts, side_series)


def stream_tactical_scoring(
    spark: SparkSession, data_dir: str, cutoff_date: date = MODEL_CUTOFF_DATE
) -> DataFrame:
    """Train models on the days before ``cutoff_date`` and score the rest as they arrive."""
    store_path = new_scratch_path(spark, "models")
    train_df = read_table(spark, data_dir, "daily_panel").filter(
        f"obs_date < {sql_literal(cutoff_date)}"
    )
    training.train_market_models(train_df, store_path)
    models = training.market_models_table(spark, store_path).read()
    return _replay(spark, data_dir, panels.TacticalScoring, models, cutoff_date)


def _replay(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[..., StreamJob],
    *job_args: object,
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "stream")
    job = job_factory(spark, f"{scratch_dir}/store", *job_args)
    batches = replay.land_in_arrival_order(
        spark, data_dir, job.arrives, f"{scratch_dir}/landing"
    )
    return job.catch_up(f"{scratch_dir}/landing", files_per_batch=len(batches[0]))
