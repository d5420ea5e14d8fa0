"""Resampling, window and ranking queries over the live feed and the daily master."""

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import merges
from emberline.operators import panels
from emberline.operators.relational import with_columns
from emberline.plans import feed, vintages
from emberline.plans.features import TACTICAL
from emberline.runtime import new_scratch_path
from emberline.series import MASTER_SERIES, PANEL
from emberline.sources import replay
from emberline.sources.archive import TABLE_SCHEMAS, read_table


def align_series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the feed's catalogued series into columns, with one row per market and day."""
    catalog = read_table(spark, data_dir, "series_catalog")
    return feed.daily_panel(_read_observations(spark, data_dir), catalog)


def resample_month_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the daily master to month ends, taking each series' last non-null value."""
    return panels.resample_last(
        _read_deduplicated_daily_panel(spark, data_dir), PANEL, MASTER_SERIES
    )


def resample_month_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean of each feed series, skipping months with no values."""
    return feed.monthly_means(_read_observations(spark, data_dir))


def history_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each daily series' history and flag whether it is long enough for a model input."""
    spans = panels.history_span(
        _read_deduplicated_daily_panel(spark, data_dir), PANEL, MASTER_SERIES
    )
    is_long_enough = f"coalesce(span_years >= {TACTICAL.min_credit_years}, false)"
    return with_columns(spans, is_long_enough=is_long_enough)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series, including the timestamp of the value used."""
    return feed.forward_fill_readings(_read_observations(spark, data_dir)).rows()


def lagged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's lagged value, differences and growth rates over 3, 12 and 63 rows."""
    return feed.lagged_changes(_read_observations(spark, data_dir))


def rolling_mean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's distance from its trailing 12-row mean."""
    return feed.rolling_mean_distance(_read_observations(spark, data_dir))


def expanding_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's exact percentile rank over an expanding window of its series."""
    return feed.rank_readings(_read_observations(spark, data_dir))


def approx_expanding_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the expanding percentile to within one point; cheaper for very long series."""
    return feed.rank_readings(_read_observations(spark, data_dir), max_error=1.0)


def approx_band_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' quantiles at the regime band boundaries."""
    return feed.band_levels(_read_observations(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct market and market-day counts per series, by month and overall."""
    return feed.estimate_coverage(_read_observations(spark, data_dir))


def barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each price with the next 63 readings' high and low, and whether a 5% move follows."""
    return feed.barrier_labels(_read_observations(spark, data_dir))


def barrier_event_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each price series into non-overlapping 5% barrier events for independent labels."""
    return feed.barrier_events(_read_observations(spark, data_dir))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six latest values and the start time of each series."""
    return feed.latest_readings(_read_observations(spark, data_dir))


def point_in_time_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time and current month-end values, for backtests without look-ahead bias."""
    return vintages.point_in_time_month_ends(_read_observations(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries incrementally and return every published version of each observation."""
    store_dir = new_scratch_path(spark, "revisions")
    for paths in replay.land_in_arrival_order(
        spark, data_dir, "observations", f"{store_dir}/landing"
    ):
        merges.merge_revisions(
            spark.read.schema(TABLE_SCHEMAS["observations"]).parquet(*paths), store_dir
        )
    return vintages.select_versions(merges.publication_table(spark, store_dir).read())


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _read_deduplicated_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.deduplicate_dates(
        read_table(spark, data_dir, "daily_panel"), PANEL, MASTER_SERIES
    )
