"""Queries for the monthly heat score and analyses of its history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import merges, publishing
from emberline.operators.scoring import compute_signals, score_audit
from emberline.plans import diagnostics, heat, hindsight, markets, regimes
from emberline.plans.features import build_candidate_features
from emberline.runtime import new_scratch_path
from emberline.series import MASTER_SERIES, PANEL, SIDE_SOURCES
from emberline.sinks.outputs import get_output_table
from emberline.sources import replay
from emberline.sources.archive import read_table


def spine_join_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the side series to each market's monthly date spine and fill all gaps."""
    return _load_score_inputs(spark, data_dir).select(
        *PANEL.columns, *MASTER_SERIES, *SIDE_SOURCES
    )


def heat_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve raw monthly signals, oriented so higher values raise the heat score."""
    return compute_signals(
        _load_score_inputs(spark, data_dir), heat.HEAT.signals, PANEL.columns
    )


def signal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score's audit trail: each signal's monthly value, percentile and points."""
    return score_audit(_load_score_inputs(spark, data_dir), PANEL, heat.HEAT)


def heat_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the five pillars, 0-100 score and regime for each market and month."""
    land_monthly = partial(replay.land_master, frequency="monthly")
    landing_dir, output_dir = replay.prepare_scratch_folders(
        spark, data_dir, land_monthly, replay.land_side_series
    )
    publishing.publish_score_history(spark, landing_dir, output_dir)
    return publishing.read_score_history(spark, output_dir)


def score_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each market's JSON feed and read it back with its latest date and source flags."""
    history = heat.rounded_history(_compute_scores(spark, data_dir))
    feed_table = get_output_table(spark, new_scratch_path(spark, "feed"), "score_feed")
    feed_table.overwrite(
        heat.score_feed(history, read_table(spark, data_dir, "side_series"))
    )
    return feed_table.read().selectExpr(
        "market_id",
        "bigint(size(records)) AS n_records",
        "last_updated",
        *heat.SOURCE_FLAGS,
        "to_json(records) AS feed_json",
    )


def score_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delivered corrections, rescore only the affected markets and return restatements."""
    load_table = partial(read_table, spark, data_dir)
    store_path = new_scratch_path(spark, "store")
    merges.store_side_series(load_table("side_series"), store_path)
    merges.correct_and_rescore(
        load_table("csv_files"), load_table("monthly_panel"), store_path
    )
    return merges.restatement_table(spark, store_path).read()


def point_in_time_heat_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month using only values published by then, and compare with its current score."""
    publications = read_table(spark, data_dir, "publications")
    return hindsight.point_in_time_scores(
        *_read_score_tables(spark, data_dir), publications
    )


def drawdown_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List drawdowns of 5% or more from a record high and whether the score warned of each."""
    return regimes.drawdown_warnings(_compute_scores(spark, data_dir))


def current_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest score and regime, with the value and zone of every pillar."""
    return heat.current_reading(heat.rounded_history(_compute_scores(spark, data_dir)))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each market's score sources, fallbacks used and months scored."""
    side_series = read_table(spark, data_dir, "side_series")
    return heat.coverage_summary(_compute_scores(spark, data_dir), side_series)


def score_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month-over-month score change by pillar."""
    return diagnostics.change_attribution(_compute_scores(spark, data_dir))


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each market's scores and regimes to the pillar weights."""
    return diagnostics.weight_sensitivity(_compute_scores(spark, data_dir))


def source_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each market's score with one optional source dropped at a time."""
    return diagnostics.source_ablation(_load_score_inputs(spark, data_dir))


def stale_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify stale, forward-filled inputs to each market's latest score."""
    return diagnostics.stale_inputs(
        heat.monthly_spine(*_read_score_tables(spark, data_dir))
    )


def regime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each market's runs of consecutive months in one regime, with their length and peak."""
    return regimes.find_episodes(_compute_scores(spark, data_dir))


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of regimes across all markets."""
    return regimes.count_transitions(_compute_scores(spark, data_dir))


def regime_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market's regime probabilities up to a year ahead from its past transitions."""
    return regimes.forecast_regimes(_compute_scores(spark, data_dir))


def regime_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the score using 3- and 12-month forward returns by regime."""
    return regimes.forward_returns(_compute_scores(spark, data_dir))


def regime_barrier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of days in each regime that were followed by a 5% move."""
    daily_features = build_candidate_features(
        read_table(spark, data_dir, "daily_panel")
    )
    return regimes.barrier_rates(_compute_scores(spark, data_dir), daily_features)


def pillar_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pillar weights that best predict a 5% decline in the following year."""
    return regimes.fit_pillar_weights(_compute_scores(spark, data_dir))


def hottest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten markets by heat score for each month."""
    return markets.rank_hottest_markets(
        _compute_scores(spark, data_dir), _read_markets(spark, data_dir)
    )


def regional_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly breadth of market overheating, by region and overall."""
    return markets.regional_breadth(
        _compute_scores(spark, data_dir), _read_markets(spark, data_dir)
    )


def comoving_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets with positively correlated scores within each venue."""
    return markets.comoving_groups(
        _compute_scores(spark, data_dir), _read_markets(spark, data_dir)
    )


def pillar_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the pillar profiles of all markets and months into five market states."""
    return markets.profile_clusters(_compute_scores(spark, data_dir))


def approx_historical_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten past months, from any market, most similar to each market's current state."""
    return markets.historical_analogs(_compute_scores(spark, data_dir))


def _read_score_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "monthly_panel"), read_table(
        spark, data_dir, "side_series"
    )


def _load_score_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat.build_score_inputs(*_read_score_tables(spark, data_dir))


def _compute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat.heat_scores(*_read_score_tables(spark, data_dir))


def _read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets")
