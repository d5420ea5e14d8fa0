"""Cross-market comparisons of heat scores."""

from pyspark.sql import DataFrame

from emberline.functions.arithmetic import denoise_float
from emberline.functions.dates import month_end
from emberline.operators.clustering import k_means
from emberline.operators.correlation import find_correlated_groups
from emberline.operators.neighbours import find_nearest_as_of
from emberline.operators.numbering import aggregate_with_median
from emberline.operators.relational import (
    aggregate,
    get_boundary_rows,
    keep_latest,
    top_rows,
)
from emberline.plans.heat import PILLARS, filter_scored
from emberline.runtime import materialize
from emberline.series import PANEL


def _month_end_scores(scores: DataFrame) -> DataFrame:
    """Return the latest scored row per market and calendar month."""
    monthly_scores = filter_scored(scores).selectExpr(
        *PANEL.columns, f"{month_end('obs_date')} AS month_end", "heat_score", "regime"
    )
    return keep_latest(monthly_scores, ["market_id", "month_end"], ["obs_date"]).drop(
        "obs_date"
    )


def rank_hottest_markets(
    scores: DataFrame, markets: DataFrame, n: int = 10
) -> DataFrame:
    """Return each month's top ``n`` markets by heat score, with its count of scored markets."""
    monthly_scores = materialize(_month_end_scores(scores))
    top_markets = top_rows(
        monthly_scores,
        ["month_end"],
        [f"{denoise_float('heat_score')} DESC", "market_id"],
        n,
    )
    with_counts = top_markets.join(
        aggregate(monthly_scores, ["month_end"], n_markets="count(*)"), "month_end"
    )
    return with_counts.join(markets, "market_id", "left").select(
        "month_end",
        "place",
        "market_id",
        "market_name",
        "heat_score",
        "regime",
        "n_markets",
    )


def regional_breadth(scores: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute monthly mean and median scores and hot and cold shares, by region and overall."""
    with_regions = _month_end_scores(scores).join(markets, "market_id", "left")
    rollup_rows = with_regions.selectExpr(
        "month_end",
        "stack(2, false, region_name, true, NULL) AS (is_total, region_name)",
        "market_id",
        "heat_score",
        "regime",
    )
    group_keys = ["month_end", "is_total", "region_name"]
    summary = aggregate_with_median(
        rollup_rows,
        group_keys,
        "heat_score",
        ["market_id"],
        n_markets="count(*)",
        mean_score="avg(heat_score)",
        hot_share="avg(double(regime IN ('Overheated', 'Extreme')))",
        cold_share="avg(double(regime = 'Cold'))",
    )
    return summary.selectExpr(
        *group_keys,
        "n_markets",
        "mean_score",
        "median AS median_score",
        "hot_share",
        "cold_share",
    )


def comoving_groups(
    scores: DataFrame,
    markets: DataFrame,
    min_shared: int = 36,
    min_correlation: float = 0.7,
) -> DataFrame:
    """Group each venue's scored markets into connected components of the correlation graph."""
    venues = markets.selectExpr("market_id", "venue_id AS family")
    return find_correlated_groups(
        filter_scored(scores), PANEL, "heat_score", venues, min_shared, min_correlation
    )


def profile_clusters(scores: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster scored months by k-means on their pillars, numbered by ascending heat score."""
    points = filter_scored(scores).select(*PANEL.columns, *PILLARS, "heat_score")
    clustered = k_means(
        points, PANEL.columns, PILLARS, k, number_by="heat_score", seed=seed
    )
    return clustered.select(*PANEL.columns, "cluster_no", "distance")


def historical_analogs(
    scores: DataFrame, k: int = 10, min_age_days: int = 365
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each market's latest pillars in any market's history."""
    profiles = materialize(filter_scored(scores).select(*PANEL.columns, *PILLARS))
    latest = get_boundary_rows(profiles, PANEL).selectExpr(
        "market_id",
        "obs_date AS as_of",
        f"date_sub(obs_date, {min_age_days}) AS cutoff",
        *PILLARS,
    )
    history = profiles.selectExpr(
        "market_id AS analog_market_id", "obs_date AS analog_date", *PILLARS
    )
    nearest = find_nearest_as_of(
        latest,
        history,
        PILLARS,
        owner="analog_market_id",
        time="analog_date",
        cutoff="cutoff",
        k=k,
    )
    return nearest.select(
        "market_id", "place", "as_of", "analog_market_id", "analog_date", "distance"
    )
