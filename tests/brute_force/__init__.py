"""Independent single-machine checks for queries whose expected results cannot be expressed in SQL."""

from functools import partial

from tests.brute_force import deliveries, models, properties, scores
from tests.support import assert_same_rows

# Dashboard display label for each feature.
FEATURE_LABELS = {
    "vix": "VIX",
    "sp_3m_mom": "S&P 500 3m momentum",
    "dgs2_3m_chg": "2Y yield 3m chg",
    "breakeven": "10Y breakeven infl.",
    "nfci": "Financial conditions (NFCI)",
    "curve_10y2y": "Yield curve (10Y−2Y)",
    "credit": "Credit spread (Baa−10Y)",
    "credit_3m_chg": "Credit spread 3m chg",
}


def make_equality_check(compute_expected, tolerance=1e-9):
    def check(actual, archive):
        assert_same_rows(actual, compute_expected(archive), tolerance)

    return check


def captioned_ranking(archive):
    ranking = models.contribution_ranking(archive)
    return ranking.assign(display_label=ranking.feature.map(FEATURE_LABELS))


CHECKS = {
    "html_table_rows": make_equality_check(deliveries.html_table_rows),
    "valuation_series_load": make_equality_check(
        partial(deliveries.page_series, source="cape")
    ),
    "long_price_series_load": make_equality_check(
        partial(deliveries.page_series, source="sp500_long")
    ),
    "workbook_cells": make_equality_check(deliveries.workbook_cells),
    "workbook_layouts": make_equality_check(deliveries.workbook_layouts),
    "margin_debt_load": make_equality_check(
        partial(deliveries.workbook_source, source="margin_debt")
    ),
    "exposure_series_load": make_equality_check(
        partial(deliveries.workbook_source, source="naaim")
    ),
    "survey_spread_load": make_equality_check(
        partial(deliveries.workbook_source, source="aaii_spread")
    ),
    "stream_workbook_intake": make_equality_check(deliveries.workbook_series),
    "ingest_rejects": make_equality_check(deliveries.ingest_rejects),
    "side_series_refresh": make_equality_check(deliveries.side_series_refresh),
    "point_in_time_heat_score": make_equality_check(scores.point_in_time_heat_score),
    "source_ablation": make_equality_check(scores.source_ablation),
    "score_incremental_refresh": make_equality_check(scores.score_incremental_refresh),
    "monthly_refresh_run": make_equality_check(scores.monthly_refresh_run),
    "logistic_models": make_equality_check(models.logistic_models, 1e-6),
    "pooled_logistic_model": make_equality_check(models.pooled_logistic_model, 1e-6),
    "pooled_market_probabilities": make_equality_check(
        models.pooled_market_probabilities, 1e-6
    ),
    "out_of_fold_probabilities": make_equality_check(
        models.out_of_fold_probabilities, 1e-6
    ),
    "probability_calibration": make_equality_check(
        models.probability_calibration, 1e-6
    ),
    "walk_forward_auc": make_equality_check(models.walk_forward_auc, 1e-6),
    "purged_walk_forward_auc": make_equality_check(
        models.purged_walk_forward_auc, 1e-6
    ),
    "regularization_search": make_equality_check(models.regularization_search, 1e-6),
    "feature_ablation": make_equality_check(models.feature_ablation, 1e-6),
    "monthly_refit_backtest": make_equality_check(models.monthly_refit_backtest, 1e-6),
    "stream_tactical_scoring": make_equality_check(
        models.stream_tactical_scoring, 1e-6
    ),
    "tactical_report": make_equality_check(models.tactical_report),
    "tactical_card": make_equality_check(models.tactical_card),
    "contribution_ranking": make_equality_check(captioned_ranking),
    "score_feed_export": properties.score_feed_export,
    "approx_expanding_percentile": properties.approx_expanding_percentile,
    "approx_band_levels": properties.approx_band_levels,
    "approx_feed_coverage": properties.approx_feed_coverage,
    "pillar_weight_fit": properties.pillar_weight_fit,
    "pillar_profile_clusters": properties.pillar_profile_clusters,
    "auc_confidence_intervals": properties.auc_confidence_intervals,
}
