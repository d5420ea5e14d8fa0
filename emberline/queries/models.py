"""Tactical model queries: probability of a 5% rally or decline within 63 days, and validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import publishing, training
from emberline.operators.scoring import composite_score
from emberline.plans import evaluation, features, tactical
from emberline.runtime import new_scratch_path
from emberline.series import PANEL
from emberline.sinks.outputs import get_output_table
from emberline.sources import replay
from emberline.sources.archive import read_table


def tactical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's six or eight daily features, with rally and decline labels."""
    return features.tactical_features(_read_daily_panel(spark, data_dir))


def credit_series_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credit series selected for each market, if any, and the date spans compared."""
    return features.summarize_credit_selection(_read_daily_panel(spark, data_dir))


def feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize scoring rows using means and standard deviations from training rows only."""
    return features.standardize_features(tactical_features(spark, data_dir))


def custom_daily_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a composite score from daily features with custom signals, pillars and weights."""
    return composite_score(
        tactical_features(spark, data_dir), PANEL, features.DAILY_SCORE
    )


def barrier_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rally and decline rates by horizon and threshold to help choose a target event."""
    return features.barrier_grid(_read_daily_panel(spark, data_dir))


def logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store each market's rally and decline models, and return one row per term."""
    store_path = new_scratch_path(spark, "models")
    training.train_market_models(_read_daily_panel(spark, data_dir), store_path)
    return tactical.model_terms(
        training.market_models_table(spark, store_path).read(), PANEL.keys
    )


def unfitted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List markets and targets with no model, and the reason: too few rows or a missing class."""
    return tactical.filter_unfitted(
        tactical.market_models(tactical_features(spark, data_dir))
    )


def pooled_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, store and return models pooled across markets, for use where history is short."""
    store_path = new_scratch_path(spark, "models")
    training.train_pooled_models(_read_daily_panel(spark, data_dir), store_path)
    return tactical.model_terms(training.pooled_models_table(spark, store_path).read())


def pooled_market_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each market's latest complete day with both pooled models, including new markets."""
    store_path = new_scratch_path(spark, "models")
    training.train_pooled_models(_read_daily_panel(spark, data_dir), store_path)
    return training.pooled_probabilities_table(spark, store_path).read()


def tactical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return per-market reports: probabilities, walk-forward AUCs and contributions."""
    land_daily = partial(replay.land_master, frequency="daily")
    landing_dir, output_dir = replay.prepare_scratch_folders(
        spark, data_dir, land_daily
    )
    publishing.publish_tactical_reports(spark, landing_dir, output_dir)
    return tactical.flatten_reports(
        get_output_table(spark, output_dir, "tactical_reports").read()
    )


def tactical_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each report with an asymmetry label and formatted percentages."""
    return tactical.summarize_reports(
        tactical.build_reports(tactical_features(spark, data_dir), validate=False)
    )


def contribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their contribution to each market's latest rally or decline prediction."""
    reports = tactical.build_reports(tactical_features(spark, data_dir), validate=False)
    return tactical.rank_contributions(reports)


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each market's five expanding-window train/test folds and flag the usable ones."""
    return evaluation.summarize_folds(tactical_features(spark, data_dir))


def out_of_fold_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test day with a model fitted only on the days before its test period."""
    return evaluation.predict_out_of_fold(tactical_features(spark, data_dir))


def walk_forward_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean, minimum and maximum AUC over its usable folds."""
    return evaluation.walk_forward_auc(tactical_features(spark, data_dir))


def purged_walk_forward_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure AUC inflation from test-period data leaking into the training labels."""
    return evaluation.purged_auc(tactical_features(spark, data_dir))


def auc_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each walk-forward AUC's 95% interval and compare with refits on shuffled prices."""
    return evaluation.auc_intervals(_read_daily_panel(spark, data_dir))


def regularization_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's walk-forward AUC at four regularization strengths and flag the best."""
    return evaluation.regularization_search(tactical_features(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by refitting each model with one feature dropped at a time."""
    return evaluation.feature_ablation(tactical_features(spark, data_dir))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact univariate AUC for rallies and declines across all markets."""
    return evaluation.single_feature_auc(tactical_features(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed rally and decline rates."""
    return evaluation.calibration(out_of_fold_probabilities(spark, data_dir))


def monthly_refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions each monthly run would have published with the actual outcomes."""
    return evaluation.monthly_refit_backtest(_read_daily_panel(spark, data_dir))


def _read_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_panel")
