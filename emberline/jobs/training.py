"""Train and persist models so that new rows can be scored without refitting."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.logistic import MODEL_COLUMNS
from emberline.operators.pooled import fit_pooled_logistic
from emberline.plans import tactical
from emberline.plans.features import (
    BASE_FEATURES,
    TACTICAL,
    TARGETS,
    TacticalSpec,
    build_candidate_features,
    tactical_features,
)
from emberline.runtime import materialize, run_concurrently
from emberline.series import PANEL
from emberline.sinks.tables import StoredTable


def market_models_table(spark: SparkSession, store: str) -> StoredTable:
    """Return the table of models per market and target, with the credit series used to fit each."""
    schema = f"market_id bigint, credit_series string, {MODEL_COLUMNS}"
    return StoredTable(spark, f"{store}/market_models", schema)


def unfitted_models_table(spark: SparkSession, store: str) -> StoredTable:
    """Return the table of markets and targets that could not be fitted, with the reason."""
    schema = "market_id bigint, target string, n_samples bigint, reason string"
    return StoredTable(spark, f"{store}/unfitted_models", schema)


def pooled_models_table(spark: SparkSession, store: str) -> StoredTable:
    """Return the table of pooled models: one per target, shared by all markets."""
    return StoredTable(spark, f"{store}/pooled_models", MODEL_COLUMNS)


def pooled_probabilities_table(spark: SparkSession, store: str) -> StoredTable:
    """Return the table of pooled model predictions for each market's latest complete day."""
    schema = (
        "market_id bigint, as_of date, p_rally double, p_decline double, net double"
    )
    return StoredTable(spark, f"{store}/pooled_probabilities", schema)


def train_market_models(
    daily: DataFrame, store: str, spec: TacticalSpec = TACTICAL
) -> None:
    """Train and save each market's rally and decline models, recording any that cannot be fitted."""
    spark = daily.sparkSession
    models = materialize(tactical.market_models(tactical_features(daily, spec), spec))
    run_concurrently(
        spark,
        lambda: market_models_table(spark, store).overwrite(
            models.filter("terms IS NOT NULL")
        ),
        lambda: unfitted_models_table(spark, store).overwrite(
            tactical.filter_unfitted(models)
        ),
    )


def train_pooled_models(
    daily: DataFrame, store: str, spec: TacticalSpec = TACTICAL
) -> None:
    """Train and save the pooled models, then reload them to score each market's latest day."""
    spark = daily.sparkSession
    required_columns = (*PANEL.columns, *BASE_FEATURES, *TARGETS)
    features = materialize(
        build_candidate_features(daily, spec).select(*required_columns)
    )
    models_table = pooled_models_table(spark, store)
    models_table.overwrite(
        fit_pooled_logistic(features, BASE_FEATURES, TARGETS, spec.c)
    )
    predictions = tactical.score_latest_pooled(features, models_table.read())
    pooled_probabilities_table(spark, store).overwrite(predictions)
