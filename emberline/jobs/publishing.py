"""Publish scores and tactical reports from a directory of cleaned series."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.relational import column_ddl
from emberline.operators.scoring import ScoreSpec, composite_score
from emberline.plans import heat, tactical
from emberline.plans.features import (
    DAILY_SCORE,
    TACTICAL,
    TacticalSpec,
    tactical_features,
)
from emberline.series import PANEL
from emberline.sinks.outputs import get_output_table
from emberline.sinks.tables import StoredTable
from emberline.sources.series_csv import scan_master, scan_side_series


def publish_score_history(spark: SparkSession, series: str, output: str) -> None:
    """Publish ``heat_score_history`` from the monthly master and any available side sources."""
    monthly = scan_master(spark, series, "monthly_master")
    scores = heat.heat_scores(monthly, scan_side_series(spark, series))
    # Ranking already partitions by market, so sorting by date needs no extra shuffle.
    history = heat.rounded_history(scores).sortWithinPartitions(*PANEL.columns)
    get_output_table(spark, output, "heat_score_history").overwrite(history)


def read_score_history(spark: SparkSession, output: str) -> DataFrame:
    """Read the published score history, restoring empty regimes that CSV reads back as null."""
    return (
        get_output_table(spark, output, "heat_score_history")
        .read()
        .fillna("", ["regime"])
    )


def publish_score_feed(spark: SparkSession, series: str, output: str) -> None:
    """Publish ``score_feed``, one JSON document per market, from the published history."""
    documents = heat.score_feed(
        read_score_history(spark, output), scan_side_series(spark, series)
    )
    get_output_table(spark, output, "score_feed").overwrite(documents)


def publish_tactical_reports(
    spark: SparkSession, series: str, output: str, spec: TacticalSpec = TACTICAL
) -> None:
    """Publish one JSON tactical report per market from the daily master."""
    features = tactical_features(scan_master(spark, series, "daily_master"), spec)
    get_output_table(spark, output, "tactical_reports").overwrite(
        tactical.build_reports(features, spec)
    )


def publish_daily_score(
    spark: SparkSession, series: str, output: str, spec: ScoreSpec = DAILY_SCORE
) -> None:
    """Publish a custom composite score, defined by ``spec``, from the daily features."""
    features = tactical_features(scan_master(spark, series, "daily_master"))
    scores = composite_score(features, PANEL, spec)
    table = StoredTable(
        spark, f"{output}/daily_score", column_ddl(scores), format="csv"
    )
    table.overwrite(scores.sortWithinPartitions(*PANEL.columns))
