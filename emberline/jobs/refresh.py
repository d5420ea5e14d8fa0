"""Monthly refresh pipeline: load raw deliveries, then publish scores and tactical reports."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline import files
from emberline.jobs import loads, publishing
from emberline.operators.relational import aggregate, union_all
from emberline.runtime import run_concurrently
from emberline.series import PANEL, SIDE_SOURCES, START_DATE
from emberline.sinks.outputs import get_output_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthlyRefresh:
    """A single run of the monthly refresh. Reusing a ``run_id`` resumes an interrupted run.

    Each stage reads upstream outputs and writes a completion marker to ``<output>/runs/<run_id>``.
    A stage interrupted before writing its marker is rerun and fully overwrites its outputs.
    """

    spark: SparkSession
    landing: str
    output: str
    run_id: str
    start: date = START_DATE
    catalog: DataFrame | None = None

    def run(self) -> None:
        """Run the pending stages, executing independent stages concurrently."""
        spark = self.spark
        landing = self.landing
        output = self.output
        load_masters = self._in_turn(
            daily_master=partial(
                loads.load_daily_master,
                spark,
                landing,
                output,
                self.start,
                self.catalog,
            ),
            monthly_master=partial(loads.load_monthly_master, spark, output),
        )
        load_pages = self._in_turn(
            pages=partial(loads.load_page_series, spark, landing, output)
        )
        load_workbooks = self._in_turn(
            workbooks=partial(loads.load_workbook_series, spark, landing, output)
        )
        run_concurrently(spark, load_masters, load_pages, load_workbooks)

        publish_scores = self._in_turn(
            score_history=partial(
                publishing.publish_score_history, spark, output, output
            ),
            score_feed=partial(publishing.publish_score_feed, spark, output, output),
        )
        publish_reports = self._in_turn(
            tactical_reports=partial(
                publishing.publish_tactical_reports, spark, output, output
            )
        )
        run_concurrently(spark, publish_scores, publish_reports)

    def summary(self) -> DataFrame:
        """Return a summary of the published outputs, with one row per market."""

        def read_output(name: str) -> DataFrame:
            return get_output_table(self.spark, self.output, name).read()

        history = publishing.read_score_history(self.spark, self.output)
        row_flags = union_all(
            [
                read_output("daily_master").selectExpr("market_id", "true AS is_day"),
                read_output("monthly_master").selectExpr(
                    "market_id", "true AS is_month"
                ),
                *(
                    read_output(s).selectExpr("market_id", f"1 AS has_{s}")
                    for s in SIDE_SOURCES
                ),
            ]
        )
        counts = aggregate(
            row_flags,
            PANEL.keys,
            n_days="count(is_day)",
            n_months="count(is_month)",
            n_sources=" + ".join(f"coalesce(max(has_{s}), 0)" for s in SIDE_SOURCES),
        )
        scores = aggregate(
            history,
            PANEL.keys,
            n_scored="count(heat_score)",
            latest="max(struct(obs_date AS last_scored, heat_score, regime)) "
            "FILTER (WHERE heat_score IS NOT NULL)",
        ).selectExpr("market_id", "n_scored", "latest.*")
        reports = read_output("tactical_reports").select(
            "market_id", "as_of", "p_rally", "p_decline", "net", "n_samples"
        )
        summary_df = counts.filter("n_days > 0").join(scores, "market_id", "left")
        return summary_df.join(reports, "market_id", "left")

    def _in_turn(self, **stages: Callable[[], None]) -> Callable[[], None]:
        """Return a callable that runs ``stages`` sequentially, skipping those marked complete."""

        def run_pending_stages() -> None:
            for name, stage in stages.items():
                marker_path = f"{self.output}/runs/{self.run_id}/{name}.done"
                if not files.exists(self.spark, marker_path):
                    logger.info("Run %s: starting %s", self.run_id, name)
                    stage()
                    files.touch(self.spark, marker_path)

        return run_pending_stages
