"""Streaming jobs for the monthly and daily master panels."""

from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.panels import filter_since
from emberline.operators.relational import aggregate, filter_by_incoming_keys
from emberline.plans import heat, regimes, tactical
from emberline.plans.features import TACTICAL, TacticalSpec
from emberline.runtime import materialize, run_concurrently
from emberline.series import PANEL
from emberline.sinks.outputs import HISTORY_COLUMNS, PANEL_KEY
from emberline.sources.archive import TABLE_SCHEMAS
from emberline.streaming.base import StreamJob


class PanelStream(StreamJob):
    """Store the latest panel rows and recompute the affected markets from their full history.

    Fills and ranks use an unbounded lookback, so one late row can change all subsequent rows.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self.log = self.table(
            "rows", TABLE_SCHEMAS[self.arrives], PANEL.columns, latest_by=["row_id"]
        )

    @abstractmethod
    def refresh(self, panel: DataFrame, markets: DataFrame, version: int) -> None:
        """Recompute ``markets`` from ``first_change`` onward, given their full history in ``panel``."""

    def process(self, batch: DataFrame, version: int) -> None:
        markets = aggregate(batch, PANEL.keys, first_change="min(obs_date)")
        history = self.log.read_touched(batch, PANEL.keys, before=version)
        run_concurrently(
            self.spark,
            lambda: self.log.append(batch, version),
            lambda: self.refresh(batch.unionByName(history), markets, version),
        )


class RegimeAlerts(PanelStream):
    """Maintain heat scores, alert on regime changes and retract alerts that no longer apply."""

    arrives = "monthly_panel"

    def __init__(self, spark: SparkSession, store: str, sides: DataFrame) -> None:
        super().__init__(spark, store)
        self.sides = sides
        self.history = self.table("score_history", HISTORY_COLUMNS, PANEL.keys)
        self.alerts = self.table(
            "alerts",
            f"{PANEL_KEY}, previous_regime string, regime string, heat_score double, "
            "direction string",
            PANEL.keys,
        )

    def refresh(self, panel: DataFrame, markets: DataFrame, version: int) -> None:
        side_series = filter_by_incoming_keys(self.sides, markets, PANEL.keys)
        scores = materialize(heat.heat_scores(panel, side_series))
        run_concurrently(
            self.spark,
            lambda: self.history.merge(scores, version),
            lambda: self.alerts.merge(regimes.alerts(scores), version, cleared=markets),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class TacticalScoring(PanelStream):
    """Score each day from ``start`` onward with pretrained ``models``, which are never refitted."""

    arrives = "daily_panel"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        models: DataFrame,
        start: date,
        spec: TacticalSpec = TACTICAL,
    ) -> None:
        super().__init__(spark, store)
        self.models = models
        self.first_date = start
        self.spec = spec
        self.predictions = self.table(
            "predictions",
            f"{PANEL_KEY}, p_rally double, p_decline double, net double",
            PANEL.columns,
            dated_by="obs_date",
        )

    def refresh(self, panel: DataFrame, markets: DataFrame, version: int) -> None:
        # Features use only past data, so scores before a market's first change are unaffected.
        dates = filter_since(panel, "obs_date", self.first_date).join(
            markets, "market_id"
        )
        affected_keys = (
            dates.filter("obs_date >= first_change").select(*PANEL.columns).distinct()
        )
        scored = tactical.score_days(panel, self.models, self.spec)
        updates = materialize(affected_keys.join(scored, list(PANEL.columns), "left"))
        self.predictions.merge(
            updates.filter("net IS NOT NULL"), version, updates.filter("net IS NULL")
        )

    def result(self) -> DataFrame:
        return self.predictions.read()
