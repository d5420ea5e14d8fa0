"""Streaming jobs for the live observation feed."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.arithmetic import finite_or_null
from emberline.functions.dates import to_calendar_date, month_end
from emberline.functions.windows import decline_label, rally_label
from emberline.operators.events import Barrier
from emberline.operators.panels import forward_extremes
from emberline.operators.relational import aggregate, with_columns, union_all
from emberline.plans import feed
from emberline.runtime import (
    materialize,
    run_concurrently,
    repartition_by_keys,
    estimate_task_count,
)
from emberline.series import FEED, PANEL
from emberline.sinks.outputs import PANEL_KEY
from emberline.sources.archive import TABLE_SCHEMAS
from emberline.streaming.base import StreamJob

MESSAGE_COLUMNS = TABLE_SCHEMAS["observations"]
SERIES_KEY = "market_id bigint, series_id string"


class ReadingStream(StreamJob):
    """Base class for jobs that recompute from a log of the latest message per series and timestamp.

    The log covers the series in ``codes``, or all series if it is empty. A revision to null makes
    results fall back to an earlier value, which cannot be recovered from the output tables alone.
    """

    arrives = "observations"
    codes: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self.log = self.table(
            "messages",
            MESSAGE_COLUMNS,
            FEED.columns,
            dated_by="observed_at",
            latest_by=feed.REVISION_ORDER,
        )

    @abstractmethod
    def refresh(self, incoming: DataFrame, version: int) -> None:
        """Recompute the results affected by the incoming messages."""

    def process(self, batch: DataFrame, version: int) -> None:
        filtered = feed.filter_series(batch, *self.codes) if self.codes else batch
        incoming = filtered.filter("observed_at IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: self.log.append(incoming, version),
            lambda: self.refresh(incoming, version),
        )

    def with_earlier(
        self, incoming: DataFrame, version: int, keys: Sequence[str], period: str
    ) -> DataFrame:
        """Union ``incoming`` with logged messages for the same ``keys`` and day or month ``period``."""
        return incoming.unionByName(
            self.log.read_touched(incoming, keys, version, period)
        )


class MonthEndPanel(ReadingStream):
    """Maintain each series' month-end values and quarantine messages with no observation time."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self.undated = self.table(
            "quarantine/undated", MESSAGE_COLUMNS, ["obs_id"], None
        )
        self.months = self.table(
            "month_ends",
            f"{SERIES_KEY}, month_end date, n_readings bigint, closing_value double, "
            "closing_at timestamp_ntz",
            [*FEED.keys, "month_end"],
            dated_by="month_end",
        )

    def process(self, batch: DataFrame, version: int) -> None:
        undated = batch.filter("observed_at IS NULL").distinct()
        process_dated = super().process
        run_concurrently(
            self.spark,
            lambda: self.undated.merge(undated, version),
            lambda: process_dated(batch, version),
        )

    def refresh(self, incoming: DataFrame, version: int) -> None:
        messages = self.with_earlier(
            incoming, version, FEED.keys, month_end("observed_at")
        )
        self.months.merge(feed.monthly_closes(messages), version)

    def result(self) -> DataFrame:
        return self.months.read()


class CurveSpread(ReadingStream):
    """Compute the daily spread between the 10-year and 2-year yields, which arrive separately."""

    codes = feed.YIELD_CODES

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self.spreads = self.table(
            "curve_spreads",
            f"{PANEL_KEY}, us_10y_yield double, us_2y_yield double, curve_10y2y double, "
            "is_inverted boolean",
            PANEL.columns,
            dated_by="obs_date",
        )

    def refresh(self, incoming: DataFrame, version: int) -> None:
        day = to_calendar_date("observed_at")
        messages = self.with_earlier(incoming, version, PANEL.keys, day)
        # Only a message with a null or non-finite value can delete a day's spread.
        retracted = with_columns(
            incoming.filter(f"{finite_or_null('obs_value')} IS NULL"), obs_date=day
        )
        delete_keys = retracted.select(*PANEL.columns).distinct()
        self.spreads.merge(feed.curve_spread(messages), version, delete_keys)

    def result(self) -> DataFrame:
        return self.spreads.read()


class CurrentPercentile(ReadingStream):
    """Maintain the percentile rank of each series' latest value within its full history."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self.board = self.table(
            "current_percentiles",
            f"{SERIES_KEY}, observed_at timestamp_ntz, obs_value double, n_values bigint, "
            "percentile double",
            FEED.keys,
        )

    def refresh(self, incoming: DataFrame, version: int) -> None:
        history = self.log.read_touched(incoming, FEED.keys, before=version)
        percentiles = feed.current_percentiles(incoming.unionByName(history))
        self.board.merge(
            percentiles, version, cleared=incoming.select(*FEED.keys).distinct()
        )

    def result(self) -> DataFrame:
        return self.board.read()


class BarrierLabels(ReadingStream):
    """Emit a day's rally and decline labels once its horizon is complete; update them on revision."""

    codes = (feed.PRICE_CODE,)

    def __init__(
        self, spark: SparkSession, store: str, barrier: Barrier = Barrier()
    ) -> None:
        super().__init__(spark, store)
        self.barrier = barrier
        self.closes = self.table(
            "closes", f"{PANEL_KEY}, close_price double, changed_in int", PANEL.columns
        )
        self.labels = self.table(
            "labels",
            f"{PANEL_KEY}, close_price double, matured_on date, rally double, decline double",
            PANEL.columns,
            dated_by="obs_date",
        )

    def refresh(self, incoming: DataFrame, version: int) -> None:
        messages = self.with_earlier(
            incoming, version, PANEL.keys, to_calendar_date("observed_at")
        )
        closes = feed.daily_closes(messages, self.codes)
        updates = with_columns(
            closes, close_price=feed.PRICE_CODE, changed_in=str(version)
        )
        self.closes.merge(updates, version)

        days = materialize(self._affected_days(incoming, version))
        self.labels.merge(
            days.filter("rally IS NOT NULL"), version, days.filter("rally IS NULL")
        )

    def _affected_days(self, incoming: DataFrame, version: int) -> DataFrame:
        """Return the days whose horizon may include a close from this batch, with any labels."""
        horizon = self.barrier.horizon
        threshold = self.barrier.threshold
        days = with_columns(
            self.closes.read_touched(incoming, PANEL.keys),
            first_change=PANEL.whole(
                f"min(if(changed_in = {version}, obs_date, NULL))"
            ),
            has_close="close_price IS NOT NULL",
        )
        # Partition by has_close so days with a retracted close do not count toward any horizon.
        # They must stay in the output so that their labels are deleted.
        window = replace(PANEL, keys=(*PANEL.keys, "has_close"))
        labelled = with_columns(
            forward_extremes(days, window, "close_price", [horizon]),
            matured_on=window.lead("obs_date", horizon),
            rally=rally_label("close_price", f"high_{horizon}", threshold),
            decline=decline_label("close_price", f"low_{horizon}", threshold),
        )
        return labelled.filter("matured_on IS NULL OR matured_on >= first_change")

    def result(self) -> DataFrame:
        return self.labels.read()


class DeliveryMonitor(StreamJob):
    """Store the deduplicated feed and track delivery metrics per series and day."""

    arrives = "observations"
    KEY = ("series_id", "received_date")
    COUNTS = ("n_rows", "n_messages", "n_undated", "n_missing", "n_late")

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self.messages = self.table("messages", MESSAGE_COLUMNS, dated_by="received_at")
        metrics_ddl = ", ".join(
            f"{name} bigint" for name in (*self.COUNTS, "max_delay_seconds")
        )
        schema = f"series_id string, received_date date, {metrics_ddl}"
        self.counts = self.table(
            "delivery_counts", schema, self.KEY, None, "received_date"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        # A duplicate has the same market and arrival time, so only matching partitions are scanned.
        seen = self.messages.read_touched(
            batch, PANEL.keys, version, to_calendar_date("received_at")
        )
        seen = seen.selectExpr("obs_id", "true AS seen")
        # Nearly all messages are distinct, so map-side aggregation would hold a whole input split
        # in memory. Repartitioning first lets the aggregation and the join share one shuffle.
        n_tasks = estimate_task_count(self.spark, batch.count())
        incoming, seen = (
            repartition_by_keys(df, n_tasks, "obs_id") for df in (batch, seen)
        )
        deduplicated = aggregate(incoming, batch.columns, n_copies="count(*)")
        flagged = materialize(deduplicated.join(seen, "obs_id", "left"))
        run_concurrently(
            self.spark,
            lambda: self.messages.append(flagged.filter("seen IS NULL"), version),
            lambda: self.counts.merge(self._new_totals(flagged, version), version),
        )

    def _new_totals(self, flagged: DataFrame, version: int) -> DataFrame:
        delay = "(received_at - observed_at)"
        conditions = {
            "n_messages": "true",
            "n_undated": "observed_at IS NULL",
            "n_missing": f"{finite_or_null('obs_value')} IS NULL",
            "n_late": f"{delay} > INTERVAL 24 HOURS",
        }
        increments = flagged.selectExpr(
            "series_id",
            f"{to_calendar_date('received_at')} AS received_date",
            "n_copies AS n_rows",
            *(
                f"if(seen IS NULL AND {expr}, 1L, 0L) AS {name}"
                for name, expr in conditions.items()
            ),
            f"bigint(floor(CAST({delay} AS DECIMAL(18, 6)))) AS max_delay_seconds",
        )
        stored = self.counts.read_touched(
            increments, ["series_id"], version, "received_date"
        )
        return aggregate(
            union_all([increments, stored]),
            self.KEY,
            **{name: f"sum({name})" for name in self.COUNTS},
            max_delay_seconds="max(max_delay_seconds)",
        )

    def result(self) -> DataFrame:
        return self.counts.read()
