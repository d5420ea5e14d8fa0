"""Indicators on the live feed, where series lengths may be heavily skewed.

Messages are deduplicated into *readings* by keeping the latest ``(received_at, obs_id)`` per market,
series and timestamp, dropping redeliveries and old revisions. NaN and infinite values become null.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberline.functions.arithmetic import finite_or_null, relative_change, spread
from emberline.functions.dates import to_calendar_date, month_end
from emberline.functions.labels import REGIMES
from emberline.functions.text import sql_literals
from emberline.functions.windows import SeriesWindow, decline_label, rally_label
from emberline.operators.events import Barrier, build_event_chain
from emberline.operators.panels import (
    align_outer,
    forward_extremes,
    last_value_expr,
    resample_mean,
    select_series,
    filter_since,
)
from emberline.operators.percentiles import expanding_percentile, latest_percentile
from emberline.operators.relational import (
    aggregate,
    with_columns,
    get_boundary_rows,
    keep_latest,
    tail,
)
from emberline.operators.splitting import (
    LAST,
    SeriesByLength,
    SplitSeries,
    split_by_length,
)
from emberline.series import FEED, MASTER_SERIES, PANEL, START_DATE

REVISION_ORDER = ("received_at", "obs_id")
HAS_VALUE = "obs_value IS NOT NULL"

PRICE_CODE = "SP500"
YIELD_CODES = ("DGS10", "DGS2")

SKETCH_ACCURACY = 500
DISTINCT_PRECISION = 14


def readings(messages: DataFrame) -> DataFrame:
    """Return the latest ``obs_value`` for each market, series and timestamp."""
    return _as_readings(
        keep_latest(_drop_undated(messages), FEED.columns, REVISION_ORDER)
    )


def split_readings_by_length(
    messages: DataFrame, condition: str = "true"
) -> SeriesByLength:
    """Return readings matching ``condition``, split by series length for per-series processing."""
    series = split_by_length(_drop_undated(messages), FEED, REVISION_ORDER)
    return series.map(lambda df: _as_readings(df).filter(condition))


def _drop_undated(messages: DataFrame) -> DataFrame:
    return messages.filter("observed_at IS NOT NULL")


def _as_readings(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.selectExpr(
        *FEED.columns, f"{finite_or_null('obs_value')} AS obs_value"
    )


def filter_series(messages: DataFrame, *series_ids: str) -> DataFrame:
    """Filter messages to the given series."""
    return messages.filter(f"series_id IN ({sql_literals(series_ids)})")


def daily_panel(
    messages: DataFrame, catalog: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Pivot each day's last non-null readings into one column per catalogued series."""
    deduplicated = split_readings_by_length(
        filter_since(messages, "observed_at", start)
    ).rows()
    dated = with_columns(
        select_series(deduplicated, catalog), obs_date=to_calendar_date("observed_at")
    )
    close_expr = last_value_expr("obs_value", "observed_at")
    return align_outer(dated, PANEL, "series_name", MASTER_SERIES, close_expr)


def monthly_means(messages: DataFrame) -> DataFrame:
    """Return the count and mean of non-null readings per series and month, omitting empty months."""
    series = split_readings_by_length(messages)
    return series.map(lambda df: resample_mean(df, FEED, "obs_value")).rows()


def monthly_closes(messages: DataFrame) -> DataFrame:
    """Return the reading count, last non-null value and its timestamp per series and month."""
    return aggregate(
        with_columns(readings(messages), month_end=month_end("observed_at")),
        [*FEED.keys, "month_end"],
        n_readings="count(*)",
        closing_value=last_value_expr("obs_value", "observed_at"),
        closing_at="max(observed_at) FILTER (WHERE obs_value IS NOT NULL)",
    )


def daily_closes(messages: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """Pivot readings to one column per series, taking the last non-null value per market and day."""
    dated = with_columns(
        readings(filter_series(messages, *series_ids)),
        obs_date=to_calendar_date("observed_at"),
    )
    return align_outer(
        dated,
        PANEL,
        "series_id",
        series_ids,
        last_value_expr("obs_value", "observed_at"),
    )


def curve_spread(messages: DataFrame) -> DataFrame:
    """Compute the ten-year minus two-year yield spread for days with both yields."""
    ten_year, two_year = YIELD_CODES
    spreads = daily_closes(messages, YIELD_CODES).selectExpr(
        *PANEL.columns,
        f"{ten_year} AS us_10y_yield",
        f"{two_year} AS us_2y_yield",
        f"{spread(ten_year, two_year)} AS curve_10y2y",
    )
    return with_columns(
        spreads.filter("curve_10y2y IS NOT NULL"), is_inverted="curve_10y2y < 0"
    )


def forward_fill_readings(messages: DataFrame) -> SplitSeries:
    """Forward-fill readings into ``filled_value``, with the source timestamp in ``filled_from``."""
    series = split_readings_by_length(messages).split()
    return series.with_running(
        LAST,
        filled_value="obs_value",
        filled_from="CASE WHEN obs_value IS NOT NULL THEN observed_at END",
    )


def lagged_changes(
    messages: DataFrame,
    lag_periods: Sequence[int] = (63,),
    diff_periods: Sequence[int] = (3, 63),
    growth_periods: Sequence[int] = (3, 12, 63),
) -> DataFrame:
    """Compute ``lag_<n>``, ``diff_<n>`` and ``growth_<n>`` over the forward-filled readings."""

    def add_changes(df: DataFrame, window: SeriesWindow) -> DataFrame:
        return with_columns(
            df,
            **{f"lag_{n}": window.lag("filled_value", n) for n in lag_periods},
            **{f"diff_{n}": window.diff("filled_value", n) for n in diff_periods},
            **{f"growth_{n}": window.growth("filled_value", n) for n in growth_periods},
        )

    changes = forward_fill_readings(messages).with_windows(
        add_changes, back=max([*lag_periods, *diff_periods, *growth_periods])
    )
    return changes.rows().drop("obs_value", "filled_from")


def rolling_mean_distance(messages: DataFrame, n: int = 12) -> DataFrame:
    """Add the ``n``-row rolling mean and the relative distance from it (null for a near-zero mean)."""
    series = split_readings_by_length(messages).split()
    means = series.with_windows(
        lambda df, window: with_columns(
            df, rolling_mean=window.rolling_mean("obs_value", n)
        ),
        back=n - 1,
    )
    distance = relative_change("obs_value", "rolling_mean")
    return with_columns(
        means.rows(),
        distance=f"CASE WHEN abs(rolling_mean) >= 1e-9 THEN {distance} END",
    )


def rank_readings(messages: DataFrame, max_error: float = 0.0) -> DataFrame:
    """Compute each reading's expanding-window percentile rank within its series."""
    series = split_readings_by_length(messages).split()
    return expanding_percentile(series, "obs_value", max_error=max_error)


def current_percentiles(messages: DataFrame) -> DataFrame:
    """Return each series' latest non-null reading and its percentile rank within the series."""
    return latest_percentile(split_readings_by_length(messages), "obs_value")


def barrier_labels(messages: DataFrame, barrier: Barrier = Barrier()) -> DataFrame:
    """Label each price with its forward high and low, and whether they reach the barriers."""
    horizon = barrier.horizon
    prices = split_readings_by_length(
        filter_series(messages, PRICE_CODE), HAS_VALUE
    ).split()
    extremes = prices.with_windows(
        partial(forward_extremes, value="obs_value", horizons=[horizon]), ahead=horizon
    )
    renames = {
        "obs_value": "price",
        f"high_{horizon}": "forward_high",
        f"low_{horizon}": "forward_low",
    }
    return with_columns(
        extremes.rows().drop("series_id").withColumnsRenamed(renames),
        rally=rally_label("price", "forward_high", barrier.threshold),
        decline=decline_label("price", "forward_low", barrier.threshold),
    )


def barrier_events(messages: DataFrame, barrier: Barrier = Barrier()) -> DataFrame:
    """Segment each market's positive prices into consecutive rally, decline and timeout events."""
    prices = split_readings_by_length(
        filter_series(messages, PRICE_CODE), "obs_value > 0"
    ).split()
    return build_event_chain(prices, "obs_value", barrier).drop("series_id")


def latest_readings(messages: DataFrame, n: int = 6) -> DataFrame:
    """Return the ``n`` latest non-null readings of each series, joined with its earliest one."""

    def join_latest_with_first(df: DataFrame) -> DataFrame:
        first = get_boundary_rows(df, FEED, last=False).selectExpr(
            *FEED.keys,
            "observed_at AS first_observed_at",
            "obs_value AS first_obs_value",
        )
        latest = tail(df, FEED, n).select(
            *FEED.keys, "recency", "observed_at", "obs_value"
        )
        return latest.join(first, list(FEED.keys))

    return (
        split_readings_by_length(messages, HAS_VALUE).map(join_latest_with_first).rows()
    )


def band_levels(
    messages: DataFrame, percentiles: Sequence[int] = REGIMES.bounds
) -> DataFrame:
    """Compute approximate percentiles of each series using mergeable quantile sketches."""
    quantiles = f"array({sql_literals(percentile / 100 for percentile in percentiles)})"
    levels = f"percentile_approx(obs_value, {quantiles}, {SKETCH_ACCURACY})"
    series = split_readings_by_length(messages, HAS_VALUE)
    estimates = series.map(
        lambda df: aggregate(df, FEED.keys, n_values="count(*)", levels=levels)
    ).rows()
    bands = f"inline(arrays_zip(array({sql_literals(percentiles)}), levels)) AS (band_pct, band_value)"
    return estimates.selectExpr("*", bands).select(
        *FEED.keys, "band_pct", "n_values", "band_value"
    )


def estimate_coverage(messages: DataFrame) -> DataFrame:
    """Estimate distinct markets and market days per series and month; a null month is the total.

    The feed is scanned once. Totals are unions of the monthly HyperLogLog sketches.
    """
    valid_messages = messages.filter(
        f"observed_at IS NOT NULL AND {finite_or_null('obs_value')} IS NOT NULL"
    )
    market_day = f"xxhash64(market_id, {to_calendar_date('observed_at')})"
    monthly_sketches = aggregate(
        with_columns(valid_messages, month_end=month_end("observed_at")),
        ["series_id", "month_end"],
        n_rows="count(*)",
        markets=f"hll_sketch_agg(market_id, {DISTINCT_PRECISION})",
        market_days=f"hll_sketch_agg({market_day}, {DISTINCT_PRECISION})",
    )
    grouping_sets = [["series_id", "month_end"], ["series_id"]]
    merged = monthly_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("hll_union_agg(markets) AS markets"),
        expr("hll_union_agg(market_days) AS market_days"),
    )
    # An unmerged sketch's estimate depends on insertion order. Union each sketch with itself
    # so that the estimate depends only on the set of values.
    counts = (
        f"hll_sketch_estimate(hll_union({s}, {s})) AS n_{s}"
        for s in merged.columns[-2:]
    )
    return merged.selectExpr(*grouping_sets[0], "n_rows", *counts)
