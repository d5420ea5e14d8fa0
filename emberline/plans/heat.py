"""The monthly heat score: how overheated each market is relative to its history, from 0 to 100."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emberline.functions.arithmetic import invert, round_denoised
from emberline.functions.dates import format_iso_date
from emberline.functions.labels import band_label
from emberline.functions.windows import SeriesWindow
from emberline.operators.panels import (
    forward_fill,
    join_spine,
    first_available_series,
    deduplicate_dates,
)
from emberline.operators.relational import (
    aggregate,
    with_columns,
    get_boundary_rows,
    explode_cases,
)
from emberline.operators.scoring import Pillar, ScoreSpec, composite_score
from emberline.series import CREDIT_SERIES, MASTER_SERIES, PANEL, SIDE_SOURCES

# A market with a preferred source uses it for all dates, with no fallback for null values.
PRICE = "if(has_sp500_long, sp500_long, sp500)"

# Maximum lookback of any signal, in rows.
LOOKBACK = 12

# Maps each flag in the score feed to the source it reports.
SOURCE_FLAGS = {
    "has_cape": "cape",
    "has_finra": "margin_debt",
    "has_naaim": "naaim",
    "has_aaii": "aaii_spread",
}


def build_heat_spec(
    credit_series: str = CREDIT_SERIES[0],
    without: str | None = None,
    line: SeriesWindow = PANEL,
) -> ScoreSpec:
    """Build the spec of twelve signals in five pillars, optionally excluding source ``without``."""

    def unless_excluded(source: str, expr: str, fallback: str = "NULL") -> str:
        return fallback if source == without else expr

    price = unless_excluded("sp500_long", PRICE, "sp500")
    yield_inv = invert("us_10y_yield")
    valuation = {
        "valuation": unless_excluded(
            "cape", f"if(has_cape, cape, {yield_inv})", yield_inv
        )
    }
    momentum = {
        "mom_3m": line.growth(price, 3),
        "mom_12m": line.growth(price, 12),
        "dist_12m_avg": line.distance_from_mean(price, 12),
    }
    sentiment = {
        "vix_inv": invert("vix"),
        "naaim": unless_excluded("naaim", "naaim"),
        "aaii": unless_excluded("aaii_spread", "aaii_spread"),
    }
    credit_liquidity = {
        "credit_inv": invert(credit_series),
        "credit_chg_3m_inv": invert(line.diff(credit_series, 3)),
        "nfci_inv": invert("nfci"),
        "margin_yoy": unless_excluded("margin_debt", line.growth("margin_debt", 12)),
    }
    macro_gap = {"macro_gap": line.growth_gap(price, "consumer_sentiment", 12)}
    pillars = (
        Pillar("valuation", 0.25, valuation),
        Pillar("momentum", 0.20, momentum),
        Pillar("sentiment", 0.20, sentiment),
        Pillar("credit_liq", 0.20, credit_liquidity),
        Pillar("macro_gap", 0.15, macro_gap),
    )
    return ScoreSpec(pillars, score_name="heat_score")


HEAT = build_heat_spec()
PILLARS = tuple(HEAT.weights)


def monthly_spine(monthly: DataFrame, sides: DataFrame) -> DataFrame:
    """Deduplicate the monthly master by date and join the side sources, without filling gaps."""
    series_cols = [name for name in MASTER_SERIES if name in monthly.columns]
    return join_spine(
        deduplicate_dates(monthly, PANEL, series_cols), sides, PANEL, SIDE_SOURCES
    )


def build_score_inputs(
    monthly: DataFrame, sides: DataFrame, unfilled: Sequence[str] = ()
) -> DataFrame:
    """Build the monthly spine and forward-fill its series.

    Each series in ``unfilled`` also keeps its original values in ``<name>_unfilled``.
    """
    spine = with_columns(
        monthly_spine(monthly, sides), **{f"{name}_unfilled": name for name in unfilled}
    )
    series_cols = [
        name for name in spine.columns if name in MASTER_SERIES + SIDE_SOURCES
    ]
    return forward_fill(spine, PANEL, series_cols)


def heat_scores(
    monthly: DataFrame, sides: DataFrame, unfilled: Sequence[str] = ()
) -> DataFrame:
    """Return ``price``, unrounded pillars, score and regime per market and month, including warm-up.

    The ``unfilled`` series are passed through, as in ``build_score_inputs``.
    """
    spec = build_heat_spec(first_available_series(monthly, CREDIT_SERIES))
    inputs = with_columns(build_score_inputs(monthly, sides, unfilled), price=PRICE)
    passthrough_cols = ["price", *(f"{name}_unfilled" for name in unfilled)]
    return composite_score(inputs, PANEL, spec, passthrough_cols)


def filter_scored(scores: DataFrame) -> DataFrame:
    """Keep only months with a non-null score."""
    return scores.filter("heat_score IS NOT NULL")


def rounded_history(scores: DataFrame) -> DataFrame:
    """Round scores to one decimal for publication. The regime still reflects the unrounded score."""
    rounded_exprs = (
        f"{round_denoised(name, 1)} AS {name}" for name in (*PILLARS, "heat_score")
    )
    return scores.selectExpr(*PANEL.columns, *rounded_exprs, "regime")


def current_reading(history: DataFrame) -> DataFrame:
    """Unpivot each market's latest scored month to one row per pillar, with pillar and score zones."""
    latest = get_boundary_rows(history, PANEL, required=["heat_score"])
    cases = {name: {"pillar_value": name} for name in PILLARS}
    return explode_cases(
        latest, [*PANEL.columns, "heat_score", "regime"], "pillar", cases
    ).selectExpr(
        "market_id",
        "pillar",
        "obs_date",
        "pillar_value",
        f"{band_label('pillar_value')} AS pillar_zone",
        "heat_score",
        "regime",
        f"{band_label('heat_score')} AS score_zone",
    )


def with_source_flags(
    markets: DataFrame, sides: DataFrame, sources: Sequence[str] = SIDE_SOURCES
) -> DataFrame:
    """Add ``has_<source>`` to a table with one row per market."""
    flags = {
        f"has_{source}": f"bool_or(source_name = '{source}')" for source in sources
    }
    joined = markets.join(aggregate(sides, PANEL.keys, **flags), "market_id", "left")
    return joined.fillna(False, list(flags))


def coverage_summary(history: DataFrame, sides: DataFrame) -> DataFrame:
    """Summarize each market's sources, selected price and valuation series, and scored date range."""
    spans = aggregate(
        history,
        PANEL.keys,
        n_months="count(*)",
        n_scored="count(heat_score)",
        first_scored="min(obs_date) FILTER (WHERE heat_score IS NOT NULL)",
        last_scored="max(obs_date) FILTER (WHERE heat_score IS NOT NULL)",
    )
    return with_source_flags(spans, sides).selectExpr(
        "market_id",
        *(f"has_{source}" for source in SIDE_SOURCES),
        "if(has_sp500_long, 'sp500_long', 'sp500') AS price_series",
        "if(has_cape, 'cape', 'us_10y_yield') AS valuation_series",
        *spans.columns[1:],
    )


def score_feed(history: DataFrame, sides: DataFrame) -> DataFrame:
    """Build one dashboard document per market: scored months in order, last date and source flags."""
    record = f"struct({format_iso_date('obs_date')} AS date, {', '.join(PILLARS)}, heat_score, regime)"
    records = (
        f"sort_array(collect_list({record}) FILTER (WHERE heat_score IS NOT NULL))"
    )
    return with_source_flags(
        aggregate(history, PANEL.keys, records=records), sides
    ).selectExpr(
        "market_id",
        "try_element_at(records, -1).date AS last_updated",
        *(f"has_{source} AS {flag}" for flag, source in SOURCE_FLAGS.items()),
        "records",
    )
