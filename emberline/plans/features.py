"""Daily features and rally/decline labels for the tactical model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from emberline.functions.arithmetic import all_present, invert, spread
from emberline.functions.text import select_option, sql_literals
from emberline.functions.windows import SeriesWindow, decline_label, rally_label
from emberline.operators.events import Barrier
from emberline.operators.logistic import safe_scale
from emberline.operators.panels import (
    forward_extremes,
    forward_fill,
    history_span,
    select_series_by_history,
    deduplicate_dates,
)
from emberline.operators.relational import aggregate, with_columns, explode_cases
from emberline.operators.scoring import Pillar, ScoreSpec
from emberline.series import CREDIT_SERIES, MASTER_SERIES, PANEL

BASE_FEATURES = ("vix", "sp_3m_mom", "dgs2_3m_chg", "breakeven", "nfci", "curve_10y2y")
CREDIT_FEATURES = ("credit", "credit_3m_chg")
FEATURES = BASE_FEATURES + CREDIT_FEATURES
TARGETS = ("rally", "decline")

# A market without a credit series has only the base features.
MARKET_FEATURES_EXPR = f"if(credit_series IS NULL, array({sql_literals(BASE_FEATURES)}), array({sql_literals(FEATURES)}))"
IS_COMPLETE = f"({all_present(BASE_FEATURES)} AND (credit_series IS NULL OR {all_present(CREDIT_FEATURES)}))"
IS_TRAINING = f"({IS_COMPLETE} AND {all_present(TARGETS)})"

# Higher-frequency counterpart of the heat score, using the daily features and a one-year warm-up.
DAILY_SCORE = ScoreSpec(
    (
        Pillar("momentum", 0.4, {"sp_3m_mom": "sp_3m_mom"}),
        Pillar("sentiment", 0.3, {"vix_inv": invert("vix")}),
        Pillar(
            "credit_liq",
            0.3,
            {f"{x}_inv": invert(x) for x in ("nfci", *CREDIT_FEATURES)},
        ),
    ),
    min_periods=252,
)


@dataclass(frozen=True)
class TacticalSpec:
    """Model settings: the target event, inverse regularization strength ``c`` and validation."""

    barrier: Barrier = Barrier()
    c: float = 0.5
    n_folds: int = 5
    min_credit_years: float = 7


TACTICAL = TacticalSpec()


def priced_days(daily: DataFrame) -> DataFrame:
    """Deduplicate and forward-fill the daily master, dropping rows before a market's first price."""
    missing_cols = {
        name: "double(NULL)" for name in CREDIT_SERIES if name not in daily.columns
    }
    series_cols = [
        name for name in MASTER_SERIES if name in daily.columns or name in missing_cols
    ]
    deduplicated = deduplicate_dates(
        with_columns(daily, **missing_cols), PANEL, series_cols
    )
    return forward_fill(deduplicated, PANEL, series_cols).filter("sp500 IS NOT NULL")


def build_candidate_features(
    daily: DataFrame, spec: TacticalSpec = TACTICAL
) -> DataFrame:
    """Return price, base features, labels, and each credit series' level and ``<series>_chg``."""
    horizon = spec.barrier.horizon
    threshold = spec.barrier.threshold
    return forward_extremes(priced_days(daily), PANEL, "sp500", [horizon]).selectExpr(
        *PANEL.columns,
        "sp500",
        "vix",
        f"{PANEL.growth('sp500', horizon)} AS sp_3m_mom",
        f"{PANEL.diff('us_2y_yield', horizon)} AS dgs2_3m_chg",
        "us_10y_breakeven AS breakeven",
        "nfci",
        f"{spread('us_10y_yield', 'us_2y_yield')} AS curve_10y2y",
        *CREDIT_SERIES,
        *(f"{PANEL.diff(series, horizon)} AS {series}_chg" for series in CREDIT_SERIES),
        f"{rally_label('sp500', f'high_{horizon}', threshold)} AS rally",
        f"{decline_label('sp500', f'low_{horizon}', threshold)} AS decline",
    )


def with_credit_features(candidates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the final features from candidate rows that already have ``credit_series`` set."""
    return candidates.selectExpr(
        *PANEL.columns,
        *BASE_FEATURES,
        f"{select_option('credit_series', {s: s for s in CREDIT_SERIES})} AS credit",
        f"{select_option('credit_series', {s: f'{s}_chg' for s in CREDIT_SERIES})} AS credit_3m_chg",
        "credit_series",
        *TARGETS,
        *keep,
    )


def tactical_features(
    daily: DataFrame, spec: TacticalSpec = TACTICAL, keep: Sequence[str] = ()
) -> DataFrame:
    """Build features and labels using the first credit series with enough history, if any.

    ``keep`` lists additional columns to retain from ``build_candidate_features``.
    """
    selected_series = select_series_by_history(
        PANEL, CREDIT_SERIES, spec.min_credit_years
    )
    return with_credit_features(
        with_columns(
            build_candidate_features(daily, spec), credit_series=selected_series
        ),
        keep,
    )


def summarize_credit_selection(
    daily: DataFrame, spec: TacticalSpec = TACTICAL
) -> DataFrame:
    """Return the forward-filled history span and selection flag per market and credit series."""
    selected_series = select_series_by_history(
        PANEL, CREDIT_SERIES, spec.min_credit_years
    )
    panel = with_columns(priced_days(daily), choice=selected_series)
    spans = history_span(
        panel, SeriesWindow(("market_id", "choice"), "obs_date"), CREDIT_SERIES
    )
    return with_columns(spans, is_chosen="series_name <=> choice").drop("choice")


def standardize_features(features: DataFrame) -> DataFrame:
    """Convert complete rows to z-scores using statistics from each market's training rows only."""

    def z_score(name: str) -> str:
        train_value = f"CASE WHEN is_training THEN {name} END"
        scale = safe_scale(PANEL.whole(f"stddev_pop({train_value})"))
        return f"({name} - {PANEL.whole(f'avg({train_value})')}) / {scale} AS z_{name}"

    standardized = with_columns(
        features.filter(IS_COMPLETE), is_training=IS_TRAINING
    ).selectExpr(
        *PANEL.columns,
        "is_training",
        *map(z_score, FEATURES),
        f"{PANEL.whole('max(is_training)')} AS has_training",
    )
    return standardized.filter("has_training").drop("has_training")


def barrier_grid(
    daily: DataFrame,
    horizons: Sequence[int] = (21, 63, 126, 252),
    threshold_pcts: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Compute the fraction of days followed by a rally or decline per market, horizon and threshold."""
    panel = forward_extremes(priced_days(daily), PANEL, "sp500", horizons)
    by_horizon = {n: {"high": f"high_{n}", "low": f"low_{n}"} for n in horizons}
    by_threshold = {
        percent: {
            "rally": rally_label("sp500", "high", percent / 100),
            "decline": decline_label("sp500", "low", percent / 100),
        }
        for percent in threshold_pcts
    }
    extremes = explode_cases(panel, ["market_id", "sp500"], "horizon", by_horizon)
    labels = explode_cases(
        extremes, ["market_id", "horizon"], "threshold_pct", by_threshold
    )
    return aggregate(
        labels.filter("rally IS NOT NULL"),
        ["market_id", "horizon", "threshold_pct"],
        n_rows="count(*)",
        rally_rate="avg(rally)",
        decline_rate="avg(decline)",
    )
