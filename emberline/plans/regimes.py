"""Regime analysis: episodes, transitions, alerts and forward returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emberline.functions.labels import REGIMES
from emberline.functions.text import sql_literal, sql_literals
from emberline.functions.windows import SeriesWindow
from emberline.operators.numbering import aggregate_with_median
from emberline.operators.pooled import fit_convex_weights
from emberline.operators.relational import (
    aggregate,
    with_columns,
    explode_cases,
    union_all,
)
from emberline.plans.heat import PILLARS, filter_scored
from emberline.series import PANEL


def find_episodes(scores: DataFrame) -> DataFrame:
    """Find runs of consecutive scored months in one regime, with peak score and next regime."""
    flagged = with_columns(
        scores,
        opens=f"int(NOT regime <=> {PANEL.lag('regime')})",
        after=PANEL.lead("regime"),
    )
    episodes = aggregate(
        filter_scored(with_columns(flagged, episode=PANEL.so_far("sum(opens)"))),
        ["market_id", "episode"],
        start_date="min(obs_date)",
        end_date="max(obs_date)",
        regime="min(regime)",
        n_rows="count(*)",
        peak_score="max(heat_score)",
        next_regime="max_by(after, obs_date)",
    )
    return episodes.drop("episode")


def _with_next_regime(scores: DataFrame) -> DataFrame:
    """Return scored months with the next row's regime, which is null unless that row is scored."""
    next_regime = f"nullif({PANEL.lead('regime')}, '')"
    return filter_scored(
        with_columns(scores, from_regime="regime", to_regime=next_regime)
    )


def count_transitions(scores: DataFrame) -> DataFrame:
    """Compute the count, number of markets and probability of each regime transition."""
    transition_keys = ["from_regime", "to_regime"]
    per_market = aggregate(
        _with_next_regime(scores).filter("to_regime IS NOT NULL"),
        ["market_id", *transition_keys],
        n="count(*)",
    )
    totals = aggregate(
        per_market, transition_keys, n_transitions="sum(n)", n_markets="count(*)"
    )
    outgoing_total = "sum(n_transitions) OVER (PARTITION BY from_regime)"
    return with_columns(totals, probability=f"n_transitions / {outgoing_total}")


def forecast_regimes(
    scores: DataFrame, months_ahead: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Forecast regime probabilities with a Markov chain fitted to each market's transitions.

    A regime with no observed transitions, not even to itself, is treated as an absorbing state.
    """
    regime_literals = [sql_literal(name) for name in REGIMES.names]
    count_rows = ", ".join(
        f"array({', '.join(f'count_if(from_regime = {src} AND to_regime = {dst})' for dst in regime_literals)})"
        for src in regime_literals
    )
    per_market = aggregate(
        _with_next_regime(scores),
        PANEL.keys,
        counts=f"array({count_rows})",
        start=f"max_by({REGIMES.level('regime')}, obs_date)",
    )
    transition_matrices = with_columns(
        per_market,
        regimes=f"array({', '.join(regime_literals)})",
        chances="""transform(counts, (line, i) -> transform(line, (n, j) ->
            coalesce(try_divide(n, aggregate(line, 0L, (a, b) -> a + b)), double(i = j))))""",
    )
    next_probability = " + ".join(
        f"now[{i}] * chances[{i}][j]" for i in range(len(regime_literals))
    )
    distribution = f"""aggregate(
        sequence(1, months_ahead),
        transform(regimes, (name, j) -> double(j = start)),
        (now, step) -> transform(now, (p, j) -> {next_probability}))"""
    per_horizon = with_columns(
        transition_matrices,
        months_ahead=f"explode(array({sql_literals(months_ahead)}))",
    )
    return per_horizon.selectExpr(
        "*", f"inline(arrays_zip(regimes, {distribution})) AS (regime, probability)"
    ).selectExpr(
        "market_id",
        "months_ahead",
        "regime",
        "regimes[start] AS start_regime",
        "probability",
    )


def alerts(scores: DataFrame) -> DataFrame:
    """Return scored months where the regime changed since the market's previous scored month."""
    with_previous = with_columns(
        filter_scored(scores), previous_regime=PANEL.lag("regime")
    )
    is_hotter = f"{REGIMES.level('regime')} > {REGIMES.level('previous_regime')}"
    return with_previous.filter("regime != previous_regime").selectExpr(
        *PANEL.columns,
        "previous_regime",
        "regime",
        "heat_score",
        f"if({is_hotter}, 'hotter', 'cooler') AS direction",
    )


def forward_returns(scores: DataFrame, horizons: Sequence[int] = (3, 12)) -> DataFrame:
    """Summarize forward returns by regime and horizon across all markets."""
    with_returns = with_columns(
        scores, **{f"after_{n}": PANEL.forward_return("price", n) for n in horizons}
    )
    cases = {n: {"gain": f"after_{n}"} for n in horizons}
    returns = explode_cases(
        filter_scored(with_returns), [*PANEL.columns, "regime"], "horizon", cases
    )
    summary = aggregate_with_median(
        returns.filter("gain IS NOT NULL"),
        ["regime", "horizon"],
        "gain",
        PANEL.columns,
        n_groups=len(REGIMES.names) * len(horizons),
        n_returns="count(*)",
        mean_return="avg(gain)",
        worst_return="min(gain)",
        loss_share="avg(double(gain < 0))",
    )
    return summary.selectExpr(
        "regime",
        "horizon",
        "n_returns",
        "mean_return",
        "median AS median_return",
        "worst_return",
        "loss_share",
    )


def barrier_rates(scores: DataFrame, labelled_days: DataFrame) -> DataFrame:
    """Compute rally and decline rates, grouping days by the last completed month's regime.

    The as-of join is implemented as a union and a forward fill. Days are first aggregated by
    month and dated the last day of the previous month, so they sort after a score of that date.
    """
    monthly_counts = aggregate(
        with_columns(
            labelled_days.dropna(subset=["rally", "decline"]),
            obs_date="date_sub(trunc(obs_date, 'month'), 1)",
        ),
        PANEL.columns,
        days="count(*)",
        rallies="sum(rally)",
        declines="sum(decline)",
        both="sum(rally * decline)",
    )
    combined = union_all(
        [filter_scored(scores).select(*PANEL.columns, "regime"), monthly_counts]
    )
    window = SeriesWindow(PANEL.keys, "struct(obs_date, days)")
    filled = with_columns(
        combined, regime=f"coalesce({window.fill('regime')}, 'Unscored')"
    )
    sum_exprs = {
        name: f"sum({name})" for name in ("days", "rallies", "declines", "both")
    }
    return aggregate(
        aggregate(
            filled.filter("days IS NOT NULL"), ["market_id", "regime"], **sum_exprs
        ),
        ["regime"],
        n_days="sum(days)",
        n_markets="count(*)",
        rally_rate="sum(rallies) / sum(days)",
        decline_rate="sum(declines) / sum(days)",
        both_rate="sum(both) / sum(days)",
    )


def fit_pillar_weights(
    scores: DataFrame, horizon: int = 12, min_decline: float = 0.05
) -> DataFrame:
    """Fit pillar weights to a target score of 100 before a price decline and 0 otherwise."""
    is_decline = (
        f"{PANEL.forward_return('price', horizon)} <= {sql_literal(-min_decline)}"
    )
    samples = filter_scored(
        with_columns(scores, outcome=f"100 * double({is_decline})")
    ).filter("outcome IS NOT NULL")
    return fit_convex_weights(samples, PILLARS, "outcome").withColumnRenamed(
        "part", "pillar"
    )


def drawdown_warnings(
    scores: DataFrame, min_depth: float = 0.05, n_months: int = 12
) -> DataFrame:
    """Find drawdowns of at least ``min_depth``, with the date of any advance warning.

    A drawdown runs from an all-time high until the price recovers to it. A warning is an
    Overheated or Extreme regime within the ``n_months`` priced rows ending at the peak.
    """
    lookback_frame = f"{n_months - 1} PRECEDING AND CURRENT ROW"
    with_peaks = with_columns(
        scores.filter("price > 0"),
        peak_price=PANEL.so_far("max(price)"),
        next_date=PANEL.lead("obs_date"),
        n_scored=PANEL.over("count(heat_score)", lookback_frame),
        warned=PANEL.over(
            "min(if(regime IN ('Overheated', 'Extreme'), obs_date, NULL))",
            lookback_frame,
        ),
    )
    drawdowns = aggregate(
        with_columns(
            with_peaks, peak_date=PANEL.fill("if(price = peak_price, obs_date, NULL)")
        ),
        ["market_id", "peak_date"],
        trough_date="min(struct(price, obs_date)).obs_date",
        recovery_date="max_by(next_date, obs_date)",
        depth="min(price) / max(price) - 1",
        peak_score="min_by(heat_score, obs_date)",
        n_scored="int(min_by(n_scored, obs_date))",
        warning_date="min_by(warned, obs_date)",
    )
    return drawdowns.filter(f"depth <= {sql_literal(-min_depth)}")
