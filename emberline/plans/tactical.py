"""Per-market rally and decline probabilities: models, reports and summaries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from emberline.functions.arithmetic import round_half_even
from emberline.functions.dates import format_iso_date
from emberline.functions.labels import asymmetry_label, format_percent
from emberline.functions.text import sql_literal
from emberline.operators.logistic import (
    build_fit_request,
    fit_requested_models,
    log_odds_contribution,
    probability,
)
from emberline.operators.relational import (
    aggregate,
    with_columns,
    get_boundary_rows,
    explode_cases,
    top_rows,
)
from emberline.plans.features import (
    BASE_FEATURES,
    FEATURES,
    IS_COMPLETE,
    IS_TRAINING,
    MARKET_FEATURES_EXPR,
    TACTICAL,
    TARGETS,
    TacticalSpec,
    build_candidate_features,
    with_credit_features,
)
from emberline.series import PANEL

# Feature labels shown on the dashboard.
DISPLAY_LABELS = {
    "vix": "VIX",
    "sp_3m_mom": "S&P 500 3m momentum",
    "dgs2_3m_chg": "2Y yield 3m chg",
    "breakeven": "10Y breakeven infl.",
    "nfci": "Financial conditions (NFCI)",
    "curve_10y2y": "Yield curve (10Y−2Y)",
    "credit": "Credit spread (Baa−10Y)",
    "credit_3m_chg": "Credit spread 3m chg",
}

_FEATURE_EXPRS = {name: name for name in FEATURES}


def final_fit_request(spec: TacticalSpec) -> str:
    """Build the request to fit a market's models on all of its training rows."""
    return f"array({build_fit_request(MARKET_FEATURES_EXPR, 'n_training', spec.c, variant='final')})"


def fold_fit_requests(
    spec: TacticalSpec,
    variant: str = "folds",
    purge: int = 0,
    without: str | None = None,
) -> str:
    """Build fit requests for a market's walk-forward folds, or none if it has too few rows.

    The last training rows are split into ``n_folds`` test periods of equal size. Each fold is
    fitted on the rows before its test period, excluding the last ``purge`` rows.
    """
    test_size = f"(n_training DIV {spec.n_folds + 1})"
    n_train = f"n_training - ({spec.n_folds} - j) * {test_size} - {purge}"
    request = build_fit_request(
        MARKET_FEATURES_EXPR,
        n_train,
        spec.c,
        variant,
        "j",
        gap=str(purge),
        n_test=test_size,
        without=without,
    )
    condition = f"{test_size} > 0"
    if without is not None:
        condition += (
            f" AND array_contains({MARKET_FEATURES_EXPR}, {sql_literal(without)})"
        )
    return f"transform(filter(sequence(0, {spec.n_folds - 1}), j -> {condition}), j -> {request})"


def fit_markets(
    features: DataFrame, requests: Sequence[str], with_predictions: bool = False
) -> DataFrame:
    """Fit the models in ``requests`` for each market in a single pass over its rows.

    Each result includes the market's ``history_start`` and the features of its latest complete
    day (``as_of``), so reports can be built without a join.
    """
    with_metadata = with_columns(
        features,
        n_training=PANEL.whole(f"count_if({IS_TRAINING})"),
        history_start=PANEL.whole(f"min(CASE WHEN {IS_TRAINING} THEN obs_date END)"),
        as_of=PANEL.whole(f"max(CASE WHEN {IS_COMPLETE} THEN obs_date END)"),
        last_date=PANEL.whole("max(obs_date)"),
    )
    requests_expr = f"if(obs_date = coalesce(as_of, last_date), concat({', '.join(requests)}), NULL)"
    passthrough_cols = [
        "market_id",
        "credit_series",
        "history_start",
        "as_of",
        *FEATURES,
    ]
    return fit_requested_models(
        with_metadata,
        PANEL,
        requests_expr,
        FEATURES,
        TARGETS,
        passthrough_cols,
        with_predictions,
    )


def market_models(features: DataFrame, spec: TacticalSpec = TACTICAL) -> DataFrame:
    """Fit one model per market and target. If ``terms`` is null, ``reason`` explains why."""
    return fit_markets(features, [final_fit_request(spec)]).select(
        "market_id",
        "credit_series",
        "target",
        "n_samples",
        "intercept",
        "terms",
        "reason",
    )


def filter_unfitted(models: DataFrame) -> DataFrame:
    """Return the ``market_models`` rows that have no fitted model, with the reason."""
    return models.filter("terms IS NULL").select(
        "market_id", "target", "n_samples", "reason"
    )


def model_terms(models: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode fitted models into one row per ``term`` (a feature or the intercept)."""
    terms = """concat(
        transform(
            map_entries(terms), t -> struct(t.key, t.value.weight, t.value.mean, t.value.scale)),
        array(('intercept' AS key, intercept AS weight, NULL AS mean, NULL AS scale)))"""
    inline_expr = f"inline({terms}) AS (term, coefficient, feature_mean, feature_scale)"
    return models.selectExpr(*keys, "target", inline_expr, "n_samples")


def target_probability_aggs(condition: str = "true") -> Mapping[str, str]:
    """Build aggregate expressions that pivot ``chance`` by target and compute the difference."""
    p_rally, p_decline = (
        _agg_for_target("chance", target, condition) for target in TARGETS
    )
    return {
        "p_rally": p_rally,
        "p_decline": p_decline,
        "net": f"{p_rally} - {p_decline}",
    }


def _agg_for_target(
    value: str, target: str, condition: str, agg_func: str = "max"
) -> str:
    return f"{agg_func}({value}) FILTER (WHERE target = '{target}' AND {condition})"


def build_reports(
    features: DataFrame, spec: TacticalSpec = TACTICAL, validate: bool = True
) -> DataFrame:
    """Build one report per market, rounded for publication. AUCs are null without ``validate``.

    ``contributions`` maps each feature to its rally log-odds minus its decline log-odds. A
    market missing either model is still returned, with null probabilities and contributions.
    """
    fits = fit_markets(
        features,
        [final_fit_request(spec), *([fold_fit_requests(spec)] if validate else [])],
    )
    predictions = with_columns(
        fits,
        chance=probability(_FEATURE_EXPRS, "intercept", "terms"),
        **{name: log_odds_contribution(name, name, "terms") for name in FEATURES},
    )
    is_final = "variant = 'final'"
    per_market = aggregate(
        predictions,
        ["market_id", "as_of", "history_start", "credit_series"],
        n_samples=f"max(n_samples) FILTER (WHERE {is_final})",
        **target_probability_aggs(is_final),
        **{
            f"auc_{target}": _agg_for_target("auc", target, "true", "avg")
            for target in TARGETS
        },
        **{
            name: " - ".join(
                _agg_for_target(name, target, is_final) for target in TARGETS
            )
            for name in FEATURES
        },
    )
    map_entries = ", ".join(
        f"{sql_literal(name)}, {round_half_even(name, 4)}" for name in FEATURES
    )
    return per_market.selectExpr(
        "market_id",
        f"{format_iso_date('as_of')} AS as_of",
        *(
            f"if(net IS NULL, NULL, {round_half_even(p, 4)}) AS {p}"
            for p in target_probability_aggs()
        ),
        *(
            f"{round_half_even(f'auc_{target}', 3)} AS auc_{target}"
            for target in TARGETS
        ),
        f"if(net IS NULL, NULL, map_filter(map({map_entries}), (name, c) -> c IS NOT NULL)) "
        "AS contributions",
        "n_samples",
        f"{format_iso_date('history_start')} AS history_start",
        "credit_series",
    )


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten the ``contributions`` map into one ``c_<feature>`` column per feature."""
    columns = reports.columns
    index = columns.index("contributions")
    contribution_exprs = (f"contributions['{name}'] AS c_{name}" for name in FEATURES)
    return reports.selectExpr(
        *columns[:index], *contribution_exprs, *columns[index + 1 :]
    )


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Return a formatted summary of each report that has probabilities."""
    return reports.filter("net IS NOT NULL").selectExpr(
        "market_id",
        "as_of",
        "net",
        f"{asymmetry_label('net')} AS asymmetry_label",
        f"{format_percent('net', 1, signed=True)} AS net_text",
        f"{format_percent('p_rally')} AS rally_text",
        f"{format_percent('p_decline')} AS decline_text",
    )


def rank_contributions(reports: DataFrame) -> DataFrame:
    """Rank each market's features from most bullish to most bearish, with display labels."""
    cases = {
        name: {
            "contribution": f"contributions['{name}']",
            "listed": str(position),
            "display_label": sql_literal(DISPLAY_LABELS.get(name, name)),
        }
        for position, name in enumerate(FEATURES)
    }
    contributions = explode_cases(reports, PANEL.keys, "feature", cases).filter(
        "contribution IS NOT NULL"
    )
    return top_rows(
        contributions, PANEL.keys, ["contribution DESC", "listed"], len(FEATURES)
    ).selectExpr(
        "market_id",
        "feature",
        "contribution",
        "place",
        "if(contribution >= 0, 'toward rally', 'toward decline') AS direction",
        "display_label",
    )


def score_days(
    daily: DataFrame, models: DataFrame, spec: TacticalSpec = TACTICAL
) -> DataFrame:
    """Score every day with complete features, using stored models and their credit series."""
    credit_series = models.select("market_id", "credit_series").distinct()
    features = with_credit_features(
        build_candidate_features(daily, spec).join(credit_series, "market_id")
    )
    predictions = with_columns(
        features.join(models.drop("credit_series"), "market_id"),
        chance=probability(_FEATURE_EXPRS, "intercept", "terms"),
    )
    return aggregate(predictions, PANEL.columns, **target_probability_aggs()).filter(
        "net IS NOT NULL"
    )


def score_latest_pooled(features: DataFrame, models: DataFrame) -> DataFrame:
    """Apply both pooled models to each market's latest day that has all base features."""
    latest = get_boundary_rows(
        features.select(*PANEL.columns, *BASE_FEATURES), PANEL, BASE_FEATURES
    )
    # There is one pooled model per target, so each can be attached as a scalar subquery.
    with_models = latest.withColumns(
        {
            target: models.filter(f"target = '{target}'")
            .selectExpr("struct(intercept, terms)")
            .scalar()
            for target in TARGETS
        }
    )
    feature_exprs = {name: name for name in BASE_FEATURES}
    probability_exprs = (
        f"{probability(feature_exprs, f'{t}.intercept', f'{t}.terms')} AS p_{t}"
        for t in TARGETS
    )
    scored = with_models.selectExpr(
        "market_id", "obs_date AS as_of", *probability_exprs
    )
    return with_columns(scored, net="p_rally - p_decline")
