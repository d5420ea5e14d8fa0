"""Reference implementations of the tactical models, each fitted with pandas and NumPy."""

from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from tests.support import run_reference_sql

FEATURES = (
    "vix sp_3m_mom dgs2_3m_chg breakeven nfci curve_10y2y credit credit_3m_chg".split()
)
TARGETS = ["rally", "decline"]
TERM_COLUMNS = [
    "target",
    "term",
    "coefficient",
    "feature_mean",
    "feature_scale",
    "n_samples",
]


class LogisticModel(NamedTuple):
    mean: pd.Series
    scale: pd.Series
    weights: np.ndarray
    intercept: float

    def log_odds(self, df):
        return (df[self.mean.index] - self.mean) / self.scale * self.weights

    def chances(self, df):
        return 1 / (
            1 + np.exp(-self.intercept - self.log_odds(df).to_numpy().sum(axis=1))
        )


def fit(df, names, target, c=0.5):
    """Fit an L2-regularized logistic regression by iteratively reweighted least squares."""
    if df[target].nunique() < 2:
        return None
    mean = df[names].mean()
    std = df[names].std(ddof=0)
    scale = std.where(std >= 1e-12, 1.0)
    x = np.c_[(df[names] - mean) / scale, np.ones(len(df))]
    y = df[target].to_numpy()
    ridge = np.diag([1.0] * len(names) + [0.0])
    beta = np.zeros(len(names) + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = ridge @ beta + c * x.T @ (p - y)
        if np.abs(gradient).max() < 1e-11 * len(df):
            return LogisticModel(mean, scale, beta[:-1], beta[-1])
        step = np.linalg.solve(ridge + c * (x.T * p * (1 - p)) @ x, gradient)
        beta -= step / max(1.0, np.abs(step).max())
    raise AssertionError("no optimum found")


def pairwise_auc(scores, labels):
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return ((score_diffs > 0) + 0.5 * (score_diffs == 0)).mean()


@cache
def markets(archive, condition="true"):
    features = run_reference_sql(
        archive, "tactical_features", daily_panel=f"FROM {{}} WHERE {condition}"
    )
    datasets = []
    for market, market_df in (
        features.to_pandas().sort_values("obs_date").groupby("market_id")
    ):
        names = FEATURES if market_df.credit_series.notna().any() else FEATURES[:6]
        datasets.append(
            (market, market_df, names, market_df.dropna(subset=names + TARGETS))
        )
    return datasets


def iter_cv_folds(train_df, names, target, c=0.5, purge=0):
    fold_size = len(train_df) // 6
    for fold in range(5 if fold_size else 0):
        start = len(train_df) - (5 - fold) * fold_size
        test_df = train_df.iloc[start : start + fold_size]
        model = fit(train_df.iloc[: max(start - purge, 0)], names, target, c)
        if model and test_df[target].nunique() == 2:
            yield fold, test_df, model.chances(test_df)


def compute_fold_aucs(train_df, names, target, **options):
    folds = iter_cv_folds(train_df, names, target, **options)
    aucs = [
        pairwise_auc(probs, test_df[target].to_numpy()) for _, test_df, probs in folds
    ]
    return pd.Series(aucs, dtype=float)


def list_model_inputs(archive):
    return [
        (m, t, names, train_df)
        for m, _, names, train_df in markets(archive)
        for t in TARGETS
    ]


def terms(model, target, n_samples):
    if model:
        yield target, "intercept", model.intercept, None, None, n_samples
        for name, weight in zip(model.mean.index, model.weights):
            yield target, name, weight, model.mean[name], model.scale[name], n_samples


def logistic_models(archive):
    rows = [
        (market, *term)
        for market, target, names, train_df in list_model_inputs(archive)
        for term in terms(fit(train_df, names, target), target, len(train_df))
    ]
    return pd.DataFrame(rows, columns=["market_id", *TERM_COLUMNS])


def pooled_logistic_model(archive):
    pooled_df = (
        run_reference_sql(archive, "tactical_features")
        .to_pandas()
        .dropna(subset=FEATURES[:6] + TARGETS)
    )
    rows = [
        term
        for t in TARGETS
        for term in terms(fit(pooled_df, FEATURES[:6], t), t, len(pooled_df))
    ]
    return pd.DataFrame(rows, columns=TERM_COLUMNS)


def pooled_market_probabilities(archive):
    features_df = (
        run_reference_sql(archive, "tactical_features")
        .to_pandas()
        .dropna(subset=FEATURES[:6])
    )
    latest_df = features_df.sort_values("obs_date").groupby("market_id").tail(1)
    p_rally, p_decline = (
        fit(features_df.dropna(subset=TARGETS), FEATURES[:6], t).chances(latest_df)
        for t in TARGETS
    )
    return latest_df[["market_id"]].assign(
        as_of=latest_df.obs_date,
        p_rally=p_rally,
        p_decline=p_decline,
        net=p_rally - p_decline,
    )


def out_of_fold_probabilities(archive):
    rows = [
        (market, target, day, fold, label, prob)
        for market, target, names, train_df in list_model_inputs(archive)
        for fold, test_df, probs in iter_cv_folds(train_df, names, target)
        for day, label, prob in zip(test_df.obs_date, test_df[target], probs)
    ]
    return pd.DataFrame(
        rows, columns="market_id target obs_date fold label probability".split()
    )


def probability_calibration(archive):
    oof_df = out_of_fold_probabilities(archive)
    oof_df["bin_no"] = (oof_df.probability * 10).astype(int).clip(upper=9)
    oof_df["error"] = (oof_df.probability - oof_df.label) ** 2
    return oof_df.groupby(["target", "bin_no"], as_index=False).agg(
        n_rows=("label", "size"),
        mean_probability=("probability", "mean"),
        event_rate=("label", "mean"),
        brier_score=("error", "mean"),
    )


def walk_forward_auc(archive):
    rows = []
    for market, target, names, train_df in list_model_inputs(archive):
        aucs = compute_fold_aucs(train_df, names, target)
        rows.append((market, target, len(aucs), aucs.mean(), aucs.min(), aucs.max()))
    return pd.DataFrame(
        rows, columns="market_id target n_folds mean_auc min_auc max_auc".split()
    )


def purged_walk_forward_auc(archive):
    rows = []
    for market, target, names, train_df in list_model_inputs(archive):
        plain_auc = compute_fold_aucs(train_df, names, target).mean()
        purged_aucs = compute_fold_aucs(train_df, names, target, purge=63)
        rows.append(
            (
                market,
                target,
                len(purged_aucs),
                plain_auc,
                purged_aucs.mean(),
                plain_auc - purged_aucs.mean(),
            )
        )
    columns = ["market_id", "target", "n_folds", "plain_auc", "purged_auc", "optimism"]
    return pd.DataFrame(rows, columns=columns)


def regularization_search(archive):
    rows = []
    for market, target, names, train_df in list_model_inputs(archive):
        aucs_by_c = {
            c: compute_fold_aucs(train_df, names, target, c=c)
            for c in (0.005, 0.05, 0.5, 5)
        }
        if len(aucs_by_c[5]):
            best_auc = max(aucs.mean() for aucs in aucs_by_c.values())
            best_c = min(
                c for c, aucs in aucs_by_c.items() if aucs.mean() >= best_auc - 1e-9
            )
            for c, aucs in aucs_by_c.items():
                rows.append(
                    (market, target, str(c), len(aucs), aucs.mean(), c == best_c)
                )
    return pd.DataFrame(
        rows, columns="market_id target c_value n_folds mean_auc is_best".split()
    )


def feature_ablation(archive):
    rows = []
    for market, target, names, train_df in list_model_inputs(archive):
        full_auc = compute_fold_aucs(train_df, names, target).mean()
        for dropped in [] if np.isnan(full_auc) else names:
            reduced_auc = compute_fold_aucs(
                train_df, [n for n in names if n != dropped], target
            ).mean()
            rows.append(
                (market, target, dropped, full_auc, reduced_auc, full_auc - reduced_auc)
            )
    columns = ["market_id", "target", "feature", "full_auc", "reduced_auc", "auc_loss"]
    return pd.DataFrame(rows, columns=columns)


def score_latest_day(market_df, names, train_df):
    """Return both probabilities, their net and feature contributions for the latest complete row.

    The result is empty if either model cannot be fitted.
    """
    rally_model, decline_model = (fit(train_df, names, target) for target in TARGETS)
    if not rally_model or not decline_model:
        return {}
    latest_df = market_df.dropna(subset=names).tail(1)
    p_rally = rally_model.chances(latest_df)[0]
    p_decline = decline_model.chances(latest_df)[0]
    contributions = (
        (rally_model.log_odds(latest_df) - decline_model.log_odds(latest_df))
        .iloc[0]
        .add_prefix("c_")
    )
    return {
        "p_rally": p_rally,
        "p_decline": p_decline,
        "net": p_rally - p_decline,
        **contributions,
    }


def tactical_report(archive):
    rows = [
        {
            "market_id": market,
            "as_of": max(
                map(str, market_df.dropna(subset=names).obs_date), default=None
            ),
            **{
                name: round(x, 4)
                for name, x in score_latest_day(market_df, names, train_df).items()
            },
            **{
                f"auc_{t}": np.round(compute_fold_aucs(train_df, names, t).mean(), 3)
                for t in TARGETS
            },
            "n_samples": len(train_df),
            "history_start": min(map(str, train_df.obs_date), default=None),
            "credit_series": market_df.credit_series.iloc[0],
        }
        for market, market_df, names, train_df in markets(archive)
    ]
    leading_columns = (
        "market_id as_of p_rally p_decline net auc_rally auc_decline".split()
    )
    trailing_columns = ["n_samples", "history_start", "credit_series"]
    return pd.DataFrame(
        rows,
        columns=[
            *leading_columns,
            *(f"c_{name}" for name in FEATURES),
            *trailing_columns,
        ],
    )


def tactical_card(archive):
    def format_percent(fraction, precision):
        return f"{(Decimal(str(abs(fraction))) * 100).quantize(Decimal(precision), ROUND_HALF_UP)}%"

    labels = ["Strong downside", "Mild downside", None, "Mild bullish", "Strong upside"]
    rows = []
    for row in tactical_report(archive).dropna(subset="net").itertuples():
        label = labels[
            sum([row.net >= -0.2, row.net >= -0.05, row.net > 0.05, row.net > 0.2])
        ]
        headline = f"{label} asymmetry" if label else "Neutral"
        texts = ["+-"[row.net < 0] + format_percent(row.net, "0.1")]
        texts += [format_percent(row.p_rally, "1"), format_percent(row.p_decline, "1")]
        rows.append((row.market_id, row.as_of, row.net, headline, *texts))
    columns = "market_id as_of net asymmetry_label net_text rally_text decline_text"
    return pd.DataFrame(rows, columns=columns.split())


def contribution_ranking(archive):
    rows = []
    for _, report in tactical_report(archive).iterrows():
        contributions = [
            (name, report[f"c_{name}"])
            for name in FEATURES
            if pd.notna(report[f"c_{name}"])
        ]
        for rank, (name, value) in enumerate(
            sorted(contributions, key=lambda pair: -pair[1]), 1
        ):
            rows.append(
                (
                    report.market_id,
                    name,
                    value,
                    rank,
                    f"toward {TARGETS[int(value < 0)]}",
                )
            )
    return pd.DataFrame(
        rows, columns="market_id feature contribution place direction".split()
    )


def monthly_refit_backtest(archive):
    """Rebuild the features and refit each month, using only data up to that month's end."""
    full_df = (
        run_reference_sql(archive, "tactical_features")
        .to_pandas()
        .set_index(["market_id", "obs_date"])
    )
    rows = []
    for month in sorted({day.replace(day=1) for _, day in full_df.index}):
        cutoff_filter = f"obs_date <= last_day(DATE '{month}')"
        for market, market_df, names, train_df in markets.__wrapped__(
            archive, cutoff_filter
        ):
            latest = market_df.iloc[-1]
            if latest.obs_date >= month and (
                prediction := score_latest_day(market_df, names, train_df)
            ):
                metrics = (
                    prediction["p_rally"],
                    prediction["p_decline"],
                    prediction["net"],
                    len(train_df),
                )
                labels = full_df.loc[(market, latest.obs_date), TARGETS]
                rows.append(
                    (market, latest.obs_date, *metrics, latest.credit_series, *labels)
                )
    columns = (
        "market_id run_date p_rally p_decline net n_samples credit_series rally decline"
    )
    return pd.DataFrame(rows, columns=columns.split())


def stream_tactical_scoring(archive):
    features_by_market = {
        market: market_df for market, market_df, _, _ in markets(archive)
    }
    panel_df = (
        run_reference_sql(archive, "priced_days").to_pandas().sort_values("obs_date")
    )
    rows = []
    for market, history_df, names, train_df in markets(
        archive, "obs_date < '2025-07-01'"
    ):
        market_df = features_by_market[market].copy()
        if series := history_df.credit_series.iloc[0]:
            market_df["credit"] = panel_df.loc[
                panel_df.market_id == market, series
            ].to_numpy()
            market_df["credit_3m_chg"] = market_df.credit.diff(63)
        market_df = market_df.iloc[len(history_df) :].dropna(subset=names)
        if all(models := [fit(train_df, names, target) for target in TARGETS]):
            predictions = zip(
                market_df.obs_date, *(model.chances(market_df) for model in models)
            )
            rows += [
                (market, day, p_rally, p_decline, p_rally - p_decline)
                for day, p_rally, p_decline in predictions
            ]
    return pd.DataFrame(
        rows, columns=["market_id", "obs_date", "p_rally", "p_decline", "net"]
    )
