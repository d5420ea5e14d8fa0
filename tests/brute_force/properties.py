"""Invariant and error-bound checks for queries that have no exact expected result."""

import json

import numpy as np
import pandas as pd

from tests.brute_force import models
from tests.brute_force.scores import KEY, scores
from tests.support import (
    read_archive_table,
    to_pandas_df,
    assert_same_rows,
    run_reference_sql,
)

PILLARS = ["valuation", "momentum", "sentiment", "credit_liq", "macro_gap"]


def score_feed_export(actual, archive):
    feeds_df = to_pandas_df(actual).set_index("market_id")
    history_df = (
        run_reference_sql(archive, "heat_score_history").to_pandas().sort_values(KEY)
    )
    flags_df = (
        run_reference_sql(archive, "source_flags").to_pandas().set_index("market_id")
    )
    assert sorted(feeds_df.index) == sorted(set(history_df.market_id))
    for market, market_df in history_df.groupby("market_id"):
        scored_df = market_df.dropna(subset="heat_score")
        records = (
            scored_df.assign(date=scored_df.obs_date.map(str))
            .drop(columns=KEY)
            .to_dict("records")
        )
        feed = feeds_df.loc[market]
        assert json.loads(feed.feed_json) == records
        assert feed.n_records == len(records)
        assert feed.last_updated == (records[-1]["date"] if records else None)
        assert list(feed.filter(like="has_")) == list(
            flags_df.loc[market].drop("has_sp500_long")
        )


def approx_expanding_percentile(actual, archive):
    exact = run_reference_sql(archive, "expanding_percentile")
    assert_same_rows(
        actual.drop_columns("percentile"), exact.drop_columns("percentile")
    )
    joined_df = to_pandas_df(actual).merge(
        to_pandas_df(exact), on=["market_id", "series_id", "observed_at"]
    )
    assert np.allclose(
        joined_df.percentile_x, joined_df.percentile_y, rtol=0, atol=1, equal_nan=True
    )
    assert joined_df.percentile_x.dropna().between(0, 100).all()


def approx_band_levels(actual, archive):
    group_keys = ["market_id", "series_id"]
    readings = (
        run_reference_sql(archive, "readings")
        .to_pandas()
        .dropna()
        .groupby(group_keys)
        .obs_value
    )
    levels = to_pandas_df(actual).sort_values("band_pct").groupby(group_keys)
    assert set(levels.groups) == set(readings.groups)
    for key, bands in levels:
        values = readings.get_group(key).to_numpy()
        assert list(bands.band_pct) == [30, 60, 75, 85]
        assert (
            bands.band_value.is_monotonic_increasing
            and (bands.n_values == len(values)).all()
        )
        for percent, level in zip(bands.band_pct, bands.band_value):
            assert level in values
            assert 100 * (values <= level).sum() >= (percent - 1) * len(values)
            assert 100 * (values < level).sum() <= (percent + 1) * len(values)


def approx_feed_coverage(actual, archive):
    obs_df = (
        read_archive_table(archive, "observations")
        .to_pandas()
        .dropna(subset="observed_at")
    )
    obs_df = obs_df[np.isfinite(obs_df.obs_value)]
    days = obs_df.observed_at.dt.normalize()
    obs_df = obs_df.assign(day=days, month_end=(days + pd.offsets.MonthEnd(0)).dt.date)
    groups = dict(list(obs_df.groupby(["series_id", "month_end"])))
    groups |= {
        (series_id, None): group for series_id, group in obs_df.groupby("series_id")
    }
    estimates = {
        (row["series_id"], row["month_end"]): row for row in actual.to_pylist()
    }
    assert set(estimates) == set(groups) and len(estimates) == actual.num_rows
    for key, group in groups.items():
        assert estimates[key]["n_rows"] == len(group)
        for metric, extra_keys in [("n_markets", []), ("n_market_days", ["day"])]:
            exact_count = len(group.drop_duplicates(["market_id", *extra_keys]))
            assert abs(estimates[key][metric] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def pillar_weight_fit(actual, archive):
    scores_df = scores(archive)
    future_price = scores_df.groupby("market_id").price.shift(-12)
    scores_df["outcome"] = 100.0 * (future_price / scores_df.price - 1 <= -0.05)
    samples = scores_df[
        future_price.notna() & (scores_df.price != 0) & scores_df.heat_score.notna()
    ]
    assert actual.num_rows == (5 if len(samples) else 0)
    if len(samples):
        fitted = to_pandas_df(actual).set_index("pillar").loc[PILLARS]
        weights = fitted.weight.to_numpy()
        x = samples[PILLARS].to_numpy()
        errors = x @ weights - samples.outcome.to_numpy()
        assert (weights >= 0).all() and np.isclose(weights.sum(), 1)
        assert np.allclose(fitted.mean_squared_error, errors.var())
        assert (fitted.n_samples == len(samples)).all()
        # At the optimum, moving weight from one pillar to another cannot lower the error.
        gradient = x.T @ (errors - errors.mean()) / len(x)
        assert gradient[weights > 0].max() <= gradient.min() + 1e-6


def pillar_profile_clusters(actual, archive):
    points = scores(archive).dropna(subset="heat_score")
    assert actual.num_rows == len(points)
    if points.empty:
        return
    points = points.merge(to_pandas_df(actual), on=KEY, validate="one_to_one")
    clusters = points.groupby("cluster_no")
    x = points[PILLARS].to_numpy()
    k = min(5, len(np.unique(x, axis=0)))
    assert list(clusters.groups) == list(range(k))
    assert clusters.heat_score.mean().is_monotonic_increasing
    assert (points.groupby(PILLARS).cluster_no.nunique() == 1).all()
    distances = np.linalg.norm(x[:, None] - clusters[PILLARS].mean().to_numpy(), axis=2)
    assert np.allclose(points.distance, distances[np.arange(len(x)), points.cluster_no])
    assert (points.distance <= distances.min(axis=1) + 1).all()
    best_inertia = min(
        compute_kmeans_inertia(x, k, np.random.default_rng(seed)) for seed in range(10)
    )
    assert (points.distance**2).sum() <= 1.05 * best_inertia + 1e-9


def compute_kmeans_inertia(x, k, rng):
    centroids = rng.choice(np.unique(x, axis=0), k, replace=False)
    inertia = np.inf
    while True:
        sq_distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        prev_inertia, inertia, labels = (
            inertia,
            sq_distances.min(axis=1).sum(),
            sq_distances.argmin(axis=1),
        )
        if inertia >= prev_inertia:
            return inertia
        centroids = np.array([x[labels == i].mean(axis=0) for i in np.unique(labels)])


def auc_confidence_intervals(actual, archive):
    shared_columns = ["market_id", "target", "n_folds", "mean_auc"]
    assert_same_rows(
        actual.select(shared_columns),
        models.walk_forward_auc(archive).dropna()[shared_columns],
        1e-6,
    )
    df = to_pandas_df(actual)
    assert (df.verdict[df.n_blocks < 2] == "too_short").all()
    assert ((df.verdict == "too_short") == df.ci_low.isna()).all()
    assert df.ci_low.notna().any() or (df.n_blocks < 2).all()
    df = df[df.verdict != "too_short"]
    assert ((0 <= df.ci_low) & (df.ci_low <= df.ci_high) & (df.ci_high <= 1)).all()
    assert ((df.verdict == "skill") == (df.ci_low > df.luck_auc + 1e-12)).all()
    assert ((df.verdict == "inverted") == (df.ci_high < df.luck_auc - 1e-12)).all()
    assert ((df.verdict == "skill") == (df.p_value <= 0.025)).all()
    assert df.mean_auc.between(df.ci_low - 1e-9, df.ci_high + 1e-9).all()
