"""Tests for batched model refits on permuted price paths. All series are synthetic."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from emberline.operators.events import Barrier
from emberline.operators.logistic import (
    compute_auc,
    compute_auc_batch,
    solve_logistic,
    solve_logistic_batch,
)
from emberline.operators.permutation import BarrierModel, _shuffled_aucs


def test_permutation_refits_are_batched_and_match_individual_fits(monkeypatch):
    log_returns, x = np.random.default_rng(0).normal(0, 0.01, (2, 420))
    log_returns[0], indices = 0, np.arange(10, 410)
    expected, rng = [[], []], np.random.default_rng(1)
    for _ in range(79):
        prices = np.exp(rng.permutation(log_returns).cumsum())
        forward_returns = (
            sliding_window_view(prices, 10)[indices + 1] / prices[indices, None] - 1
        )
        features = np.column_stack(
            [x[indices], prices[indices] / prices[indices - 10] - 1]
        )
        for mean_aucs, y in zip(
            expected,
            [forward_returns.max(axis=1) >= 0.02, forward_returns.min(axis=1) <= -0.02],
        ):
            fold_aucs = []
            for n in (100, 200, 300):
                z = np.vstack(
                    [
                        np.ones(400),
                        ((features - features[:n].mean(0)) / features[:n].std(0)).T,
                    ]
                )
                if 0 < y[:n].mean() < 1 and 0 < y[n : n + 100].mean() < 1:
                    weights = solve_logistic(z[:, :n], 1.0 * y[:n], 0.5)
                    fold_aucs.append(
                        compute_auc(weights @ z[:, n : n + 100], y[n : n + 100])
                    )
            mean_aucs.append(np.mean(fold_aucs))

    is_training = np.isin(np.arange(420), indices)
    series = pa.table(
        {"price": np.exp(log_returns.cumsum()), "x": x, "_is_training": is_training}
    )
    model = BarrierModel(
        "price", ["x"], "true", Barrier(horizon=10, threshold=0.02), 0.5, 3
    )
    monkeypatch.setattr(np.linalg, "solve", solve_spy := Mock(wraps=np.linalg.solve))
    actual = _shuffled_aucs(series, model, 79, np.random.default_rng(1))
    np.testing.assert_allclose(actual, np.sort(expected), atol=1e-12)
    assert solve_spy.call_count < 79


def test_batched_fits_converge_with_outliers_and_separable_labels():
    rng = np.random.default_rng(2)
    shared_features = np.vstack([np.ones(40), rng.standard_cauchy((3, 40))])
    per_fit_features = rng.standard_cauchy((200, 40))
    labels = per_fit_features + shared_features[1] > 0
    expected = [
        solve_logistic(np.vstack([shared_features, x]), 1.0 * y, 100)
        for x, y in zip(per_fit_features, labels)
    ]
    np.testing.assert_allclose(
        solve_logistic_batch(shared_features, per_fit_features, labels, 100),
        expected,
        atol=1e-7,
    )


def test_auc_gives_half_credit_for_tied_scores():
    scores = np.array([[0.1, 0.5, 0.5, 0.9], [0.1, 0.6, 0.5, 0.9]])
    assert list(
        compute_auc_batch(scores, np.array([[False, False, True, True]] * 2))
    ) == [0.875, 0.75]
