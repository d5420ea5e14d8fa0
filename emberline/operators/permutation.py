"""Permutation test for a barrier model: the null distribution of its walk-forward AUC.

Permuting a series' daily returns removes any predictive signal while preserving the return
distribution, the overlap of adjacent labels and the dependence of momentum and labels on the same
price path. Momentum and labels are recomputed from each permuted path, and every fold is refitted.
If returns are unpredictable, the observed AUC is just another draw from this distribution.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.windows import SeriesWindow
from emberline.operators.events import Barrier
from emberline.operators.groups import GroupResult, map_groups
from emberline.operators.logistic import (
    compute_auc_batch,
    solve_logistic_batch,
    compute_mean_and_scale,
)
from emberline.operators.relational import with_columns

TARGETS = ("rally", "decline")

# Permutations are refitted in batches of about this many cells (permutations x days).
_CELLS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class BarrierModel:
    """Barrier model settings. The ``momentum`` feature is the ``price`` return over one horizon.

    ``is_training`` is a SQL predicate selecting the rows to split into folds. A feature in
    ``others`` that is null on these rows is excluded from that series' model.
    """

    price: str
    others: Sequence[str]
    is_training: str
    barrier: Barrier
    c: float
    n_folds: int


def permutation_aucs(
    daily_df: DataFrame,
    window: SeriesWindow,
    model: BarrierModel,
    n_permutations: int,
    seed: int,
) -> DataFrame:
    """Return the null AUC distribution, ``lucky_aucs``, for each series and ``target``.

    The array holds each permutation's mean AUC across folds, sorted ascending. Permutations with
    no valid fold are skipped. Results depend on ``seed`` and the series key, not on partitioning.
    Each series must fit in a single task.
    """

    def compute_null_aucs(table: pa.Table, offsets: np.ndarray) -> GroupResult:
        null_aucs = []
        for series in (table[start:stop] for start, stop in pairwise(offsets)):
            rng = np.random.default_rng(series["_seed"][0].as_py() % 2**64)
            null_aucs += _shuffled_aucs(series, model, n_permutations, rng)
        return offsets[:-1].repeat(len(TARGETS)), {
            "target": pa.array(TARGETS * (len(offsets) - 1)),
            "lucky_aucs": pa.array(null_aucs, pa.list_(pa.float64())),
        }

    seeded_df = with_columns(
        daily_df,
        _is_training=model.is_training,
        _seed=f"xxhash64({seed}, {', '.join(window.keys)})",
    )
    input_df = seeded_df.select(
        *window.columns, model.price, *model.others, "_is_training", "_seed"
    )
    added_schema = "target string, lucky_aucs array<double>"
    return map_groups(
        input_df, window, compute_null_aucs, added_schema, window.keys, is_costly=True
    )


def _shuffled_aucs(
    series: pa.Table, model: BarrierModel, n_permutations: int, rng: np.random.Generator
) -> list[list[float]]:
    train_idx = np.flatnonzero(series["_is_training"].to_numpy())
    aucs = [[] for _ in TARGETS]
    if len(train_idx) <= model.n_folds:
        return aucs
    other_features = np.stack(
        [series[name].to_numpy()[train_idx] for name in model.others]
    )
    other_features = other_features[~np.isnan(other_features).any(axis=1)]
    prices = series[model.price].to_pandas()
    log_returns = np.log(prices.where(prices > 0).ffill()).diff().fillna(0).to_numpy()

    horizon = model.barrier.horizon
    threshold = model.barrier.threshold
    batch_size = max(_CELLS_PER_BLOCK // len(log_returns), 1)
    for start in range(0, n_permutations, batch_size):
        permuted = [
            rng.permutation(log_returns)
            for _ in range(min(batch_size, n_permutations - start))
        ]
        paths = np.cumsum(permuted, axis=1)
        current = paths.take(train_idx, axis=1)
        highs = _rolling_extremes(paths, horizon, np.maximum).take(
            train_idx + 1, axis=1
        )
        lows = _rolling_extremes(paths, horizon, np.minimum).take(train_idx + 1, axis=1)
        labels = np.vstack(
            [
                np.expm1(highs - current) >= threshold,
                np.expm1(lows - current) <= -threshold,
            ]
        )
        momentum = np.tile(
            np.expm1(current - paths.take(train_idx - horizon, axis=1)),
            (len(TARGETS), 1),
        )
        aucs_by_target = np.split(
            _fold_aucs(other_features, momentum, labels, model), len(TARGETS)
        )
        for target_aucs, fold_aucs in zip(aucs, aucs_by_target, strict=True):
            target_aucs += np.nanmean(
                fold_aucs[~np.isnan(fold_aucs).all(axis=1)], axis=1
            ).tolist()
    return list(map(sorted, aucs))


def _rolling_extremes(
    paths: np.ndarray, window_size: int, reducer: np.ufunc
) -> np.ndarray:
    """Compute each path's rolling min or max by doubling the span up to ``window_size``."""
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        paths = reducer(paths[:, :-shift], paths[:, shift:])
        span = span + shift
    return paths


def _fold_aucs(
    other_features: np.ndarray,
    momentum: np.ndarray,
    labels: np.ndarray,
    model: BarrierModel,
) -> np.ndarray:
    """Compute the AUC of every walk-forward fold for each row of ``momentum`` and ``labels``.

    The AUC is NaN unless the fold's training and test sets each contain both classes.
    """
    n_rows = labels.shape[1]
    fold_size = n_rows // (model.n_folds + 1)
    aucs = np.full((len(labels), model.n_folds), np.nan)
    for fold, start in enumerate(
        range(n_rows - model.n_folds * fold_size, n_rows, fold_size)
    ):
        stop = start + fold_size
        x_shared = np.vstack(
            [np.ones(stop), _standardize(other_features[:, :stop], start)]
        )
        fit_idx = np.flatnonzero(
            _has_both_classes(labels[:, :start])
            & _has_both_classes(labels[:, start:stop])
        )
        x_momentum = _standardize(momentum[fit_idx, :stop], start)
        is_finite = np.isfinite(x_momentum).all(axis=1) & np.isfinite(x_shared).all()
        fit_idx = fit_idx[is_finite]
        x_momentum = x_momentum[is_finite]
        weights = solve_logistic_batch(
            x_shared[:, :start], x_momentum[:, :start], labels[fit_idx, :start], model.c
        )
        # Accumulate one feature at a time so that identical rows get exactly equal scores.
        scores = weights[:, -1:] * x_momentum[:, start:]
        for weight, feature in zip(weights.T, x_shared[:, start:]):
            scores += weight[:, None] * feature
        is_solved = ~np.isnan(weights).any(axis=1)
        aucs[fit_idx[is_solved], fold] = compute_auc_batch(
            scores, labels[fit_idx, start:stop]
        )[is_solved]
    return aucs


def _standardize(x: np.ndarray, n_train: int) -> np.ndarray:
    mean, scale = compute_mean_and_scale(x[:, :n_train])
    return (x - mean) / scale


def _has_both_classes(labels: np.ndarray) -> np.ndarray:
    return labels.any(axis=1) & ~labels.all(axis=1)
