"""Penalised logistic regression: many small models per key, or one large model for all keys.

Both minimise half the sum of squared weights plus ``c`` times the summed log loss, on features
standardised by the training rows' mean and population deviation, with a free intercept. Both
describe a model by an ``intercept`` and by ``terms``, a map from feature to mean, scale and
weight, from which native expressions score rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.text import sql_literal
from emberline.functions.windows import SeriesWindow
from emberline.operators.groups import GroupResult, map_groups

MIN_SCALE = 1e-12
MAX_NEWTON_STEPS = 200

MODEL_COLUMNS = (
    "target string, n_samples bigint, intercept double, "
    "terms map<string, struct<mean: double, scale: double, weight: double>>"
)
_TERM = pa.struct([(name, pa.float64()) for name in ("mean", "scale", "weight")])
_FIT_TYPES = {
    "variant": pa.string(),
    "fold": pa.int32(),
    "target": pa.string(),
    "n_samples": pa.int64(),
    "intercept": pa.float64(),
    "terms": pa.map_(pa.string(), _TERM),
    "auc": pa.float64(),
    "reason": pa.string(),
}


def safe_scale(deviation: str) -> str:
    """A deviation to divide by: 1 where the feature is constant."""
    return (
        f"CASE WHEN {deviation} < {sql_literal(MIN_SCALE)} THEN 1D ELSE {deviation} END"
    )


def log_odds_contribution(feature: str, value: str, terms: str) -> str:
    """What ``value`` of one feature adds to a model's log-odds; null if the model lacks it."""
    term = f"{terms}[{sql_literal(feature)}]"
    return f"({term}.weight * (({value}) - {term}.mean) / {term}.scale)"


def probability(values: Mapping[str, str], intercept: str, terms: str) -> str:
    """A model's probability for the feature ``values``; null if one that it needs is null."""
    parts = (
        f"CASE WHEN {terms}[{sql_literal(feature)}] IS NULL THEN 0D "
        f"ELSE {log_odds_contribution(feature, value, terms)} END"
        for feature, value in values.items()
    )
    return f"(1 / (1 + exp(-({intercept} + {' + '.join(parts)}))))"


def build_fit_request(
    features: str,
    n_train: str,
    c: float,
    variant: str = "",
    fold: str = "NULL",
    gap: str = "0",
    n_test: str = "0",
    without: str | None = None,
) -> str:
    """The SQL struct that asks ``fit_requested`` for one model per target.

    Of a key's rows that have every one of the ``features`` (an array of names) and all targets,
    the first ``n_train`` are fitted, the next ``gap`` skipped and the next ``n_test`` predicted.
    The feature ``without`` still selects rows but is left out of the model. ``variant`` and
    ``fold`` only label the result.
    """
    return (
        f"struct({sql_literal(variant)} AS variant, int({fold}) AS fold, {features} AS features, "
        f"string({sql_literal(without)}) AS without, bigint({n_train}) AS n_train, "
        f"bigint({gap}) AS gap, bigint({n_test}) AS n_test, {sql_literal(float(c))} AS c)"
    )


def fit_requested_models(
    rows: DataFrame,
    line: SeriesWindow,
    requests: str,
    features: Sequence[str],
    targets: Sequence[str],
    keep: Sequence[str],
    with_predictions: bool = False,
) -> DataFrame:
    """Fit every model that the SQL array ``requests`` asks for, on any row of a key.

    Returns one row per request and target: the asking row's ``keep`` columns, the model, and the
    ``auc`` on the test rows. Where train or test rows lack a class, or the fit does not converge,
    these are null and a ``reason`` says why. A key's rows reach Python once however many models it
    needs, and must fit one task.
    """
    adds = f"variant string, fold int, {MODEL_COLUMNS}, auc double, reason string"
    if with_predictions:
        time_type = dict(rows.dtypes)[line.time]
        adds += f", predictions array<struct<{line.time}: {time_type}, label: double, "
        adds += "probability: double>>"
    needed = dict.fromkeys([*line.columns, *features, *targets, *keep])
    serve = partial(
        _run_fit_requests,
        features=list(features),
        targets=list(targets),
        time=line.time if with_predictions else None,
    )
    return map_groups(
        rows.selectExpr(*needed, f"{requests} AS _requests"), line, serve, adds, keep
    )


class _FitRequest(NamedTuple):
    """The struct of ``fit_request``."""

    variant: str
    fold: int | None
    features: list[str]
    without: str | None
    n_train: int
    gap: int
    n_test: int
    c: float


@dataclass
class _FitResult:
    """One result of ``fit_requested``, for the request on the table's ``row``."""

    row: int
    variant: str
    fold: int | None
    target: str
    n_samples: int
    intercept: float | None = None
    terms: list[tuple] | None = None
    auc: float | None = None
    reason: str | None = "no_training_rows"
    test_rows: Sequence[int] = ()
    labels: Sequence[float] = ()
    chances: Sequence[float] = ()


def _run_fit_requests(
    table: pa.Table,
    bounds: np.ndarray,
    features: list[str],
    targets: list[str],
    time: str | None,
) -> GroupResult:
    columns = {name: table[name].to_numpy() for name in (*features, *targets)}
    is_asking = table["_requests"].is_valid().to_numpy()
    fits: list[_FitResult] = []
    for first, stop in pairwise(bounds):
        last_solutions: dict[tuple, np.ndarray] = {}
        for row in first + np.flatnonzero(is_asking[first:stop]):
            for fields in table["_requests"][row].as_py():
                request = _FitRequest(**fields)
                gaps = [
                    np.isnan(columns[c][first:stop])
                    for c in (*request.features, *targets)
                ]
                usable = first + np.flatnonzero(~np.any(gaps, axis=0))
                fits += _fit_targets(
                    columns, usable, row, request, targets, last_solutions
                )

    result = {
        c: pa.array([getattr(fit, c) for fit in fits], t) for c, t in _FIT_TYPES.items()
    }
    if time is not None:
        result["predictions"] = _build_prediction_lists(
            fits, table[time].combine_chunks(), time
        )
    return np.array([fit.row for fit in fits], dtype=int), result


def _fit_targets(
    columns: Mapping[str, np.ndarray],
    usable: np.ndarray,
    row: int,
    request: _FitRequest,
    targets: list[str],
    last_solutions: dict[tuple, np.ndarray],
) -> list[_FitResult]:
    names = [name for name in request.features if name != request.without]
    train = usable[: max(request.n_train, 0)]
    test = usable[request.n_train + request.gap :][: request.n_test]
    fits = [
        _FitResult(row, request.variant, request.fold, target, len(train))
        for target in targets
    ]
    if not len(train):
        return fits

    x = np.stack([columns[name][train] for name in names])
    mean, scale = compute_mean_and_scale(x)
    design = np.vstack([np.ones(len(train)), (x - mean) / scale])
    unseen = (np.stack([columns[name][test] for name in names]) - mean) / scale

    for fit in fits:
        labels = columns[fit.target]
        has_one_class = any(
            np.ptp(labels[part]) == 0 for part in (train, test) if len(part)
        )
        if has_one_class or not np.isfinite(design).all():
            fit.reason = "one_class" if has_one_class else "overflow"
            continue
        # The previous, shorter fit of the same model is a close first guess.
        model = (request.variant, fit.target, *names)
        solution = solve_logistic(
            design, labels[train], request.c, last_solutions.get(model)
        )
        if solution is None:
            fit.reason = "not_converged"
            continue
        fit.reason, last_solutions[model] = None, solution
        fit.intercept, weights = solution[0], solution[1:]
        fit.terms = list(zip(names, zip(mean[:, 0], scale[:, 0], weights)))
        if len(test):
            fit.test_rows, fit.labels = test, labels[test]
            # Summed feature by feature, so that equal rows tie exactly.
            fit.chances = _sigmoid(
                fit.intercept + (weights[:, None] * unseen).sum(axis=0)
            )
            fit.auc = compute_auc(fit.chances, fit.labels)
    return fits


def _build_prediction_lists(
    fits: list[_FitResult], times: pa.Array, time: str
) -> pa.Array:
    rows, labels, chances = (
        np.concatenate([[], *(getattr(fit, name) for fit in fits)])
        for name in ("test_rows", "labels", "chances")
    )
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *(len(fit.labels) for fit in fits)]), pa.int32()),
        pa.StructArray.from_arrays(
            [times.take(rows.astype(int)), labels, chances],
            [time, "label", "probability"],
        ),
    )


def compute_mean_and_scale(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean and scale of each row of ``x``, as columns; the scale of a constant row is 1."""
    # Measured from the first value, a constant feature has no rounding error to mistake for spread.
    shifted = x - x[:, :1]
    scale = shifted.std(axis=1, keepdims=True)
    return x[:, :1] + shifted.mean(axis=1, keepdims=True), np.where(
        scale < MIN_SCALE, 1.0, scale
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def solve_logistic(
    design: np.ndarray, labels: np.ndarray, c: float, start: np.ndarray | None = None
) -> np.ndarray | None:
    """Newton's method on a design with one row per term, the unpenalised row of ones first.

    Gives None if ``MAX_NEWTON_STEPS`` do not reach the optimum.
    """
    penalty = np.r_[0.0, np.full(len(design) - 1, 1 / c)]
    weights = np.zeros(len(design)) if start is None else start

    def loss(at: np.ndarray) -> float:
        log_odds = at @ design
        return np.logaddexp(0, log_odds).sum() - labels @ log_odds + penalty @ at**2 / 2

    for _ in range(MAX_NEWTON_STEPS):
        chances = _sigmoid(weights @ design)
        curvature = (design * np.maximum(chances * (1 - chances), 1e-12)) @ design.T
        gradient = design @ (chances - labels) + penalty * weights
        step = np.linalg.solve(curvature + np.diag(penalty), gradient)
        # A step that moves no row's log-odds by more than 1 cannot overshoot.
        while np.abs(step @ design).max() > 1 and loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return weights
    return None


def solve_logistic_batch(
    shared: np.ndarray, own: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """``solve_logistic`` for many models whose designs differ only in their last term.

    Model ``i`` has the design ``shared`` and ``own[i]``, and the boolean ``labels[i]``. Gives one
    row of weights for each, all NaN if it does not converge. Most of the way is gone in single
    precision; the last steps and the test of convergence are in double precision.
    """
    zeros = np.zeros((len(own), len(shared) + 1))
    rough = _run_newton_batch(shared, own, labels, c, zeros, np.float32, 1e-3)
    return _run_newton_batch(
        shared, own, labels, c, np.nan_to_num(rough), np.float64, 1e-6
    )


def _run_newton_batch(
    shared: np.ndarray,
    own: np.ndarray,
    labels: np.ndarray,
    c: float,
    weights: np.ndarray,
    precision: type,
    tolerance: float,
) -> np.ndarray:
    shared, own, labels = (
        np.ascontiguousarray(x, precision) for x in (shared, own, labels)
    )
    first, second = np.triu_indices(len(shared))
    products = (shared[first] * shared[second]).T
    penalty = np.r_[0.0, np.full(len(shared), 1 / c)]
    largest = np.log(np.finfo(precision).max) / 2

    def log_odds_at(at: np.ndarray, feature: np.ndarray) -> np.ndarray:
        at = at.astype(precision)
        log_odds = at[:, :-1] @ shared
        log_odds += at[:, -1:] * feature
        return log_odds

    def sums_by_term(values: np.ndarray) -> np.ndarray:
        return np.column_stack([values @ shared.T, np.vecdot(values, own)])

    def loss(at: np.ndarray, some: np.ndarray) -> np.ndarray:
        log_odds = log_odds_at(at, own[some])
        losses = np.log(1 + np.exp(-np.abs(log_odds))) + np.maximum(log_odds, 0)
        return (losses - labels[some] * log_odds).sum(axis=1) + at**2 @ penalty / 2

    def slope_at(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chances = log_odds_at(-at, own)
        np.exp(np.clip(chances, -largest, largest, out=chances), out=chances)
        chances += 1
        np.divide(1, chances, out=chances)
        return chances, sums_by_term(chances - labels) + penalty * at

    solved = np.full(weights.shape, np.nan)
    unsolved = np.arange(len(weights))
    step = np.zeros(weights.shape)
    for _ in range(MAX_NEWTON_STEPS):
        if not len(unsolved):
            break
        chances, gradient = slope_at(weights - step)
        # The loss is convex, so only a long step that ends uphill can have raised it.
        uphill = np.flatnonzero(np.vecdot(gradient, step) < 0)
        is_halved = False
        while len(
            uphill := uphill[
                np.abs(log_odds_at(step[uphill], own[uphill])).max(axis=1) > 1
            ]
        ):
            uphill = uphill[
                loss((weights - step)[uphill], uphill) > loss(weights[uphill], uphill)
            ]
            step[uphill] /= 2
            is_halved |= len(uphill) > 0
        weights = weights - step
        if is_halved:
            chances, gradient = slope_at(weights)

        variances = 1 - chances
        variances *= chances
        variances += 1e-12
        curvature = np.empty((*weights.shape, weights.shape[1]))
        curvature[:, first, second] = curvature[:, second, first] = variances @ products
        variances *= own
        curvature[:, -1] = curvature[:, :, -1] = sums_by_term(variances)
        step = np.linalg.solve(curvature + np.diag(penalty), gradient[..., None])[
            ..., 0
        ]
        if (is_done := np.abs(step).max(axis=1) < tolerance).any():
            solved[unsolved[is_done]] = (weights - step)[is_done]
            state = (unsolved, weights, step, own, labels)
            unsolved, weights, step, own, labels = (x[~is_done] for x in state)
    return solved


def compute_auc_batch(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """``auc_of`` for each row of ``scores`` and ``labels``."""
    n_rows = labels.shape[1]
    n_positive = labels.sum(axis=1)
    places = np.take_along_axis(labels, scores.argsort(axis=1), axis=1) @ np.arange(
        float(n_rows)
    )
    aucs = (places - n_positive * (n_positive - 1) / 2) / (
        n_positive * (n_rows - n_positive)
    )
    for tied in np.flatnonzero((np.diff(np.sort(scores, axis=1)) == 0).any(axis=1)):
        aucs[tied] = compute_auc(scores[tied], labels[tied])
    return aucs


def compute_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """The area under the ROC curve for labels of both classes, ties counting one half."""
    positive = scores[labels == 1]
    negative = np.sort(scores[labels == 0])
    wins = (
        sum(
            np.searchsorted(negative, positive, side).sum()
            for side in ("left", "right")
        )
        / 2
    )
    return wins / (len(positive) * len(negative))
