"""Pooled models fitted across all keys, without collecting training rows to the driver."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberline.functions.text import sql_literal
from emberline.operators.logistic import MODEL_COLUMNS, safe_scale
from emberline.operators.relational import create_local_table
from emberline.runtime import ConvergenceError, run_concurrently

MAX_ITERATIONS = 1000


def fit_pooled_logistic(
    df: DataFrame, features: Sequence[str], targets: Sequence[str], c: float
) -> DataFrame:
    """Fit an MLlib logistic regression on complete rows for each target that has both classes.

    ``df`` is scanned several times, so it should be materialized or cheap to compute. Raises
    ``ConvergenceError`` if a fit reaches ``MAX_ITERATIONS``.
    """
    spark = df.sparkSession
    train_df = df.select(*features, *targets).dropna()
    stats = train_df.selectExpr(
        "count(*) AS n",
        f"array({', '.join(f'avg({name})' for name in features)}) AS means",
        f"array({', '.join(safe_scale(f'stddev_pop({name})') for name in features)}) AS scales",
        *(f"min({target}) < max({target}) AS {target}" for target in targets),
    ).first()
    scaling = list(zip(features, stats.means, stats.scales, strict=True))

    def fit_target(target: str) -> tuple:
        scaled_exprs = (
            f"({x} - {sql_literal(mean)}) / {sql_literal(scale)}"
            for x, mean, scale in scaling
        )
        feature_vector = array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
        # MLlib averages the loss and scales by the sample stddev by default; this undoes both.
        model = LogisticRegression(
            labelCol=target,
            regParam=1 / (c * stats.n),
            standardization=False,
            tol=1e-14,
            maxIter=MAX_ITERATIONS,
        ).fit(train_df.select(target, feature_vector.alias("features")))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"The {target} model still moves after {MAX_ITERATIONS} iterations."
            )
        terms = [
            (name, (mean, scale, float(weight)))
            for (name, mean, scale), weight in zip(
                scaling, model.coefficients.toArray()
            )
        ]
        return target, stats.n, model.intercept, terms

    models = run_concurrently(
        spark, *(partial(fit_target, target) for target in targets if stats[target])
    )
    return create_local_table(spark, models, MODEL_COLUMNS)


def fit_convex_weights(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Fit least squares with an intercept and non-negative weights that sum to 1.

    Returns ``part``, ``weight``, ``mean_squared_error`` and ``n_samples``, or no rows for empty
    input. The error depends only on the covariance matrix, so a single aggregation is enough.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n_samples, *moments = df.selectExpr(
        "count(*)", *(f"covar_pop({columns[i]}, {columns[j]})" for i, j in index_pairs)
    ).first()
    weight_rows = []
    if n_samples:
        covariance = np.zeros((len(columns), len(columns)))
        for (i, j), moment in zip(index_pairs, moments, strict=True):
            covariance[i, j] = covariance[j, i] = moment
        mse, weights = _solve_simplex_least_squares(covariance)
        weight_rows = [
            (feature, weight, mse, n_samples)
            for feature, weight in zip(features, weights)
        ]
    schema = "part string, weight double, mean_squared_error double, n_samples bigint"
    return create_local_table(df.sparkSession, weight_rows, schema)


def _solve_simplex_least_squares(covariance: np.ndarray) -> tuple[float, list[float]]:
    """Solve a linear system per feature subset; return the lowest feasible MSE and its weights."""
    n_features = len(covariance) - 1
    candidates = []
    for size in range(1, n_features + 1):
        for subset in map(list, combinations(range(n_features), size)):
            kkt_matrix = np.pad(
                covariance[np.ix_(subset, subset)], (0, 1), constant_values=1.0
            )
            kkt_matrix[-1, -1] = 0.0
            solution = np.linalg.lstsq(kkt_matrix, np.r_[covariance[subset, -1], 1.0])[
                0
            ][:-1]
            if (solution >= 0).all():
                weights = np.zeros(n_features)
                weights[subset] = solution / solution.sum()
                residual = np.r_[-weights, 1.0]
                candidates.append(
                    (max(residual @ covariance @ residual, 0.0), weights.tolist())
                )
    return min(candidates)
