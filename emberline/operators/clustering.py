"""K-means clustering that is deterministic for a given input and seed, however it is partitioned."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from emberline.functions.arithmetic import squared_distance
from emberline.functions.text import sql_literals
from emberline.operators.relational import aggregate, with_columns
from emberline.runtime import ConvergenceError, materialize

RESTARTS = 12
MAX_PASSES = 500


def k_means(
    points: DataFrame,
    id_cols: Sequence[str],
    feature_cols: Sequence[str],
    k: int,
    number_by: str,
    seed: int = 0,
    tolerance: float = 0.45,
) -> DataFrame:
    """Add each point's ``cluster_no`` and its ``distance`` from that cluster's mean.

    All restarts share one aggregation over the points per iteration, and only cluster summaries
    are collected to the driver. Each restart initializes its centroids with k-means++, then updates
    them until every cluster mean is within ``tolerance`` of its centroid. No other mean is then
    closer to a point than its own by more than twice ``tolerance``. The restart with the lowest sum
    of squared errors is selected. Clusters are numbered in order of their mean ``number_by`` value.
    Raises ``ConvergenceError`` if any restart has not converged after ``MAX_PASSES`` iterations.
    """
    points = materialize(
        with_columns(points, _lot=f"xxhash64({seed}, {', '.join(id_cols)})")
    )
    point_expr = f"array({', '.join(feature_cols)})"
    seed_points = (
        f"min_by({point_expr}, xxhash64(_lot, {restart}))"
        for restart in range(RESTARTS)
    )
    seed_points = points.selectExpr(*seed_points).first()
    if seed_points[0] is None:
        return with_columns(
            points.drop("_lot"), cluster_no="int(NULL)", distance="double(NULL)"
        )

    active_runs = {
        restart: np.array([point]) for restart, point in enumerate(seed_points)
    }
    converged_runs = []
    for iteration in range(MAX_PASSES):
        for restart, clusters in _compute_cluster_stats(
            points, feature_cols, number_by, active_runs, iteration
        ).items():
            centroids = active_runs.pop(restart)[
                [cluster.cluster for cluster in clusters]
            ]
            sizes = np.array([cluster.n for cluster in clusters])
            means = np.array([cluster.sums for cluster in clusters]) / sizes[:, None]
            shifts = np.linalg.norm(means[:, :-1] - centroids, axis=1)
            sample_key, sampled_point = min(cluster.draw for cluster in clusters)
            if len(centroids) < k and np.isfinite(sample_key):
                active_runs[restart] = np.vstack([centroids, sampled_point])
            elif shifts.max() > tolerance:
                active_runs[restart] = means[:, :-1]
            else:
                sse = sum(cluster.error for cluster in clusters) - sizes @ shifts**2
                converged_runs.append((np.float32(sse), restart, centroids, means))
        if not active_runs:
            return _assign_clusters(
                points.drop("_lot"), feature_cols, *min(converged_runs)[2:]
            )
    raise ConvergenceError(
        f"{len(active_runs)} restarts of k-means still move after {MAX_PASSES} passes."
    )


def _compute_cluster_stats(
    points: DataFrame,
    feature_cols: Sequence[str],
    number_by: str,
    active_runs: Mapping[int, np.ndarray],
    iteration: int,
) -> dict[int, list[Row]]:
    """Compute ``n``, ``sums``, ``error`` and ``draw`` for each restart's non-empty clusters.

    Each point gets an exponentially distributed sampling key whose rate is its squared distance
    from its centroid. Taking the smallest key (``draw``) therefore samples a point with probability
    proportional to that squared distance, as k-means++ requires.
    """
    active_runs, sum_cols = dict(active_runs), [*feature_cols, number_by]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, uniforms = (
                c.flatten().to_numpy().reshape(len(batch), -1) for c in batch.columns
            )
            rows = []
            for run_idx, (restart, centroids) in enumerate(active_runs.items()):
                sq_dists = sum(
                    (values[:, [i]] - centroids[:, i]) ** 2
                    for i in range(len(feature_cols))
                )
                labels = sq_dists.argmin(axis=1)
                errors = sq_dists.min(axis=1)
                with np.errstate(divide="ignore", over="ignore"):
                    sample_keys = -np.log(uniforms[:, run_idx]) / errors
                for cluster in np.unique(labels):
                    members = np.flatnonzero(labels == cluster)
                    sample_idx = members[sample_keys[members].argmin()]
                    totals = (
                        len(members),
                        errors[members].sum(),
                        values[members].sum(axis=0),
                    )
                    rows.append(
                        (
                            restart,
                            cluster,
                            *totals,
                            sample_keys[sample_idx],
                            values[sample_idx, :-1],
                        )
                    )
            yield pa.record_batch(list(map(list, zip(*rows))), names=list(schema))

    schema = {"restart": "long", "cluster": "long", "n": "long", "error": "double"}
    schema |= {"sums": "array<double>", "wait": "double", "point": "array<double>"}
    uniform_exprs = (
        f"(pmod(xxhash64(_lot, {run}, {iteration}), {2**52}) + 0.5D) / {2**52}"
        for run in active_runs
    )
    partial_stats = points.selectExpr(
        f"array({', '.join(f'double({name})' for name in sum_cols)}) AS values",
        f"array({', '.join(uniform_exprs)}) AS luck",
    ).mapInArrow(aggregate_batches, ", ".join(map(" ".join, schema.items())))
    totals = aggregate(
        partial_stats,
        ["restart", "cluster"],
        n="sum(n)",
        error="sum(error)",
        sums=f"array({', '.join(f'sum(sums[{i}])' for i in range(len(sum_cols)))})",
        draw="min(struct(wait, point))",
    )
    clusters = defaultdict(list)
    for row in sorted(totals.collect()):
        clusters[row.restart].append(row)
    return clusters


def _squared_distances(feature_cols: Sequence[str], centroids: np.ndarray) -> str:
    exprs = (
        squared_distance(feature_cols, [sql_literals([x]) for x in centroid])
        for centroid in centroids
    )
    return f"array({', '.join(exprs)})"


def _assign_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: np.ndarray,
    means: np.ndarray,
) -> DataFrame:
    """Assign points to their nearest centroid; number clusters by the last column of ``means``."""
    nearest_idx = "array_position(_gaps, array_min(_gaps)) - 1"
    cluster_numbers = np.argsort(np.argsort(means[:, -1])).tolist()
    return with_columns(
        points, _gaps=_squared_distances(feature_cols, centroids)
    ).selectExpr(
        *points.columns,
        f"array({sql_literals(cluster_numbers)})[{nearest_idx}] AS cluster_no",
        f"sqrt({_squared_distances(feature_cols, means[:, :-1])}[{nearest_idx}]) AS distance",
    )
