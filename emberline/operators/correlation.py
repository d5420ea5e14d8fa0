"""Group highly correlated series without materializing a row per pair.

Two series are compared on their overlapping dates, which cannot be indexed in advance, so an exact
result requires comparing every pair in a family. This is done with matrix products on bounded-size
tiles distributed across the cluster. Each tile emits one row per linked series, with its degree and
the minimum key of its connected component within the tile. Pairwise results are never shuffled.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from emberline.functions.windows import SeriesWindow
from emberline.operators.components import connected_components
from emberline.operators.groups import GroupResult, map_groups
from emberline.operators.relational import aggregate, with_columns
from emberline.runtime import materialize

TILE_MEMBERS = 1024
MIN_VARIANCE = 1e-10


def find_correlated_groups(
    df: DataFrame,
    window: SeriesWindow,
    value: str,
    families: DataFrame,
    min_overlap: int,
    min_correlation: float,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Return ``group_id`` (the group's minimum key), ``group_size`` and ``n_links`` per series.

    Each series has a single integer key, which ``families`` maps to a ``family``. Two series in the
    same family are linked if they share at least ``min_overlap`` dates and their Pearson correlation
    on those dates is at least ``min_correlation``. ``n_links`` counts a series' direct links. Groups
    are the connected components; an unlinked series forms its own group.
    """
    (key,) = window.keys
    points_expr = f"collect_list(struct({window.time} AS time, {value} AS value))"
    series = materialize(
        aggregate(df, [key], points=points_expr).join(families, key, "left")
    )
    tiles = _assign_tiles(
        series.filter(f"family IS NOT NULL AND size(points) >= {min_overlap}"),
        key,
        tile_members,
    )

    def find_links(table: pa.Table, bounds: np.ndarray) -> GroupResult:
        keys = table[key].to_numpy()
        sides = table["half"].to_numpy()
        degrees = np.zeros(len(keys), dtype=int)
        roots = keys.copy()
        for start, stop in pairwise(bounds):
            left = sides[start:stop] <= 0
            right = sides[start:stop] >= 0
            correlations = _pairwise_correlations(
                table["points"][start:stop], left, right, min_overlap
            )
            adjacency = np.zeros((stop - start, stop - start), dtype=bool)
            adjacency[np.ix_(left, right)] = correlations >= min_correlation
            adjacency |= adjacency.T
            np.fill_diagonal(adjacency, False)
            degrees[start:stop] = adjacency.sum(axis=1)
            roots[start:stop] = keys[start + _find_component_roots(adjacency)]
        indices = np.flatnonzero(degrees)
        return indices, {
            "n_links": pa.array(degrees[indices]),
            "other": pa.array(roots[indices]),
        }

    tile_window = SeriesWindow(("family", "low", "high"), key)
    schema = f"n_links bigint, other {dict(df.dtypes)[key]}"
    links = materialize(
        map_groups(tiles, tile_window, find_links, schema, keep=[key], is_costly=True)
    )

    roots = connected_components(links.selectExpr(f"{key} AS node", "other"))
    members = (
        series.select(key)
        .join(aggregate(links, [key], n_links="sum(n_links)"), key, "left")
        .join(roots.withColumnRenamed("node", key), key, "left")
        .selectExpr(
            key, f"coalesce(root, {key}) AS group_id", "coalesce(n_links, 0) AS n_links"
        )
    )
    sizes = aggregate(
        roots.withColumnRenamed("root", "group_id"), ["group_id"], _n="count(*)"
    )
    return members.join(sizes, "group_id", "left").selectExpr(
        key, "group_id", "coalesce(_n, 0) + 1 AS group_size", "n_links"
    )


def _assign_tiles(series: DataFrame, key: str, tile_members: int) -> DataFrame:
    """Hash each family's series into buckets and replicate each bucket to all of its tiles.

    A tile is a pair of buckets. ``half`` is 0 when a bucket is paired with itself, and otherwise
    identifies which of the two buckets the series belongs to.
    """
    bucket_counts = aggregate(
        series, ["family"], n_strips=f"ceil(count(*) / {tile_members})"
    )
    bucketed = with_columns(
        series.join(bucket_counts, "family"), strip=f"pmod(xxhash64({key}), n_strips)"
    )
    return with_columns(
        bucketed, partner="explode(sequence(0, n_strips - 1))"
    ).selectExpr(
        "family",
        "least(strip, partner) AS low",
        "greatest(strip, partner) AS high",
        "int(sign(strip - partner)) AS half",
        key,
        "points",
    )


def _pairwise_correlations(
    series: pa.ChunkedArray, left: np.ndarray, right: np.ndarray, min_overlap: int
) -> np.ndarray:
    """Correlate each ``left`` series with each ``right`` series over their overlapping dates.

    The result is NaN if a pair shares fewer than ``min_overlap`` dates, or if either series is
    constant on those dates.
    """
    points = pc.list_flatten(series)
    row_idx = pc.list_parent_indices(series).to_numpy()
    values = pc.struct_field(points, "value").to_numpy()
    dates, date_idx = np.unique(
        pc.struct_field(points, "time").to_numpy(), return_inverse=True
    )
    observed, x = np.zeros((2, len(series), len(dates)))
    observed[row_idx, date_idx] = 1
    x[row_idx, date_idx] = (
        values - (np.bincount(row_idx, values) / np.bincount(row_idx))[row_idx]
    )

    overlap = observed[left] @ observed[right].T
    overlap[overlap < min_overlap] = np.nan

    def mean_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a[left] @ b[right].T / overlap

    left_mean = mean_product(x, observed)
    right_mean = mean_product(observed, x)
    left_variance = mean_product(x**2, observed) - left_mean**2
    right_variance = mean_product(observed, x**2) - right_mean**2
    left_variance[np.fmin(left_variance, right_variance) < MIN_VARIANCE] = np.nan
    return (mean_product(x, x) - left_mean * right_mean) / np.sqrt(
        left_variance * right_variance
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
