"""As-of k-nearest-neighbour search for low-dimensional data.

Points are indexed in a hierarchy of grids, each with twice the resolution of the previous one. For
each query, the search finds the finest enclosing cell with ``k`` points at or before its cutoff.
The distance to the k-th nearest of those is an upper bound on the search radius, so one join on the
cells within that radius finds the exact neighbours. Cost scales with local density rather than
table size, and skewed cells are salted. Each point belongs to one cell per level, but is shuffled
only for cells that a query probes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from emberline.functions.arithmetic import squared_distance
from emberline.functions.text import sql_literal
from emberline.operators.relational import (
    aggregate,
    with_columns,
    mark_candidates,
    top_rows,
)
from emberline.runtime import materialize, materialize_lookup

POINTS_PER_SALT = 2048

# Extra levels for dense regions, beyond the depth needed for uniformly distributed points.
_EXTRA_LEVELS = 4
# Padding added to each radius, in cell units, to absorb rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _GridHierarchy:
    """Nested grids over the points' bounding cube, with 2^level cells per axis at ``_level``."""

    corner: dict[str, float]
    side: float
    n_levels: int

    @property
    def levels(self) -> str:
        return f"explode(sequence(1, {self.n_levels}))"

    def in_cells(self, length: str) -> str:
        return f"(({length}) / {sql_literal(self.side)} * pow(2, _level))"

    def position(self, axis: str, prefix: str = "") -> str:
        return self.in_cells(f"{prefix}{axis} - {sql_literal(self.corner[axis])}")

    def index(self, position: str) -> str:
        """Return SQL for the cell index along one axis, clamped to the grid bounds."""
        return f"floor(least(greatest({position}, 0), pow(2, _level) - 1))"

    def cell(self, prefix: str = "") -> str:
        return _cell_key(
            [self.index(self.position(axis, prefix)) for axis in self.corner]
        )


def find_nearest_as_of(
    queries: DataFrame,
    points: DataFrame,
    coordinates: Sequence[str],
    owner: str,
    time: str,
    cutoff: str,
    k: int,
) -> DataFrame:
    """Find each query's ``k`` nearest points with ``time`` at or before its ``cutoff``.

    Both inputs must contain ``coordinates``; ``owner`` and ``time`` identify a point and break
    ties. Returns the query columns plus ``owner``, ``time``, ``distance`` and the 1-based rank
    ``place``.
    """
    # Keep at most k duplicates of a point, as no more can be selected, and deduplicate the queries.
    points = materialize(
        top_rows(points, [*coordinates, time], [owner], k).drop("place")
    )
    queries = materialize(
        with_columns(queries, _query=f"struct({', '.join([*coordinates, cutoff])})")
    )
    distinct_queries = queries.select("_query").distinct()

    grids = _build_grids(points, coordinates, k)
    point_cells = with_columns(
        with_columns(points, _level=grids.levels), _cell=grids.cell()
    ).drop("_level")

    def prefilter_points(probes: DataFrame) -> DataFrame:
        """Keep points that meet the cutoff of any probe of their cell, allowing false positives."""
        marked = mark_candidates(
            point_cells, probes, "_cell", _latest=f"max(_query.{cutoff})"
        )
        return marked.filter(f"_is_candidate AND {time} <= _latest").select(
            point_cells.columns
        )

    def find_nearest_in_cells(probes: DataFrame) -> DataFrame:
        """Find each query's ``k`` nearest eligible points within ``_radius`` in its probe cells."""
        candidates = prefilter_points(probes)
        salt_counts = aggregate(
            candidates, ["_cell"], _n_salts=f"ceil(count(*) / {POINTS_PER_SALT})"
        )
        skewed_cells = materialize_lookup(salt_counts.filter("_n_salts > 1"))
        candidates, probes = (
            df.join(skewed_cells, "_cell", "left") for df in (candidates, probes)
        )
        n_salts = "coalesce(_n_salts, 1)"
        candidates = with_columns(
            candidates, _salt=f"pmod(xxhash64({owner}, {time}), {n_salts})"
        )
        salted_probes = with_columns(
            probes, _salt=f"explode(sequence(0, {n_salts} - 1))"
        )
        pairs = candidates.join(salted_probes, ["_cell", "_salt"]).filter(
            f"{time} <= _query.{cutoff}"
        )
        squared_dist = squared_distance(
            coordinates, [f"_query.{name}" for name in coordinates]
        )
        within_radius = with_columns(pairs, distance=f"sqrt({squared_dist})").filter(
            "distance <= _radius"
        )
        distances = within_radius.select("_query", owner, time, "distance")
        return top_rows(distances, ["_query"], ["distance", owner, time], k)

    query_cells = with_columns(
        with_columns(distinct_queries, _level=grids.levels), _cell=grids.cell("_query.")
    )
    earliest_points = top_rows(
        prefilter_points(query_cells).select("_cell", time), ["_cell"], [time], k
    )
    kth_point_times = earliest_points.filter(f"place = {k}").selectExpr(
        "_cell", f"{time} AS _filled_at"
    )
    eligible_cells = query_cells.join(kth_point_times, "_cell").filter(
        f"_filled_at <= _query.{cutoff}"
    )
    finest_cells = materialize(
        aggregate(eligible_cells, ["_query"], _cell="max_by(_cell, _level)")
    )
    initial_neighbours = find_nearest_in_cells(
        with_columns(finest_cells, _radius=sql_literal(math.inf))
    )
    radii = aggregate(initial_neighbours, ["_query"], _radius="max(distance)")
    # Queries with no eligible cell fall back to searching every cell of the coarsest grid.
    query_radii = with_columns(
        distinct_queries.join(radii, "_query", "left"),
        _radius=f"coalesce(_radius, {sql_literal(math.inf)})",
    )
    probes = _find_cells_in_radius(materialize(query_radii), grids)
    return queries.join(find_nearest_in_cells(probes), "_query").drop("_query")


def _cell_key(indexes: Sequence[str]) -> str:
    return f"xxhash64(_level, {', '.join(indexes)})"


def _build_grids(
    points: DataFrame, coordinates: Sequence[str], k: int
) -> _GridHierarchy:
    side = f"array_max(array({', '.join(f'double(max({c}) - min({c}))' for c in coordinates)}))"
    min_exprs = (f"coalesce(double(min({name})), 0D)" for name in coordinates)
    n_points, side, *corner = points.selectExpr("count(*)", side, *min_exprs).first()
    n_levels = (
        math.ceil(math.log2(max(n_points / k, 1)) / len(coordinates)) + _EXTRA_LEVELS
    )
    return _GridHierarchy(
        dict(zip(coordinates, corner, strict=True)), side or 1.0, n_levels
    )


def _find_cells_in_radius(query_radii: DataFrame, grids: _GridHierarchy) -> DataFrame:
    """Find cells within each query's ``_radius``, using the finest cells at least that wide."""
    level_expr = f"log2({sql_literal(grids.side)}) - log2(least(_radius, {sql_literal(grids.side / 2)}))"
    probes = with_columns(
        query_radii,
        _level=f"int(greatest(least(floor({level_expr}), {grids.n_levels}), 1))",
    )
    probes = with_columns(
        probes,
        _reach=f"{grids.in_cells('_radius')} + {sql_literal(_TOLERANCE)}",
        _gap="0D",
    )
    indexes = [f"_index_{axis}" for axis in grids.corner]
    for axis, index in zip(grids.corner, indexes, strict=True):
        position = grids.position(axis, "_query.")
        index_range = f"sequence({grids.index(f'{position} - _reach')}, {grids.index(f'{position} + _reach')})"
        axis_distance = f"greatest({index} - {position}, {position} - {index} - 1, 0)"
        probes = with_columns(probes, **{index: f"explode({index_range})"})
        probes = with_columns(probes, _gap=f"_gap + pow({axis_distance}, 2)").filter(
            "_gap <= pow(_reach, 2)"
        )
    return probes.selectExpr("_query", "_radius", f"{_cell_key(indexes)} AS _cell")
