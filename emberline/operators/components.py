"""Connected components using alternating large-star and small-star contractions.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest path, and the edge count never increases. Arbitrarily
skewed node degrees are supported.
"""

from pyspark.sql import DataFrame

from emberline.operators.relational import aggregate, with_columns
from emberline.runtime import materialize, get_shuffle_partitions


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(node, other)`` to its component's minimum node, ``root``.

    Root nodes are omitted from the result.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        symmetric_edges = edges.unionByName(
            edges.selectExpr("other AS node", "node AS other")
        )
        large_star = _with_min_neighbour(symmetric_edges).filter("other > node")
        edges = _canonicalize_edges(
            large_star.selectExpr("other AS node", "low AS other")
        )

        small_star = _with_min_neighbour(edges).selectExpr(
            "CASE WHEN other = low THEN node ELSE other END AS node", "low AS other"
        )
        edges = materialize(_canonicalize_edges(small_star))
    return edges.withColumnRenamed("other", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``low``, the minimum of each edge's ``node`` and all of its neighbours in ``other``.

    Contraction attaches a whole component to its root, so each node's edges are salted across all
    tasks to avoid skew. Only the partial minima, one per salt in use, are combined per node.
    """
    salted = with_columns(
        edges,
        salt=f"pmod(xxhash64(other), {get_shuffle_partitions(edges.sparkSession)})",
    )
    minima = aggregate(salted, ["node", "salt"], low="min(least(node, other))")
    return salted.join(
        with_columns(minima, low="min(low) OVER (PARTITION BY node)"), ["node", "salt"]
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = ("greatest(node, other) AS node", "least(node, other) AS other")
    return edges.filter("node != other").selectExpr(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_greater)"
    )
    degrees = aggregate(
        endpoints, ["node"], is_link="count(*) > 1 AND bool_or(is_greater)"
    )
    return degrees.filter("is_link").isEmpty()
