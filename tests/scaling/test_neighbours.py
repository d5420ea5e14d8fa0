import numpy as np
import pandas as pd
import pyarrow as pa

from emberline.operators import neighbours
from tests.scaling.support import spy_on_partition_sizes
from tests.support import rows_of


def test_points_far_from_every_query_are_ranked_only_once(spark, monkeypatch):
    coordinates = np.random.default_rng(6).random((4000, 2))
    points = pd.DataFrame(coordinates, columns=["a", "b"]).assign(
        owner=range(4000), day=0
    )
    queries = pd.DataFrame({"a": [0.1], "b": [0.1], "cutoff": [0]})
    sizes = spy_on_partition_sizes(monkeypatch, neighbours, "top_rows")
    input_dfs = map(spark.createDataFrame, map(pa.table, (queries, points)))
    neighbours_df = neighbours.find_nearest_as_of(
        *input_dfs, ["a", "b"], "owner", "day", "cutoff", k=5
    )
    expected_ids = np.linalg.norm(coordinates - 0.1, axis=1).argsort()[:5]
    assert rows_of(neighbours_df, "place", "owner") == list(enumerate(expected_ids, 1))
    assert sum(sizes) < 1.5 * len(points)
