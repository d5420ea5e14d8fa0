"""Test that splitting a long series into blocks does not change its results."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberline.functions.windows import SeriesWindow
from emberline.operators.groups import _rebatch_by_group
from emberline.operators.percentiles import (
    _compute_expanding_ranks,
    expanding_percentile,
)
from emberline.operators.splitting import split_by_length
from emberline.plans import feed
from emberline.queries import indicators
from emberline.sources.archive import read_table
from tests import made_up
from tests.brute_force import CHECKS
from tests.support import rows_of, write_archive

START_TIME = datetime(2024, 3, 1)


def make_hot_key_messages():
    """Build a trend with nulls and a constant in every third row, plus a heavily revised observation."""
    values = [
        None if i % 50 > 44 else 95.0 if i % 3 == 0 else 80 + i / 40
        for i in range(1500)
    ]
    values[:90] = values[700:790] = [None] * 90
    series = [
        made_up.make_message(
            10_000 + i, 9, "SP500", START_TIME + timedelta(microseconds=i), value
        )
        for i, value in enumerate(values)
    ]
    revisions = [
        made_up.make_message(
            20_000 + i, 9, "DGS2", START_TIME, i // 70 or None, timedelta(hours=9 * i)
        )
        for i in range(200)
    ]
    return [*series, *revisions, *[series[100]] * 500]


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("long"),
        observations=[*made_up.observations(), *make_hot_key_messages()],
        monthly_panel=made_up.monthly_panel(),
    )


def test_approx_percentile_error_is_within_one_point(spark, archive, as_on_a_cluster):
    actual = indicators.approx_expanding_percentile(spark, archive).toArrow()
    CHECKS["approx_expanding_percentile"](actual, archive)


def test_approx_percentiles_are_independent_of_splitting_and_other_series(
    spark, configure
):
    # With max_error=10, a block holds 945 values. The data includes drift, duplicates and nulls.
    value_expr = (
        "if(id % 50 = 0, NULL, greatest(round(sin(id) + id / 4000, 2), 0.3D)) AS x"
    )
    df = spark.range(9000).selectExpr("int(id < 6000) AS key", "id AS time", value_expr)

    def compute_percentiles(input_df, max_series_rows, max_error):
        configure("spark.emberline.maxSeriesRows", max_series_rows)
        series = split_by_length(input_df, SeriesWindow(("key",), "time")).split()
        result_df = expanding_percentile(series, "x", max_error=max_error).filter(
            "key = 1"
        )
        return result_df.toArrow().sort_by("time")["percentile"].to_numpy()

    split = compute_percentiles(df, 2000, 10)
    isolated = compute_percentiles(df.filter("key = 1"), 100_000, 10)
    exact = compute_percentiles(df, 100_000, 0)
    assert np.array_equal(split, isolated, equal_nan=True)
    assert 0 < np.nanmax(np.abs(split - exact)) <= 10


def test_only_hot_key_series_is_split(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id AS time"
    )
    series = split_by_length(df, SeriesWindow(("key",), "time")).split()
    assert series.n_long == 1 and series.block_rows < 10_000
    assert series.long.filter("key = -1 AND _position = time / 3").count() == 200_000
    assert series.short.count() == 400_000


def test_duplicates_do_not_change_coverage_estimate(spark):
    messages_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id AS market_id",
        "'X' series_id",
        "TIMESTAMP_NTZ '2024-01-02' observed_at",
        "1D obs_value",
    )
    duplicated_df = messages_df.union(messages_df).repartition(3)
    expected, actual = (
        rows_of(feed.estimate_coverage(df).drop("n_rows"))
        for df in (messages_df, duplicated_df)
    )
    assert expected == actual


VALUES = st.one_of(st.none(), st.sampled_from([-np.inf, -0.0, 0.0, 1.0, 2.5, np.inf]))


@given(st.lists(st.lists(VALUES, min_size=1, max_size=12), min_size=1, max_size=4))
def test_expanding_ranks_are_per_series_without_lookahead(groups):
    expected = []
    for group in groups:
        for i, x in enumerate(group):
            history = [y for y in group[: i + 1] if y is not None]
            rank = (
                None
                if x is None
                else sum(y < x for y in history) + (history.count(x) + 1) / 2
            )
            expected.append(rank)
    table = pa.table(
        {"x": pa.array([x for group in groups for x in group], pa.float64())}
    )
    _, columns = _compute_expanding_ranks(
        table, np.cumsum([0, *map(len, groups)]), {"rank": "x"}
    )
    assert columns["rank"].to_pylist() == expected


@given(st.lists(st.integers(0, 4), min_size=1, max_size=30), st.integers(1, 7))
def test_groups_are_not_split_across_batches(keys, batch_size):
    table = pa.table(
        {"key": pa.array([key or None for key in sorted(keys)], pa.int64())}
    )
    batches = [
        t["key"].to_pylist()
        for t in _rebatch_by_group(table.to_batches(batch_size), ["key"])
    ]
    assert [key for batch in batches for key in batch] == table["key"].to_pylist()
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))
