"""Test DataFrame operators with generic keys and columns, independent of the market schema."""

import re
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from emberline.functions.labels import Bands
from emberline.functions.windows import SeriesWindow
from emberline.operators import panels
from emberline.operators.clustering import k_means
from emberline.operators.components import _with_min_neighbour, connected_components
from emberline.operators.correlation import find_correlated_groups
from emberline.operators.logistic import (
    compute_auc,
    build_fit_request,
    fit_requested_models,
    solve_logistic,
    compute_mean_and_scale,
)
from emberline.operators.neighbours import find_nearest_as_of
from emberline.operators.numbering import aggregate_with_median, roc_auc
from emberline.operators.pooled import fit_convex_weights, fit_pooled_logistic
from emberline.operators.relational import create_local_table
from emberline.operators.scoring import Pillar, ScoreSpec, composite_score
from emberline.runtime import ConvergenceError
from tests.brute_force.models import pairwise_auc
from tests.support import assert_same_rows, rows_of

TIMELINE = SeriesWindow(("sensor",), "day")
JAN = date(2024, 1, 31)
FEB = date(2024, 2, 29)
MAR = date(2024, 3, 31)


def series(spark, values_by_day):
    rows = [("a", day, value) for day, value in values_by_day.items()]
    return create_local_table(spark, rows, "sensor string, day date, x double")


def test_resampling_keeps_or_drops_empty_months(spark):
    df = series(
        spark,
        {date(2024, 1, 2): 1, date(2024, 1, 9): 2, JAN: None, date(2024, 3, 1): 3},
    )
    last_df = panels.resample_last(df, TIMELINE, ["x"])
    assert rows_of(last_df, "day", "x") == [(JAN, 2), (FEB, None), (MAR, 3)]
    mean_df = panels.resample_mean(df, TIMELINE, "x")
    assert rows_of(mean_df, "month_end", "mean_value") == [(JAN, 1.5), (MAR, 3)]


def test_join_spine_drops_side_values_with_unmatched_dates(spark):
    side_rows = [
        ("s", date(2023, 12, 31), 1),
        ("s", date(2024, 1, 15), 2),
        ("s", FEB, 3),
    ]
    side_rows.append(("t", None, None))
    side_df = create_local_table(
        spark,
        [(i, "a", *row) for i, row in enumerate(side_rows)],
        "row_id int, sensor string, source_name string, day date, obs_value double",
    )
    joined_df = panels.join_spine(
        series(spark, dict.fromkeys([JAN, FEB, MAR])), side_df, TIMELINE, "stu"
    )
    filled_df = panels.forward_fill(joined_df, TIMELINE, ["s"])
    assert rows_of(filled_df, "day", "s", "has_t", "has_u") == [
        (JAN, None, True, False),
        (FEB, 3, True, False),
        (MAR, 3, True, False),
    ]


def test_composite_score_uses_custom_spec(spark):
    df = series(
        spark, {JAN + timedelta(i): x for i, x in enumerate([10, 20, None, 20, 5])}
    )
    pillars = (
        Pillar("up", 0.75, {"level": col("x")}),
        Pillar("down", 0.25, {"minus": "-x"}),
    )
    spec = ScoreSpec(pillars, min_periods=2, bands=Bands(("low", "high"), (50,)))
    scores = rows_of(
        composite_score(df, TIMELINE, spec), "day", "up", "score", "regime"
    )
    assert [row[1] for row in scores] == pytest.approx([None, 100, None, 250 / 3, 25])
    assert [row[2] for row in scores] == pytest.approx([None, 87.5, None, 75, 43.75])
    assert [row[3] for row in scores] == ["", "high", "", "high", "low"]


def test_invalid_score_spec_is_rejected(spark):
    spec = ScoreSpec.from_dict(
        {"pillars": [{"name": "p", "weight": 1, "signals": {"s": "-nope"}}]}
    )
    with pytest.raises(ValueError, match="nope"):
        composite_score(series(spark, {}), TIMELINE, spec)
    with pytest.raises(ValueError, match="distinct"):
        ScoreSpec(spec.pillars * 2)


def test_median_and_auc_across_partitions(spark, as_on_a_cluster):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": range(901),
            "key": rng.choice(["hot", "hot", "hot", "cold", None], 901),
            "x": rng.integers(0, 60, 901).clip(20).astype(float),
        }
    )
    pdf["y"] = (rng.random(901) < pdf.x / 60).astype(float)
    df = spark.createDataFrame(pa.table(pdf))
    medians = dict(aggregate_with_median(df, ["key"], "x", ["id"]).collect())
    aucs = dict(roc_auc(df, ["key"], "x", ["y"]).select("key", "auc").collect())
    for key in ("hot", "cold", None):
        group = pdf[pdf.key.isin([key])]
        assert medians[key] == group.x.median()
        assert aucs[key] == pytest.approx(
            pairwise_auc(group.x.to_numpy(), group.y.to_numpy())
        )


def test_connected_components_handles_long_paths(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [*zip(path, path[1:]), (100, 101), (101, 100), (102, 102)]
    roots_df = connected_components(
        create_local_table(spark, edges, "node int, other int")
    )
    assert rows_of(roots_df) == [*((node, 0) for node in range(1, 40)), (101, 100)]


def test_high_degree_node_edges_are_spread_across_partitions(spark, as_on_a_cluster):
    leaf_nodes = [node for node in range(300) if node != 150]
    edges_df = create_local_table(
        spark, [(150, node) for node in leaf_nodes], "node int, other int"
    )
    rows = (
        _with_min_neighbour(edges_df)
        .selectExpr("low", "spark_partition_id()")
        .collect()
    )
    assert [min_neighbour for min_neighbour, _ in rows] == [0] * len(leaf_nodes)
    assert len({partition_id for _, partition_id in rows}) > 1
    assert rows_of(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 300)
    ]


def test_correlation_groups_span_tiles(spark):
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(4, 30))
    wide_pdf = pd.DataFrame(
        {i: factors[i % 4] + rng.normal(0, 0.6, 30) for i in range(24)}
    )
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.15)
    wide_pdf[23] = 0.1
    adjacency = (wide_pdf.corr(min_periods=20) >= 0.7).to_numpy() & ~np.eye(
        24, dtype=bool
    )
    reachability = np.linalg.matrix_power(adjacency | np.eye(24, dtype=bool), 24)
    expected = [
        (i, reachability[i].argmax(), reachability[i].sum(), adjacency[i].sum())
        for i in range(24)
    ]

    rows = [(key, day, x) for (day, key), x in wide_pdf.stack().items()]
    df = create_local_table(spark, rows, "sensor bigint, day int, x double")
    families_df = df.selectExpr("sensor", "'one' AS family").distinct()
    groups_df = find_correlated_groups(
        df, TIMELINE, "x", families_df, 20, 0.7, tile_members=5
    )
    assert rows_of(groups_df) == expected


def test_nearest_neighbours_are_exact_in_dense_and_sparse_regions(spark):
    rng = np.random.default_rng(2)
    coordinates = np.vstack(
        [rng.normal(0, 10, (300, 2)), np.ones((200, 2)), [[500, 500]]]
    )
    points = pd.DataFrame(coordinates, columns=["a", "b"]).assign(owner=range(501))
    points["day"] = rng.integers(0, 50, 501)
    queries = points[::4].rename(columns={"owner": "asker", "day": "cutoff"})
    queries["cutoff"] -= 1
    pairs = queries.merge(points, how="cross").query("day <= cutoff")
    pairs = pairs.eval("distance = sqrt((a_x - a_y) ** 2 + (b_x - b_y) ** 2)")
    expected = pairs.sort_values(["distance", "owner"]).groupby("asker").head(3)

    input_dfs = map(
        spark.createDataFrame, map(pa.table, (queries.reset_index(drop=True), points))
    )
    neighbours_df = find_nearest_as_of(
        *input_dfs, ["a", "b"], "owner", "day", "cutoff", k=3
    )
    columns = ["asker", "owner", "distance"]
    assert_same_rows(neighbours_df.select(columns), expected[columns])


def test_nearest_neighbours_avoid_cross_join_for_outliers_and_early_cutoffs(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("emberline.operators.neighbours.POINTS_PER_SALT", 20)
    coordinates = np.random.default_rng(4).normal(0, 1, (900, 2))
    points = pd.DataFrame(coordinates, columns=["a", "b"]).assign(
        owner=range(900), day=range(900)
    )
    query_rows = [
        (0, 1e6, -1e6, 899),
        (1, 0.0, 0.0, 3),
        (2, 9.0, 0.1, 40),
        (3, 0.0, 0.0, -1),
    ]
    queries = pd.DataFrame(query_rows, columns=["asker", "a", "b", "cutoff"])
    pairs = queries.merge(points, how="cross").query("day <= cutoff")
    pairs = pairs.eval("distance = sqrt((a_x - a_y) ** 2 + (b_x - b_y) ** 2)")
    expected = pairs.sort_values("distance").groupby("asker").head(10)

    input_dfs = map(spark.createDataFrame, map(pa.table, (queries, points)))
    neighbours_df = find_nearest_as_of(
        *input_dfs, ["a", "b"], "owner", "day", "cutoff", k=10
    )
    assert_same_rows(
        neighbours_df.select("asker", "owner"), expected[["asker", "owner"]]
    )
    neighbours_df.explain()
    assert not re.search("Cartesian|NestedLoop", capsys.readouterr().out)


def test_k_means_with_few_distinct_points(spark):
    points_df = spark.range(300).selectExpr(
        "id", "double(greatest(id - 297, 0) * 10) AS x"
    )
    clusters_df = (
        k_means(points_df, ["id"], ["x"], k=5, number_by="x").drop("id").distinct()
    )
    assert rows_of(clusters_df) == [(0, 0, 0), (10, 1, 0), (20, 2, 0)]


def test_k_means_finds_small_outlier_cluster_in_large_dataset(spark):
    labels = np.r_[np.arange(120_000) % 4, 4, 4]
    centroids = np.array([[0, 0], [30, 0], [60, 30], [90, 30], [5000, 5000]])
    pdf = pd.DataFrame(
        centroids[labels] + np.random.default_rng(5).normal(0, 3, (len(labels), 2))
    )
    reference_inertia = ((pdf - pdf.groupby(labels).transform("mean")) ** 2).sum().sum()
    points_df = spark.createDataFrame(
        pa.table({"id": pdf.index, "x": pdf[0], "y": pdf[1]})
    )
    clusters_df = k_means(points_df, ["id"], ["x", "y"], k=5, number_by="x")
    n_outliers, inertia = clusters_df.selectExpr(
        "count_if(cluster_no = 4)", "sum(pow(distance, 2))"
    ).first()
    assert n_outliers == 2 and inertia <= 1.05 * reference_inertia


def test_fits_report_non_convergence_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr("emberline.operators.clustering.MAX_PASSES", 2)
    monkeypatch.setattr("emberline.operators.pooled.MAX_ITERATIONS", 1)
    monkeypatch.setattr("emberline.operators.logistic.MAX_NEWTON_STEPS", 1)
    df = spark.range(60).selectExpr(
        "'a' sensor", "id day", "sin(id) x", "double(sin(id) > 0) y"
    )
    with pytest.raises(ConvergenceError):
        k_means(df, ["day"], ["x"], k=5, number_by="x")
    with pytest.raises(ConvergenceError):
        fit_pooled_logistic(df, ["x"], ["y"], 0.5)
    request = build_fit_request("array('x')", "60", 0.5)
    requests_expr = f"if(day = 0, array({request}), NULL)"
    fits_df = fit_requested_models(
        df, TIMELINE, requests_expr, ["x"], ["y"], ["sensor"]
    )
    assert rows_of(fits_df, "terms", "reason") == [(None, "not_converged")]


def test_large_constant_feature_has_unit_scale():
    assert [x.item() for x in compute_mean_and_scale(np.full((1, 777), 31000.1))] == [
        31000.1,
        1,
    ]


def test_convex_fit_recovers_mixture_weights(spark):
    features_df = spark.range(200).selectExpr(
        "sin(id) a", "cos(id) b", "sin(3 * id) c", "1D flat"
    )
    training_df = features_df.selectExpr("*", "7 + 0.3 * a + 0.7 * b AS y")
    weights_df = fit_convex_weights(training_df, features_df.columns, "y")
    expected = {"a": 0.3, "b": 0.7, "c": 0, "flat": 0}
    assert dict(rows_of(weights_df, "part", "weight")) == pytest.approx(
        expected, abs=1e-7
    )


@given(
    st.integers(0, 2**32),
    st.sampled_from([0.005, 0.5, 500]),
    st.sampled_from([0, 1, 30]),
)
def test_logistic_solver_converges_from_any_initial_weights(seed, c, noise):
    rng = np.random.default_rng(seed)
    design = np.vstack([np.ones(40), rng.standard_t(2, (3, 40)), np.zeros(40)])
    labels = np.r_[0.0, 1.0, design[1, 2:] + noise * rng.normal(size=38) > 0]
    weights = solve_logistic(design, labels, c, start=rng.normal(0, 10, 5))
    residuals = (1 + np.tanh(weights @ design / 2)) / 2 - labels
    assert np.abs(design @ residuals + np.r_[0, weights[1:]] / c).max() < 1e-6


def test_auc_counts_tied_scores_as_half():
    assert compute_auc(np.array([0.1, 0.5, 0.5, 0.9]), np.array([0, 0, 1, 1])) == 0.875
