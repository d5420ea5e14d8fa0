"""Tests that the cost of a vintage scales with the rows it restates. All data is synthetic."""

import re

import numpy as np
import pandas as pd
import pytest

from emberline.plans import hindsight
from emberline.queries.scores import point_in_time_heat_score
from emberline.runtime import ROWS_PER_TASK_SETTING
from emberline.series import MASTER_SERIES, SIDE_SOURCES
from tests.brute_force import CHECKS
from tests.scaling.support import spy_on_partition_sizes
from tests.support import rows_of, write_archive

N_MONTHS = 120


def test_only_restated_rows_are_recomputed(spark, tmp_path, configure, monkeypatch):
    configure(ROWS_PER_TASK_SETTING, 500)
    rng = np.random.default_rng(7)
    months = pd.date_range("2000-01-01", periods=N_MONTHS, freq="ME")
    monthly_rows, side_rows, releases = [], [], []
    for n, month in enumerate(months):
        values = {name: rng.uniform(50, 150) for name in MASTER_SERIES + SIDE_SOURCES}
        if 40 < n < 100:
            values["vix"] = None
        monthly_rows.append((n, 1, month.date(), *map(values.get, MASTER_SERIES)))
        side_rows += [(n, 1, name, month.date(), values[name]) for name in SIDE_SOURCES]
        release_dates = {
            "nfci": month + pd.Timedelta(days=40),
            "cape": max(month, months[70]),
        }
        releases += [
            (name, month.date(), release_dates.get(name, month), None)
            for name in values
        ]
    releases += [
        ("cape", None, months[60], None),
        ("sp500_long", months[20].date(), months[80], 500.0),
        # A value inside a long gap is forward-filled until it is retracted.
        ("vix", months[50].date(), months[55], 1.0),
        ("vix", months[50].date(), months[90], None),
    ]
    publications = [(n, 1, *row) for n, row in enumerate(releases)]
    tables = {
        "monthly_panel": monthly_rows,
        "side_series": side_rows,
        "publications": publications,
    }
    archive = write_archive(tmp_path, **tables)

    sizes = spy_on_partition_sizes(monkeypatch, hindsight, "latest_score")
    scores = point_in_time_heat_score(spark, archive).toArrow()
    CHECKS["point_in_time_heat_score"](scores, archive)
    assert scores["known_score"].null_count < N_MONTHS / 2
    assert sum(sizes) < 15 * N_MONTHS


def make_market_with_vintages(n_months: int = 60) -> dict[str, list[tuple]]:
    """Build one market whose values are published as provisional and finalized the next month."""
    rng = np.random.default_rng(11)
    monthly_rows, side_rows, releases = [], [], []
    for n, month in enumerate(pd.date_range("2000-01-01", periods=n_months, freq="ME")):
        values = {name: rng.uniform(50, 150) for name in MASTER_SERIES + SIDE_SOURCES}
        monthly_rows.append((n, 1, month.date(), *map(values.get, MASTER_SERIES)))
        side_rows += [(n, 1, name, month.date(), values[name]) for name in SIDE_SOURCES]
        releases += [
            (name, month.date(), month, rng.uniform(50, 150)) for name in values
        ]
        releases += [
            (name, month.date(), month + pd.Timedelta(days=20), None) for name in values
        ]
    publications = [(n, 1, *row) for n, row in enumerate(releases)]
    return {
        "monthly_panel": monthly_rows,
        "side_series": side_rows,
        "publications": publications,
    }


@pytest.mark.parametrize("n_partitions", [3, 20])
def test_values_are_shuffled_by_market_once_before_explode(
    spark, tmp_path, configure, capsys, n_partitions
):
    configure(ROWS_PER_TASK_SETTING, 100)
    configure("spark.sql.shuffle.partitions", n_partitions)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.debug.maxToStringFields", 200)
    scores_df = point_in_time_heat_score(
        spark, write_archive(tmp_path, **make_market_with_vintages())
    )
    scores_df.explain()
    plan = capsys.readouterr().out

    assert [file.rpartition("/")[2] for file in scores_df.inputFiles()] == [
        "publications.parquet"
    ]
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(market_id#\d+L, \d+\).*\n\W*(\w+)", plan
    )
    # Values and intervals are each shuffled once; the aggregates have only one row per market.
    assert len(shuffle_inputs) - shuffle_inputs.count("HashAggregate") == 2
    assert re.search(r"Generate explode\(as_of.*\n.*Exchange", plan)
    assert "us_2y_yield" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize("rows_per_task", [100, 100_000])
def test_duplicate_and_invalid_rows_do_not_change_known_scores(
    spark, tmp_path, configure, rows_per_task
):
    configure(ROWS_PER_TASK_SETTING, rows_per_task)
    tables = make_market_with_vintages()
    archive = write_archive(tmp_path / "plain", **tables)
    baseline_df = point_in_time_heat_score(spark, archive)
    CHECKS["point_in_time_heat_score"](baseline_df.toArrow(), archive)

    month = pd.Timestamp("2004-05-31")
    mid_month = pd.Timestamp("2004-05-15")
    tables["publications"] = 2 * tables["publications"] + [
        (-1, None, "vix", month.date(), month, 1.0),
        (-2, 1, None, month.date(), month, 1.0),
        (-3, 1, "vix", None, month, 1.0),
        (-4, 1, "vix", month.date(), None, 1.0),
        (-5, 1, "vix", mid_month.date(), mid_month, 1.0),
        (-6, 1, "VIX", month.date(), month, 1.0),
        (-7, 9, "vix", month.date(), month, 1.0),
    ]
    tables["monthly_panel"] += [
        (-1, None, month.date(), 1.0),
        (-2, 1, None),
        (-3, 2, month.date()),
    ]
    actual_df = point_in_time_heat_score(
        spark, write_archive(tmp_path / "odd", **tables)
    )
    unscored = (month.date(), None, "", None, "", None)
    assert rows_of(actual_df) == [
        (None, *unscored),
        *rows_of(baseline_df),
        (2, *unscored),
    ]


@pytest.mark.parametrize("n_months", [0, 3])
def test_market_without_vintages_is_unscored(spark, tmp_path, n_months):
    scores_df = point_in_time_heat_score(
        spark, write_archive(tmp_path, **make_market_with_vintages(n_months))
    )
    assert rows_of(scores_df, "known_score", "known_regime") == [(None, "")] * n_months
