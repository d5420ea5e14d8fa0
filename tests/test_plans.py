"""Check physical plans for shuffle counts, scan pruning and the absence of Cartesian products."""

import re
from types import SimpleNamespace

import pytest

from emberline.cli import QUERIES
from emberline.runtime import get_shared_folder
from tests.support import get_sample_archive_path

MAX_SHUFFLES = {
    "lagged_changes": 1,
    "expanding_percentile": 1,
    "barrier_labels": 1,
    "barrier_event_chain": 1,
    "point_in_time_month_ends": 1,
    "tactical_features": 2,
    "barrier_grid": 2,
    "walk_forward_folds": 2,
    "out_of_fold_probabilities": 2,
    "tactical_card": 3,
    "signal_percentiles": 3,
    "source_ablation": 4,
}


@pytest.fixture
def plan_of(spark, capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain_query(name):
        QUERIES[name](spark, get_sample_archive_path()).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_expensive_operators(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= MAX_SHUFFLES[name]
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(series_id,SP500\)", plan_of("barrier_labels")
    )
    assert "obs_date:date,sp500:double>" in plan_of("barrier_grid")


def test_payload_is_parsed_once(plan_of):
    assert plan_of("json_observations").count("StructField(observations") == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
