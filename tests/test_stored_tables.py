"""Tests for stored table read consistency across writes, failures and retries."""

import json
import re
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from emberline.operators.relational import create_local_table
from emberline.runtime import ROWS_PER_TASK_SETTING
from emberline.sinks.merged import BUCKETS_SETTING, MONTHS_SETTING, MergedTable
from emberline.sinks.tables import StoredTable
from tests.support import rows_of

SCHEMA = "key int, value string"


@pytest.fixture
def merged(spark, tmp_path):
    return MergedTable(spark, str(tmp_path / "a table"), SCHEMA, ["key"], "key")


@pytest.fixture(params=["replaced", "merged"])
def stored(spark, merged, request):
    return (
        merged if request.param == "merged" else StoredTable(spark, merged.path, SCHEMA)
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_table(spark, values, SCHEMA)


def test_failed_overwrite_preserves_existing_rows(spark, stored, rows):
    assert rows_of(stored.read()) == []
    stored.overwrite(rows((1, "old")))
    failing_df = spark.range(9).selectExpr(
        "int(id) key", "if(id < 8, 'x', raise_error('stop')) value"
    )
    with pytest.raises(PySparkException, match="stop"):
        stored.overwrite(failing_df)
    assert rows_of(stored.read()) == [(1, "old")]
    stored.overwrite(rows((2, "new")))
    assert rows_of(stored.read()) == [(2, "new")]


def test_overwrite_ignores_orphan_files_and_deletes_nothing(stored, rows):
    stored.overwrite(rows((1, "old")))
    # Simulate a partial file left behind by a killed writer process.
    orphan_dir = (
        "_write=1/_part=0" if isinstance(stored, MergedTable) else "v00000001-000-full"
    )
    orphan_file = Path(stored.path, orphan_dir, "part-0.parquet")
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(b"PAR1")
    snapshot_df = stored.read()
    stored.overwrite(rows((2, "new")))
    assert rows_of(stored.read()) == [(2, "new")]
    assert rows_of(snapshot_df) == [(1, "old")] and orphan_file.exists()


def test_merge_replaces_or_deletes_all_rows_for_a_key(merged, rows, monkeypatch):
    monkeypatch.setattr("emberline.sinks.merged.MAX_WRITES_PER_PARTITION", 2)
    merged.merge(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "x")))
    merged.merge(
        rows((1, "e"), (4, "f"), (None, "y")), cleared=rows((1, None), (2, None))
    )
    merged.merge(rows((2, "g"), (2, "h")), cleared=rows((4, None), (None, None)))
    assert rows_of(merged.read(before=2)) == [(None, "y"), (1, "e"), (3, "d"), (4, "f")]
    assert rows_of(merged.read()) == [(1, "e"), (2, "g"), (2, "h"), (3, "d")]
    merged.merge(rows((3, "i")))
    merged.compact()
    partitions = [Path(folder).name for folder in merged.live_folders()]
    assert len(partitions) == len(set(partitions))
    assert rows_of(merged.read()) == [(1, "e"), (2, "g"), (2, "h"), (3, "i")]


def test_retried_version_replaces_previous_attempt(spark, tmp_path, rows):
    log = MergedTable(spark, str(tmp_path), SCHEMA)
    for version, value in [(0, "a"), (1, "b"), (1, "c")]:
        log.append(rows((version, value)), version)
        log.compact()
    assert rows_of(log.read()) == [(0, "a"), (1, "c")]
    with pytest.raises(ValueError, match="cannot write 0"):
        log.append(rows(), 0)


def test_update_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, configure, capsys
):
    configure(BUCKETS_SETTING, 4)
    configure(MONTHS_SETTING, 1)
    key_cols = ("market", "day")
    table = MergedTable(
        spark, str(tmp_path), "market long, day date, x int", key_cols, *key_cols
    )
    day_expr = "date_add(DATE '2024-01-01', int(id DIV 40) * 31) AS day"
    initial_df = spark.range(120).selectExpr("id % 40 AS market", day_expr, "0 AS x")
    table.overwrite(initial_df)
    folders_before = set(table.live_folders())
    assert len(folders_before) == 12

    configure(BUCKETS_SETTING, 99)
    updates_df = initial_df.filter("market = 7 AND month(day) = 2").withColumn(
        "x", lit(1)
    )
    affected_df = table.read_touched(updates_df, ["market"], period="day")
    assert rows_of(affected_df, "market", "x") == [(7, 0)]
    assert len({Path(file).parent for file in affected_df.inputFiles()}) == 1
    affected_df.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*_part", capsys.readouterr().out)

    table.merge(updates_df)
    table.compact()
    folders_after = set(table.live_folders())
    assert (
        len(folders_before - folders_after) == len(folders_after - folders_before) == 1
    )
    assert tuple(table.read().selectExpr("count(*)", "sum(x)").first()) == (120, 1)


def read_last_commit(table: MergedTable) -> dict:
    return json.loads(max(Path(table.path, "_commits").glob("*.json")).read_text())


@pytest.mark.parametrize("rows_per_task", [1, 1000])
def test_read_planning_triggers_no_spark_job(
    spark, merged, rows, configure, rows_per_task
):
    def get_last_job_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    configure(ROWS_PER_TASK_SETTING, rows_per_task)
    merged.merge(rows((1, "a"), (2, "b"), (None, "x")))
    merged.merge(rows((1, "c"), (1, "c"), (None, None)))
    job_id_before = get_last_job_id()
    current_df = merged.read()
    assert get_last_job_id() == job_id_before
    assert rows_of(current_df) == [(None, None), (1, "c"), (1, "c"), (2, "b")]


def test_commits_record_row_count_of_every_live_folder(merged, rows):
    operations = [
        lambda: merged.merge(rows()),
        lambda: merged.merge(rows(*((n % 7, "a") for n in range(20)), (None, "x"))),
        lambda: merged.merge(
            rows((1, "b")), version=2, cleared=rows((2, None), (None, None))
        ),
        merged.compact,
        lambda: merged.merge(rows((3, "c"), (3, "c")), version=2),
        lambda: merged.merge(merged.read().filter("key > 99")),
        lambda: merged.overwrite(rows((4, "d"))),
    ]
    for operation in operations:
        operation()
        row_counts = {
            re.sub(r".*_write=(\d+)/_part=(\d+)", r"\2/\1", folder): ds.dataset(
                folder
            ).count_rows()
            for folder in merged.live_folders()
        }
        assert read_last_commit(merged)["sizes"] == row_counts


def test_read_and_merge_support_commits_without_sizes(merged, rows):
    merged.merge(rows((1, "a"), (2, "b")))
    merged.merge(rows((1, "c")))
    commit = read_last_commit(merged) | {"number": 2}
    del commit["sizes"]
    Path(merged.path, "_commits", f"{2:010d}.json").write_text(json.dumps(commit))
    assert rows_of(merged.read()) == [(1, "c"), (2, "b")]
    merged.merge(rows((2, "d")))
    assert rows_of(merged.read()) == [(1, "c"), (2, "d")]
