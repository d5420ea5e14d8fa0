import re
import threading
from datetime import datetime

import pytest

from emberline.plans.ingest import default_catalog
from emberline.runtime import ROWS_PER_TASK_SETTING
from emberline.sinks.merged import MergedTable
from emberline.sources.archive import read_table
from emberline.streaming import deliveries
from tests.made_up import make_json_response
from tests.scaling.support import (
    START_DATE,
    make_price_payloads,
    count_rows_per_task,
    spy_on_partition_sizes,
)
from tests.support import rows_of, write_archive


def test_single_file_values_are_deduplicated_across_partitions(
    spark, tmp_path, configure, monkeypatch
):
    configure(ROWS_PER_TASK_SETTING, 500)
    archive = write_archive(
        tmp_path / "archive", api_payloads=make_price_payloads(200, 20)
    )
    sizes = spy_on_partition_sizes(monkeypatch, deliveries, "keep_latest")
    job = deliveries.PayloadIngest(
        spark, str(tmp_path / "store"), default_catalog(spark)
    )
    job.process(read_table(spark, archive, "api_payloads"), 0)
    assert sum(sizes) == 4000 and max(sizes) <= 600
    expected = [(market, day) for market in range(200) for day in range(20)]
    assert rows_of(job.result(), "market_id", "obs_value") == expected


def test_large_merges_are_read_back_across_partitions(spark, tmp_path, configure):
    def make_df(start, stop, value):
        return spark.range(start, stop).selectExpr(
            "nullif(id, 2000) AS id", f"{value} AS value"
        )

    configure(ROWS_PER_TASK_SETTING, 500)
    table = MergedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.merge(make_df(0, 3000, 1))
    table.merge(make_df(1000, 4000, 2), cleared=make_df(500, 1500, 0))
    expected = [(n, 1) for n in range(500)] + [
        (n, 2) for n in range(1000, 4000) if n != 2000
    ]
    assert rows_of(table.read()) == [(None, 2), *expected]
    assert max(count_rows_per_task(table.read())) <= 500


def spy_on_merges(monkeypatch, capture) -> list:
    """Patch ``MergedTable.merge`` and return a list recording ``capture(df)`` for each call."""
    original_merge, captured = MergedTable.merge, []

    def spy(table, df, *args):
        captured.append(capture(df))
        original_merge(table, df, *args)

    monkeypatch.setattr(MergedTable, "merge", spy)
    return captured


@pytest.mark.parametrize("rows_per_task", [1, 1000])
def test_lookup_scans_once_and_never_restores_superseded_values(
    spark, tmp_path, configure, monkeypatch, capsys, rows_per_task
):
    def process_batch(version, payload_id, fetched_at, value):
        # Synthetic responses, each delivered twice; one has a null market_id.
        payload = make_json_response([(START_DATE, value)])
        rows = 2 * [
            (payload_id, market, "SP500", fetched_at, 200, payload)
            for market in (None, 1)
        ]
        archive = write_archive(tmp_path / f"batch{version}", api_payloads=rows)
        job.process(read_table(spark, archive, "api_payloads"), version)

    configure(ROWS_PER_TASK_SETTING, rows_per_task)
    job = deliveries.PayloadIngest(
        spark, str(tmp_path / "store"), default_catalog(spark)
    )
    process_batch(0, 7, None, "1")
    process_batch(1, 5, datetime(2021, 1, 3), ".")
    process_batch(2, 6, datetime(2021, 1, 2), "2")
    merge_inputs = spy_on_merges(monkeypatch, lambda df: df)
    process_batch(3, 5, datetime(2021, 1, 3), ".")
    current_rows = rows_of(job.result(), "market_id", "obs_value", "payload_id")
    assert current_rows == [(None, None, 5), (1, None, 5)]
    assert {path.split("/")[-2] for path in job.values.live_folders()} == {
        "_write=0",
        "_write=1",
    }

    next(df for df in merge_inputs if "obs_value" in df.columns).explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"PartitionFilters: \[[^]]*_part", plan)) == 1
        and "Window" not in plan
    )


def test_partition_sizes_do_not_grow_with_superseded_values(
    spark, tmp_path, configure, monkeypatch
):
    configure(ROWS_PER_TASK_SETTING, 500)
    job = deliveries.PayloadIngest(
        spark, str(tmp_path / "store"), default_catalog(spark)
    )
    sizes = spy_on_partition_sizes(monkeypatch, deliveries, "keep_latest")
    for version in range(4):
        rows = [
            (1000 * version + n, *rest) for n, *rest in make_price_payloads(100, 20)
        ]
        archive = write_archive(tmp_path / f"batch{version}", api_payloads=rows)
        job.process(read_table(spark, archive, "api_payloads"), version)
    assert max(sizes) <= 1200 and job.result().count() == 2000


@pytest.mark.parametrize("n_markets", [0, 3])
def test_first_batch_is_not_parsed_by_concurrent_writers(
    spark, tmp_path, monkeypatch, n_markets
):
    archive = write_archive(
        tmp_path / "archive", api_payloads=make_price_payloads(n_markets, 2)
    )
    writer_thread_ids = spy_on_merges(monkeypatch, lambda df: threading.get_ident())
    job = deliveries.PayloadIngest(
        spark, str(tmp_path / "store"), default_catalog(spark)
    )
    job.process(read_table(spark, archive, "api_payloads"), 0)
    assert writer_thread_ids == 2 * [threading.get_ident()]
    assert job.result().count() == 2 * n_markets
