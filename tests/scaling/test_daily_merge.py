from emberline.jobs import merges
from emberline.plans import ingest
from emberline.runtime import ROWS_PER_TASK_SETTING
from emberline.sources.archive import read_table
from tests.scaling.support import (
    START_DATE,
    make_price_payloads,
    spy_on_partition_sizes,
)
from tests.support import rows_of, table, write_archive


def test_single_file_payloads_are_parsed_across_partitions(
    spark, tmp_path, configure, monkeypatch
):
    configure(ROWS_PER_TASK_SETTING, 500)
    archive = write_archive(
        tmp_path / "archive", api_payloads=make_price_payloads(200, 20)
    )
    payloads_df = read_table(spark, archive, "api_payloads")
    store_path = str(tmp_path / "store")
    existing_rows = [(1, 0, START_DATE, 0.0), (2, 1, START_DATE, 7.0)]
    merges.store_daily_master(table(spark, "daily_panel", existing_rows), store_path)
    sizes = spy_on_partition_sizes(monkeypatch, ingest, "listed_values")
    merges.merge_payloads(payloads_df, ingest.default_catalog(spark), store_path)
    assert sum(sizes) == 200 and max(sizes) <= 40

    change_kinds = {(0, 0): "unchanged", (1, 0): "updated"}
    expected = [
        (m, day, change_kinds.get((m, day), "inserted"))
        for m in range(200)
        for day in range(20)
    ]
    merged_df = merges.daily_table(spark, store_path).read()
    assert rows_of(merged_df, "market_id", "sp500", "change_kind") == expected
