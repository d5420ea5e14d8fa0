"""Test batch job outputs, quarantine handling and failure recovery."""

import json
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pytest

from emberline import cli
from emberline.jobs import loads, merges, publishing, training
from emberline.jobs.refresh import MonthlyRefresh
from emberline.plans import heat
from emberline.plans.ingest import default_catalog
from emberline.sinks.merged import MergedTable
from emberline.sinks.outputs import get_output_table, get_quarantine_table
from emberline.sources import replay
from emberline.sources.archive import read_table
from tests import made_up
from tests.brute_force import CHECKS, scores
from tests.made_up import NOON, make_json_response
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    rows_of,
    table,
    write_archive,
)


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("archive"), **made_up.make_tables())


def read_output_lines(output_dir, table_name):
    latest_version_dir = max(Path(output_dir, table_name).iterdir())
    part_files = sorted(latest_version_dir.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def test_failed_refresh_resumes_without_rerunning_completed_stages(
    spark, archive, monkeypatch
):
    landing_steps = (replay.land_payloads, replay.land_pages, replay.land_workbooks)
    refresh = MonthlyRefresh(
        spark,
        *replay.prepare_scratch_folders(spark, archive, *landing_steps),
        "2025-11",
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(publishing, "publish_score_feed", stop)
        refresh.run()
    assert not get_output_table(spark, refresh.output, "score_feed").exists()

    refresh.run()
    for name in ("daily_master", "cape", "naaim", "heat_score_history", "score_feed"):
        assert get_output_table(spark, refresh.output, name).next_version() == 1
    CHECKS["monthly_refresh_run"](refresh.summary().toArrow(), archive)
    quarantined_df = get_quarantine_table(spark, refresh.output, "margin_debt").read()
    assert rows_of(quarantined_df, "delivery_id", "reason") == [
        (8, "unreadable"),
        (11, "no_header"),
    ]


def test_master_load_writes_plain_csv_and_is_idempotent(spark, tmp_path):
    payload = make_json_response(
        [("2024-03-01", "3"), ("2024-01-02", "."), ("2023-12-29", "1")]
    )
    metadata = {
        "payload_id": 1,
        "market_id": 7,
        "series_id": "VIXCLS",
        "http_status": 200,
    }
    envelopes = [
        {**metadata, "payload": payload},
        {**metadata, "payload_id": 2, "payload": "<html>"},
    ]
    (tmp_path / "payloads").mkdir()
    (tmp_path / "payloads" / "a.json").write_text("\n".join(map(json.dumps, envelopes)))
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path / "out")]

    for _ in range(2):
        cli.main(["load-masters", *path_args, "--start", "2024-01-01"])
        header, *daily_lines = read_output_lines(tmp_path / "out", "daily_master")
        assert header.startswith("market_id,obs_date,sp500,vix,")
        assert daily_lines == ["7,2024-01-02,,,,,,,,,", "7,2024-03-01,,3.0,,,,,,,"]
        assert len(read_output_lines(tmp_path / "out", "monthly_master")) == 4

    with pytest.raises(loads.RejectedDeliveriesError, match="1 deliveries"):
        cli.main(["audit", *path_args, "--strict"])
    for name in ("payloads", "deliveries"):
        quarantined_df = get_quarantine_table(spark, str(tmp_path / "out"), name).read()
        assert rows_of(quarantined_df, "delivery_id", "reason", "content") == [
            (2, "bad_json", b"<html>")
        ]


def test_scores_and_reports_single_market_from_csv(spark, tmp_path):
    monthly_rows = made_up.add_row_ids(
        made_up.make_panel_rows(0, made_up.month_ends(60), seed=1)
    )
    daily_rows = made_up.make_panel_rows(0, made_up.month_ends(3), seed=1)
    superseded_row = {**monthly_rows[5], "vix": 99}
    for name, rows in [
        ("monthly_master", [superseded_row, *monthly_rows]),
        ("daily_master", daily_rows),
    ]:
        pdf = pd.DataFrame(rows).rename(columns={"obs_date": "date"})
        pdf = pdf.drop(columns=["market_id", "row_id", "baa_spread"], errors="ignore")
        pdf.to_csv(tmp_path / f"{name}.csv", index=False)
    (tmp_path / "naaim.csv").write_text("date,naaim\n")
    for command in ("score", "report"):
        cli.main([command, "--input", str(tmp_path), "--output", str(tmp_path)])

    rows_with_fallback = [{**row, "baa_spread": row["hy_oas"]} for row in monthly_rows]
    archive = write_archive(tmp_path / "archive", monthly_panel=rows_with_fallback)
    history_df = publishing.read_score_history(spark, str(tmp_path))
    assert_same_rows(history_df, run_reference_sql(archive, "heat_score_history"))
    _, *lines = read_output_lines(tmp_path, "heat_score_history")
    assert lines == sorted(lines) and lines[0] == "0,2020-11-30,,,,,,,"

    (feed,) = map(json.loads, read_output_lines(tmp_path, "score_feed"))
    assert (len(feed["records"]), feed["has_naaim"], feed["has_cape"]) == (
        13,
        True,
        False,
    )
    (report,) = map(json.loads, read_output_lines(tmp_path, "tactical_reports"))
    assert report["n_samples"] == 0
    assert report["net"] is report["auc_rally"] is report["credit_series"] is None


def test_payload_merge_is_order_independent_and_idempotent(spark, tmp_path):
    def merge_payload(payload_id, fetched_at, observations):
        rows = [
            (payload_id, 1, "VIXCLS", fetched_at, 200, make_json_response(observations))
        ]
        merges.merge_payloads(
            table(spark, "api_payloads", rows), default_catalog(spark), store
        )

    store = str(tmp_path)
    day = date(2025, 1, 2)
    next_day = date(2025, 1, 3)
    merges.store_daily_master(
        table(spark, "daily_panel", [(0, 1, day, 100.0, 20.0)]), store
    )
    for _ in range(2):
        merge_payload(1, NOON, [(day, ".")])
    merge_payload(2, NOON - timedelta(1), [(day, "5"), (next_day, "6")])
    daily_table = merges.daily_table(spark, store)
    assert daily_table.next_version() == 3
    assert rows_of(daily_table.read(), "obs_date", "sp500", "vix", "change_kind") == [
        (day, 100, None, "updated"),
        (next_day, None, 6, "inserted"),
    ]


def test_rescoring_after_failure_matches_full_recompute(
    spark, archive, tmp_path, monkeypatch
):
    store = str(tmp_path)
    side_df, monthly_df, csv_files_df = (
        read_table(spark, archive, name)
        for name in ("side_series", "monthly_panel", "csv_files")
    )
    merges.store_side_series(side_df, store)
    merges.update_score_history(monthly_df, store)
    merges.merge_corrections(csv_files_df, store)
    history_table = merges.history_table(spark, store)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(MergedTable, "merge", stop)
        merges.update_score_history(monthly_df, store)
    assert_same_rows(history_table.read(), scores.scores(archive).drop(columns="price"))

    merges.correct_and_rescore(csv_files_df, monthly_df, store)
    assert (
        history_table.next_version()
        == merges.side_table(spark, store).next_version()
        == 2
    )
    assert_same_rows(
        history_table.read(),
        scores.recompute_score_history(archive).drop(columns="price"),
    )
    rewritten_df = (
        spark.read.parquet(f"{history_table.path}/_write=1")
        .select("market_id")
        .distinct()
    )
    assert rows_of(rewritten_df) == [(2,), (6,)]
    restatements = merges.restatement_table(spark, store).read().toArrow()
    CHECKS["score_incremental_refresh"](restatements, archive)
    assert rows_of(
        get_quarantine_table(spark, store, "corrections").read(), "delivery_id"
    ) == [(4,), (5,)]
    malformed_lines = rows_of(
        loads.malformed_lines_table(spark, store).read(), "line_no", "line_text"
    )
    assert len(malformed_lines) == 5 and malformed_lines[0] == (7, "2024-02-30,1")


def test_incremental_loads_preserve_quarantine_and_history(spark, tmp_path):
    store = str(tmp_path)
    monthly_rows = [
        row
        for m in (1, 2, 3)
        for row in made_up.make_panel_rows(m, made_up.month_ends(60), m)
    ]
    old_master = made_up.add_row_ids(
        row for row in monthly_rows if row["obs_date"] < date(2025, 10, 1)
    )
    new_master = made_up.add_row_ids(
        row for row in monthly_rows if row["market_id"] != 3
    )
    # The malformed lines and headers are synthetic.
    first_batch = [
        (1, 1, "cape", NOON, "date,cape\n2024-01-31,5\nbad"),
        (2, 2, "cape", NOON, "when"),
    ]
    second_batch = [(3, 1, "naaim", NOON, "date,naaim\n2024-01-31,7")]
    merges.store_side_series(table(spark, "side_series", []), store)
    for files, master in [
        (first_batch, old_master),
        (first_batch, old_master),
        (second_batch, new_master),
    ]:
        monthly_df = table(spark, "monthly_panel", master)
        merges.merge_corrections(table(spark, "csv_files", files), store)
        merges.update_score_history(monthly_df, store)

    assert rows_of(
        get_quarantine_table(spark, store, "corrections").read(), "delivery_id"
    ) == [(2,)]
    assert rows_of(loads.malformed_lines_table(spark, store).read(), "line_text") == [
        ("bad",)
    ]
    side_df = merges.side_table(spark, store).read().selectExpr("*", "0 AS row_id")
    history_table = merges.history_table(spark, store)
    assert history_table.next_version() == 2
    assert_same_rows(
        history_table.read(), heat.heat_scores(monthly_df, side_df).drop("price")
    )


def test_malformed_envelope_is_quarantined_once(spark, tmp_path):
    malformed_df = table(spark, "api_payloads", [{"payload_id": 5, "payload": '{"pay'}])
    for _ in range(2):
        merges.merge_payloads(malformed_df, default_catalog(spark), str(tmp_path))
    assert (
        get_quarantine_table(spark, str(tmp_path), "merged_payloads").read().count()
        == 1
    )


def test_side_series_refresh_recovers_from_failure_and_is_idempotent(
    spark, archive, monkeypatch
):
    landing, store = replay.prepare_scratch_folders(
        spark, archive, replay.land_pages, replay.land_workbooks
    )
    merges.store_side_series(read_table(spark, archive, "side_series"), store)
    side_table = merges.side_table(spark, store)
    quarantine = get_quarantine_table(spark, store, "side_deliveries")
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(merges, "_store_differences", stop)
        merges.refresh_side_series(spark, landing, store)
    quarantined_rows = rows_of(quarantine.read())

    report_df = merges.refresh_side_series(spark, landing, store)
    change_kinds = {row.change_kind for row in report_df.collect()}
    assert change_kinds == {"kept", "inserted", "deleted", "replaced"}
    merges.refresh_side_series(spark, landing, store)
    expected_rows = rows_of(
        report_df.where("change_kind != 'deleted'"), *merges.SIDE_KEY, "new_value"
    )
    dated_df = side_table.read().where("obs_date IS NOT NULL")
    assert rows_of(dated_df, *merges.SIDE_KEY, "obs_value") == expected_rows
    assert (
        side_table.next_version() == 2
        and rows_of(quarantine.read()) == quarantined_rows != []
    )


def test_unreadable_workbooks_are_reported(spark, archive):
    landing, output = replay.prepare_scratch_folders(
        spark, archive, replay.land_workbooks
    )
    loads.decode_workbooks(spark, landing, output)
    assert rows_of(
        loads.unreadable_workbooks_table(spark, output).read(), "file_id"
    ) == [(8,), (9,)]


def test_training_reports_unfitted_models(spark, archive, tmp_path):
    store = str(tmp_path)
    daily_df = read_table(spark, archive, "daily_panel")
    training.train_market_models(daily_df, store)
    unfitted = rows_of(
        training.unfitted_models_table(spark, store).read(), "market_id", "reason"
    )
    assert {(4, "one_class"), (6, "no_training_rows"), (7, "no_training_rows")} <= set(
        unfitted
    )
    assert (
        len(unfitted) + training.market_models_table(spark, store).read().count() == 14
    )
