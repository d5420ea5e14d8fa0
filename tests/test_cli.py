"""End-to-end tests for the CLI commands not covered by the job tests."""

import json
from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest

from emberline import cli
from emberline.jobs import merges
from emberline.jobs.loads import RejectedDeliveriesError
from emberline.sinks.outputs import get_output_table, get_quarantine_table
from tests import made_up
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    rows_of,
    get_sample_archive_path,
)

DAILY_PANEL_ROWS = made_up.add_row_ids(
    made_up.make_panel_rows(3, list(pd.bdate_range("2024-01-01", periods=330).date), 13)
)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args, input_dir=tmp_path):
        cli.main(
            [
                *map(str, args),
                "--input",
                str(input_dir),
                "--output",
                str(tmp_path / "out"),
            ]
        )

    pd.DataFrame(DAILY_PANEL_ROWS).to_csv(tmp_path / "daily_master.csv", index=False)
    return run_command


def test_daily_score_uses_spec_file(run, tmp_path):
    spec = {
        "pillars": [{"name": "calm", "weight": 1, "signals": {"low_vix": "-vix"}}],
        "min_periods": 10,
        "bands": {"names": ["low", "high"], "bounds": [50]},
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    run("daily-score", "--spec", tmp_path / "spec.json")
    scores = pd.concat(map(pd.read_csv, tmp_path.glob("out/daily_score/*/*.csv")))
    assert list(scores.columns) == ["market_id", "obs_date", "calm", "score", "regime"]
    assert scores.score.isna().sum() == 9 and set(scores.regime.dropna()) == {
        "low",
        "high",
    }


def test_prediction_stream_uses_models_saved_by_training(spark, run, tmp_path):
    (tmp_path / "days").mkdir()
    pq.write_table(
        make_arrow_table("daily_panel", DAILY_PANEL_ROWS),
        tmp_path / "days" / "0.parquet",
    )
    stream_args = ("stream", "predictions", "--start", DAILY_PANEL_ROWS[-3]["obs_date"])
    with pytest.raises(FileNotFoundError, match="train"):
        run(*stream_args, input_dir=tmp_path / "days")
    run("train")
    run(*stream_args, input_dir=tmp_path / "days")
    assert (
        spark.read.parquet(f"{tmp_path}/out/streams/predictions/predictions").count()
        == 3
    )


def test_landed_responses_are_merged_and_streamed(spark, run, tmp_path):
    envelope = {
        "payload_id": 1,
        "market_id": 4,
        "series_id": "NFCI",
        "http_status": 200,
    }
    envelope |= {
        "fetched_at": "2025-01-04T09:00",
        "payload": made_up.make_json_response([("2025-01-03", 2)]),
    }
    (tmp_path / "payloads").mkdir()
    (tmp_path / "payloads" / "a.json").write_text(json.dumps(envelope))

    run("merge-payloads", "--series", tmp_path)
    changed_df = (
        merges.daily_table(spark, f"{tmp_path}/out")
        .read()
        .where("change_kind != 'unchanged'")
    )
    assert rows_of(changed_df, "market_id", "obs_date", "nfci") == [
        (4, date(2025, 1, 3), 2)
    ]
    run("stream", "payloads", "--format", "json", input_dir=tmp_path / "payloads")
    values_df = spark.read.parquet(f"{tmp_path}/out/streams/payloads/series_values")
    assert rows_of(values_df, "series_name", "obs_value") == [("nfci", 2)]


def test_query_result_is_written_under_query_name(spark, run, tmp_path):
    run("query", "history_span", input_dir=get_sample_archive_path())
    result_df = spark.read.parquet(f"{tmp_path}/out/history_span/*")
    assert_same_rows(
        result_df, run_reference_sql(get_sample_archive_path(), "history_span")
    )


def drop(base_dir, path, content):
    (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (base_dir / path).write_bytes(content)


def test_legacy_workbook_loads_from_cell_grid_with_custom_date_format(
    spark, run, tmp_path
):
    # Synthetic stub: only the magic bytes of a binary .xls workbook, plus padding.
    drop(
        tmp_path,
        "workbooks/7/data/aaii.xls",
        bytes.fromhex("D0CF11E0A1B11AE1") + bytes(50),
    )
    poll = [
        ["Week", "Bullish", "Bearish"],
        ["04.09.2025", "0.5", "0.25"],
        ["2025-08-07", "1", "0"],
    ]
    sheet_key = {"market_id": 7, "file_path": "data/aaii.xls", "sheet_idx": 0}
    cells = pd.DataFrame(
        {**sheet_key, "row_idx": r, "col_idx": c, "cell_text": text}
        for r, row in enumerate(poll)
        for c, text in enumerate(row)
    )
    index_dtypes = dict.fromkeys(["sheet_idx", "row_idx", "col_idx"], "int32")
    drop(tmp_path, "grids/poll.parquet", cells.astype(index_dtypes).to_parquet())
    run(
        "load-workbooks",
        "--sources",
        "aaii_spread",
        "--date-format",
        "aaii_spread",
        "dd.MM.yyyy",
    )
    output_table = get_output_table(spark, f"{tmp_path}/out", "aaii_spread")
    assert rows_of(output_table.read()) == [(7, date(2025, 9, 30), 0.25)]


def test_series_without_valid_delivery_keeps_published_values(spark, run, tmp_path):
    for market in (1, 2, 3):
        drop(
            tmp_path,
            f"may/pages/cape/{market}.html",
            made_up.make_html_page([("2025-05", 1)]).encode(),
        )
    drop(
        tmp_path,
        "june/pages/cape/1.html",
        made_up.make_html_page([("2025-06", 2)]).encode(),
    )
    drop(tmp_path, "june/pages/cape/2.html", b"")
    drop(
        tmp_path,
        "july/pages/sp500_long/1.html",
        made_up.make_html_page([("2025-07", 3)]).encode(),
    )
    for month in ("may", "june", "july", "august"):
        run("load-pages", "--sources", "cape", input_dir=tmp_path / month)
    series_df = get_output_table(spark, f"{tmp_path}/out", "cape").read()
    assert rows_of(series_df, "market_id", "cape") == [(1, 2), (2, 1), (3, 1)]


def test_empty_and_misnamed_files_are_quarantined(spark, run, tmp_path):
    workbook = made_up.xlsx({"S": [["Month", "Debit"], ["2024-01", 5]]})
    input_files = {
        "workbooks/7/margin_2024.xlsx": workbook,
        "workbooks/7/margin_2025.xlsx": b"",
        "workbooks/new/margin.xlsx": workbook,
        "pages/cape/7.html": b"",
        "pages/7.html": made_up.make_html_page([("2025-05", 1)]).encode(),
        "corrections/cape/7.csv": b"",
        "corrections/cape/latest.csv": b"date,cape\n",
    }
    for path, content in input_files.items():
        drop(tmp_path, path, content)
    output_dir = f"{tmp_path}/out"

    run("load-workbooks", "--sources", "margin_debt")
    assert rows_of(get_output_table(spark, output_dir, "margin_debt").read()) == []
    quarantined_rows = rows_of(
        get_quarantine_table(spark, output_dir, "margin_debt").read(),
        "reason",
        "content",
    )
    assert quarantined_rows == [("no_market", workbook), ("unreadable", b"")]

    with pytest.raises(RejectedDeliveriesError, match="6 deliveries"):
        run("audit", "--strict")
    reasons = [
        row.reason
        for row in get_quarantine_table(spark, output_dir, "deliveries")
        .read()
        .collect()
    ]
    assert sorted(reasons) == [
        "bad_header",
        *["no_market"] * 3,
        "no_table",
        "unreadable",
    ]
