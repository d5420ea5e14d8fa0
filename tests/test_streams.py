"""Tests for streaming jobs under failures, restarts and out-of-order file arrival."""

from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from emberline.jobs import merges, training
from emberline.plans import vintages
from emberline.plans.ingest import default_catalog
from emberline.queries.streams import MODEL_CUTOFF_DATE
from emberline.runtime import run_concurrently
from emberline.sinks.merged import MAX_WRITES_PER_PARTITION
from emberline.sources.archive import read_table
from emberline.streaming import deliveries, feed, panels
from tests import made_up
from tests.brute_force import CHECKS
from tests.made_up import NOON, xlsx
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    rows_of,
    table,
    write_archive,
)


def deliver_and_process(job, landing_dir, rows):
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(job.arrives, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )
    return job.catch_up(str(landing_dir))


def fail_before_commit(job):
    """Patch the job to fail after a micro-batch writes all its tables, before Spark commits it."""
    original_process = job.process

    def process_then_fail(batch_df, version):
        original_process(batch_df, version)
        raise RuntimeError("stopped on purpose")

    job.process = process_then_fail
    return job


def test_batch_replay_does_not_lose_or_duplicate_rows(spark, tmp_path):
    rows_by_table = {
        **made_up.make_tables(),
        "api_payloads": made_up.api_payloads()[::-1],
    }
    archive = write_archive(tmp_path / "archive", **rows_by_table)
    read_static = partial(read_table, spark, archive)
    training_df = read_static("daily_panel").filter(
        f"obs_date < DATE '{MODEL_CUTOFF_DATE}'"
    )
    training.train_market_models(training_df, str(tmp_path))
    models_df = training.market_models_table(spark, str(tmp_path)).read()
    job_factories = {
        "stream_delivery_monitor": feed.DeliveryMonitor,
        "stream_month_end_panel": feed.MonthEndPanel,
        "stream_curve_spread": feed.CurveSpread,
        "stream_current_percentile": feed.CurrentPercentile,
        "stream_barrier_labels": feed.BarrierLabels,
        "stream_payload_ingest": partial(
            deliveries.PayloadIngest, catalog=default_catalog(spark)
        ),
        "stream_workbook_intake": partial(
            deliveries.WorkbookIntake, grids=read_static("sheet_cells")
        ),
        "stream_regime_alerts": partial(
            panels.RegimeAlerts, sides=read_static("side_series")
        ),
        "stream_tactical_scoring": partial(
            panels.TacticalScoring, models=models_df, start=MODEL_CUTOFF_DATE
        ),
    }
    # The second batch contains revisions, redelivered records and older or higher-priority files.
    split_indices = {"observations": 600, "daily_panel": 550, "monthly_panel": 300}

    def check_replay(name):
        def create_job():
            return job_factories[name](spark, str(tmp_path / name / "store"))

        landing_dir = tmp_path / name / "landing"
        input_rows = rows_by_table[create_job().arrives]
        split_index = split_indices.get(create_job().arrives, 8)
        assert not deliver_and_process(
            create_job(), landing_dir, input_rows[:split_index]
        ).isEmpty()
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            deliver_and_process(
                fail_before_commit(create_job()), landing_dir, input_rows[split_index:]
            )
        result = create_job().catch_up(str(landing_dir)).toArrow()
        if name in CHECKS:
            CHECKS[name](result, archive)
        else:
            assert_same_rows(result, run_reference_sql(archive, name))

    run_concurrently(spark, *(partial(check_replay, name) for name in job_factories))
    undated_table = feed.MonthEndPanel(
        spark, str(tmp_path / "stream_month_end_panel" / "store")
    ).undated
    assert rows_of(undated_table.read(), "obs_id") == [(9000,)]
    messages_table = feed.DeliveryMonitor(
        spark, str(tmp_path / "stream_delivery_monitor" / "store")
    ).messages
    assert rows_of(messages_table.read(), "obs_id") == sorted(
        {row[:1] for row in rows_by_table["observations"]}
    )


def test_merge_revisions_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    rows = made_up.observations()
    store_path = str(tmp_path)
    first_df, second_df = (
        table(spark, "observations", chunk) for chunk in (rows[:600], rows[600:])
    )
    merges.merge_revisions(first_df, store_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("emberline.files.publish_text", raise_interrupted)
        merges.merge_revisions(second_df, store_path)
    publications = merges.publication_table(spark, store_path)
    assert publications.read().count() == 600
    for batch_df in (second_df, first_df):
        merges.merge_revisions(batch_df, store_path)
    archive = write_archive(tmp_path / "archive", observations=rows)
    assert_same_rows(
        vintages.select_versions(publications.read()),
        run_reference_sql(archive, "revision_history"),
    )


def test_compaction_bounds_live_folders_and_retained_revisions(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for n in range(40):
        revision = made_up.make_message(n, 1, "X", NOON, float(n))
        pq.write_table(
            make_arrow_table("observations", [revision] * 2),
            landing_dir / f"{n}.parquet",
        )
    job = feed.CurrentPercentile(spark, str(tmp_path / "store"))
    assert rows_of(job.catch_up(str(landing_dir), 1), "obs_value", "n_values") == [
        (39, 1)
    ]
    for sink in (job.log, job.board):
        assert (
            sink.next_version() == 40
            and len(sink.live_folders()) <= MAX_WRITES_PER_PARTITION
        )
    assert job.log.read().count() <= MAX_WRITES_PER_PARTITION


def test_retracted_series_is_removed_from_current_percentiles(spark, tmp_path):
    job = feed.CurrentPercentile(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    assert (
        deliver_and_process(
            job, landing_dir, [made_up.make_message(1, 1, "X", NOON, 1.0)]
        ).count()
        == 1
    )
    assert (
        deliver_and_process(
            job, landing_dir, [made_up.make_message(2, 1, "X", NOON, None)]
        ).count()
        == 0
    )


def test_series_is_removed_when_selected_workbook_is_unreadable(spark, tmp_path):
    job = deliveries.WorkbookIntake(
        spark, str(tmp_path / "store"), table(spark, "sheet_cells", [])
    )
    landing_dir = tmp_path / "landing"
    valid_xlsx = xlsx({"S": [["Month", "Debit"], ["2025-01", 5]]})
    initial_df = deliver_and_process(
        job, landing_dir, [(1, 1, "b margin.xlsx", NOON, valid_xlsx)]
    )
    assert rows_of(initial_df) == [(1, "margin_debt", date(2025, 1, 31), 5, 1)]
    # The last file has deliberately invalid content to simulate an unreadable workbook.
    second_batch = [(2, 1, "a margin.xlsx", NOON + timedelta(1), valid_xlsx)]
    second_batch.append((3, 1, "c margin.xlsx", NOON, b"?"))
    assert rows_of(deliver_and_process(job, landing_dir, second_batch)) == []
    assert rows_of(job.refused.read(), "delivery_id", "reason") == [(3, "unreadable")]


def test_history_correction_retracts_alerts(spark, tmp_path):
    job = panels.RegimeAlerts(
        spark, str(tmp_path / "store"), table(spark, "side_series", [])
    )
    monthly_rows = made_up.make_panel_rows(1, made_up.month_ends(110), seed=1)
    rows = made_up.add_row_ids(
        [*monthly_rows, *({**row, "vix": None} for row in monthly_rows)]
    )
    assert not deliver_and_process(job, tmp_path / "landing", rows[:110]).isEmpty()
    assert deliver_and_process(job, tmp_path / "landing", rows[110:]).isEmpty()
    assert job.history.read().filter("heat_score IS NULL").count() == 110
