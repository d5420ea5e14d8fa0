"""Reference implementations of queries that recompute the heat score from modified inputs."""

import math
import tempfile
from pathlib import Path

import pandas as pd

from emberline.queries import definitions
from tests.brute_force import deliveries, models
from tests.support import read_archive_table, run_reference_sql, write_archive

KEY = ["market_id", "obs_date"]
SOURCES = ["cape", "sp500_long", "margin_debt", "naaim", "aaii_spread"]


def scores(archive, **overrides):
    return (
        run_reference_sql(archive, "heat_scores", **overrides)
        .to_pandas()
        .sort_values(KEY)
    )


def source_ablation(archive):
    flags_df = run_reference_sql(archive, "source_flags").to_pandas()
    rows = []
    for source in SOURCES:
        ablated_df = scores(
            archive, side_series=f"FROM {{}} WHERE source_name <> '{source}'"
        )
        joined_df = (
            scores(archive)
            .merge(ablated_df, on=KEY)
            .merge(flags_df[flags_df[f"has_{source}"]])
        )
        for market, market_df in joined_df.groupby("market_id"):
            full = market_df.heat_score_x
            reduced = market_df.heat_score_y
            shift = (full - reduced).abs()
            counts = (full.count(), reduced.count())
            rows.append(
                (market, source, *counts, shift.mean(), shift.max(), reduced.iloc[-1])
            )
    columns = (
        "market_id source_name n_scored_with n_scored_without mean_shift max_shift"
    )
    return pd.DataFrame(rows, columns=[*columns.split(), "latest_score_without"])


def recompute_score_history(archive):
    """Recompute the full score history after upserting all corrections into the side series."""
    upsert_sql = (
        definitions.build_statement("side_series_upsert")
        .replace("{", "{{")
        .replace("}", "}}")
    )
    side_series_sql = f"""
        WITH side_series AS (FROM {{}})
        SELECT 0 AS row_id, market_id, source_name, obs_date, obs_value FROM ({upsert_sql})
        UNION ALL FROM side_series WHERE obs_date IS NULL"""
    return scores(archive, side_series=side_series_sql)


def score_incremental_refresh(archive):
    upserted_df = run_reference_sql(archive, "side_series_upsert").to_pandas()
    joined_df = scores(archive).merge(recompute_score_history(archive), on=KEY)
    joined_df = joined_df[
        joined_df.market_id.isin(
            upserted_df.market_id[upserted_df.change_kind != "unchanged"]
        )
    ]
    old = joined_df.heat_score_x
    new = joined_df.heat_score_y
    return joined_df[KEY].assign(
        old_score=old,
        new_score=new,
        old_regime=joined_df.regime_x,
        new_regime=joined_df.regime_y,
        is_restated=(old.isna() != new.isna()) | ((old - new).abs() > 1e-9),
    )


def monthly_refresh_run(archive):
    daily_rows, monthly_rows = (
        run_reference_sql(archive, f"{n}_master_load").to_pylist()
        for n in ("daily", "monthly")
    )
    loaders = [deliveries.page_series] * 2 + [deliveries.workbook_source] * 3
    side_rows = [
        (0, market, source, day, value)
        for source, load in zip(SOURCES, loaders)
        for market, day, value in load(archive, source).itertuples(index=False)
    ]
    with tempfile.TemporaryDirectory() as tmp_dir:
        refreshed_archive = write_archive(
            Path(tmp_dir),
            daily_panel=daily_rows,
            monthly_panel=monthly_rows,
            side_series=side_rows,
        )
        history_df = (
            run_reference_sql(refreshed_archive, "heat_score_history")
            .to_pandas()
            .sort_values(KEY)
        )
        reports_df = models.tactical_report(refreshed_archive)
    rows = []
    for market, market_df in history_df.groupby("market_id"):
        scored_df = market_df.dropna(subset="heat_score")[
            ["obs_date", "heat_score", "regime"]
        ]
        n_days = sum(row["market_id"] == market for row in daily_rows)
        n_sources = len({row[2] for row in side_rows if row[1] == market})
        latest = scored_df.iloc[-1] if len(scored_df) else [None] * 3
        rows.append(
            (market, n_days, len(market_df), n_sources, len(scored_df), *latest)
        )
    columns = (
        "market_id n_days n_months n_sources n_scored last_scored heat_score regime"
    )
    predictions_df = reports_df[
        ["market_id", "as_of", "p_rally", "p_decline", "net", "n_samples"]
    ]
    return pd.DataFrame(rows, columns=columns.split()).merge(predictions_df, how="left")


def point_in_time_heat_score(archive):
    """Compute point-in-time scores by treating each monthly vintage as a separate market."""
    spine = run_reference_sql(archive, "monthly_spine").to_pylist()
    dated_rows = (
        row
        for row in read_archive_table(archive, "publications").to_pylist()
        if row["published_at"]
    )
    publications = sorted(
        dated_rows, key=lambda row: (row["published_at"], row["publication_id"])
    )
    history_df = scores(archive).reset_index(drop=True)
    monthly_rows = []
    side_rows = []
    for market, market_df in history_df.groupby("market_id"):
        spine_by_date = {
            row["obs_date"]: row for row in spine if row["market_id"] == market
        }
        market_publications = [
            row for row in publications if row["market_id"] == market
        ]
        for vintage, as_of in market_df.obs_date.items():
            snapshot = {day: {} for day in spine_by_date if day <= as_of}
            available = [
                row
                for row in market_publications
                if row["published_at"].date() <= as_of
            ]
            for row in available:
                name, day, early_value = (
                    row["series_name"],
                    row["obs_date"],
                    row["early_value"],
                )
                if day in snapshot:
                    has_early_value = early_value is not None and math.isfinite(
                        early_value
                    )
                    snapshot[day][name] = (
                        early_value if has_early_value else spine_by_date[day].get(name)
                    )
            side_rows += [
                (0, vintage, name, None, None)
                for name in {r["series_name"] for r in available}
            ]
            for day, values in snapshot.items():
                monthly_rows.append(
                    {"row_id": 0, "market_id": vintage, "obs_date": day, **values}
                )
                side_rows += [
                    (0, vintage, name, day, values[name])
                    for name in values.keys() & SOURCES
                ]
    with tempfile.TemporaryDirectory() as tmp_dir:
        vintages_df = scores(
            write_archive(
                Path(tmp_dir), monthly_panel=monthly_rows, side_series=side_rows
            )
        )
    latest_df = vintages_df.drop_duplicates("market_id", keep="last").set_index(
        "market_id"
    )
    return history_df[KEY].assign(
        known_score=latest_df.heat_score,
        known_regime=latest_df.regime,
        final_score=history_df.heat_score,
        final_regime=history_df.regime,
        hindsight=history_df.heat_score - latest_df.heat_score,
    )
