"""Incrementally upsert new deliveries into stored tables, writing only the affected rows.

Each stored value tracks its source delivery and is overwritten only by a later one. Merges are
therefore idempotent, and the final values do not depend on the order of the deliveries.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.arithmetic import finite_or_null
from emberline.functions.dates import month_end
from emberline.jobs import loads
from emberline.operators.panels import align_outer, deduplicate_dates
from emberline.operators.relational import (
    aggregate,
    with_columns,
    keep_latest,
    filter_by_incoming_keys,
    union_all,
)
from emberline.plans import heat, ingest, rejects, vintages
from emberline.runtime import cached, materialize, run_concurrently, repartition_by_keys
from emberline.series import FEED, MASTER_SERIES, PANEL, START_DATE
from emberline.sinks.merged import MergedTable
from emberline.sinks.outputs import (
    HISTORY_COLUMNS,
    MASTER_COLUMNS,
    PANEL_KEY,
    get_quarantine_table,
)
from emberline.sinks.tables import StoredTable
from emberline.sources.archive import TABLE_SCHEMAS
from emberline.sources.corrections import scan_lines
from emberline.sources.payloads import validate_payloads, repartition_payloads

SIDE_KEY = ("market_id", "source_name", "obs_date")
CORRECTION_ORDER = ("landed_at", "csv_id", "line_no")


def daily_table(spark: SparkSession, store: str) -> MergedTable:
    """Return the daily master table. ``change_kind`` records the outcome of a row's last merge."""
    origin_type = "struct<fetched_at: timestamp_ntz, payload_id: bigint, item_idx: int>"
    origin_columns = ", ".join(f"{name}_origin {origin_type}" for name in MASTER_SERIES)
    schema = f"{MASTER_COLUMNS}, change_kind string, {origin_columns}"
    return MergedTable(
        spark, f"{store}/daily_panel", schema, PANEL.columns, *PANEL.columns
    )


def side_table(spark: SparkSession, store: str) -> MergedTable:
    """Return the side series table. A row with a null date only marks that a market has the source.

    ``changed_in`` is the table version that last inserted a row or changed its value.
    """
    schema = (
        "market_id bigint, source_name string, obs_date date, obs_value double, "
        "change_kind string, csv_id bigint, landed_at timestamp_ntz, line_no int, changed_in int"
    )
    return MergedTable(spark, f"{store}/side_series", schema, SIDE_KEY, "market_id")


def history_table(spark: SparkSession, store: str) -> MergedTable:
    """Return the score history table, which holds unrounded scores."""
    return MergedTable(
        spark, f"{store}/score_history", HISTORY_COLUMNS, PANEL.keys, "market_id"
    )


def scored_inputs_table(spark: SparkSession, store: str) -> MergedTable:
    """Return the table of each market's master digest and side version as of its last scoring."""
    schema = "market_id bigint, digest bigint, side_version int"
    return MergedTable(spark, f"{store}/scored_inputs", schema, PANEL.keys, "market_id")


def restatement_table(spark: SparkSession, store: str) -> StoredTable:
    """Return the table of old and new scores for the most recently rescored markets."""
    schema = (
        f"{PANEL_KEY}, old_score double, new_score double, old_regime string, new_regime string, "
        "is_restated boolean"
    )
    return StoredTable(spark, f"{store}/restatements", schema)


def publication_table(spark: SparkSession, store: str) -> MergedTable:
    """Return the table of all observation publications; those that start a version are numbered."""
    schema = f"{TABLE_SCHEMAS['observations']}, version_no int, valid_to timestamp_ntz"
    merge_key = vintages.PUBLICATIONS.columns
    return MergedTable(
        spark, f"{store}/publications", schema, merge_key, "market_id", "observed_at"
    )


def store_daily_master(daily: DataFrame, store: str) -> None:
    """Initialise the daily master table from a raw panel."""
    null_origins = {f"{name}_origin": "NULL" for name in MASTER_SERIES}
    master_df = with_columns(
        deduplicate_dates(daily, PANEL, MASTER_SERIES),
        change_kind="'unchanged'",
        **null_origins,
    )
    daily_table(daily.sparkSession, store).overwrite(master_df)


def merge_payloads(
    payloads: DataFrame, catalog: DataFrame, store: str, start: date = START_DATE
) -> None:
    """Upsert payloads into the daily master.

    Updates individual cells, including to null, and inserts new dates and markets.
    """
    spark = payloads.sparkSession
    table = daily_table(spark, store)
    quarantine_table = get_quarantine_table(spark, store, "merged_payloads")
    payloads, n_partitions = repartition_payloads(payloads)
    with cached(
        rejects.clear_valid_content(validate_payloads(payloads), "payload")
    ) as validated_df:
        incoming_df = ingest.listed_values(validated_df, catalog, start)
        existing_df = table.read_touched(
            incoming_df, PANEL.keys, period=month_end("obs_date")
        )
        # Shuffle each side once, before the incoming values are pivoted into wide daily rows.
        existing_df, incoming_df = (
            repartition_by_keys(df, n_partitions, *PANEL.columns)
            for df in (existing_df, incoming_df)
        )
        changes_df = _get_changed_days(existing_df, incoming_df)
        run_concurrently(
            spark,
            lambda: quarantine_table.merge(rejects.payload_rejects(validated_df)),
            lambda: _merge_if_not_empty(table, changes_df),
        )


def _get_changed_days(existing_df: DataFrame, listed: DataFrame) -> DataFrame:
    """Return merged rows for the dates where any incoming cell is newer than its stored origin."""
    latest_expr = (
        f"max(struct(struct({', '.join(ingest.LISTING_ORDER)}) AS origin, obs_value))"
    )
    incoming_df = align_outer(listed, PANEL, "series_name", MASTER_SERIES, latest_expr)
    joined_df = incoming_df.alias("new").join(
        existing_df.alias("old"), list(PANEL.columns), "left"
    )

    origins = {
        name: f"greatest(new.{name}.origin, old.{name}_origin)"
        for name in MASTER_SERIES
    }
    keep_existing = {
        name: f"{origins[name]} <=> old.{name}_origin" for name in MASTER_SERIES
    }
    values = {
        name: f"if({keep_existing[name]}, old.{name}, new.{name}.obs_value)"
        for name in keep_existing
    }
    is_unchanged = " AND ".join(
        f"{value} <=> old.{name}" for name, value in values.items()
    )
    return joined_df.filter(f"NOT ({' AND '.join(keep_existing.values())})").selectExpr(
        *PANEL.columns,
        *(f"{value} AS {name}" for name, value in values.items()),
        f"{_classify_change(is_unchanged)} AS change_kind",
        *(f"{origin} AS {name}_origin" for name, origin in origins.items()),
    )


def store_side_series(sides: DataFrame, store: str) -> None:
    """Initialise the side series table from raw rows."""
    table = side_table(sides.sparkSession, store)
    series_df = with_columns(
        keep_latest(sides, SIDE_KEY, ["row_id"]),
        obs_value=finite_or_null("obs_value"),
        change_kind="'unchanged'",
        changed_in=str(table.next_version()),
        **dict.fromkeys(CORRECTION_ORDER, "NULL"),
    )
    table.overwrite(series_df)


def merge_corrections(csv_files: DataFrame, store: str) -> None:
    """Upsert side series values from correction files. Nulls also overwrite existing values."""
    spark = csv_files.sparkSession
    table = side_table(spark, store)
    with cached(csv_files):
        lines = scan_lines(csv_files)
        existing_df = table.read_touched(csv_files, ["market_id", "source_name"])
        changes_df = _get_changed_values(existing_df, lines, table.next_version())
        run_concurrently(
            spark,
            lambda: loads.quarantine_corrections(csv_files, lines, store),
            lambda: _merge_if_not_empty(table, changes_df),
        )


def _get_changed_values(
    existing_df: DataFrame, lines: DataFrame, version: int
) -> DataFrame:
    """Return the latest valid correction per key, if it is newer than the one already applied."""
    valid_df = lines.filter("status = 'ok'").select(
        *SIDE_KEY, "obs_value", *CORRECTION_ORDER
    )
    incoming_df = keep_latest(valid_df, SIDE_KEY, CORRECTION_ORDER)
    joined_df = incoming_df.alias("new").join(
        existing_df.alias("old"), list(SIDE_KEY), "left"
    )
    new_order, old_order = (
        ", ".join(f"{alias}.{c}" for c in CORRECTION_ORDER) for alias in ("new", "old")
    )
    change_kind_expr = _classify_change("new.obs_value <=> old.obs_value")
    return joined_df.filter(f"struct({new_order}) > struct({old_order})").selectExpr(
        *SIDE_KEY,
        *(f"new.{name}" for name in ("obs_value", *CORRECTION_ORDER)),
        f"{change_kind_expr} AS change_kind",
        f"if({change_kind_expr} = 'unchanged', old.changed_in, {version}) AS changed_in",
    )


def refresh_side_series(
    spark: SparkSession,
    landing: str,
    store: str,
    date_formats: ingest.DateFormats | None = None,
) -> DataFrame:
    """Fully replace each stored side series for which a usable page or workbook has landed.

    Other series are left unchanged. Returns every date in the previous or new state with its
    ``old_value``, ``new_value`` and ``change_kind``: 'kept', 'inserted', 'deleted' or 'replaced'.
    """
    deliveries = run_concurrently(
        spark,
        lambda: loads.read_page_deliveries(spark, landing, date_formats=date_formats),
        lambda: loads.read_workbook_deliveries(
            spark, landing, date_formats=date_formats
        ),
    )
    series_df, rejected_df, refresh_keys = map(union_all, zip(*deliveries, strict=True))
    table = side_table(spark, store)
    refresh_keys = materialize(refresh_keys)
    retained_df = (
        table.read()
        .filter("obs_date IS NOT NULL")
        .join(refresh_keys, refresh_keys.columns, "left_anti")
    )

    existing_df = table.read_touched(refresh_keys, refresh_keys.columns).filter(
        "obs_date IS NOT NULL"
    )
    existing_df = existing_df.selectExpr(
        *SIDE_KEY, "obs_value AS old_value", "true AS was_stored"
    )
    incoming_df = series_df.selectExpr(
        *SIDE_KEY, "obs_value AS new_value", "true AS is_delivered"
    )
    change_kind_expr = """CASE WHEN was_stored IS NULL THEN 'inserted'
        WHEN is_delivered IS NULL THEN 'deleted' ELSE 'replaced' END AS change_kind"""
    joined_df = existing_df.join(incoming_df, list(SIDE_KEY), "full")
    diff_df = materialize(
        joined_df.selectExpr(*SIDE_KEY, "old_value", "new_value", change_kind_expr)
    )
    run_concurrently(
        spark,
        lambda: get_quarantine_table(spark, store, "side_deliveries").merge(
            rejected_df
        ),
        lambda: _store_differences(table, diff_df),
    )
    retained_exprs = (
        "obs_value AS old_value",
        "obs_value AS new_value",
        "'kept' AS change_kind",
    )
    return diff_df.unionByName(retained_df.selectExpr(*SIDE_KEY, *retained_exprs))


def _store_differences(table: MergedTable, diff_df: DataFrame) -> None:
    changes_df = diff_df.filter(
        "change_kind != 'replaced' OR NOT old_value <=> new_value"
    )
    if changes_df.isEmpty():
        return
    # Deletes leave a tombstone with a null date, so the next rescoring detects the change.
    upserts_df = with_columns(
        changes_df,
        obs_date="if(change_kind = 'deleted', NULL, obs_date)",
        obs_value="new_value",
        change_kind="if(change_kind = 'inserted', 'inserted', 'updated')",
        changed_in=str(table.next_version()),
        **dict.fromkeys(CORRECTION_ORDER, "NULL"),
    )
    deletes_df = changes_df.filter("change_kind = 'deleted'")
    table.merge(upserts_df.drop("old_value").distinct(), cleared=deletes_df)


def _classify_change(is_unchanged: str) -> str:
    return (
        "CASE WHEN old.change_kind IS NULL THEN 'inserted' "
        f"WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    )


def _merge_if_not_empty(table: MergedTable, changes_df: DataFrame) -> None:
    changes_df = materialize(changes_df)
    if not changes_df.isEmpty():
        table.merge(changes_df)


def update_score_history(monthly: DataFrame, store: str) -> None:
    """Incrementally update the score history from the monthly master and the stored side series.

    Only markets whose master rows or side values changed are rescored. After the initial load,
    restatements of their past scores are also published. The scored inputs are written last, so
    retrying an interrupted run selects the same markets.
    """
    spark = monthly.sparkSession
    side_series = side_table(spark, store)
    history = history_table(spark, store)
    scored_inputs = scored_inputs_table(spark, store)
    version = scored_inputs.next_version()
    current_inputs = with_columns(
        _compute_master_digests(monthly),
        side_version=str(side_series.next_version() - 1),
    )
    if not version:
        sides = with_columns(side_series.read(), row_id="0L")
        history.overwrite(heat.heat_scores(monthly, sides), version)
        scored_inputs.overwrite(current_inputs, version)
        return

    stale_markets = materialize(
        _find_stale_markets(current_inputs, scored_inputs.read(), side_series.read())
    )
    if stale_markets.isEmpty():
        return
    sides = with_columns(
        side_series.read_touched(stale_markets, PANEL.keys), row_id="0L"
    )
    new_scores = materialize(
        heat.heat_scores(
            filter_by_incoming_keys(monthly, stale_markets, PANEL.keys), sides
        )
    )
    old_scores = history.read_touched(stale_markets, PANEL.keys, before=version)
    run_concurrently(
        spark,
        lambda: restatement_table(spark, store).overwrite(
            _build_restatements(old_scores, new_scores), version
        ),
        lambda: history.merge(new_scores, version, cleared=stale_markets),
    )
    scored_inputs.merge(
        stale_markets.filter("digest IS NOT NULL"), version, cleared=stale_markets
    )


def _compute_master_digests(monthly: DataFrame) -> DataFrame:
    """Compute an order-independent ``digest`` of each market's deduplicated, dated rows."""
    series_columns = [name for name in MASTER_SERIES if name in monthly.columns]
    hash_inputs = ", ".join(
        f"coalesce({name}, double('nan'))" for name in series_columns
    )
    digest_expr = f"bit_xor(xxhash64(obs_date, {hash_inputs}))"
    return aggregate(
        deduplicate_dates(monthly, PANEL, series_columns),
        PANEL.keys,
        digest=digest_expr,
    )


def _find_stale_markets(
    current_inputs: DataFrame, scored_inputs: DataFrame, sides: DataFrame
) -> DataFrame:
    """Return the current inputs of markets to rescore, with nulls for any no longer in the master."""
    (last_scored_version,) = scored_inputs.selectExpr(
        "coalesce(max(side_version), -1)"
    ).first()
    side_changes = aggregate(
        sides.filter(f"changed_in > {last_scored_version}"),
        PANEL.keys,
        n_changes="count(*)",
    )
    joined_df = current_inputs.join(
        scored_inputs.selectExpr("market_id", "digest AS scored"), "market_id", "full"
    )
    stale_markets = joined_df.join(side_changes, "market_id", "left").filter(
        "NOT digest <=> scored OR (n_changes > 0 AND digest IS NOT NULL)"
    )
    return stale_markets.select(*current_inputs.columns)


def _build_restatements(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    joined_df = new_scores.alias("new").join(
        old_scores.alias("old"), list(PANEL.columns), "left"
    )
    return joined_df.selectExpr(
        *PANEL.columns,
        "old.heat_score AS old_score",
        "new.heat_score AS new_score",
        "old.regime AS old_regime",
        "new.regime AS new_regime",
        "coalesce(abs(new.heat_score - old.heat_score) > 1e-9, "
        "NOT new.heat_score <=> old.heat_score) AS is_restated",
    )


def correct_and_rescore(csv_files: DataFrame, monthly: DataFrame, store: str) -> None:
    """Store the baseline score history, merge corrections, and rescore the affected markets."""
    update_score_history(monthly, store)
    merge_corrections(csv_files, store)
    update_score_history(monthly, store)


def merge_revisions(messages: DataFrame, store: str) -> None:
    """Merge a batch of feed messages into the version history of the affected observations."""
    table = publication_table(messages.sparkSession, store)
    existing_df = table.read_touched(messages, FEED.keys, period=FEED.time)
    version_expr = "struct(version_no, valid_to)"
    combined_df = union_all(
        [
            messages,
            existing_df.selectExpr(*messages.columns, f"{version_expr} AS stored_as"),
        ]
    )
    table.merge(
        vintages.number_versions(combined_df).filter(
            f"NOT {version_expr} <=> stored_as"
        )
    )
