"""Point-in-time heat scores, computed only from the values published by each date.

Each month has its own *vintage* of the market's full history, with fills, signals and ranks
recomputed. Fills and signals can differ from the previous vintage only from the first updated row
onward, so only that range is emitted. Each range is treated as a separate series and uses the
standard score expressions. Its last row is then ranked against all rows as of that vintage.
"""

import re

from pyspark.sql import DataFrame

from emberline.functions.arithmetic import finite_or_null
from emberline.functions.dates import to_calendar_date
from emberline.functions.text import sql_literal, sql_literals
from emberline.functions.windows import SeriesWindow
from emberline.operators.panels import align_outer, forward_fill, first_available_series
from emberline.operators.relational import aggregate, with_columns, union_all
from emberline.operators.restatements import get_restated_rows
from emberline.operators.scoring import ScoreSpec, latest_score
from emberline.plans import heat
from emberline.runtime import (
    materialize,
    get_shuffle_partitions,
    repartition_by_keys,
    estimate_task_count,
)
from emberline.series import CREDIT_SERIES, MASTER_SERIES, PANEL, SIDE_SOURCES

VINTAGE = SeriesWindow(("market_id", "as_of"), "obs_date")

# Window over the revisions of one spine row, ordered by the date they became known.
_REVISION_TIMELINE = SeriesWindow(PANEL.columns, "known_from")


def point_in_time_scores(
    monthly: DataFrame, sides: DataFrame, publications: DataFrame
) -> DataFrame:
    """Return each month's ``known_score``, current ``final_score`` and difference, ``hindsight``.

    A value is available from its publication date. The latest publication so far supplies its
    provisional value if it has one; otherwise the stored value is used. A side source is
    available to a market from its first publication onward.
    """
    spec = heat.build_heat_spec(
        first_available_series(monthly, CREDIT_SERIES), line=VINTAGE
    )
    names = _referenced_series(spec)
    # Pass the stored values through with the current scores so the spine is built only once.
    spine = materialize(
        heat.heat_scores(monthly, sides, unfilled=names).selectExpr(
            *PANEL.columns,
            "heat_score",
            "regime",
            *(f"{x}_unfilled AS {x}" for x in names),
        )
    )
    # The rows fan out below, which AQE cannot anticipate when it coalesces small partitions.
    n_tasks = estimate_task_count(
        spine.sparkSession, spine.count() * (heat.LOOKBACK + 1)
    )
    # Use at least the session's shuffle partition count, or a join would trigger another shuffle.
    n_tasks = n_tasks and max(n_tasks, get_shuffle_partitions(spine.sparkSession))
    vintages = _build_vintages(spine, publications, names, spec.min_periods, n_tasks)
    known_scores = latest_score(vintages, VINTAGE, spec, n_tasks)
    known_scores = known_scores.selectExpr(
        "market_id",
        "as_of AS obs_date",
        "heat_score AS known_score",
        "regime AS known_regime",
    )
    return spine.join(known_scores, list(PANEL.columns), "left").selectExpr(
        *PANEL.columns,
        "known_score",
        "coalesce(known_regime, '') AS known_regime",
        "heat_score AS final_score",
        "regime AS final_regime",
        "heat_score - known_score AS hindsight",
    )


def _referenced_series(spec: ScoreSpec) -> list[str]:
    """List the series used by any signal. Spark cannot prune unused columns through a Python UDF."""
    tokens = re.findall(r"\w+", " ".join(spec.signals.values()))
    return [name for name in MASTER_SERIES + SIDE_SOURCES if name in tokens]


def _build_vintages(
    spine: DataFrame,
    publications: DataFrame,
    names: list[str],
    min_rows: int,
    n_tasks: int | None,
) -> DataFrame:
    """Return the filled spine rows restated at each ``as_of`` date, from the ``min_rows``-th onward."""
    published = with_columns(publications, day=to_calendar_date("published_at")).filter(
        "day IS NOT NULL"
    )
    start_date_aggs = {
        f"{s}_since": f"min(if(series_name = {sql_literal(s)}, day, NULL))"
        for s in SIDE_SOURCES
    }
    side_publications = published.filter(
        f"series_name IN ({sql_literals(SIDE_SOURCES)})"
    )
    start_dates = aggregate(side_publications, PANEL.keys, **start_date_aggs)
    cells = _combine_spine_and_publications(spine, published, names, n_tasks)
    # All downstream steps reuse one shuffle by market and one sort; the hash join adds neither.
    cells, start_dates = (
        repartition_by_keys(df, n_tasks, *PANEL.keys) for df in (cells, start_dates)
    )
    states = _point_in_time_states(
        cells.join(start_dates.hint("shuffle_hash"), "market_id", "left"), names
    )
    flags = {f"has_{s}": f"{s}_since" for s in SIDE_SOURCES}
    return get_restated_rows(
        states, VINTAGE, "known_from", names, flags, heat.LOOKBACK, min_rows, n_tasks
    )


def _combine_spine_and_publications(
    spine: DataFrame, published: DataFrame, names: list[str], n_tasks: int | None
) -> DataFrame:
    """Return each spine row's published values as of its own date and each later revision date.

    That date is ``known_from``. One extra row with a null ``known_from`` holds the stored values.
    """
    stored = spine.select(*PANEL.columns, *names).dropna(subset=PANEL.columns)
    spine_markers = stored.selectExpr(*PANEL.columns, "'on_spine' AS series_name")
    updates = published.filter(f"series_name IN ({sql_literals(names)})").dropna(
        subset=PANEL.columns
    )
    # Shuffle before pivoting, since few publications share a cell and a day. Publications per
    # market are unbounded, so aggregate by date before moving a market into a single task.
    events = repartition_by_keys(
        union_all([updates, spine_markers]), n_tasks, *PANEL.columns
    )
    events = with_columns(
        events, known_from=f"greatest({to_calendar_date('published_at')}, obs_date)"
    )
    # NaN is a sentinel for a publication of the stored value.
    value_expr = f"coalesce({finite_or_null('early_value')}, double('nan'))"
    latest_expr = f"max_by({value_expr}, struct(published_at, publication_id))"
    pivot_cols = [*names, "on_spine"]
    revisions = forward_fill(
        align_outer(events, _REVISION_TIMELINE, "series_name", pivot_cols, latest_expr),
        _REVISION_TIMELINE,
        pivot_cols,
    )
    return union_all(
        [revisions.filter("on_spine IS NOT NULL").drop("on_spine"), stored]
    )


def _point_in_time_states(cells: DataFrame, names: list[str]) -> DataFrame:
    """Return each spine row's state per ``known_from`` date, resolving NaN to the stored value."""
    # The row holding the stored values has a null known_from, so it sorts first.
    resolved_exprs = {
        name: f"nanvl({name}, {_REVISION_TIMELINE.so_far(f'first({name})')})"
        for name in names
    }
    return with_columns(cells, **resolved_exprs).filter("known_from IS NOT NULL")
