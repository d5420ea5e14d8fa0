"""Clean, align, resample, join and select time series on a common calendar.

Each operator first reduces its input to one row per key and date using partial aggregation.
Subsequent windows therefore process at most one row per calendar day, regardless of input skew.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from emberline.functions.arithmetic import finite_or_null
from emberline.functions.dates import month_end, month_ends_until
from emberline.functions.text import select_option, sql_literal, sql_literals
from emberline.functions.windows import SeriesWindow
from emberline.operators.relational import (
    aggregate,
    with_columns,
    explode_cases,
    keep_latest,
)

DAYS_PER_YEAR = 365.25
MAX_LOOKUP_ENTRIES = 256


def deduplicate_dates(
    rows: DataFrame,
    line: SeriesWindow,
    value_cols: Sequence[str],
    order_col: str = "row_id",
) -> DataFrame:
    """Keep the latest row per key and date by ``order_col``, setting non-finite values to null."""
    dated = rows.filter(f"{line.time} IS NOT NULL").selectExpr(
        *line.columns, order_col, *value_cols
    )
    return keep_latest(dated, line.columns, [order_col]).selectExpr(
        *line.columns, *(f"{finite_or_null(name)} AS {name}" for name in value_cols)
    )


def select_series(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose ``series_id`` is in ``catalog`` and add their ``series_name``.

    A small catalog is inlined as a scan filter and a lookup expression, because joining on a
    low-cardinality key would shuffle the table into only a few tasks. A large catalog is joined.
    """
    catalog = catalog.select("series_id", "series_name")
    entries = catalog.take(MAX_LOOKUP_ENTRIES + 1)
    if not 0 < len(entries) <= MAX_LOOKUP_ENTRIES:
        return rows.join(catalog, "series_id")
    names_by_id = {series_id: sql_literal(name) for series_id, name in entries}
    filtered = rows.filter(f"series_id IN ({sql_literals(names_by_id)})")
    return with_columns(filtered, series_name=select_option("series_id", names_by_id))


def filter_since(rows: DataFrame, time: str, start: date) -> DataFrame:
    """Keep rows dated on or after ``start``."""
    return rows.filter(f"{time} >= {sql_literal(start)}")


def align_outer(
    rows: DataFrame,
    line: SeriesWindow,
    series_col: str,
    series_names: Sequence[str],
    agg_expr: str,
) -> DataFrame:
    """Pivot long-format rows to one column per series, over the union of all series' dates.

    ``agg_expr`` reduces the rows for each series and date to one value. Dates are kept even if all
    their values are null. Equivalent to an n-way full outer join, but needs only one shuffle.
    """
    pivot_exprs = {
        name: f"{agg_expr} FILTER (WHERE {series_col} = {sql_literal(name)})"
        for name in series_names
    }
    return aggregate(rows, line.columns, **pivot_exprs)


def last_value_expr(value: str, time: str) -> str:
    """Return a SQL aggregate for the latest non-null ``value`` in a group."""
    return f"max_by({value}, CASE WHEN {value} IS NOT NULL THEN {time} END)"


def add_missing_months(monthly: DataFrame, line: SeriesWindow) -> DataFrame:
    """Insert a row of nulls for each missing month between a key's first and last month end."""
    value_cols = [name for name in monthly.columns if name not in line.columns]
    with_next = with_columns(monthly, _next=line.lead(line.time))
    return with_columns(
        with_next, _month=f"explode({month_ends_until(line.time, '_next')})"
    ).selectExpr(
        *line.keys,
        f"_month AS {line.time}",
        *(
            f"CASE WHEN _month = {line.time} THEN {name} END AS {name}"
            for name in value_cols
        ),
    )


def resample_last(
    rows: DataFrame, line: SeriesWindow, value_cols: Sequence[str]
) -> DataFrame:
    """Resample to month end using each column's last non-null value, keeping empty months."""
    by_month = with_columns(
        rows, _moment=line.time, **{line.time: month_end(line.time)}
    )
    last_exprs = {name: last_value_expr(name, "_moment") for name in value_cols}
    return add_missing_months(aggregate(by_month, line.columns, **last_exprs), line)


def resample_mean(rows: DataFrame, line: SeriesWindow, value: str) -> DataFrame:
    """Compute ``n_values`` and ``mean_value`` per key and ``month_end``, omitting empty months."""
    by_month = with_columns(
        rows.dropna(subset=[line.time, value]), month_end=month_end(line.time)
    )
    return aggregate(
        by_month,
        [*line.keys, "month_end"],
        n_values="count(*)",
        mean_value=f"avg({value})",
    )


def forward_fill(
    panel: DataFrame, line: SeriesWindow, value_cols: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``value_cols``, with no limit on gap length."""
    return with_columns(panel, **{name: line.fill(name) for name in value_cols})


def forward_extremes(
    rows: DataFrame, line: SeriesWindow, value: str, horizons: Sequence[int]
) -> DataFrame:
    """Add ``high_<n>`` and ``low_<n>`` over the next ``n`` rows of a series that has no gaps.

    Both are null if fewer than ``n`` rows follow. Spark recomputes a sliding frame for every row,
    so only one short frame is used and each longer horizon is derived from the previous one.
    """
    span = math.isqrt(2 * min(horizons))
    high_expr = line.forward_high(value, span)
    low_expr = line.forward_low(value, span)
    rows = with_columns(rows, **{f"high_{span}": high_expr, f"low_{span}": low_expr})
    temp_cols = [] if span in horizons else [f"high_{span}", f"low_{span}"]
    for horizon in sorted(set(horizons) - {span}):
        offsets = [*range(span, horizon - span, span), horizon - span]
        horizon_exprs = {}
        for prefix, sql_fn in (("high", "greatest"), ("low", "least")):
            span_col = f"{prefix}_{span}"
            leads = [line.lead(span_col, offset) for offset in offsets]
            horizon_exprs[f"{prefix}_{horizon}"] = (
                f"CASE WHEN {leads[-1]} IS NOT NULL THEN {sql_fn}({span_col}, {', '.join(leads)}) END"
            )
        rows = with_columns(rows, **horizon_exprs)
        span = horizon
    return rows.drop(*temp_cols)


def join_spine(
    spine: DataFrame, sides: DataFrame, line: SeriesWindow, sources: Sequence[str]
) -> DataFrame:
    """Add a value column and a ``has_<source>`` flag to the spine for each source.

    ``sides`` contains ``source_name``, ``obs_value`` and ``row_id`` per key and date. Dates must
    match exactly; this is not an as-of join. The flag is true if the key has any row from that
    source, even one with a null date.
    """
    pivoted = align_outer(
        sides.filter(sides["source_name"].isin(list(sources))),
        line,
        "source_name",
        sources,
        # Use NaN as a sentinel for null so that the row still marks the source as present.
        "max_by(coalesce(obs_value, double('nan')), row_id)",
    )
    # Keep unmatched source rows until the flags are computed, to avoid a second scan and join.
    joined = with_columns(spine, _on_spine="true").join(
        pivoted, list(line.columns), "full"
    )
    flagged = joined.selectExpr(
        *spine.columns,
        "_on_spine",
        *(f"{finite_or_null(source)} AS {source}" for source in sources),
        *(
            f"{line.whole(f'count({source})')} > 0 AS has_{source}"
            for source in sources
        ),
    )
    return flagged.filter("_on_spine").drop("_on_spine")


def first_available_series(panel: DataFrame, candidates: Sequence[str]) -> str:
    """Return the first candidate that is a column of ``panel``, even if that column is all null."""
    for name in candidates:
        if name in panel.columns:
            return name
    raise ValueError(f"The panel has none of the columns {', '.join(candidates)}.")


def _years_between(start_date: str, end_date: str) -> str:
    return f"datediff({end_date}, {start_date}) / {sql_literal(DAYS_PER_YEAR)}"


def history_span(
    panel: DataFrame, line: SeriesWindow, value_cols: Sequence[str]
) -> DataFrame:
    """Return the non-null count, date range and span in years per key and ``series_name``."""
    date_exprs = {
        name: f"CASE WHEN {name} IS NOT NULL THEN {line.time} END"
        for name in value_cols
    }
    span_exprs = {
        name: f"struct(count({expr}) AS n_values, min({expr}) AS first_date, max({expr}) AS last_date)"
        for name, expr in date_exprs.items()
    }
    cases = {name: {"_span": name} for name in value_cols}
    unpivoted = explode_cases(
        aggregate(panel, line.keys, **span_exprs), line.keys, "series_name", cases
    )
    years = _years_between("_span.first_date", "_span.last_date")
    return unpivoted.selectExpr(
        *line.keys, "series_name", "_span.*", f"{years} AS span_years"
    )


def select_series_by_history(
    line: SeriesWindow,
    candidates: Sequence[str],
    min_years: float,
    point_in_time: bool = False,
) -> str:
    """Return a window expression naming the first candidate with at least ``min_years`` of history.

    Uses each key's full history, or only rows up to the current one if ``point_in_time`` is set.
    """
    frame = line.so_far if point_in_time else line.whole
    branches = []
    for name in candidates:
        date_expr = f"CASE WHEN {name} IS NOT NULL THEN {line.time} END"
        years = _years_between(frame(f"min({date_expr})"), frame(f"max({date_expr})"))
        branches.append(
            f"WHEN {years} >= {sql_literal(float(min_years))} THEN {sql_literal(name)}"
        )
    return f"CASE {' '.join(branches)} END"
