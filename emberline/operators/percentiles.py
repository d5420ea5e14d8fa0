"""Expanding-window ranks and percentiles.

Among the ``n`` non-null values up to and including a row, let ``below`` count those less than its
value and ``equal`` those equal to it, including itself. Its mid-rank is ``below + (equal + 1) / 2``
and its percentile is ``mid-rank / n * 100``. Spark's ``percent_rank`` and ``cume_dist`` include
later rows, so they would introduce look-ahead bias.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame

from emberline.functions.text import sql_literals
from emberline.functions.windows import SeriesWindow
from emberline.operators.groups import GroupResult, map_groups
from emberline.operators.numbering import number_rows
from emberline.operators.relational import aggregate, with_columns, union_all
from emberline.operators.splitting import SUM, SeriesByLength, SplitSeries
from emberline.runtime import broadcast_if_small, materialize

MIN_PERIODS = 36

_VALUES_PER_QUANTILE = 63


def percentile_from_rank(rank: str, n: str, min_periods: int) -> str:
    """Return SQL for a mid-rank's percentile among ``n`` values, null if ``n < min_periods``."""
    return f"CASE WHEN {n} >= {max(min_periods, 1)} THEN ({rank}) / {n} * 100 END"


def _compute_expanding_ranks(
    table: pa.Table,
    bounds: np.ndarray,
    ranks: Mapping[str, str],
    ties: str = "average",
    warm_up: int | None = None,
) -> GroupResult:
    """Compute expanding ranks in O(n log n) per series, or percentiles if ``warm_up`` is set."""
    # Clip infinities so that they rank first or last; pandas would otherwise skip them.
    max_float = np.finfo(float).max
    values = pd.DataFrame(
        {
            name: table[column].to_numpy().clip(-max_float, max_float)
            for name, column in ranks.items()
        }
    )
    expanding = values.rolling(
        _ExpandingSeriesIndexer(bounds), min_periods=warm_up or 1
    )
    ranked = (
        expanding.rank(ties)
        if warm_up is None
        else expanding.rank(ties, pct=True) * 100
    )
    return None, {
        name: pa.array(ranked[name].to_numpy(), from_pandas=True) for name in ranks
    }


class _ExpandingSeriesIndexer(BaseIndexer):
    """Expanding windows that reset at each series boundary, avoiding a per-series pandas loop."""

    def get_window_bounds(self, num_values, min_periods, center, closed, step):
        starts = np.repeat(self.index_array[:-1], np.diff(self.index_array))
        return starts, np.arange(1, num_values + 1)


def expanding_ranks(
    df: DataFrame,
    window: SeriesWindow,
    ranks: Mapping[str, str],
    ties: str = "average",
    n_tasks: int | None = None,
) -> DataFrame:
    """Add expanding rank columns, where ``ranks`` maps each output name to its input column.

    ``ties`` is 'average', 'min' or 'max'. Each series must fit in a single task.
    """
    rank_fn = partial(_compute_expanding_ranks, ranks=ranks, ties=ties)
    result_schema = ", ".join(f"{name} double" for name in ranks)
    return map_groups(df, window, rank_fn, result_schema, n_tasks=n_tasks)


def panel_percentiles(
    panel: DataFrame,
    window: SeriesWindow,
    value_cols: Sequence[str],
    min_periods: int = MIN_PERIODS,
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add an expanding percentile ``<value>_pct`` per value column of a calendar-bounded panel.

    The result retains ``keep_cols``, or all input columns by default.
    """
    ranks = {f"{name}_pct": name for name in value_cols}
    rank_fn = partial(_compute_expanding_ranks, ranks=ranks, warm_up=min_periods)
    return map_groups(
        panel, window, rank_fn, ", ".join(f"{name} double" for name in ranks), keep_cols
    )


def expanding_percentile(
    series: SplitSeries,
    value: str,
    min_periods: int = MIN_PERIODS,
    max_error: float = 0.0,
) -> DataFrame:
    """Add ``n_values`` and the expanding ``percentile`` to series of any length.

    If ``max_error`` (in percentile points) is positive, every series is ranked against quantile
    summaries of its history, which avoids sorting long series by value. A series' result then
    depends only on its own rows and ``max_error``.
    """
    with_counts = series.with_running(SUM, n_values=f"int({value} IS NOT NULL)")
    if max_error > 0:
        df = materialize(with_counts.rows())
        ranked = _approx_ranks(
            df.where(f"{value} IS NOT NULL"), series.line, value, max_error
        )
        parts = [ranked, df.where(f"{value} IS NULL")]
    else:
        ranks = {"_rank": value}
        parts = [
            expanding_ranks(
                with_counts.short, series.line, ranks, n_tasks=series.n_tasks
            )
        ]
        if with_counts.long is not None:
            long_series = materialize(with_counts.long.drop("_position", "_length"))
            block_expr = f"(n_values - 1) DIV {series.block_rows}"
            non_null = with_columns(
                long_series.where(f"{value} IS NOT NULL"), _block=block_expr
            )
            ranked = _exact_grid_ranks(non_null, series, value)
            parts += [
                ranked.select(*parts[0].columns),
                long_series.where(f"{value} IS NULL"),
            ]
    percentile = percentile_from_rank("_rank", "n_values", min_periods)
    return with_columns(union_all(parts), percentile=percentile).drop("_rank")


def _exact_grid_ranks(df: DataFrame, series: SplitSeries, value: str) -> DataFrame:
    """Compute exact mid-ranks using a grid of equally sized time blocks and value buckets.

    An earlier, lower value is in the row's own bucket, in a lower bucket of the same block, or in
    a lower bucket of an earlier block. The first two cases are ranked within a task, and the third
    is looked up in the grid's cumulative counts.
    """
    keys = series.line.keys
    time = series.line.time
    block_size = series.block_rows
    by_value = number_rows(df, keys, [value, time], series.n_long)
    bucketed = with_columns(by_value, _bucket=f"_position DIV {block_size}")

    block_window = SeriesWindow((*keys, "_block"), time)
    bucket_window = SeriesWindow((*keys, "_bucket"), time)
    ranked = expanding_ranks(
        bucketed, block_window, {"_in_block": "_bucket"}, ties="min"
    )
    ranked = expanding_ranks(ranked, bucket_window, {"_in_bucket": value})

    grid = _count_earlier_lower_rows(bucketed, keys, block_size).join(
        _count_ties_in_lower_buckets(by_value, keys, value, block_size),
        [*keys, "_bucket"],
        "left",
    )
    # Ties in lower buckets were counted as lower values, but should each contribute only one half.
    tie_correction = f"CASE WHEN {value} = _tied_value THEN _n_tied / 2 ELSE 0 END"
    return with_columns(
        ranked.join(grid, [*keys, "_block", "_bucket"]),
        _rank=f"_in_bucket + (_in_block - 1) + _in_earlier_blocks - {tie_correction}",
    )


def _count_earlier_lower_rows(
    bucketed: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Count the rows in both an earlier block and a lower bucket for each non-empty grid cell."""
    cell_keys = [*keys, "_block", "_bucket"]
    # A series has as many buckets as blocks, so explode each block's first row into a grid row.
    zero_counts = bucketed.where(f"(n_values - 1) % {block_size} = 0").selectExpr(
        *keys,
        "_block",
        f"explode(sequence(0, (_length - 1) DIV {block_size})) AS _bucket",
        "0 AS _n",
    )
    grid = aggregate(
        bucketed.selectExpr(*cell_keys, "1 AS _n").unionByName(zero_counts),
        cell_keys,
        _n="sum(_n)",
    )
    grid = with_columns(
        grid, _lower=SeriesWindow((*keys, "_block"), "_bucket").before("sum(_n)")
    )
    earlier_count = SeriesWindow((*keys, "_bucket"), "_block").before("sum(_lower)")
    grid = with_columns(grid, _in_earlier_blocks=f"coalesce({earlier_count}, 0)")
    return grid.where("_n > 0").drop("_n", "_lower")


def _count_ties_in_lower_buckets(
    by_value: DataFrame, keys: Sequence[str], value: str, bucket_size: int
) -> DataFrame:
    """Count the preceding tied rows for each bucket that starts within a run of equal values."""
    runs = aggregate(
        by_value, [*keys, value], _from="min(_position)", _to="max(_position)"
    )
    split_runs = runs.where(f"_from DIV {bucket_size} < _to DIV {bucket_size}")
    buckets = with_columns(
        split_runs,
        _bucket=f"explode(sequence(_from DIV {bucket_size} + 1, _to DIV {bucket_size}))",
    )
    return buckets.selectExpr(
        *keys,
        "_bucket",
        f"{value} AS _tied_value",
        f"_bucket * {bucket_size} - _from AS _n_tied",
    )


def _approx_ranks(
    df: DataFrame, window: SeriesWindow, value: str, max_error: float
) -> DataFrame:
    """Approximate mid-ranks from exact ranks within a block and quantiles of earlier blocks.

    Quantiles are computed in two stages: exactly per block, then across earlier blocks using a
    sketch with a deterministic input order. With ``q`` quantiles, each stage adds a relative rank
    error of at most ``1 / 2q`` and the sketch adds ``1 / 10q``, keeping the total below
    ``max_error``.
    """
    keys = window.keys
    q = int(np.ceil(150 / max_error))
    block_size = q * _VALUES_PER_QUANTILE
    blocks = with_columns(df, _block=f"(n_values - 1) DIV {block_size}")
    sorted_blocks = aggregate(
        blocks, [*keys, "_block"], _sorted=f"sort_array(collect_list({value}))"
    )
    midpoints = f"filter(_sorted, (x, i) -> i % {_VALUES_PER_QUANTILE} = {_VALUES_PER_QUANTILE // 2})"
    block_quantiles = sorted_blocks.where(f"size(_sorted) = {block_size}").selectExpr(
        *keys, "_block + 1 AS _block", f"posexplode({midpoints}) AS (_point, {value})"
    )
    probabilities = f"array({sql_literals((np.arange(q) + 0.5) / q)})"
    quantiles_expr = f"percentile_approx({value}, {probabilities}, {10 * q})"
    history_expr = SeriesWindow(keys, "_block, _point").so_far(quantiles_expr)
    history_quantiles = with_columns(block_quantiles, _past=history_expr).where(
        f"_point = {q - 1}"
    )

    # The quantile rows have a null time, so they sort before the block's data rows. Each data
    # row's rank therefore increases by the number of quantiles below its value.
    quantile_rows = history_quantiles.selectExpr(
        *keys, "_block", "explode(_past) AS _any_value"
    )
    ranked = expanding_ranks(
        union_all([with_columns(blocks, _any_value=value), quantile_rows]),
        SeriesWindow((*keys, "_block"), window.time),
        {"_in_block": value, "_with_past": "_any_value"},
    )
    rank_expr = f"_in_block + (_with_past - _in_block) * _block * {_VALUES_PER_QUANTILE} AS _rank"
    return ranked.where("n_values IS NOT NULL").selectExpr(*df.columns, rank_expr)


def latest_percentile(
    series: SeriesByLength, value: str, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Return each series' latest non-null value, its ``percentile`` and the count ``n_values``.

    Long series avoid a sort: the latest value is joined back to their rows and ranked using
    conditional counts, which are partially aggregated within each partition.
    """
    window = series.line

    def rank_latest(with_latest: DataFrame) -> DataFrame:
        return aggregate(
            with_latest,
            window.keys,
            _time=f"max({window.time})",
            _value="max(_latest)",
            n_values="count(*)",
            _rank=f"count_if({value} < _latest) + (count_if({value} = _latest) + 1) / 2",
        )

    non_null = series.map(lambda df: df.where(f"{value} IS NOT NULL"))
    latest_expr = f"max_by({value}, {window.time})"
    parts = [
        rank_latest(with_columns(non_null.short, _latest=window.whole(latest_expr)))
    ]
    if non_null.long is not None:
        latest_values = broadcast_if_small(
            aggregate(non_null.long, window.keys, _latest=latest_expr), series.n_long
        )
        parts.append(rank_latest(non_null.long.join(latest_values, list(window.keys))))
    return union_all(parts).selectExpr(
        *window.keys,
        f"_time AS {window.time}",
        f"_value AS {value}",
        "n_values",
        f"{percentile_from_rank('_rank', 'n_values', min_periods)} AS percentile",
    )
