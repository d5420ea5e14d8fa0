"""Skew-aware window functions for series of any length.

A standard window processes a whole series in one task, so ``split_by_length`` estimates series
lengths first. Short series use standard windows and need a single shuffle. Long series get
distributed row numbers and are split into equal-sized blocks. Each block receives what it needs
from other blocks as either overlapping boundary rows or a carried-over running aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from emberline.functions.text import sql_literal
from emberline.functions.windows import SeriesWindow
from emberline.operators.numbering import number_rows
from emberline.operators.panels import last_value_expr
from emberline.operators.relational import aggregate, with_columns, keep_latest
from emberline.runtime import (
    broadcast_if_small,
    materialize,
    repartition_by_keys,
    estimate_task_count,
)

MAX_SERIES_ROWS_SETTING = "spark.emberline.maxSeriesRows"
MAX_SERIES_ROWS = 100_000

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """SQL templates for computing a running aggregate within and across blocks."""

    window: str
    block_total: str
    combine: str


LAST = RunningAggregate(
    "last({0}, true)", last_value_expr("{0}", "_position"), "coalesce({0}, {1})"
)
MAX = RunningAggregate("max({0})", "max({0})", "greatest({0}, {1})")
SUM = RunningAggregate("sum({0})", "sum({0})", "coalesce({0} + {1}, {0}, {1})")


@dataclass(frozen=True)
class SplitSeries:
    """Series split into short and long, with the rows of long series numbered by ``_position``."""

    line: SeriesWindow
    short: DataFrame
    long: DataFrame | None
    n_long: int
    block_rows: int
    n_tasks: int | None = None
    has_windows: bool = False

    @property
    def block_line(self) -> SeriesWindow:
        """The window over a single block of a long series."""
        return SeriesWindow((*self.line.keys, "_block"), "_position")

    def rows(self) -> DataFrame:
        """Union the short and long series into one DataFrame."""
        if self.long is None:
            return self.short
        return self.short.unionByName(self.long.drop("_position", "_length"))

    def reversed(self) -> SplitSeries:
        """Return the same series in reverse order."""
        renumbered = self._with(
            self.short, lambda df: with_columns(df, _position="_length - 1 - _position")
        )
        return replace(renumbered, line=self.line.reversed())

    def with_windows(
        self,
        add_columns: Callable[[DataFrame, SeriesWindow], DataFrame],
        back: int = 0,
        ahead: int = 0,
    ) -> SplitSeries:
        """Add window columns that read at most ``back`` preceding and ``ahead`` following rows."""

        def apply_by_block(df: DataFrame) -> DataFrame:
            padded_df = assign_overlapping_blocks(df, self.block_rows, back, ahead)
            is_primary_block = f"_block = _position DIV {self.block_rows}"
            return (
                add_columns(padded_df, self.block_line)
                .filter(is_primary_block)
                .drop("_block")
            )

        return self._with(add_columns(self.short, self.line), apply_by_block)

    def with_running(self, running_agg: RunningAggregate, **exprs: str) -> SplitSeries:
        """Add a running aggregate of each named expression, up to and including the current row."""

        def build_running_expr(window: SeriesWindow, expr: str) -> str:
            return window.so_far(running_agg.window.format(expr))

        def apply_by_block(df: DataFrame) -> DataFrame:
            # The input is read twice below, so materialize it to avoid recomputing earlier windows.
            df = materialize(df) if self.has_windows else df
            cross_block_window = SeriesWindow(self.line.keys, "_block")
            blocks_df = with_columns(df, _block=f"_position DIV {self.block_rows}")
            block_totals = {
                f"_carry{name}": running_agg.block_total.format(expr)
                for name, expr in exprs.items()
            }
            carry_df = with_columns(
                aggregate(blocks_df, cross_block_window.columns, **block_totals),
                **{
                    name: cross_block_window.before(running_agg.window.format(name))
                    for name in block_totals
                },
            )
            combined_exprs = {
                name: running_agg.combine.format(
                    build_running_expr(self.block_line, expr), f"_carry{name}"
                )
                for name, expr in exprs.items()
            }
            joined_df = blocks_df.join(carry_df, list(cross_block_window.columns))
            return with_columns(joined_df, **combined_exprs).drop(
                "_block", *block_totals
            )

        short_exprs = {
            name: build_running_expr(self.line, expr) for name, expr in exprs.items()
        }
        return self._with(with_columns(self.short, **short_exprs), apply_by_block)

    def _with(self, short_df: DataFrame, transform_long: Step) -> SplitSeries:
        long_df = None if self.long is None else transform_long(self.long)
        return replace(self, short=short_df, long=long_df, has_windows=True)


@dataclass(frozen=True)
class SeriesByLength:
    """Short series partitioned by series key, with the ``n_long`` long series held separately.

    Short series use ``n_tasks`` partitions, unless the data is small enough to let Spark decide.
    """

    line: SeriesWindow
    short: DataFrame
    long: DataFrame | None = None
    n_long: int = 0
    block_rows: int = MAX_SERIES_ROWS
    n_tasks: int | None = None

    def map(self, transform: Step) -> SeriesByLength:
        """Apply a per-series ``transform``, which must not use a window over an entire series.

        Aggregating short series needs no extra shuffle. Long series need one shuffle per
        aggregation, after a partial aggregate.
        """
        long_df = None if self.long is None else transform(self.long)
        return replace(self, short=transform(self.short), long=long_df)

    def rows(self) -> DataFrame:
        """Union the short and long series into one DataFrame."""
        return self.short if self.long is None else self.short.unionByName(self.long)

    def split(self) -> SplitSeries:
        """Number the rows of the long series so that windows can be applied to all series."""
        window, long_df = self.line, self.long
        numbered_df = (
            None
            if long_df is None
            else number_rows(long_df, window.keys, [window.time], self.n_long)
        )
        return SplitSeries(
            window, self.short, numbered_df, self.n_long, self.block_rows, self.n_tasks
        )


def split_by_length(
    df: DataFrame, window: SeriesWindow, latest_by: Sequence[str] = ()
) -> SeriesByLength:
    """Separate the series that are too long for one task. Triggers a Spark job to scan the keys.

    Lengths are estimated to within a few percent and affect only the execution plan, not results.
    If ``latest_by`` is given, rows are deduplicated on series key and time, keeping the row with
    the greatest ``latest_by``.
    """
    keys = list(window.keys)
    max_rows = int(
        df.sparkSession.conf.get(MAX_SERIES_ROWS_SETTING, str(MAX_SERIES_ROWS))
    )
    sample_fraction = min(1.0, 1000 / max_rows)
    length_expr = f"bigint(count(*) / {sql_literal(sample_fraction)})"
    lengths_df = materialize(
        aggregate(df.sample(sample_fraction, seed=0), keys, _n=length_expr)
    )
    is_long = f"_n > {max_rows}"
    n_long, max_length, n_short_rows = lengths_df.selectExpr(
        f"count_if({is_long})", "max(_n)", f"coalesce(sum(if({is_long}, 0, _n)), 0)"
    ).first()
    n_tasks = estimate_task_count(df.sparkSession, n_short_rows)
    if not n_long:
        return SeriesByLength(
            window,
            _partition_short_series(df, window, latest_by, n_tasks),
            n_tasks=n_tasks,
        )

    long_keys_df = broadcast_if_small(lengths_df.filter(is_long).select(*keys), n_long)
    short_df = _partition_short_series(
        df.join(long_keys_df, keys, "left_anti"), window, latest_by, n_tasks
    )
    long_df = df.join(long_keys_df, keys, "left_semi")
    long_df = keep_latest(long_df, window.columns, latest_by) if latest_by else long_df
    # Blocks are small enough to hash evenly across tasks. Their size grows with the square root of
    # the longest series' length, which also keeps the block count low.
    return SeriesByLength(
        window,
        short_df,
        long_df,
        n_long,
        max(max_rows // 16, 2 * math.isqrt(max_length)),
        n_tasks,
    )


def _partition_short_series(
    df: DataFrame, window: SeriesWindow, latest_by: Sequence[str], n_tasks: int | None
) -> DataFrame:
    """Partition short series by key, deduplicating in the same sort that later windows need."""
    df = repartition_by_keys(df, n_tasks, *window.keys)
    if not latest_by:
        return df if n_tasks else df.repartition(*window.keys)
    revision_window = replace(window, time=", ".join([window.time, *latest_by]))
    with_next_df = with_columns(df, _next=revision_window.lead(window.time))
    return with_next_df.filter(f"NOT _next <=> {window.time}").drop("_next")


def assign_overlapping_blocks(
    numbered_df: DataFrame, block_rows: int, back: int, ahead: int
) -> DataFrame:
    """Assign each row to its own ``_block`` and copy it to every block whose windows read it."""
    first_block = f"greatest(_position - {ahead}, 0) DIV {block_rows}"
    last_block = f"least(_position + {back}, _length - 1) DIV {block_rows}"
    return with_columns(
        numbered_df, _block=f"explode(sequence({first_block}, {last_block}))"
    )
