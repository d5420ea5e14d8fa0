"""Point-in-time vintages of a series, each represented by only the range of rows it restates.

Full snapshots of every vintage of an n-row series take n^2 / 2 rows. Most vintages differ from the
previous one only in their last few rows, so the deltas are barely larger than the series. The last
key of a ``vintage_window`` is the as-of time, i.e. the time of the vintage's last row. Each series
must fit in a single task.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.windows import SeriesWindow
from emberline.operators.groups import GroupResult, map_groups
from emberline.operators.relational import column_ddl, with_columns
from emberline.runtime import repartition_by_keys

_CELLS_PER_BLOCK = 1 << 18


def get_restated_rows(
    versions_df: DataFrame,
    vintage_window: SeriesWindow,
    known_from_col: str,
    value_cols: Sequence[str],
    flags: Mapping[str, str],
    lookback: int,
    min_rows: int,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return each vintage's forward-filled rows, starting from its first changed row.

    Vintages with fewer than ``min_rows`` rows are skipped. ``versions_df`` has one version of a row
    for each ``known_from_col`` time at which its ``value_cols`` change, starting at the row's own
    time. ``flags`` maps each new boolean column to the column holding the time from which it is
    true for the whole series. The ``lookback`` rows before each restated range are included for
    window functions, with ``is_restated`` set to false.
    """
    *keys, as_of_col = vintage_window.keys
    flag_cols = ("is_restated", *flags)

    def expand_vintages(table: pa.Table, offsets: np.ndarray) -> GroupResult:
        times, known_times = (
            table[name].to_numpy() for name in (vintage_window.time, known_from_col)
        )
        flag_dates = [table[name].to_numpy() for name in flags.values()]
        has_value = np.column_stack(
            [table[name].is_valid().to_numpy() for name in value_cols]
        )
        non_null_idx = np.where(
            has_value, np.arange(len(table), dtype=np.int32)[:, None], -1
        )
        blocks = [np.empty((0, 3 + len(value_cols)), np.int32)]
        for start, stop in pairwise(offsets):
            dates, date_offsets, row_idx = np.unique(
                times[start:stop], return_index=True, return_inverse=True
            )
            valid_from = np.searchsorted(dates, known_times[start:stop])
            first_changed = np.arange(len(dates) + 1)
            np.minimum.at(first_changed, valid_from, row_idx)
            first_changed[:min_rows] = 0
            first_changed[
                [np.searchsorted(dates, flag_date[start]) for flag_date in flag_dates]
            ] = 0
            for vintages, version_idx in _iter_version_blocks(
                row_idx, valid_from, np.arange(min_rows - 1, len(dates))
            ):
                version_idx += start
                positions = np.arange(len(version_idx))[:, None]
                row, col = np.nonzero(
                    (positions >= first_changed[vintages] - lookback)
                    & (positions <= vintages)
                )
                filled_idx = non_null_idx.take(version_idx, axis=0)
                for previous, current in pairwise(filled_idx):
                    np.maximum(previous, current, out=current)
                metadata = [
                    version_idx[row, col],
                    start + date_offsets[vintages[col]],
                    row >= first_changed[vintages[col]],
                ]
                blocks.append(
                    np.column_stack([*metadata, filled_idx[row, col]]).astype(np.int32)
                )
        source_idx, last_row_idx, is_restated, *value_indices = np.concatenate(
            blocks
        ).T.copy()
        flag_values = [
            is_restated > 0,
            *((flag_date <= times)[last_row_idx] for flag_date in flag_dates),
        ]
        run_starts = _run_starts([source_idx, *flag_values, *value_indices])
        as_of_times = table[vintage_window.time].take(last_row_idx).combine_chunks()
        value_indices = [idx[run_starts] for idx in value_indices]
        return source_idx[run_starts], {
            as_of_col: pa.ListArray.from_arrays(
                np.append(run_starts, len(source_idx)), as_of_times
            ),
            **{
                name: pa.array(mask[run_starts])
                for name, mask in zip(flag_cols, flag_values)
            },
            **{
                c: table[c].take(pa.array(idx, mask=idx < 0))
                for c, idx in zip(value_cols, value_indices)
            },
        }

    added_schema = (
        f"{as_of_col} array<{dict(versions_df.dtypes)[vintage_window.time]}>, "
        f"{', '.join(f'{name} boolean' for name in flag_cols)}, {column_ddl(versions_df, value_cols)}"
    )
    input_df = versions_df.select(
        *keys, vintage_window.time, known_from_col, *flags.values(), *value_cols
    )
    window = SeriesWindow(tuple(keys), vintage_window.time)
    restated_df = map_groups(
        input_df,
        window,
        expand_vintages,
        added_schema,
        window.columns,
        n_tasks=n_tasks,
        then_by=known_from_col,
    )
    # A row is identical in most vintages, so shuffle it once with an as-of array, then explode.
    return with_columns(
        repartition_by_keys(restated_df, n_tasks, *keys),
        **{as_of_col: f"explode({as_of_col})"},
    )


def last_row_percentiles(
    restated_df: DataFrame,
    vintage_window: SeriesWindow,
    value_cols: Sequence[str],
    min_periods: int,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute ``<value>_pct``, the mid-rank percentile of the last row within each vintage.

    Rows that a vintage does not restate come from the latest earlier vintage that does.
    """
    *keys, as_of_col = vintage_window.keys

    def rank_last_rows(table: pa.Table, offsets: np.ndarray) -> GroupResult:
        times, as_of_times = (
            table[name].to_numpy() for name in (vintage_window.time, as_of_col)
        )
        ordinals = np.column_stack([_ordinals(table[name]) for name in value_cols])
        source_idx, percentiles = [], []
        for start, stop in pairwise(offsets):
            dates, row_idx = np.unique(times[start:stop], return_inverse=True)
            valid_from = np.searchsorted(dates, as_of_times[start:stop])
            for vintages, version_idx in _iter_version_blocks(
                row_idx, valid_from, np.unique(valid_from)
            ):
                source_idx.append(
                    start + version_idx[vintages, np.arange(len(vintages))]
                )
                history, latest = (
                    ordinals.take(start + version_idx, axis=0),
                    ordinals[source_idx[-1]],
                )
                history[np.arange(len(version_idx))[:, None] > vintages] = len(table)
                n_below, n_equal, n_valid = (
                    mask.sum(axis=0, dtype=np.int32)
                    for mask in (
                        history < latest,
                        history == latest,
                        history < len(table),
                    )
                )
                can_rank = (latest < len(table)) & (n_valid >= min_periods)
                percentiles.append(
                    (n_below + (n_equal + 1) / 2)
                    / np.where(can_rank, n_valid, np.nan)
                    * 100
                )
        columns = (
            pa.array(column, from_pandas=True)
            for column in np.concatenate(percentiles).T
        )
        return np.concatenate(source_idx), {
            f"{name}_pct": column for name, column in zip(value_cols, columns)
        }

    added_schema = ", ".join(f"{name}_pct double" for name in value_cols)
    input_df = restated_df.select(*vintage_window.columns, *value_cols)
    window = SeriesWindow(tuple(keys), vintage_window.time)
    return map_groups(
        input_df,
        window,
        rank_last_rows,
        added_schema,
        vintage_window.keys,
        n_tasks=n_tasks,
        then_by=as_of_col,
    )


def _run_starts(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the start index of each run of consecutive identical rows."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def _ordinals(column: pa.ChunkedArray) -> np.ndarray:
    """Encode values as integers in Spark's sort order, with nulls encoded as the column length."""
    _, codes = np.unique(column.fill_null(0).to_numpy(), return_inverse=True)
    return np.where(column.is_valid().to_numpy(), codes, len(column)).astype(np.int32)


def _iter_version_blocks(
    row_idx: np.ndarray, valid_from: np.ndarray, vintages: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of ``vintages``, each with a row-by-vintage matrix of version indices.

    Version ``i`` belongs to row ``row_idx[i]`` and applies from vintage ``valid_from[i]`` onward;
    versions must be sorted by both. A vintage is identified by the index of its last row, and
    matrix entries beyond that row are undefined.
    """
    n_rows = row_idx[-1] + 1
    sort_keys = row_idx * (n_rows + 1) + valid_from
    block_size = max(_CELLS_PER_BLOCK // n_rows, 1)
    for start in range(0, len(vintages), block_size):
        block = vintages[start : start + block_size]
        lookup_keys = np.arange(block[-1] + 1)[:, None] * (n_rows + 1) + block
        yield block, np.searchsorted(sort_keys, lookup_keys, "right") - 1
