"""Apply vectorised Python functions to sorted, bounded-size groups, many per Arrow batch."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from emberline.functions.windows import SeriesWindow
from emberline.operators.relational import column_ddl
from emberline.runtime import get_shuffle_partitions

GroupResult = tuple[np.ndarray | None, dict[str, pa.Array]]
GroupFunction = Callable[[pa.Table, np.ndarray], GroupResult]


def map_groups(
    df: DataFrame,
    window: SeriesWindow,
    func: GroupFunction,
    result_schema: str,
    keep: Sequence[str] | None = None,
    is_costly: bool = False,
    n_tasks: int | None = None,
    then_by: str | None = None,
) -> DataFrame:
    """Apply ``func(table, bounds)`` to complete series, sorted by time and then by ``then_by``.

    Series ``i`` occupies rows ``bounds[i]:bounds[i + 1]`` of the table. ``func`` returns the input
    row index of each result (None for one result per row) and the result columns, declared by the
    DDL string ``result_schema``. These are appended to that row's ``keep`` columns (default: all).

    Unlike ``applyInPandas``, this has no fixed per-group overhead, which dominates when series are
    short. Input that is already partitioned by the keys (into ``n_tasks`` partitions, if given) is
    not shuffled again. Set ``is_costly`` for functions that are compute-intensive per byte, to
    prevent Spark from coalescing shuffle partitions by size.
    """
    keys = window.keys
    keep_cols = list(df.columns if keep is None else keep)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys):
            indices, columns = func(table, _find_group_offsets(table, keys))
            result = (
                table.select(keep_cols)
                if indices is None
                else table.select(keep_cols).take(indices)
            )
            for name, values in columns.items():
                result = result.append_column(name, values)
            yield from result.to_batches()

    if is_costly and not n_tasks:
        n_tasks = get_shuffle_partitions(df.sparkSession)
    partitioned_df = (
        df.repartition(n_tasks, *keys) if n_tasks else df.repartition(*keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *window.columns, *filter(None, [then_by])
    )
    return sorted_df.mapInArrow(
        process_partition, f"{column_ddl(df, keep_cols)}, {result_schema}"
    )


def _find_group_offsets(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    ends = [
        pc.run_end_encode(table[key].combine_chunks()).run_ends.to_numpy()
        for key in keys
    ]
    return np.unique(np.concatenate([[0], *ends]))


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Align sorted batches to group boundaries, buffering only the last, possibly partial group."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        prev_row = [buffer[-1][-1:]] if buffer else []
        last_start = _find_group_offsets(
            pa.Table.from_batches([*prev_row, batch]), keys
        )[-2]
        if last_start > 0:
            split_idx = last_start - len(prev_row)
            yield pa.Table.from_batches([*buffer, batch[:split_idx]]).combine_chunks()
            buffer, batch = [], batch[split_idx:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
