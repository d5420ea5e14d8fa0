"""Segment price series into consecutive barrier events.

Each event starts where the previous one ended, but long series can still be processed in parallel
blocks. An event spans at most ``horizon`` rows, so the event chain enters a block at one of its
first ``horizon`` rows. Each block precomputes the exit offset for every possible entry offset.
Chaining these small transition tables gives the actual entry offsets, after which all blocks emit
their events in parallel.
"""

import sys
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.text import sql_literal
from emberline.functions.windows import SeriesWindow
from emberline.operators.groups import GroupResult, map_groups
from emberline.operators.relational import with_columns, union_all
from emberline.operators.splitting import SplitSeries, assign_overlapping_blocks


@dataclass(frozen=True)
class Barrier:
    """A relative price change of ``threshold``, up or down, within the next ``horizon`` rows."""

    horizon: int = 63
    threshold: float = 0.05


def build_event_chain(series: SplitSeries, price: str, barrier: Barrier) -> DataFrame:
    """Return one row per completed event in each series. Prices must be positive.

    An event ends at the first row where the price change reaches the threshold ('rally' or
    'decline'), or after ``horizon`` rows ('timeout'). The next event starts on that same row.
    """
    keys, time = series.line.keys, series.line.time
    schema = (
        f"event_no bigint, ended_at {dict(series.short.dtypes)[time]}, n_steps int, "
        "price_move double"
    )
    list_events = partial(_list_events, time=time, price=price, barrier=barrier)

    short_df = with_columns(
        series.short, _entry="0", _events_before="0", _stop=str(sys.maxsize)
    )
    keep_cols = series.line.columns
    event_dfs = [
        map_groups(
            short_df,
            series.line,
            list_events,
            schema,
            keep_cols,
            n_tasks=series.n_tasks,
        )
    ]
    if series.long is not None:
        block_size = max(series.block_rows, barrier.horizon)
        blocks = assign_overlapping_blocks(
            series.long, block_size, back=0, ahead=barrier.horizon
        )
        entries = _find_block_entries(
            blocks, series.block_line, price, barrier, block_size
        )
        long_df = with_columns(
            blocks.join(entries, [*keys, "_block"]), _stop=str(block_size)
        )
        event_dfs.append(
            map_groups(
                long_df, series.block_line, list_events, schema, series.line.columns
            )
        )

    outcome_expr = (
        f"CASE WHEN price_move >= {sql_literal(barrier.threshold)} THEN 'rally' "
        f"WHEN price_move <= {sql_literal(-barrier.threshold)} THEN 'decline' ELSE 'timeout' END"
    )
    return union_all(event_dfs).selectExpr(
        *keys,
        "event_no",
        f"{time} AS started_at",
        "ended_at",
        "n_steps",
        "price_move",
        f"{outcome_expr} AS outcome",
    )


def _find_block_entries(
    blocks: DataFrame,
    block_window: SeriesWindow,
    price: str,
    barrier: Barrier,
    block_size: int,
) -> DataFrame:
    """Return the event chain's entry offset and the number of preceding events for each block."""

    def compute_transitions(table: pa.Table, bounds: np.ndarray) -> GroupResult:
        exits, counts = [], []
        for start, stop in pairwise(bounds):
            ends = _find_event_ends(table[price].to_numpy()[start:stop], barrier)
            chains = [
                _traverse_chain(ends, entry, block_size)
                for entry in range(barrier.horizon)
            ]
            exits.append([chain[-1] - block_size for chain in chains])
            counts.append([len(chain) - 1 for chain in chains])
        return bounds[:-1], {"_exits": pa.array(exits), "_counts": pa.array(counts)}

    def resolve_entries(table: pa.Table, bounds: np.ndarray) -> GroupResult:
        resolved = []
        for start, stop in pairwise(bounds):
            entry = n_events = 0
            for block in range(start, stop):
                if entry < 0:
                    break
                resolved.append((block, entry, n_events))
                n_events += table["_counts"][block][entry].as_py()
                entry = table["_exits"][block][entry].as_py()
        row_indices, entries, prior_counts = np.array(resolved).T
        return row_indices, {
            "_entry": pa.array(entries),
            "_events_before": pa.array(prior_counts),
        }

    schema = "_exits array<bigint>, _counts array<bigint>"
    transitions = map_groups(
        blocks, block_window, compute_transitions, schema, keep=block_window.keys
    )
    window = SeriesWindow(block_window.keys[:-1], "_block")
    return map_groups(
        transitions,
        window,
        resolve_entries,
        "_entry bigint, _events_before bigint",
        window.columns,
    )


def _find_event_ends(prices: np.ndarray, barrier: Barrier) -> list[int]:
    """Return the end index of the event starting at each row (out of bounds if incomplete)."""
    steps = np.full(len(prices), barrier.horizon)
    for step in range(min(barrier.horizon, len(prices)) - 1, 0, -1):
        hit_barrier = np.abs(prices[step:] / prices[:-step] - 1) >= barrier.threshold
        steps[:-step][hit_barrier] = step
    return (np.arange(len(prices)) + steps).tolist()


def _traverse_chain(ends: list[int], entry: int, stop: int) -> list[int]:
    """Return event boundaries from ``entry`` until reaching ``stop`` or an incomplete event."""
    chain = [entry]
    while chain[-1] < min(stop, len(ends)) and ends[chain[-1]] < len(ends):
        chain.append(ends[chain[-1]])
    return chain


def _list_events(
    table: pa.Table, bounds: np.ndarray, time: str, price: str, barrier: Barrier
) -> GroupResult:
    prices, entries, prior_counts, stops = (
        table[name].to_numpy() for name in (price, "_entry", "_events_before", "_stop")
    )
    events = []
    for start, stop in pairwise(bounds):
        ends = _find_event_ends(prices[start:stop], barrier)
        chain = start + np.array(_traverse_chain(ends, entries[start], stops[start]))
        events.append(
            np.stack(
                [chain[:-1], chain[1:], prior_counts[start] + np.arange(1, len(chain))]
            )
        )
    start_idx, end_idx, event_numbers = np.hstack(events)
    return start_idx, {
        "event_no": pa.array(event_numbers),
        "ended_at": table[time].take(end_idx),
        "n_steps": pa.array(end_idx - start_idx, pa.int32()),
        "price_move": pa.array(prices[end_idx] / prices[start_idx] - 1),
    }
