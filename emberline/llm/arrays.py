"""Helpers for ragged NumPy and Arrow arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``starts[i]:ends[i]`` into parallel arrays of range indices and values."""
    offsets = lengths_to_offsets(ends - starts)
    range_indices = offsets_to_row_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def to_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. They must already be sorted by ``row_indices``."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at ``offsets`` into a binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array that has no nulls."""
    _, offsets_buffer, data_buffer = values.cast(pa.binary()).buffers()
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    start = np.frombuffer(offsets_buffer, np.int32, 1, 4 * values.offset)[0]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def iter_chunk_slices(values: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` of strings, to limit memory use in vectorised operations.

    A string larger than ``max_bytes`` gets its own chunk.
    """
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        consumed_bytes = end_offsets[start - 1] if start else 0
        stop = max(
            int(np.searchsorted(end_offsets, consumed_bytes + max_bytes, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop
