"""Elias-Fano encoding: store n sorted integers up to u in about 2 + log2(u / n) bits each.

The low bits of each value are bit-packed. The high bits are unary-coded: value ``i`` sets bit
``high + i``. Finding the ``i``-th set bit (*select*) therefore gives random access to a value
without decoding the others. See Vigna, "Quasi-succinct indices" (2013).
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from emberline.llm.arrays import lengths_to_offsets

# Header fields: value count, low bits per value, number of high-bit blocks.
_HEADER = "<IBI"
_BLOCK_BITS = 128


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence.

    ``ones_before`` is the select index: the number of set bits before each block of ``highs``.
    """

    size: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned 64-bit ``values``."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not descend.")
        size = len(values)
        mean_gap = int(values[-1]) // size if size else 0
        low_bits = max(mean_gap.bit_length() - 1, 0)

        bits = values[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)
        lows = np.packbits(bits.astype(bool), bitorder="little")
        set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        unary = np.zeros(
            (set_bits.max(initial=-1) // _BLOCK_BITS + 1, _BLOCK_BITS), bool
        )
        unary.flat[set_bits] = True
        highs = np.packbits(unary, axis=1, bitorder="little")
        return cls(
            size,
            low_bits,
            lows,
            highs,
            lengths_to_offsets(unary.sum(axis=1))[:-1].astype("<u4"),
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, using one binary search and block scan per value."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"There are only {self.size} values.")
        block = np.searchsorted(self.ones_before, indices, "right") - 1
        bits = np.unpackbits(self.highs[block], axis=1, bitorder="little")
        rank_in_block = indices - self.ones_before[block]
        bit_offset = (
            bits.cumsum(axis=1, dtype=np.uint8) <= rank_in_block[:, None]
        ).sum(axis=1)
        high = (block * _BLOCK_BITS + bit_offset - indices).astype(np.uint64)

        values = high << np.uint64(self.low_bits)
        for bit in range(self.low_bits):
            position = indices * self.low_bits + bit
            values |= ((self.lows[position >> 3] >> (position & 7) & 1) << bit).astype(
                np.uint64
            )
        return values

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, high bits and select index, in that order."""
        header = struct.pack(_HEADER, self.size, self.low_bits, len(self.highs))
        return (
            header
            + self.lows.tobytes()
            + self.highs.tobytes()
            + self.ones_before.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize the output of ``to_bytes``, leaving the stream positioned just after it."""
        size, low_bits, n_blocks = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        lows = np.frombuffer(stream.read((size * low_bits + 7) // 8), np.uint8)
        highs = np.frombuffer(stream.read(n_blocks * _BLOCK_BITS // 8), np.uint8)
        ones_before = np.frombuffer(stream.read(4 * n_blocks), "<u4")
        return cls(
            size, low_bits, lows, highs.reshape(n_blocks, _BLOCK_BITS // 8), ones_before
        )
