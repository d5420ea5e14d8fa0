"""Tokenize and hash batches of text without allocating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
    flatten_bytes,
    offsets_to_row_indices,
)

# Word character classes, applied after lower-casing A-Z. All delimiters are ASCII, so each class
# behaves the same on UTF-8 bytes as on code points.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
NON_SPACE = r"[^\x20\x09-\x0D]"

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Mix 64-bit values with SplitMix64. Each ``salt`` gives a different bijection."""
    values = values + np.atleast_1d(salt).astype(np.uint64) * _GOLDEN_RATIO
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` word hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + n_windows]
    return combined


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as offsets into a shared byte buffer.

    Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has words ``bounds[i]:bounds[i+1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_class: str = ALPHANUMERIC) -> "Words":
        """Lower-case A-Z in non-null ``texts`` and tokenize them into runs of ``char_class``."""
        byte_map = re.sub(
            f"(?s)(?!{char_class}).".encode(), b" ", bytes(range(256)).lower()
        )
        padded = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        raw_bytes, text_offsets = flatten_bytes(padded)
        data = np.frombuffer(
            raw_bytes.tobytes().translate(byte_map) + b" " * 8, np.uint8
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return offsets_to_row_indices(self.bounds)

    def take(self, indices: np.ndarray) -> "Words":
        """Select the words at ascending ``indices`` for hashing, keeping them grouped by text."""
        bounds = np.searchsorted(indices, self.bounds)
        return Words(self.data, self.starts[indices], self.ends[indices], bounds)

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        word_bytes = self.data[self.data != _SPACE]
        return to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self._load(self.starts, lengths), lengths)
        long_idx = np.flatnonzero(lengths > 8)
        word_idx, block = expand_ranges(
            np.ones(len(long_idx), np.int64), (lengths[long_idx] + 7) // 8
        )
        word_idx = long_idx[word_idx]
        tail_blocks = self._load(
            self.starts[word_idx] + 8 * block, lengths[word_idx] - 8 * block
        )
        np.add.at(hashes, word_idx, splitmix64(tail_blocks, -block))
        return hashes

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` (at most 8) of each word, or the whole word if shorter."""
        return splitmix64(
            self._load(self.starts, np.minimum(self.ends - self.starts, n_bytes))
        )

    def _load(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian uint64."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
