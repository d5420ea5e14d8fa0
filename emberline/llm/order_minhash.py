"""Order MinHash sketches of texts, and banded edit distance for verifying candidate pairs.

A text is represented as a sequence of word k-mers, each labelled with its occurrence index. A
sketch lists the labelled k-mers with the smallest hashes in text order, so two texts have the same
sketch only if they share those k-mers in the same order. See Marçais et al., "Locality-sensitive
hashing for the edit distance" (2019).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
)
from emberline.llm.words import Words, splitmix64, window_hashes

_USED_SENTINEL = np.iinfo(np.uint64).max
_STRIP = 128
_NARROW_BAND = 64
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Kmers:
    """K-mer hashes per text. Text ``i`` is the non-empty ``hashes[bounds[i]:bounds[i+1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, text_keys: np.ndarray, k: int) -> "Kmers":
        """Hash the word k-mers of each text.

        A text with fewer than ``k`` words yields a single k-mer. A text with no words falls back
        to its hash in ``text_keys``.
        """
        words = Words.of(texts)
        word_hashes = words.hashes()
        n_words = np.diff(words.bounds)
        n_full_kmers = np.maximum(n_words - k + 1, 0)
        bounds = lengths_to_offsets(np.maximum(n_full_kmers, 1))
        hashes = np.zeros(bounds[-1], np.uint64)

        text_idx, pos = expand_ranges(np.zeros_like(n_full_kmers), n_full_kmers)
        hashes[bounds[text_idx] + pos] = window_hashes(word_hashes, k)[
            words.bounds[text_idx] + pos
        ]
        text_idx, pos = expand_ranges(
            np.zeros_like(n_words), np.where(n_full_kmers, 0, n_words)
        )
        np.add.at(
            hashes,
            bounds[text_idx],
            splitmix64(word_hashes[words.bounds[text_idx] + pos], pos),
        )
        hashes[bounds[:-1][n_words == 0]] = text_keys.view(np.uint64)[n_words == 0]
        return cls(hashes, bounds)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    def labelled(self) -> np.ndarray:
        """Hash each k-mer together with its zero-based occurrence index within its text."""
        keys = splitmix64(self.hashes, offsets_to_row_indices(self.bounds))
        sorted_keys = np.sort(keys)
        duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        indices = np.flatnonzero(
            pc.is_in(keys, duplicate_keys).to_numpy(zero_copy_only=False)
        )
        indices = indices[np.argsort(keys[indices], kind="stable")]
        occurrence = np.zeros(len(keys), np.int64)
        occurrence[indices] = np.arange(len(indices)) - np.searchsorted(
            keys[indices], keys[indices]
        )
        return splitmix64(self.hashes, occurrence)

    def sketches(self, n_sketches: int, n_minima: int) -> np.ndarray:
        """Hash the ``n_minima`` lowest-ranked k-mers in text order, per text and permutation."""
        labelled = self.labelled()
        lengths = np.diff(self.bounds)
        starts = self.bounds[:-1]
        sketches = np.empty((len(lengths), n_sketches), np.uint64)
        for sketch_idx, multiplier in enumerate(
            splitmix64(np.arange(n_sketches, dtype=np.uint64), 1) | 1
        ):
            ranks = labelled * multiplier
            minima = np.empty((n_minima, len(lengths)), np.int64)
            for i in range(n_minima):
                min_positions = np.flatnonzero(
                    ranks == np.minimum.reduceat(ranks, starts).repeat(lengths)
                )
                minima[i] = min_positions[np.searchsorted(min_positions, starts)]
                ranks[minima[i]] = _USED_SENTINEL
            sketch = np.full(len(lengths), multiplier)
            for positions in np.sort(minima, axis=0):
                sketch = splitmix64(sketch ^ labelled[positions])
            sketches[:, sketch_idx] = sketch
        return sketches.view(np.int64)

    def overlaps(self) -> np.ndarray:
        """Count the labelled k-mers shared by each pair of distinct texts.

        The count is an upper bound on the number of matches in any alignment of the pair.
        """
        n_texts = len(self.bounds) - 1
        labelled = self.labelled()
        order = np.argsort(labelled)
        is_duplicate = np.append(False, labelled[order[1:]] == labelled[order[:-1]])
        is_shared = is_duplicate | np.append(is_duplicate[1:], False)
        text_indices = offsets_to_row_indices(self.bounds)[order[is_shared]]
        columns = np.cumsum(~is_duplicate[is_shared]) - 1

        overlaps = np.zeros((n_texts, n_texts), np.int64)
        n_columns = columns.max(initial=-1) + 1
        for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
            )
            incidence = np.zeros(
                (n_texts, min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
            )
            incidence[text_indices[batch], columns[batch] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return overlaps


def is_within_edit_distance(one: np.ndarray, other: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    The band starts narrow and widens only as needed, since any alignment within the limit suffices.
    """
    if len(one) < len(other):
        one, other = other, one
    remaining_edits = max_edits - (len(one) - len(other))
    if remaining_edits < 0:
        return False
    # Any alignment further than this from the diagonals costs more than max_edits.
    max_margin = remaining_edits // 2
    margin = min(_NARROW_BAND, max_margin)
    while banded_edit_distance(one, other, margin) > max_edits:
        if margin == max_margin:
            return False
        margin = min(8 * margin, max_margin)
    return True


def banded_edit_distance(longer: np.ndarray, shorter: np.ndarray, margin: int) -> int:
    """Return an upper bound on the edit distance, exact if an optimal alignment is in the band.

    The band extends ``margin`` beyond the diagonals through the matrix's start and end corners.

    Uses Myers' bit-vector algorithm (1999). Bit ``i`` of ``vp`` or ``vn`` marks a positive or
    negative vertical delta from row ``top + i`` to the next. The row window advances once per strip.
    """
    length_diff = len(longer) - len(shorter)
    top = bottom = top_cost = vp = vn = 0
    for start in range(0, len(shorter), _STRIP):
        strip = shorter[start : start + _STRIP]
        shift = max(start - margin, 0) - top
        dropped_mask = (1 << shift) - 1
        top_cost += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(strip)
        )
        top, n_retained = top + shift, bottom - top - shift
        bottom = min(start + len(strip) + length_diff + margin, len(longer))
        row_mask = (1 << bottom - top) - 1
        vp = vp >> shift | row_mask >> n_retained << n_retained
        vn = vn >> shift

        match_bits = np.packbits(
            strip[:, None] == longer[top:bottom], axis=1, bitorder="little"
        )
        for packed in match_bits.view(f"V{match_bits.shape[1]}").ravel().tolist():
            matches = int.from_bytes(packed, "little")
            diag_zero = ((matches & vp) + vp ^ vp) | matches | vn
            hp = (vn | ~(diag_zero | vp)) << 1 | 1
            vp = ((diag_zero & vp) << 1 | ~(diag_zero | hp)) & row_mask
            vn = diag_zero & hp & row_mask
    return top_cost + vp.bit_count() - vn.bit_count() + len(longer) - bottom
