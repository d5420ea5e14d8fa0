"""Exact top-k inner product search over sparse, positive vectors with a block-max inverted index.

Indexed rows are split into blocks, and each posting list stores its maximum weight per block. A
query sums those maxima into an upper bound per block, scores blocks in descending order of bound,
and stops once no bound reaches its k-th best score. See Ding and Suel, "Faster Top-k Document
Retrieval Using Block-Max Indexes" (2011), and Mallia et al. (2024) for this traversal order.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from emberline.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
)

BLOCK_SIZE = 32

_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in compressed sparse row (CSR) format.

    Row ``i`` stores its ascending ``terms`` and their ``weights`` at ``bounds[i]:bounds[i+1]``.
    """

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``row_indices``, in that order."""
        starts = self.bounds[row_indices]
        ends = self.bounds[row_indices + 1]
        _, entry_indices = expand_ranges(starts, ends)
        return SparseRows(
            lengths_to_offsets(ends - starts),
            self.terms[entry_indices],
            self.weights[entry_indices],
        )

    def transposed(self, n_terms: int) -> "SparseRows":
        """Transpose into posting lists: one row per term, listing the rows that contain it."""
        order = np.argsort(self.terms, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.terms, minlength=n_terms))
        return SparseRows(
            offsets, offsets_to_row_indices(self.bounds)[order], self.weights[order]
        )


class Matches(NamedTuple):
    """Search results as parallel arrays, sorted by query and then by descending score."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


_NO_MATCHES = Matches(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


class BlockMaxIndex:
    """A block-max inverted index. A *run* is the part of a term's posting list within one block.

    Upper bounds are tightest when similar rows are adjacent, but results are exact in any order.
    """

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = BLOCK_SIZE):
        self._block_size = block_size
        self._n_blocks = len(vectors) // block_size + 1
        order = np.argsort(vectors.terms, kind="stable")
        block_indices, self._slots = np.divmod(
            offsets_to_row_indices(vectors.bounds)[order], block_size
        )
        self._weights = vectors.weights[order]
        run_keys, run_starts = np.unique(
            vectors.terms[order] * self._n_blocks + block_indices, return_index=True
        )
        self._run_bounds = np.append(run_starts, len(order))
        self._run_blocks = run_keys % self._n_blocks
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_bounds = np.searchsorted(
            run_keys, np.arange(n_terms + 1) * self._n_blocks
        )

    def search(self, queries: SparseRows, k: int) -> Matches:
        """Return each query's top ``k`` rows that share a term with it; ties go to earlier rows."""
        nonempty_indices = np.flatnonzero(np.diff(queries.bounds))
        results = [_NO_MATCHES]
        for start in range(0, len(nonempty_indices), _QUERY_BATCH_SIZE):
            batch_indices = nonempty_indices[start : start + _QUERY_BATCH_SIZE]
            top_k = self._search_group(queries.take(batch_indices), k)
            results.append(top_k._replace(queries=batch_indices[top_k.queries]))
        return _concat_matches(results)

    def _search_group(self, queries: SparseRows, k: int) -> Matches:
        entry_indices, run_indices = expand_ranges(
            self._term_bounds[queries.terms], self._term_bounds[queries.terms + 1]
        )
        query_indices = offsets_to_row_indices(queries.bounds)[entry_indices]
        query_weights = queries.weights[entry_indices]
        query_block_keys = (
            query_indices * self._n_blocks + self._run_blocks[run_indices]
        )
        upper_bounds = np.bincount(
            query_block_keys,
            query_weights * self._run_maxima[run_indices],
            len(queries) * self._n_blocks,
        )
        block_ranks = np.argsort(
            np.argsort(-upper_bounds.reshape(len(queries), -1))
        ).ravel()[query_block_keys]

        top_k, thresholds = _NO_MATCHES, np.zeros(len(queries))
        start_rank, end_rank = 0, 4
        while True:
            in_rank_range = (block_ranks >= start_rank) & (block_ranks < end_rank)
            is_candidate = in_rank_range & (
                upper_bounds[query_block_keys] >= thresholds[query_indices]
            )
            if not is_candidate.any():
                return top_k
            new_matches = self._score_blocks(
                query_block_keys[is_candidate],
                run_indices[is_candidate],
                query_weights[is_candidate],
                thresholds,
            )
            top_k = _concat_matches([top_k, new_matches])
            order = np.lexsort((top_k.rows, -top_k.scores, top_k.queries))
            sorted_queries = top_k.queries[order]
            match_ranks = np.arange(len(order)) - np.searchsorted(
                sorted_queries, sorted_queries
            )
            thresholds[sorted_queries[match_ranks == k - 1]] = top_k.scores[
                order[match_ranks == k - 1]
            ]
            top_k = Matches(*(column[order[match_ranks < k]] for column in top_k))
            start_rank, end_rank = end_rank, 4 * end_rank

    def _score_blocks(
        self,
        query_block_keys: np.ndarray,
        run_indices: np.ndarray,
        query_weights: np.ndarray,
        thresholds: np.ndarray,
    ) -> Matches:
        """Compute exact scores for (query, block) pairs, keeping those at or above ``thresholds``."""
        unique_keys, key_indices = np.unique(query_block_keys, return_inverse=True)
        range_indices, posting_indices = expand_ranges(
            self._run_bounds[run_indices], self._run_bounds[run_indices + 1]
        )
        score_indices = (
            key_indices[range_indices] * self._block_size + self._slots[posting_indices]
        )
        scores = np.bincount(
            score_indices, query_weights[range_indices] * self._weights[posting_indices]
        )
        score_indices = np.flatnonzero(scores)
        query_indices, block_indices = np.divmod(
            unique_keys[score_indices // self._block_size], self._n_blocks
        )
        row_indices = (
            block_indices * self._block_size + score_indices % self._block_size
        )
        meets_threshold = scores[score_indices] >= thresholds[query_indices]
        return Matches(
            query_indices[meets_threshold],
            row_indices[meets_threshold],
            scores[score_indices][meets_threshold],
        )


def _concat_matches(parts: list[Matches]) -> Matches:
    return Matches(*map(np.concatenate, zip(*parts)))
