"""Word segmentation lattices over a pretrained subword vocabulary.

Nodes are the UTF-8 byte boundaries of a word, including its leading space, and edges are pieces.
Every single byte is a piece, so every word has a segmentation. Under a unigram model the word's
probability is the sum over all paths of the product of their pieces' probabilities. See Kudo,
"Subword Regularization" (2018).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from emberline.llm.arrays import flatten_bytes, offsets_to_row_indices

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


def read_vocabulary(model_file: str) -> dict[bytes, float]:
    """Load piece probabilities from a SentencePiece model, skipping pieces that span words.

    Unigram model scores are log-probabilities. BPE model scores are ranks, which are converted to
    probabilities using Zipf's law. Out-of-vocabulary bytes get the rarest piece's probability.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == scores.round()).all():
        scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 1)
    pieces = (model.id_to_piece(i).replace(_WORD_START, " ").encode() for i in ids)
    weights = {bytes([byte]): np.exp(scores.min()) for byte in range(256)}
    weights |= {
        piece: w for piece, w in zip(pieces, np.exp(scores)) if b" " not in piece[1:]
    }
    total = sum(weights.values())
    return {piece: float(weight / total) for piece, weight in weights.items()}


@dataclass(frozen=True)
class Lattice:
    """Lattice edges for a batch of words. Word ``i`` spans the nodes ``bounds[i]:bounds[i+1]``."""

    bounds: np.ndarray
    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's natural-log likelihood, marginalized over all segmentations."""
        return self._forward(log_probs[self.pieces])[self.bounds[1:] - 1]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm."""
        weights = log_probs[self.pieces]
        end_nodes = self.bounds[1:] - 1
        forward = self._forward(weights)
        backward = self._sweep(end_nodes, self.targets, self.sources, weights)
        edge_log_probs = forward[self.sources] + weights + backward[self.targets]
        posteriors = np.exp(edge_log_probs - forward[end_nodes][self.words])
        return np.bincount(
            self.pieces, posteriors * word_counts[self.words], len(log_probs)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(self.bounds[:-1], self.sources, self.targets, weights)

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over paths from each word's start node to each of its nodes.

        Each step is vectorized across all words.
        """
        steps = np.abs(sources - start_nodes[self.words])
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = weights[order]
        log_sums = np.full(self.bounds[-1], -np.inf)
        log_sums[start_nodes] = 0
        for start, end in pairwise([0, *np.cumsum(np.bincount(steps)).tolist()]):
            step_targets = targets[start:end]
            incoming_scores = log_sums[sources[start:end]] + weights[start:end]
            log_sums[step_targets] = np.logaddexp(
                log_sums[step_targets], incoming_scores
            )
        return log_sums


class PieceTrie:
    """A byte trie of vocabulary pieces, with sorted transitions for vectorized lookups."""

    def __init__(self, pieces: list[bytes]):
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        # Breadth-first order keeps the transitions sorted, with transition i leading to state i + 1.
        states = {
            prefix: i
            for i, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._transitions = np.int32([states[p[:-1]] << 8 | p[-1] for p in states if p])
        self._pieces = np.full(len(states), -1, np.int32)
        self._pieces[[states[piece] for piece in pieces]] = np.arange(len(pieces))

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice of all piece matches in ``words``, which must not contain spaces."""
        data, offsets = flatten_bytes(pc.binary_join_element_wise("", words, " "))
        # A space can only start a piece, so matches stop at the next word or at this sentinel.
        data = np.append(data, np.uint8(ord(" ")))
        starts = np.arange(offsets[-1])
        states = data[:-1].astype(np.int32) + 1
        edges = [(starts, starts + 1, self._pieces[states])]
        length = 1
        while len(starts):
            keys = states << 8 | data[starts + length]
            indices = np.searchsorted(self._transitions[:-1], keys)
            matched = np.flatnonzero(self._transitions[indices] == keys)
            starts = starts[matched]
            states = indices[matched].astype(np.int32) + 1
            length = length + 1
            terminal = np.flatnonzero(self._pieces[states] >= 0)
            edges.append(
                (
                    starts[terminal],
                    starts[terminal] + length,
                    self._pieces[states[terminal]],
                )
            )

        starts, ends, pieces = map(np.concatenate, zip(*edges))
        word_indices = offsets_to_row_indices(offsets)[starts]
        node_offsets = offsets + np.arange(len(offsets))
        return Lattice(
            node_offsets,
            word_indices,
            starts + word_indices,
            ends + word_indices,
            pieces,
        )
