"""Score documents by their marginal probability under a unigram model of subword pieces.

Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with one end token. No
piece spans two words, so the sum over all segmentations of a text is the product of its words'
lattice sums. The pieces and their initial scores come from a fixed, pretrained vocabulary;
expectation-maximization (EM) over the corpus word counts then fits the scores to the corpus.

A smoothed word-level model serves as the baseline. Its most frequent words are broadcast, so only
the remaining words, which cannot be hot keys, need a shuffle join to look up their counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, log2, octet_length

from emberline.llm.arrays import iter_chunk_slices, to_list_array
from emberline.llm.lattice import PieceTrie, read_vocabulary
from emberline.llm.tables import (
    broadcast_value,
    materialize_parquet,
    materialize_with_row_ids,
    select_texts,
)
from emberline.llm.words import NON_SPACE, Words
from emberline.operators.relational import aggregate
from emberline.runtime import get_shuffle_partitions

SMOOTHING = 0.1
EM_STEPS = 3
FREQUENT_WORDS = 200_000

# Prior strength: the pretrained scores count as this many pieces observed in the corpus.
_PRIOR_PIECES = 10_000
_FREQUENT_WORD_BYTES = 64
_TEXT_BYTES = 4 << 20
_LATTICE_BYTES = 64 << 10
_SCAN_SCHEMA = (
    "doc_id long, n_words long, n_known long, log_counts double, log_prob double, "
    "rare array<string>"
)


@dataclass(frozen=True)
class PieceModel:
    """A unigram model: jointly normalized natural-log probabilities of pieces and the end token."""

    trie: PieceTrie
    log_probs: np.ndarray
    log_end: float

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural-log likelihood, marginalized over all segmentations."""
        lattices = (
            self.trie.lattice(words[rows])
            for rows in iter_chunk_slices(words, _LATTICE_BYTES)
        )
        return np.concatenate(
            [[], *(lattice.log_likelihoods(self.log_probs) for lattice in lattices)]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A piece model, a (``word``, ``count``) table and corpus totals that include end tokens."""

    pieces: PieceModel
    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_types: int


def fit_language_model(
    docs: DataFrame, vocabulary_file: str, em_steps: int = EM_STEPS
) -> LanguageModel:
    """Count the words in ``docs`` and fit a SentencePiece vocabulary's scores to those counts.

    With ``em_steps=0`` or empty input, the pieces keep their pretrained relative probabilities.
    Null texts are treated as empty, and duplicate rows are counted once per occurrence.
    """
    counts = materialize_parquet(_count_words(select_texts(docs)), "words")
    n_documents, n_tokens, n_types = counts.selectExpr(
        "coalesce(sum(count) FILTER (WHERE word = ''), 0)",
        "coalesce(sum(count), 0)",
        "count(*)",
    ).first()
    word_counts = counts.filter("word != ''")

    vocabulary = read_vocabulary(vocabulary_file)
    trie = PieceTrie(list(vocabulary))
    prior = np.array(list(vocabulary.values()))

    def estimate_model(piece_counts: np.ndarray) -> PieceModel:
        weights = np.append(piece_counts + _PRIOR_PIECES * prior, n_documents + 1)
        log_probs = np.log(weights / weights.sum())
        return PieceModel(trie, log_probs[:-1], float(log_probs[-1]))

    piece_model = estimate_model(n_tokens * prior)
    for _ in range(em_steps):
        piece_model = estimate_model(_compute_expected_counts(word_counts, piece_model))
    return LanguageModel(piece_model, word_counts, n_documents, n_tokens, n_types)


def score_likelihood(
    docs: DataFrame, model: LanguageModel, max_broadcast_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the text over all segmentations. ``base_score`` is its
    log10 probability from word counts with additive smoothing. A token is known if its count is
    positive. A null or empty text consists of just the end token. Rows are scored independently,
    regardless of ``doc_id``, and other columns are ignored. ``max_broadcast_words`` limits the
    broadcast size and does not affect results.
    """
    short_words = model.word_counts.filter(octet_length("word") <= _FREQUENT_WORD_BYTES)
    frequent_words = short_words.filter(
        col("count") > _find_count_threshold(short_words, max_broadcast_words)
    ).toArrow()
    scorer = broadcast_value(docs.sparkSession, _Scorer(model.pieces, frequent_words))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], _TEXT_BYTES):
                yield scorer.value.scan(batch[rows])

    partial_scores = materialize_with_row_ids(
        select_texts(docs).mapInArrow(score_batches, _SCAN_SCHEMA), "likelihoods"
    )
    rare_counts = partial_scores.selectExpr("row_id", "explode(rare) AS word").join(
        model.word_counts, "word"
    )
    rare_counts = aggregate(
        rare_counts,
        ["row_id"],
        n_rare="count(*)",
        gain=f"sum(log10(count / {SMOOTHING}D + 1))",
    )
    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + coalesce("gain", lit(0.0))
    log_end = math.log10(model.n_documents + SMOOTHING)
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_types + 1))
    n_known = col("n_known") + coalesce("n_rare", lit(0)) + int(model.n_documents > 0)
    return partial_scores.join(rare_counts, "row_id", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        (log_counts + log_end - n_tokens * log_total).alias("base_score"),
        ((col("log_prob") + model.pieces.log_end) / math.log(10)).alias("score"),
    )


class _Scorer:
    """Scores texts map-side. Rare words are treated as unseen and emitted for a later join."""

    def __init__(self, piece_model: PieceModel, frequent_words: pa.Table):
        self._pieces = piece_model
        self._words = frequent_words["word"].combine_chunks()
        self._counts = np.append(frequent_words["count"].to_numpy(), 0)
        self._log_probs = np.append(piece_model.log_likelihoods(self._words), 0)

    def scan(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(docs["text"], NON_SPACE)
        tokens = words.strings().dictionary_encode()
        row_indices = words.owners()
        token_ids = tokens.indices.to_numpy()
        lookup_indices = (
            pc.index_in(tokens.dictionary, self._words).fill_null(-1).to_numpy()
        )
        counts = self._counts[lookup_indices]
        log_probs = self._log_probs[lookup_indices]
        log_probs[lookup_indices < 0] = self._pieces.log_likelihoods(
            tokens.dictionary.filter(lookup_indices < 0)
        )

        def sum_per_document(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, values[token_ids], len(docs)).astype(float)

        rare_indices = np.flatnonzero(lookup_indices[token_ids] < 0)
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_known": sum_per_document(counts > 0).astype(np.int64),
                "log_counts": sum_per_document(np.log10(counts + SMOOTHING)),
                "log_prob": sum_per_document(log_probs),
                "rare": to_list_array(
                    row_indices[rare_indices],
                    tokens.dictionary.take(token_ids[rare_indices]),
                    len(docs),
                ),
            }
        )


def _count_words(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word``, with the empty string representing the end token."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch["text"][rows]
                for rows in iter_chunk_slices(batch["text"], _TEXT_BYTES)
            ):
                word_counts = Words.of(chunk, NON_SPACE).strings().value_counts()
                yield pa.record_batch(word_counts.flatten(), ["word", "count"])
                yield pa.record_batch({"word": [""], "count": [len(chunk)]})

    partial_counts = docs.select("text").mapInArrow(
        count_batches, "word string, count long"
    )
    return aggregate(partial_counts, ["word"], count="sum(count)")


def _compute_expected_counts(
    word_counts: DataFrame, piece_model: PieceModel
) -> np.ndarray:
    """Compute corpus-wide expected piece counts (E-step), segmenting each distinct word once."""
    spark = word_counts.sparkSession
    broadcast_model = broadcast_value(spark, piece_model)

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        counts = np.zeros(len(model.log_probs))
        for batch in batches:
            for chunk in (
                batch[rows] for rows in iter_chunk_slices(batch["word"], _LATTICE_BYTES)
            ):
                lattice = model.trie.lattice(chunk["word"])
                counts += lattice.expected_counts(
                    model.log_probs, chunk["count"].to_numpy()
                )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "used": counts[counts > 0]}
        )

    repartitioned = word_counts.repartition(get_shuffle_partitions(spark), "word")
    partial_counts = repartitioned.mapInArrow(
        accumulate_counts, "piece long, used double"
    )
    totals = aggregate(partial_counts, ["piece"], used="sum(used)").toArrow()
    broadcast_model.unpersist()
    return np.bincount(
        totals["piece"].to_numpy(),
        totals["used"].to_numpy(),
        len(piece_model.log_probs),
    )


def _find_count_threshold(word_counts: DataFrame, max_words: int) -> int:
    """Find a count that at most ``max_words`` words exceed.

    Collects only a log-scale histogram of a few hundred bins.
    """
    histogram = word_counts.groupBy(floor(8 * log2("count"))).agg(
        F.max("count"), count("*")
    )
    for _, max_count, bin_size in sorted(histogram.collect(), reverse=True):
        max_words -= bin_size
        if max_words < 0:
            return max_count
    return 0
