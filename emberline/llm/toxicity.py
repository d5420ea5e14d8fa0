"""Score toxicity with a k-nearest-neighbours classifier over labelled examples.

Abuse is often only a few words in a long text, so neighbours over the full vocabulary would reflect
topic rather than toxicity. The TF-IDF features are therefore limited to terms associated with the
toxic label, plus a total word count. Each document's nearest examples are found by exact cosine
similarity, using a broadcast block-max index to avoid a shuffle. Their distance-weighted vote is
calibrated to a probability by isotonic regression on the examples' leave-one-out votes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    broadcast,
    explode,
    lit,
    xxhash64,
)

from emberline.llm.arrays import (
    iter_chunk_slices,
    to_list_array,
    offsets_to_row_indices,
)
from emberline.llm.block_max import BlockMaxIndex, Matches, SparseRows
from emberline.llm.tables import (
    broadcast_value,
    materialize_parquet,
    text_or_empty,
    select_texts,
)
from emberline.llm.telling_terms import (
    Vocabulary,
    select_terms,
    count_example_terms,
    term_counts,
)
from emberline.llm.words import Words, splitmix64, window_hashes
from emberline.operators.relational import aggregate
from emberline.runtime import materialize

THRESHOLD = 0.3

_FAMILY_WORDS = 3
# Weight of a non-toxic pseudo-neighbour, so a few distant examples cannot dominate the vote.
_VOTE_SMOOTHING = 1.0
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>"
)


@dataclass(frozen=True)
class NeighbourSpec:
    """Model hyperparameters and size limits, which also bound the broadcast size.

    Training samples the ``max_examples`` labelled documents with the lowest ``doc_id`` hashes. The
    vocabulary holds the most discriminative terms, up to ``max_terms`` terms and ``max_postings``
    postings across the examples. A term's odds of toxicity must be at least ``min_odds_ratio``
    times the baseline odds over all examples.
    """

    k: int = 25
    max_examples: int = 60_000
    max_terms: int = 8192
    max_postings: int = 2_000_000
    min_odds_ratio: float = 8.0


class ToxicityModel:
    """A nearest-neighbour index of labelled examples, with a calibration curve for their votes."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        idf: np.ndarray,
        examples: pa.Table,
        counts: SparseRows,
        k: int,
    ):
        self.vocabulary = vocabulary
        self.idf = idf
        self.k = k
        vectors = self.unit_vectors(counts)
        order = _order_by_top_term(vectors)
        self.vectors = vectors.take(order)
        self.doc_ids = examples["doc_id"].to_numpy()[order]
        self.labels = examples["toxic"].to_numpy()[order]
        self.index = BlockMaxIndex(self.vectors, len(idf))
        self._calibration = _fit_isotonic(self._left_out_votes(), self.labels)

    def unit_vectors(self, counts: SparseRows) -> SparseRows:
        """Return L2-normalised TF-IDF vectors, weighting each term by (1 + ln count) * idf."""
        weights = (1 + np.log(counts.weights)) * self.idf[counts.terms]
        row_indices = offsets_to_row_indices(counts.bounds)
        norms = np.sqrt(np.bincount(row_indices, weights**2))
        return SparseRows(counts.bounds, counts.terms, weights / norms[row_indices])

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each non-null text's ``score``, with its nearest neighbours as ``evidence``."""
        matches = self.index.search(
            self.unit_vectors(self.vocabulary.count(texts)), self.k
        )
        scores = np.interp(self._votes(matches, len(texts)), *self._calibration)
        neighbours = pa.StructArray.from_arrays(
            [
                self.doc_ids[matches.rows],
                self.labels[matches.rows],
                np.minimum(matches.scores, 1),
            ],
            ["doc_id", "toxic", "cosine"],
        )
        evidence = to_list_array(matches.queries, neighbours, len(texts))
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

    def _votes(self, matches: Matches, n_queries: int) -> np.ndarray:
        """Return each query's smoothed fraction of toxic neighbours, weighted by squared cosine."""
        weights = matches.scores**2
        toxic_weights = np.bincount(
            matches.queries, weights * self.labels[matches.rows], n_queries
        )
        return toxic_weights / (
            np.bincount(matches.queries, weights, n_queries) + _VOTE_SMOOTHING
        )

    def _left_out_votes(self) -> np.ndarray:
        matches = self.index.search(self.vectors, self.k + 1)
        matches = Matches(
            *(column[matches.queries != matches.rows] for column in matches)
        )
        ranks = np.arange(len(matches.queries)) - np.searchsorted(
            matches.queries, matches.queries
        )
        return self._votes(
            Matches(*(column[ranks < self.k] for column in matches)), len(self.labels)
        )


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, spec: NeighbourSpec = NeighbourSpec()
) -> ToxicityModel:
    """Fit a model on the labelled examples, computing document frequencies over all of ``docs_df``.

    ``labels_df`` has columns ``doc_id`` and ``toxic``. Labels other than 0 or 1 and labels with no
    matching document are ignored; conflicting labels resolve to toxic. A duplicate ``doc_id`` uses
    its lexicographically smallest text, and near-duplicates with the same label count as one
    example. If there are no examples, every score is 0.
    """
    docs_df = select_texts(docs_df)
    examples_df = _sample_examples(docs_df, labels_df, spec.max_examples)
    vocabulary = select_terms(
        examples_df, spec.max_terms, spec.max_postings, spec.min_odds_ratio
    )

    # Add ``any_word`` to every document so the same pass also yields the total document count.
    terms = term_counts(docs_df.sparkSession, vocabulary)["terms"]
    doc_terms_df = docs_df.select(
        explode(array_union(terms, lit([vocabulary.any_word]))).alias("term")
    )
    term_ids, n_docs = (
        column.to_numpy()
        for column in doc_terms_df.groupBy("term").count().toArrow().columns
    )
    doc_frequencies = np.bincount(term_ids, n_docs, vocabulary.any_word + 1)
    idf = np.log((doc_frequencies[vocabulary.any_word] + 1) / (doc_frequencies + 1)) + 1
    return ToxicityModel(
        vocabulary, idf, *count_example_terms(examples_df, vocabulary), spec.k
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and ``evidence`` for each row.

    ``evidence`` lists the nearest examples with their ``doc_id``, ``toxic`` label and ``cosine``
    similarity; ties are broken by a hash of the examples' words. The score depends only on the
    text. Texts with no vocabulary term, including null and empty texts, get no evidence and the
    lowest score. Other columns are ignored.
    """
    predictions_df = docs_df.select(
        "doc_id", _predict_toxicity(docs_df.sparkSession, model).alias("verdict")
    )
    return predictions_df.select("doc_id", "verdict.*")


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs_df.filter(
        _predict_toxicity(docs_df.sparkSession, model)["score"] < threshold
    )


def _predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = broadcast_value(spark, model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.judge(texts[chunk])
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return predict(text_or_empty())


def _compute_family_hashes(texts: pa.Array) -> np.ndarray:
    """Return a MinHash of each text's word shingles, which near-duplicates usually share."""
    words = Words.of(texts)
    word_hashes = words.hashes()
    row_indices = words.owners()
    min_hashes = np.zeros(len(texts), np.uint64)
    np.add.at(min_hashes, row_indices, word_hashes)
    shingle_hashes = splitmix64(window_hashes(word_hashes, _FAMILY_WORDS))
    valid_indices = np.flatnonzero(
        row_indices[: len(shingle_hashes)] == row_indices[_FAMILY_WORDS - 1 :]
    )
    np.minimum.at(min_hashes, row_indices[valid_indices], shingle_hashes[valid_indices])
    return min_hashes.view(np.int64)


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows with ``doc_id``, ``toxic``, ``text`` and ``family``."""

    @arrow_udf("long")
    def compute_family(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_family_hashes(texts[chunk])
                    for chunk in iter_chunk_slices(texts)
                ]
            )
        )

    typed_labels_df = labels_df.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    )
    valid_labels_df = aggregate(
        typed_labels_df.filter("toxic IN (0, 1)"), ["doc_id"], toxic="max(toxic)"
    )
    matched_labels_df = valid_labels_df.join(
        docs_df.select("doc_id").distinct(), "doc_id"
    )
    sample_df = materialize(
        matched_labels_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    labelled_df = aggregate(
        docs_df.join(broadcast(sample_df), "doc_id"),
        sample_df.columns,
        text="min(text)",
    )
    labelled_df = materialize_parquet(
        labelled_df.withColumn("family", compute_family("text")), "examples"
    )
    deduplicated_ids_df = aggregate(
        labelled_df, ["family", "toxic"], doc_id="min(doc_id)"
    ).select("doc_id")
    return labelled_df.join(broadcast(materialize(deduplicated_ids_df)), "doc_id")


def _order_by_top_term(vectors: SparseRows) -> np.ndarray:
    """Return row indices sorted by highest-weighted term, so similar rows share an index block."""
    sorted_entries = np.lexsort(
        (-vectors.weights, offsets_to_row_indices(vectors.bounds))
    )
    non_empty_rows = np.flatnonzero(np.diff(vectors.bounds))
    top_entries = sorted_entries[vectors.bounds[non_empty_rows]]
    sorted_rows = non_empty_rows[
        np.lexsort((vectors.weights[top_entries], vectors.terms[top_entries]))
    ]
    return np.concatenate([sorted_rows, np.flatnonzero(np.diff(vectors.bounds) == 0)])


def _fit_isotonic(
    votes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a monotonic vote-to-probability curve by pooling adjacent violators; return its knots."""
    unique_votes, group_ids = np.unique(votes, return_inverse=True)
    pools: list[tuple[float, float, float, int]] = []
    for vote, n_toxic, n in zip(
        unique_votes, np.bincount(group_ids, labels), np.bincount(group_ids)
    ):
        min_vote = vote
        while pools and pools[-1][2] * n >= n_toxic * pools[-1][3]:
            min_vote, _, prev_n_toxic, prev_n = pools.pop()
            n_toxic, n = n_toxic + prev_n_toxic, n + prev_n
        pools.append((min_vote, vote, n_toxic, n))
    if not pools:
        return np.zeros(1), np.zeros(1)
    min_vote, max_vote, n_toxic, n = np.array(pools).T
    # Add one pseudo-observation at the mean label so small pools do not predict exactly 0 or 1.
    probabilities = np.maximum.accumulate((n_toxic + labels.mean()) / (n + 1))
    knots, first_indices = np.unique(
        np.column_stack([min_vote, max_vote]), return_index=True
    )
    return knots, probabilities[first_indices // 2]
