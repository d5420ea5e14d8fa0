"""Select terms associated with toxicity from labelled examples, and count them in any text.

A term is a word or one of its stems (a prefix of three to eight bytes), so inflections and
compounds of a word are counted together in any language. Spark aggregates term statistics over all
examples and selects candidates that correlate with the label. Sequential covering then prunes terms
that are redundant with a stronger term, such as the rare words of a long abusive text.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, desc

from emberline.llm.arrays import lengths_to_offsets, iter_chunk_slices
from emberline.llm.block_max import SparseRows
from emberline.llm.tables import broadcast_value
from emberline.llm.words import Words
from emberline.operators.relational import aggregate, with_columns
from emberline.runtime import materialize

_STEM_BYTES = range(3, 9)
# A term key's high bits hash its shortest stem, so a single lookup can reject all terms of a word.
_PREFIX_HASH_BITS = 20
_PREFIX_HASH_SHIFT = np.uint64(64 - _PREFIX_HASH_BITS)


class Vocabulary:
    """A sorted array of term keys, where each term's id is its index.

    An extra term, ``any_word``, holds the total word count of any text that matches another term.
    It distinguishes an incidental match in a long text from the same match in a short one.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.sort(keys.view(np.uint64))
        self.any_word = len(keys)
        self._has_head = np.zeros(1 << _PREFIX_HASH_BITS, bool)
        self._has_head[self.keys >> _PREFIX_HASH_SHIFT] = True

    def count(self, texts: pa.Array) -> SparseRows:
        """Return the term frequencies of each text. Texts must be non-null."""
        words = Words.of(texts)
        row_indices, keys = _extract_terms(
            words.take(np.flatnonzero(self._has_head[_hash_prefixes(words)]))
        )
        term_ids = np.searchsorted(self.keys[:-1], keys)
        packed_pairs = (row_indices << 32 | term_ids)[self.keys[term_ids] == keys]
        matched_rows = np.unique(packed_pairs >> 32)
        packed_pairs = np.append(packed_pairs, matched_rows << 32 | self.any_word)
        packed_pairs, counts = np.unique(packed_pairs, return_counts=True)
        offsets = np.searchsorted(packed_pairs >> 32, np.arange(len(texts) + 1))
        counts[offsets[matched_rows + 1] - 1] = np.diff(words.bounds)[matched_rows]
        return SparseRows(offsets, packed_pairs & 0xFFFFFFFF, counts)


def term_counts(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Return a struct of sorted ``terms`` and their ``counts`` for the non-null ``text`` column."""
    broadcast_vocabulary = broadcast_value(spark, vocabulary)

    def to_struct_array(counts: SparseRows) -> pa.StructArray:
        offsets = counts.bounds.astype(np.int32)
        columns = [
            pa.ListArray.from_arrays(offsets, v) for v in (counts.terms, counts.weights)
        ]
        return pa.StructArray.from_arrays(columns, ["terms", "counts"])

    @arrow_udf("terms array<long>, counts array<long>")
    def count_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(broadcast_vocabulary.value.count(texts[chunk]))
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return count_terms("text")


def count_example_terms(
    examples_df: DataFrame, vocabulary: Vocabulary
) -> tuple[pa.Table, SparseRows]:
    """Return the examples (without text) and their term counts, sorted by ``family`` and label.

    The result is collected to the driver, so ``examples_df`` must be bounded in size.
    """
    counts_df = examples_df.withColumn(
        "counted", term_counts(examples_df.sparkSession, vocabulary)
    )
    table = counts_df.select("doc_id", "toxic", "family", "counted.*").toArrow()
    table = table.sort_by([("family", "ascending"), ("toxic", "ascending")])
    terms, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    return table, SparseRows(
        offsets, terms.flatten().to_numpy(), counts.flatten().to_numpy()
    )


def select_terms(
    examples_df: DataFrame, max_terms: int, max_postings: int, min_odds_ratio: float
) -> Vocabulary:
    """Select non-redundant terms that are significantly associated with toxicity.

    Candidates are the top ``max_terms`` terms by G statistic, capped at ``max_postings`` postings.
    """
    n_examples, n_toxic = examples_df.selectExpr(
        "count(*)", "count_if(toxic = 1)"
    ).first()
    if n_toxic in (0, n_examples):
        return Vocabulary(np.zeros(0, np.int64))
    partial_counts_df = examples_df.select("toxic", "text").mapInArrow(
        _count_term_labels, "term long, n long, toxic long"
    )
    term_stats_df = materialize(
        aggregate(partial_counts_df, ["term"], n="sum(n)", toxic="sum(toxic)").filter(
            "n > 1"
        )
    )

    # The G-test threshold is corrected for multiple testing. Candidates need only reach half of it.
    g_threshold = 2 * math.log(term_stats_df.count() + 1)
    min_odds = min_odds_ratio * n_toxic / (n_examples - n_toxic)
    term_absent_sql = _log_likelihood_sql(f"({n_toxic} - toxic)", f"({n_examples} - n)")
    g_sql = f"2 * ({_log_likelihood_sql('toxic', 'n')} + {term_absent_sql} - {_log_likelihood(n_toxic, n_examples)})"
    candidates_df = with_columns(term_stats_df, g=g_sql).filter(
        f"g >= {g_threshold / 2}D AND toxic >= {min_odds}D * (n - toxic)"
    )
    top_terms = candidates_df.orderBy(desc("g"), "term").limit(max_terms).toArrow()
    # Each example that matches any term adds one more posting for ``any_word``.
    n_postings = np.cumsum(top_terms["n"].to_numpy())
    keys = top_terms["term"].to_numpy()[
        n_postings + np.minimum(n_postings, n_examples) <= max_postings
    ]

    candidates = Vocabulary(keys)
    table, counts = count_example_terms(examples_df, candidates)
    ranked_term_ids = np.searchsorted(candidates.keys, keys.view(np.uint64))
    selected_term_ids = _prune_redundant_terms(
        counts, table["toxic"].to_numpy() == 1, ranked_term_ids, g_threshold, min_odds
    )
    return Vocabulary(candidates.keys[selected_term_ids])


def _hash_prefixes(words: Words) -> np.ndarray:
    return words.stem_hashes(_STEM_BYTES[0]) >> _PREFIX_HASH_SHIFT


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term key of every word and stem."""
    row_indices = words.owners()
    prefix_bits = _hash_prefixes(words) << _PREFIX_HASH_SHIFT
    occurrences = [(row_indices, prefix_bits | words.hashes() >> _PREFIX_HASH_BITS)]
    for n_bytes in _STEM_BYTES:
        eligible = np.flatnonzero(words.ends - words.starts >= n_bytes)
        words = words.take(eligible)
        row_indices = row_indices[eligible]
        prefix_bits = prefix_bits[eligible]
        occurrences.append(
            (row_indices, prefix_bits | words.stem_hashes(n_bytes) >> _PREFIX_HASH_BITS)
        )
    return tuple(map(np.concatenate, zip(*occurrences)))


def _count_term_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency for every chunk of examples."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], 2 << 20):
            row_indices, keys = _extract_terms(Words.of(batch["text"][chunk]))
            terms = pa.array(keys.view(np.int64)).dictionary_encode()
            packed_pairs = np.sort(row_indices << 32 | terms.indices.to_numpy())
            packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
            term_ids = packed_pairs & 0xFFFFFFFF
            is_toxic = batch["toxic"][chunk].to_numpy()[packed_pairs >> 32]
            n = np.bincount(term_ids)
            n_toxic = np.bincount(term_ids, is_toxic).astype(np.int64)
            yield pa.record_batch({"term": terms.dictionary, "n": n, "toxic": n_toxic})


def _prune_redundant_terms(
    counts: SparseRows,
    is_toxic: np.ndarray,
    ranked_term_ids: np.ndarray,
    g_threshold: float,
    min_odds: float,
) -> np.ndarray:
    """Run sequential covering over ``ranked_term_ids`` and return the selected term ids.

    A term is dropped if a single selected term covers all its toxic examples, or if the odds of
    toxicity among its uncovered examples are below ``min_odds``. It must also pass the G-test on
    either the uncovered examples or all examples.
    """
    postings = counts.transposed(len(ranked_term_ids) + 1)
    is_selected = np.zeros(len(postings), bool)
    is_uncovered = np.ones(len(counts), bool)
    for term_id in ranked_term_ids:
        matched_rows = postings.terms[
            postings.bounds[term_id] : postings.bounds[term_id + 1]
        ]
        toxic_rows = matched_rows[is_toxic[matched_rows]]
        uncovered_labels = is_toxic[matched_rows[is_uncovered[matched_rows]]]
        if uncovered_labels.sum() < min_odds * (~uncovered_labels).sum():
            continue
        if (
            max(
                _g_test(is_toxic[matched_rows], is_toxic),
                _g_test(uncovered_labels, is_toxic[is_uncovered]),
            )
            < g_threshold
        ):
            continue
        cooccurrences = np.bincount(
            counts.take(toxic_rows).terms, minlength=len(is_selected)
        )
        if not (cooccurrences[is_selected] == len(toxic_rows)).any():
            is_selected[term_id], is_uncovered[matched_rows] = True, False
    return np.flatnonzero(is_selected)


def _g_test(subset_labels: np.ndarray, all_labels: np.ndarray) -> float:
    """Return the G statistic comparing ``subset_labels`` with the rest of ``all_labels``."""
    n_subset_toxic = np.count_nonzero(subset_labels)
    n_toxic = np.count_nonzero(all_labels)
    rest_log_likelihood = _log_likelihood(
        n_toxic - n_subset_toxic, len(all_labels) - len(subset_labels)
    )
    return 2 * (
        _log_likelihood(n_subset_toxic, len(subset_labels))
        + rest_log_likelihood
        - _log_likelihood(n_toxic, len(all_labels))
    )


def _log_likelihood(n_toxic: int, n: int) -> float:
    return sum(m * math.log(m / n) for m in (n_toxic, n - n_toxic) if m)


def _log_likelihood_sql(n_toxic: str, n: str) -> str:
    counts = (n_toxic, f"({n} - {n_toxic})")
    return " + ".join(f"if({m} > 0, {m} * ln(try_divide({m}, {n})), 0)" for m in counts)
