import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberline.llm import queries
from emberline.llm.lattice import PieceTrie, read_vocabulary
from emberline.llm.likelihood import fit_language_model, score_likelihood
from emberline.llm.tokens import vocabulary_file
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of

PIECES = [bytes([byte]) for byte in range(256)]
PIECES += [b" a", b"ab", b"aba", b"bb", b" abab", b"\xc3\xa9"]
DOCS = [
    (n, generate_text(n, 80).title() if n % 3 else generate_text(n, 80))
    for n in range(60)
] + make_edge_case_docs(3000)


def iter_segmentations(text_bytes: bytes, piece_ids):
    if not text_bytes:
        yield []
    for end in range(1, len(text_bytes) + 1):
        if text_bytes[:end] in piece_ids:
            for rest in iter_segmentations(text_bytes[end:], piece_ids):
                yield [piece_ids[text_bytes[:end]], *rest]


@given(
    st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=5),
    st.integers(0, 99),
)
def test_forward_backward_matches_sum_over_all_segmentations(words, seed):
    probs = np.random.default_rng(seed).dirichlet(np.ones(len(PIECES)))
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(PIECES)}
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for count, word in enumerate(words, 1):
        paths = list(iter_segmentations(f" {word}".encode(), piece_ids))
        likelihoods.append(sum(probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts, path, count * probs[path].prod() / likelihoods[-1]
            )

    lattice = PieceTrie(PIECES).lattice(pa.array(words))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    word_counts = np.arange(1, len(words) + 1)
    assert lattice.expected_counts(np.log(probs), word_counts) == pytest.approx(
        expected_counts
    )


@pytest.mark.parametrize("docs", [DOCS, []], ids=["odd rows", "no documents"])
def test_baseline_matches_smoothed_unigram_counts(spark, tmp_path, docs):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0

    tokenized_docs = [
        (n, [*(text or "").encode().lower().split(), None]) for n, text in docs
    ]
    counts = Counter(
        token for n, tokens in tokenized_docs if not is_held_out(n) for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = to_sorted_tuples(
        (
            *(
                n,
                is_held_out(n),
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for n, tokens in tokenized_docs
    )
    rows = rows_of(
        queries.document_likelihoods(spark, write_corpus(tmp_path, documents=docs))
    )
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row[5] for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row[6] < 0 for row in rows)


def test_scores_are_marginal_likelihoods_and_em_improves_unseen_text_score(spark):
    vocab_path = vocabulary_file(queries.PIECE_VOCABULARY)
    initial_model, fitted_model = (
        fit_language_model(create_documents_df(spark, DOCS[:60]), vocab_path, n)
        for n in (0, 2)
    )
    in_domain_text = generate_text("unseen")
    unseen_df = create_documents_df(
        spark, [(0, in_domain_text), (1, in_domain_text[::-1]), (2, "Kalo\tmiü")]
    )
    initial_scores, fitted_scores = (
        dict(rows_of(score_likelihood(unseen_df, m), "doc_id", "score"))
        for m in (initial_model, fitted_model)
    )
    assert fitted_scores[0] > initial_scores[0] and fitted_scores[0] > fitted_scores[1]

    piece_ids = {
        piece: piece_id for piece_id, piece in enumerate(read_vocabulary(vocab_path))
    }
    probs = np.exp(fitted_model.pieces.log_probs)
    end_prob = math.exp(fitted_model.pieces.log_end)
    assert probs.sum() + end_prob == pytest.approx(1)
    paths = iter_segmentations(" kalo miü".encode(), piece_ids)
    assert fitted_scores[2] == pytest.approx(
        math.log10(end_prob * sum(probs[p].prod() for p in paths))
    )


@pytest.mark.parametrize("frequent_words", [0, 50])
def test_scores_are_independent_of_broadcast_size(spark, frequent_words):
    docs_df = create_documents_df(spark, DOCS)
    vocab_path = vocabulary_file(queries.PIECE_VOCABULARY)
    model = fit_language_model(docs_df.filter("doc_id < 40"), vocab_path, em_steps=0)
    assert_same_rows(
        score_likelihood(docs_df, model, frequent_words),
        score_likelihood(docs_df, model),
    )
