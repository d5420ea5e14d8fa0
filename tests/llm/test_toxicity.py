import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberline.llm import queries, toxicity
from emberline.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from emberline.llm.block_max import BlockMaxIndex, SparseRows
from emberline.operators.relational import create_local_table
from tests.llm.corpus import (
    WORDS,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import rows_of

# Synthetic placeholders for insults.
INSULTS = ("grob", "snark", "fulp", "wretz", "dunx", "blorf")


def make_doc_text(doc_id: int) -> str:
    insults = random.Random(doc_id).choices(INSULTS, k=3 if doc_id % 8 == 0 else 0)
    return " ".join([generate_text(doc_id, 40), *insults, generate_text(-doc_id, 40)])


DOCS = [(n, make_doc_text(n)) for n in range(1, 600)]
DOCS += [
    (800, f"{generate_text('late', 30_000)} grob snark fulp"),
    *make_edge_case_docs(),
]
LABELS = [(n, int(n % 8 == 0)) for n in range(1, 450)]
LABELS += [
    (8, 1),
    (16, 0),
    (3, None),
    (None, 1),
    (5, 7),
    (77_777, 1),
    (9001, 0),
    (9009, 0),
]
TOXIC_DOC_IDS = {n for n in range(8, 600, 8)} | {800}


def to_sparse(dense: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(dense)
    return SparseRows(
        lengths_to_offsets(np.count_nonzero(dense, axis=1)), terms, dense[rows, terms]
    )


def to_dense(rows: SparseRows, n_terms: int) -> np.ndarray:
    matrix = np.zeros((len(rows), n_terms))
    matrix[offsets_to_row_indices(rows.bounds), rows.terms] = rows.weights
    return matrix


@given(
    st.integers(0, 10**6), st.integers(0, 300), st.integers(1, 12), st.integers(1, 9)
)
def test_block_max_search_matches_brute_force_with_ties(seed, n_rows, k, block_size):
    rng = np.random.default_rng(seed)
    doc_vectors, query_vectors = (
        rng.integers(1, 4, (n, 9)) * (rng.random((n, 9)) < 0.3) for n in (n_rows, 70)
    )
    actual = BlockMaxIndex(to_sparse(doc_vectors * 1.0), 9, block_size).search(
        to_sparse(query_vectors * 1.0), k
    )
    expected = [
        (query, row, scores[row])
        for query, scores in enumerate(query_vectors @ doc_vectors.T)
        for row in np.argsort(-scores, kind="stable")[:k]
        if scores[row]
    ]
    assert list(zip(*actual)) == expected


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    index = BlockMaxIndex(to_sparse(np.linspace(1, 2, 3200)[:, None]), 1)
    scored_blocks = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda candidates, *args: scored_blocks.extend(candidates)
        or score_blocks(candidates, *args),
    )
    assert index.search(to_sparse(np.ones((1, 1))), 3).rows.tolist() == [
        3199,
        3198,
        3197,
    ]
    assert len(scored_blocks) <= 4


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_local_table(spark, LABELS, "doc_id long, toxic int")
    return toxicity.fit_toxicity(
        create_documents_df(spark, DOCS), labels_df, toxicity.NeighbourSpec(k=7)
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2

    # Flip the held-out labels so the test fails if they leak into training.
    labels = [(n, 1 - toxic if is_held_out(n) else toxic) for n, toxic in LABELS[:449]]
    corpus_dir = write_corpus(tmp_path, documents=DOCS, labels=labels)
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    actual = to_sorted_tuples((row.doc_id, row.held_out, row.predicted) for row in rows)
    assert actual == to_sorted_tuples(
        (n, is_held_out(n), int(n in TOXIC_DOC_IDS)) for n, _ in DOCS
    )
    assert all(
        0 <= row.score <= 1 and abs(row.score - row.predicted) < 0.1 for row in rows
    )
    assert not any(is_held_out(row.nearest_example) for row in rows)


def test_evidence_matches_exact_cosine_nearest_neighbours(spark, model):
    texts = [text for n, text in DOCS if n in TOXIC_DOC_IDS]
    rows = toxicity.score_toxicity(
        create_documents_df(spark, enumerate(texts)), model
    ).collect()
    n_terms = len(model.idf)
    assert len(model.vocabulary.keys) == len(INSULTS) == n_terms - 1
    doc_frequencies = [
        sum(word in (text or "").split() for _, text in DOCS) for word in INSULTS
    ]
    idf = np.log((len(DOCS) + 1) / (np.array([*doc_frequencies, len(DOCS)]) + 1)) + 1
    assert sorted(model.idf) == pytest.approx(sorted(idf))

    query_vectors = to_dense(
        model.unit_vectors(model.vocabulary.count(pa.array(texts))), n_terms
    )
    similarities = query_vectors @ to_dense(model.vectors, n_terms).T
    for row in rows:
        similarity_by_id = dict(zip(model.doc_ids, similarities[row.doc_id]))
        expected_top_k = pytest.approx(
            sorted(similarity_by_id.values(), reverse=True)[:7]
        )
        assert [neighbour.cosine for neighbour in row.evidence] == expected_top_k
        assert [
            similarity_by_id[neighbour.doc_id] for neighbour in row.evidence
        ] == expected_top_k


def fit_model(
    spark, toxic_texts: list[str], clean_texts: list[str]
) -> toxicity.ToxicityModel:
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    docs_df = create_documents_df(spark, enumerate(toxic_texts + clean_texts))
    return toxicity.fit_toxicity(
        docs_df, create_local_table(spark, labels, "doc_id long, toxic int")
    )


def score_texts(model: toxicity.ToxicityModel, *texts: str) -> list[float]:
    return model.judge(pa.array(texts)).field("score").to_pylist()


def test_stems_of_any_length_match_unseen_inflections(spark):
    # Each inflection is unique, and the longer stem shares a prefix with a non-toxic word.
    stems = ("grx", "kalomiq")
    toxic_texts = [
        f"{generate_text(n)} {stems[n % 2]}{WORDS[n * 37]}" for n in range(40)
    ]
    model = fit_model(
        spark, toxic_texts, [f"{generate_text(-n)} kalomi" for n in range(1, 200)]
    )
    texts = (
        f"{generate_text('new')} {word}"
        for word in ("grxish", "kalomiqish", "kalomish")
    )
    assert score_texts(model, *texts) == pytest.approx([1, 1, 0], abs=0.1)


def test_single_match_is_scored_against_examples_of_similar_length(spark):
    toxic_texts = [f"{generate_text(n, 12)} grob" for n in range(60)]
    clean_texts = [f"{generate_text(-n, 3000)} grob" for n in range(1, 25)]
    model = fit_model(
        spark, toxic_texts, clean_texts + [generate_text(n) for n in range(100, 500)]
    )
    texts = (f"{generate_text('new', n_words)} grob" for n_words in (12, 3000))
    assert score_texts(model, *texts) == pytest.approx([1, 0], abs=0.1)


def test_drop_toxic_keeps_clean_rows_unchanged(spark, model):
    docs_df = create_documents_df(spark, DOCS)
    clean_rows = to_sorted_tuples(
        row for row in docs_df.collect() if row.doc_id not in TOXIC_DOC_IDS
    )
    assert rows_of(toxicity.drop_toxic(docs_df, model)) == clean_rows


def test_model_respects_max_examples_and_max_postings(spark):
    labels_df = create_local_table(spark, LABELS, "doc_id long, toxic int")
    spec = toxicity.NeighbourSpec(max_examples=300, max_postings=40)
    capped_model = toxicity.fit_toxicity(
        create_documents_df(spark, DOCS), labels_df, spec
    )
    assert len(capped_model.labels) <= 300 and 0 < len(capped_model.vectors.terms) <= 40


@pytest.mark.parametrize("docs", [[], DOCS[:20]], ids=["no documents", "no labels"])
def test_scores_are_zero_without_training_examples(spark, tmp_path, docs):
    scores_df = queries.toxicity_scores(spark, write_corpus(tmp_path, documents=docs))
    assert rows_of(scores_df, "doc_id", "score") == [(n, 0) for n, _ in docs]
