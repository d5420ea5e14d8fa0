import pytest

import corpus_pipeline
from emberline.llm.tables import materialize_parquet
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import rows_of

FOOTER = "Subscribe to our newsletter today"
QUESTION = generate_text("question", 20)
CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(100)]
# The last two words are synthetic placeholders for insults.
TOXIC_DOCS = [(n, f"{generate_text(n)} grob snark") for n in range(100, 120)]
DOCS_WITH_FOOTER = [(n, f"{generate_text(n)}\n{FOOTER}") for n in range(120, 125)]
# Edits that preserve a passage's token count preserve its line template; adding a token changes it.
NEAR_DUPLICATE_DOCS = [(131, apply_random_edits(CLEAN_DOCS[1][1], 2, 0))]
DUPLICATE_DOCS = [
    (130, CLEAN_DOCS[0][1]),
    (132, f"{apply_random_edits(CLEAN_DOCS[2][1], 2, 0)} more"),
]
CONTAMINATED_DOCS = [(140, f"{generate_text(140)} {QUESTION}")]
DOCS = (
    CLEAN_DOCS
    + TOXIC_DOCS
    + DOCS_WITH_FOOTER
    + NEAR_DUPLICATE_DOCS
    + DUPLICATE_DOCS
    + CONTAMINATED_DOCS
    + make_edge_case_docs(3000)
)


def test_each_stage_changes_only_expected_documents(spark, tmp_path):
    labels = [(n, 0) for n, _ in CLEAN_DOCS] + [(n, 1) for n, _ in TOXIC_DOCS[:15]]
    corpus_dir = write_corpus(
        tmp_path, documents=DOCS, labels=labels, benchmark=[(1, QUESTION)]
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    docs_df, changes = create_documents_df(spark, DOCS), []
    for name, stage in filter_stages:
        result_df = materialize_parquet(stage(spark, docs_df, corpus_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        before, after = (
            set(rows_of(df, "doc_id", "text")) for df in (docs_df, result_df)
        )
        changes.append((before - after, after - before))
        docs_df = result_df
    assert changes == [
        (set(TOXIC_DOCS), set()),
        (
            {*DOCS_WITH_FOOTER[1:], *NEAR_DUPLICATE_DOCS},
            {(131, ""), *((n, generate_text(n)) for n, _ in DOCS_WITH_FOOTER[1:])},
        ),
        ({*DUPLICATE_DOCS, (9001, None), (9002, ""), (None, None)}, set()),
        (set(CONTAMINATED_DOCS), set()),
    ]
    assert docs_df.count() == len(after)

    sequences = packing_stage(spark, docs_df, corpus_dir).collect()
    assert {n for row in sequences for n in row.doc_ids} == {n for n, _ in after}
    assert sum(row.pieces.count(0) for row in sequences) == len(after)
    assert all(len(row.ids) == 2 * row.n_tokens <= 2 * 2048 for row in sequences)


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, "")]], ids=["no documents", "empty texts"]
)
def test_pipeline_handles_empty_input(spark, tmp_path, docs):
    sequences_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=docs))
    assert rows_of(sequences_df, "doc_ids", "n_tokens") == [([1], 1)] * bool(docs)
