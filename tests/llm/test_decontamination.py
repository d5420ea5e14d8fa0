import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import decontamination, queries
from emberline.llm.words import Words
from emberline.operators.relational import create_local_table
from tests.llm.corpus import (
    run_reference_sql,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of, get_sample_archive_path

QUESTION = generate_text("question", 25)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, f"{' '.join(QUESTION.split()[:12])} {generate_text('tail', 9)}"),
    (3, "Red herring, twice!"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
]
DOCS = [
    (1, f"{generate_text(1)} {QUESTION} {generate_text(2)}"),
    (2, ";\n".join(QUESTION.split()[14:24]).replace("k", "K")),
    (3, " ".join(QUESTION.split()[:9])),
    (4, " ".join(QUESTION.split()[9:18])),
    (5, "(A RED--herring twice) stays; red herring TWICE"),
    (6, "a nameless item"),
    (7, "red herring twiceover"),
    *make_edge_case_docs(3000),
]


@pytest.fixture
def benchmark(spark):
    return create_local_table(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize(
    "tables",
    [
        {"documents": DOCS, "benchmark": BENCHMARK_ITEMS},
        {"documents": DOCS},
        {"benchmark": BENCHMARK_ITEMS},
    ],
    ids=["odd rows", "no items", "no documents"],
)
def test_query_matches_reference_sql(spark, tmp_path, tables):
    folder = write_corpus(tmp_path, **tables)
    expected = run_reference_sql(folder, "benchmark_contamination")
    assert_same_rows(queries.benchmark_contamination(spark, folder), expected)


def test_query_matches_reference_sql_on_sample_archive(spark):
    expected = run_reference_sql(get_sample_archive_path(), "benchmark_contamination")
    assert_same_rows(
        queries.benchmark_contamination(spark, get_sample_archive_path()), expected
    )


def test_results_unchanged_when_benchmark_exceeds_broadcast_limit(spark, benchmark):
    docs_df = create_documents_df(spark, DOCS)
    expected = rows_of(decontamination.find_contamination(docs_df, benchmark))
    assert (
        rows_of(decontamination.find_contamination(docs_df, benchmark, 10, 1500))
        == expected
    )
    matches = {
        doc_id: (len(hits), item_ids) for doc_id, _, hits, item_ids in expected if hits
    }
    assert matches == {1: (25, ["10", "2"]), 2: (10, ["2"]), 5: (6, ["3"]), 6: (2, [])}


def test_removes_only_contaminated_documents_or_spans(spark, benchmark):
    docs_df = create_documents_df(spark, DOCS).selectExpr(
        "*", "length(text) AS n_chars"
    )
    clean_rows = to_sorted_tuples(
        row for row in docs_df.collect() if row.doc_id not in (1, 2, 5, 6)
    )
    assert rows_of(decontamination.drop_contaminated(docs_df, benchmark)) == clean_rows

    result = decontamination.remove_contaminated_spans(docs_df, benchmark).collect()
    assert (
        to_sorted_tuples(row for row in result if row.doc_id not in (1, 2, 5, 6))
        == clean_rows
    )
    texts = {row.doc_id: row.text for row in result if row.doc_id in (1, 2, 5, 6)}
    assert texts == {
        1: f"{generate_text(1)} {generate_text(2)}",
        2: "",
        5: "(A stays; ",
        6: "a ",
    }
    assert all(row.n_chars == len(row.text) for row in result if row.text is not None)


def test_hash_collision_does_not_cause_false_match(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    windows = pa.table({"window": ["a b", "c d"], "item_ids": [["1"], ["2"]]})
    matches = (
        decontamination.WindowSet(windows).scan(pa.array(["x c d", "a d"])).to_pylist()
    )
    assert [(row["hit_words"], row["item_ids"]) for row in matches] == [
        ([1, 2], ["2"]),
        ([], []),
    ]
