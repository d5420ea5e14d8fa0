import hashlib
import random
from collections import Counter, defaultdict

import pytest

from emberline.llm import queries
from emberline.llm.line_templates import TemplateTree, drop_recurring_lines
from emberline.llm.tables import MAX_HOT_KEYS_SETTING
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import rows_of

PASSAGE = generate_text("passage", 70)


def make_page(page_number: int, author: str) -> str:
    return "\n".join(
        [
            f"Page {page_number} of 12",
            generate_text(page_number),
            "",
            f"This post was written by {author} for all our readers",
            f"{' ' * page_number}All\trights  reserved\r",
            f"{PASSAGE} {author}",
            f"{page_number} {7 * page_number} 3.5",
        ]
    )


def make_page_body(page_number: int) -> str:
    return f"{generate_text(page_number)}\n\n{page_number} {7 * page_number} 3.5"


PAGES = [
    (n, make_page(n, author)) for n, author in enumerate(["ana", "bo", "cy", "di"], 1)
]
UNCHANGED_DOCS = [
    *((20 + n, "A text with many copies\nand a second line") for n in range(5)),
    (30, f"In two texts only\n{generate_text(30)}"),
    (31, f"In two texts only\n{generate_text(31)}"),
    (32, "la la la\n" * 9),
    (33, "This post is unlike those others with its ten words"),
    *make_edge_case_docs(),
]


def test_removes_only_lines_matching_recurring_templates(spark):
    docs_df = create_documents_df(spark, PAGES + UNCHANGED_DOCS).selectExpr(
        "*", "length(text) AS n_chars"
    )
    cleaned_df = drop_recurring_lines(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(n, make_page_body(n)) for n, _ in PAGES] + UNCHANGED_DOCS
    assert rows_of(cleaned_df) == to_sorted_tuples(
        (
            n,
            text,
            *["extra"] * len(CONFLICTING_COLUMNS),
            None if text is None else len(text),
        )
        for n, text in expected
    )


def test_keep_first_preserves_lines_in_first_document(spark):
    docs_df = create_documents_df(spark, [(None, make_page(9, "ed")), *PAGES, PAGES[1]])
    expected = [
        (None, make_page_body(9)),
        PAGES[0],
        *((n, make_page_body(n)) for n in (2, 2, 3, 4)),
    ]
    assert (
        rows_of(drop_recurring_lines(docs_df, keep_first=True), "doc_id", "text")
        == expected
    )


def remove_recurring_lines(docs, tree, min_documents):
    """Remove recurring lines in plain Python, as a reference for ``drop_recurring_lines``.

    Assumes that lines contain no digits and that no repeated passage occurs in fewer than
    ``min_documents`` distinct texts.
    """
    tokens_by_line = {
        line: line.split() for _, text in docs for line in text.split("\n")
    }
    token_keys = {
        line: [
            (len(tokens), *tokens[: tree.depth], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]
        for line, tokens in tokens_by_line.items()
    }
    support = Counter(key for keys in token_keys.values() for key in keys)

    def get_template(line):
        counts = [support[key] for key in token_keys[line]]
        min_support = max(
            n
            for n in counts
            if sum(m >= n for m in counts) >= tree.similarity * len(counts)
        )
        return tuple(key for key in token_keys[line] if support[key] >= min_support)

    texts_by_template = defaultdict(set)
    for _, text in docs:
        for line in text.split("\n"):
            texts_by_template[get_template(line)].add(text)
    for doc_id, text in docs:
        retained_lines = (
            line
            for line in text.split("\n")
            if len(texts_by_template[get_template(line)]) < min_documents
        )
        yield doc_id, "\n".join(retained_lines)


def test_skewed_leaves_match_reference(spark, configure, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr("emberline.llm.line_templates._HOT_LEAF_LINES", 20)
    configure(MAX_HOT_KEYS_SETTING, 10)
    rng = random.Random(3)
    tree = TemplateTree(depth=1, similarity=0.625)

    def generate_line():
        return " ".join(
            rng.choices("abcdefg", [9, 5, 3, 2, 1, 1, 1], k=rng.randint(1, 8))
        )

    docs = [(n, "\n".join(generate_line() for _ in range(4))) for n in range(150)]
    expected = list(remove_recurring_lines(docs, tree, 4))
    assert 20 < sum(a != b for a, b in zip(docs, expected)) < 150
    cleaned_df = drop_recurring_lines(create_documents_df(spark, docs), 4, tree=tree)
    assert rows_of(cleaned_df, "doc_id", "text") == expected


def replace_words(line: str, positions, seed) -> str:
    words = line.split()
    for position in positions:
        words[position] = generate_text((seed, position), 2).replace(" ", "-")
    return " ".join(words)


@pytest.mark.parametrize("hot_lines", [2000, 4], ids=["ordinary leaves", "hot leaves"])
def test_long_lines_are_compared_token_by_token(spark, monkeypatch, hot_lines):
    monkeypatch.setattr("emberline.llm.line_templates._HOT_LEAF_LINES", hot_lines)
    rng, lines = random.Random(4), []
    # Each shape is (total tokens, variable tokens). The last two are just under 70% constant tokens.
    for shape in [(100, 6), (100, 30), (19, 5), (5000, 900), (100, 31), (19, 6)]:
        positions = rng.sample(range(2, shape[0]), shape[1])
        lines += [
            replace_words(generate_text(shape, shape[0]), positions, n)
            for n in range(5)
        ]
    docs = list(enumerate(lines))
    docs.append(docs[-1])
    expected = list(remove_recurring_lines(docs, TemplateTree(), 3))
    assert expected == [(n, "") for n in range(20)] + docs[20:]
    assert (
        rows_of(
            drop_recurring_lines(create_documents_df(spark, docs)), "doc_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_duplicate_passage_is_kept_only_in_first_document(spark, keep_first):
    passage, short_line, near_duplicate, repeated_passage = (
        generate_text(n, n) for n in (51, 50, 80, 90)
    )
    unchanged_docs = [
        (1, f"one\n{passage}\n{short_line}"),
        (3, f"three\n{near_duplicate}"),
        (4, f"{repeated_passage}\n{repeated_passage}"),
        (5, f"{repeated_passage}\n{repeated_passage}"),
    ]
    later_docs = [
        (2, f"{short_line}\n{passage}\ntwo"),
        (None, f"{replace_words(near_duplicate, [9, 40], 0)}\nlast"),
    ]
    cleaned_df = drop_recurring_lines(
        create_documents_df(spark, later_docs + unchanged_docs), keep_first=keep_first
    )
    expected = [*unchanged_docs, (2, f"{short_line}\ntwo"), (None, "last")]
    assert rows_of(cleaned_df, "doc_id", "text") == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "docs", [[], [*PAGES, (5, None)]], ids=["no documents", "pages"]
)
def test_query_returns_counts_and_hash_of_cleaned_text(spark, tmp_path, docs):
    def build_expected_row(doc_id, text):
        cleaned_text = make_page_body(doc_id) if text else ""
        line_counts = (7, 3) if text else (0, 0)
        return (
            doc_id,
            *line_counts,
            len(cleaned_text),
            hashlib.sha256(cleaned_text.encode()).hexdigest(),
        )

    result_df = queries.deduplicated_lines(
        spark, write_corpus(tmp_path, documents=docs)
    )
    assert rows_of(result_df) == [build_expected_row(*doc) for doc in docs]
