"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.llm import definitions
from emberline.operators.relational import create_local_table

Doc = tuple[int | None, str | None]

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ter", "añ", "ü", "vo", "zi", "pra", "den")
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)]

_TABLE_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc row row_id score verdict digest text_key lines cut found hit_words spans tokens piece "
    "length start count a.b"
).split()


def generate_text(seed: object, n_words: int = 60) -> str:
    return " ".join(random.Random(str(seed)).choices(WORDS, k=n_words))


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_deleted] = rng.choices(WORDS, k=n_inserted)
    return " ".join(words)


def make_edge_case_docs(n_long_doc_words: int = 30_000) -> list[Doc]:
    """Return rows with null, empty or long text, extreme or duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n"),
        (9004, "?!... ---"),
        (
            9005,
            "Ünïcödé 𝔘 😀 文字\u00a0with\u2003SPACES,\r\n\x00 and <|endoftext|> it's",
        ),
        (9006, generate_text("long", n_long_doc_words)),
        (9007, "z" * 20_000),
        (9008, generate_text("twice")),
        (9008, generate_text("twice")),
        (9009, generate_text("one")),
        (9009, generate_text("other")),
        (None, generate_text("nameless")),
        (None, None),
        (-(2**63), generate_text("least")),
        (2**63 - 1, generate_text("greatest")),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Create a documents DataFrame that also includes all ``CONFLICTING_COLUMNS``."""
    docs_df = create_local_table(spark, rows, "doc_id long, text string")
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the folder path. Omitted tables are empty."""
    for name, columns in _TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(folder: str, name: str) -> pa.Table:
    connection = duckdb.connect()
    for view in _TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {view} AS FROM read_parquet('{folder}/{view}.parquet')"
        )
    return pa.table(connection.sql(definitions.read_sql_statement(name)))


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
