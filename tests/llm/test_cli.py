"""End-to-end tests for each CLI command. All toxic text, addresses and hosts are synthetic."""

from functools import partial

import numpy as np
import pytest

from emberline.llm import cli
from emberline.llm.token_files import read_token_files
from emberline.llm.tokens import vocabulary_file
from emberline.operators.relational import create_local_table
from emberline.runtime import run_concurrently
from tests.llm.corpus import generate_text, write_corpus
from tests.support import rows_of

QUESTION = generate_text("question", 12)
FOOTER = "All rights reserved"
CLEAN_TEXTS = {n: generate_text(n, 20) for n in range(100, 160)}
TOXIC_TEXTS = {n: f"{generate_text(n, 20)} grawlix grawlix" for n in range(200, 215)}
TEXTS = {
    1: generate_text("copied"),
    2: generate_text("copied"),
    3: f"Before {QUESTION} after",
    4: "Write to ann@mail.example today",
    **{n: f"{generate_text(n, 9)}\n{FOOTER}" for n in (5, 6, 7)},
    **CLEAN_TEXTS,
    **TOXIC_TEXTS,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the input tables and run every command, saving each output under the command name."""
    folder = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=TEXTS.items(),
        labels=[(n, int(n in TOXIC_TEXTS)) for n in [*CLEAN_TEXTS, *TOXIC_TEXTS]],
        benchmark=[(1, QUESTION)],
        pages=enumerate(
            ["http://bets.kept/", "http://bets.test/", "http://news.test/"]
        ),
    )
    rules_df = create_local_table(
        spark, [("kept", "/", "allow")], "host string, path string, verdict string"
    )
    rules_df.write.parquet(f"{folder}/rules")
    verdicts = {"bets": "block", "news": "allow"}
    reviewed = [
        (f"http://{site}.example/{n}", verdicts[site])
        for site in verdicts
        for n in range(9)
    ]
    create_local_table(spark, reviewed, "url string, verdict string").write.parquet(
        f"{folder}/reviewed"
    )

    tokenizer_args = [
        "--tokenizer",
        vocabulary_file("byte_bpe_50k.json"),
        "--end-id",
        "50256",
    ]
    command_args = {
        "drop-toxic": ["--labels", f"{folder}/labels.parquet"],
        "drop-lines": ["--keep-first"],
        "drop-copies": [],
        "decontaminate": ["--benchmark", f"{folder}/benchmark.parquet", "--spans"],
        "redact": ["--hops", "1"],
        "fingerprint": [],
        "score": ["--vocabulary", vocabulary_file("piece_bpe_32k.model")],
        "judge-urls": [
            "--rules",
            f"{folder}/rules",
            "--reviewed",
            f"{folder}/reviewed",
        ],
        "pack": [*tokenizer_args, "--capacity", "128"],
        "write-tokens": tokenizer_args,
    }

    def run_command(name):
        table = "pages" if name == "judge-urls" else "documents"
        path_args = [
            "--input",
            f"{folder}/{table}.parquet",
            "--output",
            f"{folder}/{name}",
        ]
        cli.run(
            spark,
            cli.build_parser().parse_args([name, *path_args, *command_args[name]]),
        )

    run_concurrently(spark, *(partial(run_command, name) for name in command_args))
    return folder


@pytest.mark.parametrize(
    ("name", "gone", "changed"),
    [
        ("drop-toxic", TOXIC_TEXTS, {}),
        ("drop-lines", [], {n: generate_text(n, 9) for n in (6, 7)}),
        ("drop-copies", [2], {}),
        ("decontaminate", [], {3: "Before after"}),
        ("redact", [], {4: "Write to <EMAIL> today"}),
    ],
)
def test_cleaning_command_changes_only_targeted_documents(
    spark, folder, name, gone, changed
):
    expected = [(n, changed.get(n, text)) for n, text in TEXTS.items() if n not in gone]
    assert rows_of(spark.read.parquet(f"{folder}/{name}")) == expected


def test_duplicates_have_matching_fingerprints_and_equal_scores(spark, folder):
    near_duplicates_df = spark.read.parquet(f"{folder}/fingerprint").filter(
        "n_near > 0"
    )
    assert rows_of(near_duplicates_df, "doc_id", "first_near") == [(1, 1), (2, 1)]
    scores = dict(rows_of(spark.read.parquet(f"{folder}/score"), "doc_id", "score"))
    assert scores.keys() == TEXTS.keys() and scores[1] == scores[2] < scores[4] < 0


def test_urls_without_matching_rule_are_classified_from_reviewed_urls(spark, folder):
    verdicts = rows_of(spark.read.parquet(f"{folder}/judge-urls"), "page_id", "verdict")
    assert verdicts == [(0, "allow"), (1, "block"), (2, "allow")]


def test_packed_sequences_and_shards_contain_same_token_ids(spark, folder):
    def get_sorted_token_ids(rows):
        return sorted(np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist())

    sequences = spark.read.parquet(f"{folder}/pack").collect()
    documents = read_token_files(spark, f"{folder}/write-tokens").collect()
    assert max(row.n_tokens for row in sequences) == 128
    assert get_sorted_token_ids(sequences) == get_sorted_token_ids(documents)
    assert get_sorted_token_ids(documents).count(50256) == len(TEXTS)


def test_existing_output_raises_before_reading_input(spark, tmp_path):
    with pytest.raises(FileExistsError):
        cli.main(
            ["redact", "--input", str(tmp_path / "missing"), "--output", str(tmp_path)]
        )
