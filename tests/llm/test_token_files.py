import io
import math
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberline.llm import queries, token_files
from emberline.llm.elias_fano import EliasFano
from emberline.llm.tokens import vocabulary_file
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_file(queries.FILE_TOKENIZER)


def tokenize_and_concatenate(docs, tokenizer_file, eos_token_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    offset = 0
    for doc_id, text in to_sorted_tuples((doc_id, text or "") for doc_id, text in docs):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, eos_token_id], "<u4"
        )
        yield doc_id, offset, len(token_ids), token_ids.tobytes()
        offset += len(token_ids)


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=400),
    st.randoms(),
)
def test_elias_fano_supports_random_access_after_round_trip(values, rng):
    values.sort()
    stream = io.BytesIO(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes() + b"rest"
    )
    indices = rng.sample(range(len(values)), len(values))
    assert EliasFano.read(stream).select(indices).tolist() == [
        values[index] for index in indices
    ]
    assert stream.read() == b"rest"


def test_elias_fano_overhead_is_under_three_bits_per_value():
    offsets = np.random.default_rng(0).geometric(1 / 900, 50_000).cumsum()
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < math.log2(900) + 3
    assert (encoded.select(np.arange(len(offsets))) == offsets).all()
    with pytest.raises(IndexError):
        encoded.select([len(offsets)])
    with pytest.raises(ValueError, match="descend"):
        EliasFano.encode(offsets[::-1])


def test_round_trip_matches_tokenizer_output(spark, tmp_path, tokenizer_file):
    docs = [
        (n * 37 % 101, generate_text(n, n)) for n in range(60)
    ] + make_edge_case_docs()
    rows = queries.token_file_round_trip(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    expected = tokenize_and_concatenate(docs, tokenizer_file, 2)
    assert to_sorted_tuples(rows) == to_sorted_tuples(
        (*row[:3], zlib.crc32(row[3])) for row in expected
    )


def test_reads_shards_with_32_bit_ids_and_ignores_orphan_files(
    spark, tmp_path, tokenizer_file, as_on_a_cluster
):
    docs = [(n, generate_text(n, 30)) for n in range(80)] + make_edge_case_docs(500)
    output_dir = tmp_path / "my tokens"
    write_args = (
        create_documents_df(spark, docs),
        str(output_dir),
        tokenizer_file,
        70_000,
    )
    token_files.write_token_files(*write_args, shard_tokens=400)
    shards = sorted(output_dir.glob("*.tokens"))
    assert len(shards) > 15
    # Simulate a partial file left by a failed task attempt.
    (output_dir / "shard-000000-0000-lost.tokens").write_bytes(
        shards[0].read_bytes()[:40]
    )

    expected = list(tokenize_and_concatenate(docs, tokenizer_file, 70_000))
    actual = token_files.read_token_files(spark, str(output_dir)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(*write_args)

    reader = token_files.ShardReader(io.BytesIO(shards[-1].read_bytes()))
    assert reader.read(len(reader) - 1, len(reader))[0].tobytes() == expected[-1][3]
    with pytest.raises(ValueError, match="cut short"):
        token_files.ShardReader(io.BytesIO(shards[-1].read_bytes()[:-4])).read(
            0, len(reader)
        )


def test_empty_corpus_returns_empty_dataset(spark, tmp_path):
    assert queries.token_file_round_trip(spark, write_corpus(tmp_path)).collect() == []
