import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberline.llm import packing, queries
from emberline.llm.tokens import vocabulary_file
from emberline.operators.relational import create_local_table
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import rows_of

PIECE_SCHEMA = "doc_id long, piece int, length long"
LENGTHS = st.lists(st.integers(1, 30), max_size=10)


@given(lengths=LENGTHS, room=st.integers(0, 60))
def test_subset_sum_finds_largest_total_within_capacity(lengths, room):
    length_counts = Counter(lengths)
    selected = packing.solve_subset_sum(sorted(length_counts), length_counts, room)
    subset_sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert selected <= length_counts
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= room
    )


@given(counts=st.dictionaries(st.integers(1, 30), st.integers(1, 10**12), max_size=12))
def test_bin_plan_uses_each_piece_once_and_has_bounded_size(counts):
    plan = packing.plan_bins(counts, 30)
    packed_counts = Counter()
    for pattern, n_bins in plan:
        assert sum(pattern.elements()) <= 30
        packed_counts.update({length: n * n_bins for length, n in pattern.items()})
    assert packed_counts == Counter(counts)
    assert len(plan) <= 4 * len(counts)


def test_bin_plan_uses_fewer_bins_than_best_fit_decreasing():
    # Best-fit decreasing packs 5 and 4 into the same bin, so it needs three bins.
    assert sum(n for _, n in packing.plan_bins(Counter([5, 4, 3, 3, 3, 2]), 10)) == 2


def test_pieces_match_tokenizer_output_and_are_packed_contiguously(
    spark, tmp_path, as_on_a_cluster
):
    docs = [(n, generate_text(n, 7 * n)) for n in range(120)] + make_edge_case_docs()
    tokenizer = Tokenizer.from_file(vocabulary_file(queries.PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append((doc_id, piece_index, start, len(chunk), zlib.crc32(chunk)))

    rows = queries.packed_pieces(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 2


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(n, 0, 3 if n % 2 else n % 7 + 1, "old", n) for n in range(600)]
    pieces_df = create_local_table(
        spark, rows, f"{PIECE_SCHEMA}, offset string, rank int"
    )
    packed_rows = rows_of(packing.pack_pieces(pieces_df, 10))
    assert packed_rows == rows_of(packing.pack_pieces(pieces_df.repartition(5), 10))
    plan = packing.plan_bins(Counter(row[2] for row in rows), 10)
    assert len({row[-2] for row in packed_rows}) == sum(n_bins for _, n_bins in plan)
    token_positions = [
        (row[-2], row[-1] + i) for row in packed_rows for i in range(row[2])
    ]
    assert (
        len(set(token_positions)) == sum(row[2] for row in rows)
        and max(offset for _, offset in token_positions) < 10
    )


def test_assembled_sequences_concatenate_piece_token_ids(spark):
    docs_df = create_documents_df(spark, [(n, generate_text(n, n)) for n in range(30)])
    pieces_df = packing.split_into_pieces(
        docs_df, vocabulary_file(queries.PACKING_TOKENIZER), 0, capacity=32
    )
    token_ids_by_piece = {
        (row.doc_id, row.piece): row.ids for row in pieces_df.collect()
    }
    for row in packing.assemble_sequences(packing.pack_pieces(pieces_df, 32)).collect():
        assert row.ids == b"".join(
            map(token_ids_by_piece.pop, zip(row.doc_ids, row.pieces))
        )
        assert len(row.ids) == 4 * row.n_tokens == 4 * sum(row.lengths) <= 4 * 32
    assert not token_ids_by_piece


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        packing.pack_pieces(
            create_local_table(spark, [(1, 0, length)], PIECE_SCHEMA), 10
        )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert queries.packed_pieces(spark, write_corpus(tmp_path)).collect() == []
