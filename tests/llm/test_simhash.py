import math
import random
from collections import Counter

import pytest
import regex
import xxhash

from emberline.llm import simhash
from emberline.llm.tables import MAX_HOT_KEYS_SETTING
from emberline.operators.relational import create_local_table
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    to_sorted_tuples,
    make_edge_case_docs,
    generate_text,
)
from tests.support import rows_of


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_fingerprints(docs):
    tokenized_docs = [
        regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower()) for _, text in docs
    ]
    term_counts = [
        Counter(xxhash.xxh64_intdigest(word.encode(), 42) for word in words)
        for words in tokenized_docs
    ]
    doc_frequencies = Counter(
        bucket for counts in term_counts for bucket in {term % 2**17 for term in counts}
    )
    for (doc_id, _), counts in zip(docs, term_counts):
        bit_weights = [0] * 64
        for term, tf in counts.items():
            idf = math.log((len(docs) + 2) / (doc_frequencies[term % 2**17] + 1))
            weight = math.ceil(64 * (1 + math.log(tf)) * idf)
            bit_weights = [
                total + (weight if term >> bit & 1 else -weight)
                for bit, total in enumerate(bit_weights)
            ]
        yield doc_id, to_signed_int64(
            sum(1 << bit for bit, total in enumerate(bit_weights) if total > 0)
        )


def test_fingerprints_match_reference_and_preserve_similarity(spark):
    original = generate_text("original", 600)
    docs = [
        (0, original),
        (1, apply_random_edits(original, 2, 0)),
        *((n, generate_text(n)) for n in range(2, 30)),
    ]
    docs += make_edge_case_docs()
    docs_df = create_documents_df(spark, docs).selectExpr("*", "'stale' AS fingerprint")
    result_df = simhash.fingerprints(docs_df)
    assert result_df.columns == docs_df.drop("text").columns
    actual = rows_of(result_df, "doc_id", "fingerprint")
    assert actual == to_sorted_tuples(compute_reference_fingerprints(docs))
    fingerprints = dict(actual)
    assert distance(fingerprints[0], fingerprints[1]) <= simhash.RADIUS
    assert min(distance(fingerprints[0], fingerprints[n]) for n in range(2, 30)) > 15


@pytest.mark.parametrize(("radius", "n_blocks"), [(3, 6), (4, 5)])
def test_block_tables_find_all_pairs_within_hamming_radius(
    spark, configure, monkeypatch, radius, n_blocks
):
    monkeypatch.setattr(simhash, "_TILE_SIZE", 16)
    configure(MAX_HOT_KEYS_SETTING, 20)
    rng = random.Random(radius)
    cluster_centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    rows = []
    for n in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        rows.append(
            (n, to_signed_int64(cluster_centres[n % 10 if n % 3 else 2] ^ flip_mask))
        )
    fingerprints_df = create_local_table(
        spark, [*rows, (400, None)], "doc_id long, fingerprint long"
    )

    distinct_fingerprints = {fingerprint for _, fingerprint in rows}
    pairs = (
        (a, b, distance(a, b))
        for a in distinct_fingerprints
        for b in distinct_fingerprints
        if a < b
    )
    expected = sorted(pair for pair in pairs if pair[2] <= radius)
    assert rows_of(simhash.near_pairs(fingerprints_df, radius, n_blocks)) == expected

    neighbour_ids = {
        a: [n for n, b in rows if distance(a, b) <= radius]
        for a in distinct_fingerprints
    }
    expected = [
        (
            n,
            fingerprint,
            len(neighbour_ids[fingerprint]) - 1,
            min(neighbour_ids[fingerprint]),
        )
        for n, fingerprint in rows
    ]
    actual = rows_of(simhash.with_near_documents(fingerprints_df, radius, n_blocks))
    assert actual == [*expected, (400, None, None, None)]


def test_empty_corpus_returns_no_fingerprints(spark):
    fingerprints_df = simhash.fingerprints(create_documents_df(spark, []))
    assert simhash.with_near_documents(fingerprints_df).collect() == []
