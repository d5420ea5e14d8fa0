import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberline.llm import order_minhash, queries
from emberline.llm.near_duplicates import (
    NearSpec,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from emberline.llm.order_minhash import Kmers, is_within_edit_distance
from emberline.llm.tables import MAX_HOT_KEYS_SETTING
from emberline.llm.words import ALPHANUMERIC
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    to_sorted_tuples,
    make_edge_case_docs,
    generate_text,
    write_corpus,
)
from tests.support import rows_of

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=40).map(np.array)


def edit_distance(left, right) -> int:
    insertion_costs = costs = np.arange(len(right) + 1)
    for symbol in left:
        substitution_costs = costs[:-1] + (np.asarray(right) != symbol)
        costs = np.append(costs[0] + 1, np.minimum(costs[1:] + 1, substitution_costs))
        costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
    return int(costs[-1])


def build_kmers(*texts: str, k: int = 5) -> Kmers:
    return Kmers.of(pa.array(texts), np.arange(len(texts)), k)


def cluster_by_brute_force(docs):
    """Yield ``(doc_id, class_id, class_size)`` for each document by comparing all pairs of texts."""
    sequences = {}
    for text in {text or "" for _, text in docs}:
        words = re.findall(f"{ALPHANUMERIC}+", text.encode().lower().decode()) or [text]
        sequences[text] = [
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        ]
    kmer_counts = {text: Counter(sequence) for text, sequence in sequences.items()}
    labels = {text: text for text in sequences}
    for left, right in combinations(sequences, 2):
        min_length, max_length = sorted(len(sequences[text]) for text in (left, right))
        if labels[left] == labels[right] or 5 * min_length < 4 * max_length:
            continue
        if 5 * (kmer_counts[left] & kmer_counts[right]).total() < 4 * max_length:
            continue
        if 5 * edit_distance(sequences[left], sequences[right]) <= max_length:
            labels |= {
                text: labels[left]
                for text, old_label in labels.items()
                if old_label == labels[right]
            }
    for doc_id, text in docs:
        member_ids = [
            n
            for n, other_text in docs
            if labels[other_text or ""] == labels[text or ""]
        ]
        yield doc_id, min((n for n in member_ids if n is not None), default=None), len(
            member_ids
        )


def corpus():
    hot_text = generate_text("hot", 150)
    passage = generate_text("shared", 70)
    halves = (generate_text("a", 80), generate_text("b", 80))
    texts = [hot_text] * 25 + [
        apply_random_edits(hot_text, 1 + n % 12, n) for n in range(70)
    ]
    chain_text = generate_text("chain", 150)
    for n in range(25):
        texts.append(chain_text := apply_random_edits(chain_text, 3, n))
    texts += [f"{passage} {generate_text(n, 30)}" for n in range(40)]
    texts += [
        " ".join(halves),
        " ".join(reversed(halves)),
        "Short one!",
        "short ONE",
        "one short",
    ]
    texts += ["la " * 100, "la " * 95, "la " * 50, "***"]
    random.Random(2).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_docs()]


@given(one=SEQUENCES, other=SEQUENCES, strip=st.integers(1, 9))
def test_banded_alignment_threshold_matches_exact_edit_distance(one, other, strip):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "_STRIP", strip)
        patch.setattr(order_minhash, "_NARROW_BAND", 1)
        distance = edit_distance(one, other)
        assert is_within_edit_distance(
            one, other, distance
        ) and not is_within_edit_distance(one, other, distance - 1)


def test_aligns_very_long_near_duplicates():
    text = generate_text("book", 100_000)
    kmers = build_kmers(text, apply_random_edits(text, 300, 0))
    assert is_within_edit_distance(kmers[0], kmers[1], 20_000)


def test_sketches_are_sensitive_to_order_and_repetition():
    words = [f"w{n}" for n in range(200)]
    texts = " ".join(words), " ".join(reversed(words)), "x y " * 10, "x y " * 100
    forward_sketch, reversed_sketch, short_sketch, long_sketch = build_kmers(
        *texts, k=1
    ).sketches(200, 3)
    assert not (forward_sketch == reversed_sketch).any()
    assert (short_sketch == long_sketch).mean() < 0.05


@pytest.mark.parametrize("tile_kmers", [200_000, 2_000], ids=["whole", "many tiles"])
def test_near_duplicate_classes_match_brute_force(
    spark, configure, monkeypatch, tile_kmers
):
    monkeypatch.setattr("emberline.llm.near_duplicates._HOT_BUCKET", tile_kmers // 200)
    configure(MAX_HOT_KEYS_SETTING, tile_kmers // 100)
    docs = corpus()
    rows = find_near_duplicate_classes(
        create_documents_df(spark, docs), NearSpec(tile_kmers=tile_kmers)
    ).collect()
    assert to_sorted_tuples(row[:3] for row in rows) == to_sorted_tuples(
        cluster_by_brute_force(docs)
    )
    representatives = [row for row in rows if row.is_kept]
    assert all(row.doc_id == row.class_id for row in representatives)
    assert sum(row.class_size for row in representatives) == len(docs)


def test_deduplication_keeps_one_row_per_class_and_preserves_schema(spark):
    text = generate_text("copied", 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 2, 0)),
        (None, text),
        *make_edge_case_docs(500),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    duplicates = {(3, text), (None, text), (9002, ""), (None, None)}
    assert rows_of(deduplicated_df, "doc_id", "text") == to_sorted_tuples(
        set(rows) - duplicates
    )


def test_empty_corpus_returns_no_classes(spark, tmp_path):
    assert queries.near_duplicate_classes(spark, write_corpus(tmp_path)).collect() == []
