import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from emberline.llm.arrays import iter_chunk_slices
from emberline.llm.tables import MAX_HOT_KEYS_SETTING, skew_join
from emberline.llm.tokens import Encoder, _PlainWordEncoder, vocabulary_file
from emberline.llm.words import ALPHANUMERIC, NON_SPACE, Words
from emberline.operators.relational import create_local_table
from tests.support import rows_of

EDGE_CASE_TEXT = st.text(
    "abSt' .,\n\r\t\x00\x1f1éÉΣ\u0301\u00a0\u0085\u2003文😀<|>", max_size=40
)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(max_size=30), min_size=1, max_size=6)
LETTERS = st.sampled_from("abST  \n,") | st.characters(max_codepoint=0x560)


@pytest.mark.parametrize("letters", [ALPHANUMERIC, NON_SPACE])
@given(texts=TEXTS)
def test_words_match_regex_and_hash_by_content(letters, texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], letters)
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in re.findall(f"{letters}+", text.encode().lower().decode())
    ]
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert list(zip(words.owners().tolist(), strings)) == expected
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@given(texts=TEXTS, size=st.integers(1, 60))
def test_chunks_cover_every_text_once(texts, size):
    assert [
        text
        for chunk in iter_chunk_slices(pa.array(texts), size)
        for text in texts[chunk]
    ] == texts


VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SPLIT_PATTERNS = {
    "split by case": r"\s*\p{Lu}*\p{Ll}+",
    "split by length": r"\s*\p{L}{1,4}",
}


@pytest.fixture(
    scope="module",
    params=[*VOCABULARIES, *SPLIT_PATTERNS, "prefix space", "added token"],
)
def encoders(request):
    name = request.param if request.param in VOCABULARIES else VOCABULARIES[0]
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    if request.param == "prefix space":
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    elif request.param == "added token":
        tokenizer.add_tokens(["ab"])
    elif request.param in SPLIT_PATTERNS:
        split = pre_tokenizers.Split(Regex(SPLIT_PATTERNS[request.param]), "isolated")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [tokenizer.pre_tokenizer, split]
        )
    tokenizer.encode_special_tokens = True
    return tokenizer, Encoder(tokenizer.to_str(), end_id=7)


def assert_ids_match_unsplit_encoding(encoders, texts):
    tokenizer, cached_encoder = encoders
    ids, offsets = cached_encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            7,
        ]


@given(texts=TEXTS | st.lists(st.text(LETTERS, max_size=30), min_size=1, max_size=6))
def test_cached_fragment_encoding_matches_full_text_encoding(encoders, texts):
    assert_ids_match_unsplit_encoding(encoders, texts)


def test_encoder_matches_tokenizer_for_each_character_and_word_position(encoders):
    texts = [f"{c}{c} {c}able\nTab{c} ab{c}Le{c}, {c}" for c in map(chr, range(0x560))]
    assert_ids_match_unsplit_encoding(encoders, texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_fast_path_accepts_only_plain_words(name):
    plain_words = ["word", " Wörter", " слово"]
    other_fragments = [" it's", "  two", " a1", "e\u0301", "a\n", " "]
    encoder = _PlainWordEncoder(Tokenizer.from_file(vocabulary_file(name)))
    recognised = encoder.recognises(
        pa.array(plain_words + other_fragments, pa.binary())
    )
    assert recognised.tolist() == [True] * len(plain_words) + [False] * len(
        other_fragments
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join_without_shuffling_hot_key(
    spark, configure, how
):
    configure(MAX_HOT_KEYS_SETTING, 4)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = create_local_table(
        spark, enumerate([0] * 60 + [None, *range(40)]), "id int, key int"
    )
    lookup_df = create_local_table(
        spark, [(key, -key) for key in range(0, 50, 2)], "key int, value int"
    )
    joined_df = skew_join(skewed_df, lookup_df, ["key"], how=how)
    assert rows_of(joined_df) == rows_of(skewed_df.join(lookup_df, "key", how))
    key_partitions = joined_df.selectExpr("key", "spark_partition_id()").collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1
