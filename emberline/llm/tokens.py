"""Encode text with a pretrained tokenizer. Token ids are little-endian unsigned 32-bit integers."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from emberline.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes
from emberline.llm.tables import broadcast_value
from emberline.llm.words import splitmix64

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_BYTES = 2 << 20

_CACHE_SLOTS = 1_500_000
_KEY_BYTES = 24
_IDS_PER_SLOT = 12
_FRAGMENTS_PER_CALL = 1024
# The Latin, Greek and Cyrillic Unicode blocks, whose letters do not combine with each other.
_ALPHABET_CODE_POINTS = range(0x530)
_PROBE_TEXT = "It's one, two.\nThree...  four,5 é,\n\n six.com's (7). \tA.B, \nend.\n"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A ``tokenizers`` wrapper that deduplicates and caches text fragments to avoid re-encoding.

    Texts are split only at boundaries no token can span, so the ids match those of the unsplit
    text. Splitting is disabled if it changes the ids of a probe text. No special tokens are added,
    and special token strings in the input are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._cache: _FragmentCache | None = None
        tokenizer = self._load()
        max_token_id = max(end_id, *tokenizer.get_vocab().values())
        self.narrowest_type = (
            np.dtype("<u2") if max_token_id < 1 << 16 else TOKEN_ID_DTYPE
        )
        data, offsets = flatten_bytes(pa.array([_PROBE_TEXT]))
        unsplit_ids, _ = _encode_fragments(tokenizer, to_binary_array(data, offsets))
        split_ids, _ = _encode_fragments(
            tokenizer, to_binary_array(data, _find_fragment_starts(data, offsets))
        )
        self._may_cut = np.array_equal(unsplit_ids, split_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for non-null ``texts``, appending ``end_id`` to each text."""
        self._cache = self._cache or _FragmentCache(self._load(), self.narrowest_type)
        data, text_offsets = flatten_bytes(texts)
        split_offsets = (
            _find_fragment_starts(data, text_offsets)
            if self._may_cut
            else np.unique(text_offsets)
        )
        fragments = to_binary_array(data, split_offsets).dictionary_encode()
        encoded = self._cache.encode(fragments.dictionary).take(fragments.indices)
        id_bytes, encoded_offsets = flatten_bytes(encoded)
        token_offsets = (
            encoded_offsets[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        token_ids = np.insert(
            id_bytes.view(TOKEN_ID_DTYPE), token_offsets[1:], self._end_id
        )
        return token_ids, token_offsets + np.arange(len(token_offsets))

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _FragmentCache:
    """A fixed-size, direct-mapped cache from short text fragments to their token ids."""

    def __init__(self, tokenizer: Tokenizer, id_dtype: np.dtype):
        self._tokenizer = tokenizer
        self._plain = _PlainWordEncoder(tokenizer)
        self._keys = np.zeros((_CACHE_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((_CACHE_SLOTS, _IDS_PER_SLOT), id_dtype)
        self._n_ids = np.zeros(_CACHE_SLOTS, np.uint8)

    def encode(self, fragments: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each fragment. Fragments must be non-empty."""
        data, offsets = flatten_bytes(fragments)
        # The cache key is the fragment's bytes plus its length. Long fragments are never cached.
        padded = _pad_rows(data, offsets, _KEY_BYTES)
        padded[:, -1] = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = padded.view(np.uint64)
        slots = (
            splitmix64(keys, np.arange(keys.shape[1])).sum(axis=1) % _CACHE_SLOTS
        ).view(np.int64)
        is_hit = (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        hit_lengths = self._n_ids[slots[hits]]
        hit_ids = self._ids[slots[hits]][
            np.arange(_IDS_PER_SLOT) < hit_lengths[:, None]
        ]
        is_plain = self._plain.recognises(fragments.take(misses))
        plain_indices = misses[is_plain]
        fallback_indices = misses[~is_plain]
        plain_result = plain_indices, *self._plain.encode(fragments.take(plain_indices))
        fallback_result = fallback_indices, *_encode_fragments(
            self._tokenizer, fragments.take(fallback_indices)
        )
        misses, miss_ids, miss_lengths = map(
            np.concatenate, zip(plain_result, fallback_result)
        )

        cacheable = np.flatnonzero(
            (padded[misses, -1] < _KEY_BYTES) & (miss_lengths <= _IDS_PER_SLOT)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        to_cache = cacheable[first_indices]
        self._keys[target_slots], self._n_ids[target_slots] = (
            keys[misses[to_cache]],
            miss_lengths[to_cache],
        )
        self._ids[target_slots] = _pad_rows(
            miss_ids, lengths_to_offsets(miss_lengths), _IDS_PER_SLOT
        )[to_cache]

        token_ids = np.concatenate([hit_ids, miss_ids])
        lengths = np.concatenate([hit_lengths, miss_lengths])
        encoded = to_binary_array(
            token_ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
        )
        return encoded.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))


class _PlainWordEncoder:
    """A fast path that passes alphabetic words directly to the tokenizer's model.

    Normalising and pre-tokenizing a word cost more than encoding it, so both are precomputed per
    letter. A letter is supported only if it maps to the same output alone and inside a word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        isolated_forms = {
            c: "".join(self._split(c))
            for c in map(chr, _ALPHABET_CODE_POINTS)
            if c.isalpha()
        }
        a_form = isolated_forms["a"]
        letter_map = {
            c: form
            for c, form in isolated_forms.items()
            if self._split(f"a{c}a") == [a_form + form + a_form]
        }
        alphabet = "".join(letter_map)
        mapped_alphabet = "".join(letter_map.values())
        splits_by_prefix = {prefix: self._split(prefix + alphabet) for prefix in " \n"}
        prefix_map = {
            prefix: parts[0].removesuffix(mapped_alphabet)
            for prefix, parts in splits_by_prefix.items()
            if len(parts) == 1 and parts[0].endswith(mapped_alphabet)
        }
        self._spellings = str.maketrans(letter_map | prefix_map)
        self._form = rf"\A(?:|{'|'.join(prefix_map)})[{alphabet}]+\z"
        # Added tokens are matched before pre-tokenization, so they could occur inside a word.
        has_added_tokens = any(
            not token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._applies = (
            bool(alphabet)
            and self._split(alphabet) == [mapped_alphabet]
            and not has_added_tokens
        )

    def recognises(self, fragments: pa.Array) -> np.ndarray:
        """Flag fragments made of supported letters, with at most one leading space or newline."""
        if not self._applies:
            return np.zeros(len(fragments), bool)
        matches = pc.match_substring_regex(fragments.view(pa.string()), self._form)
        return matches.to_numpy(zero_copy_only=False)

    def encode(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-fragment lengths of recognised fragments."""
        tokenize = self._tokenizer.model.tokenize
        token_ids = []
        lengths = []
        for batch in _iter_fragment_batches(fragments):
            encoded = [tokenize(word.translate(self._spellings)) for word in batch]
            token_ids += [token.id for token in chain.from_iterable(encoded)]
            lengths += map(len, encoded)
        return np.array(token_ids, TOKEN_ID_DTYPE), np.array(lengths, np.int64)

    def _split(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text`` into the strings passed to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast:
    """Broadcast an encoder so that Python workers reuse it and its cache across tasks."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return broadcast_value(spark, Encoder(tokenizer_json, end_id))


def _find_fragment_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, whitespace after a word, and "." or "," after a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_indices = np.flatnonzero(
        (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
    )
    prev_bytes = data[whitespace_indices + 1]
    lead_bytes = data[whitespace_indices]
    # Neither visible ASCII nor any two-byte UTF-8 character from U+00C0 upwards is whitespace.
    is_boundary[whitespace_indices + 2] = (
        (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    ) | ((lead_bytes >= 0xC3) & (lead_bytes <= 0xDF))
    punctuation_indices = np.flatnonzero(
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[punctuation_indices + 1] = (data[punctuation_indices] >= ord("a")) & (
        data[punctuation_indices] <= ord("z")
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pad_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row to ``width`` values."""
    windows = sliding_window_view(
        np.append(values, np.zeros(width, values.dtype)), width
    )
    return windows[offsets[:-1]] * (np.arange(width) < np.diff(offsets)[:, None])


def _iter_fragment_batches(fragments: pa.Array) -> Iterator[list[str]]:
    strings = fragments.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
    for start in range(0, len(strings), _FRAGMENTS_PER_CALL):
        yield strings[start : start + _FRAGMENTS_PER_CALL]


def _encode_fragments(
    tokenizer: Tokenizer, fragments: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode fragments independently and return concatenated token ids and per-fragment lengths."""
    token_ids = [np.zeros(0, TOKEN_ID_DTYPE)]
    lengths = [np.zeros(0, np.int64)]
    for batch in _iter_fragment_batches(fragments):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        token_ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return np.concatenate(token_ids), np.concatenate(lengths)
