"""Find and remove benchmark text in training documents.

The benchmark's normalised word windows (n-grams) are broadcast as a hash set. Documents are scanned
map-side, without a shuffle, and every hash match is verified against the window's words. A
benchmark too large for one broadcast is hash-partitioned into bounded sets, with one scan per set.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
``width`` consecutive words of a benchmark item; a shorter item forms one window, and an item with
no words forms none. A *hit word* is any document word inside a matched window.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat,
    expr,
    lit,
    regexp_extract_all,
    size,
    split,
    when,
)

from emberline.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_slices,
    expand_ranges,
    to_list_array,
)
from emberline.llm.tables import (
    ascii_lower,
    nest_rows,
    broadcast_value,
    materialize_parquet,
    text_or_empty,
    unnest_with_text,
)
from emberline.llm.words import ALPHANUMERIC, Words, window_hashes
from emberline.runtime import materialize

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20

_BYTES_PER_WINDOW = 64
_CONTAMINATION_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``hit_words`` positions and matched ``item_ids``.

    Both arrays are sorted, the ids as strings. A null text has no words. Rows are checked
    independently, regardless of ``doc_id``, and other columns are ignored. Duplicate benchmark
    items count once; an item with a null id still matches words but is omitted from ``item_ids``.
    An empty benchmark matches nothing.
    """
    scanned_df = _scan_contamination(
        docs.select("doc_id", "text"), benchmark, width, broadcast_bytes
    )
    return scanned_df.selectExpr(
        "doc.doc_id",
        "n_words",
        "sort_array(hit_words) AS hit_words",
        "sort_array(item_ids) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows with no benchmark matches, leaving all columns unchanged."""
    scanned_df = _scan_contamination(docs, benchmark, width, broadcast_bytes)
    return scanned_df.filter("size(hit_words) = 0").select("doc.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove hit words and their trailing separators from ``text``, keeping all rows and columns."""
    word_start_pattern = f"(?<![A-Z]|{ALPHANUMERIC})(?=[A-Z]|{ALPHANUMERIC})"
    # Prepend a space so that part 0 always precedes the first word and part i + 1 is word i.
    parts = split(concat(lit(" "), "doc.text"), word_start_pattern)
    scanned_df = _scan_contamination(docs, benchmark, width, broadcast_bytes)
    split_df = scanned_df.withColumn("parts", when(size("hit_words") > 0, parts))
    clean_parts_expr = "transform(array_except(sequence(-1, size(parts) - 2), hit_words), i -> parts[i + 1])"
    clean_text_expr = (
        f"if(parts IS NULL, doc.text, substr(array_join({clean_parts_expr}, ''), 2))"
    )
    return unnest_with_text(split_df, expr(clean_text_expr))


def build_benchmark_windows(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct ``window`` (space-joined words) and the ``item_ids`` containing it."""
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(f"{ALPHANUMERIC}+"), 0)
    items = benchmark.select(col("item_id").cast("string"), words.alias("words"))
    starts_expr = f"sequence(1, greatest(size(words) - {width} + 1, 1))"
    windows_expr = f"explode(transform({starts_expr}, i -> array_join(slice(words, i, {width}), ' ')))"
    return (
        items.filter("size(words) > 0")
        .selectExpr("item_id", f"{windows_expr} AS window")
        .groupBy("window")
        .agg(collect_set("item_id").alias("item_ids"))
    )


class WindowSet:
    """Benchmark windows sorted by hash, with a Bloom-style prefilter that rejects most probes."""

    def __init__(self, table: pa.Table):
        windows = table["window"].combine_chunks()
        widths = pc.count_substring(windows, " ").to_numpy() + 1
        hashes = np.zeros(len(windows), np.uint64)
        for chunk in iter_chunk_slices(windows):
            words = Words.of(windows[chunk])
            word_hashes = words.hashes()
            for width in np.unique(widths[chunk]):
                window_indices = np.flatnonzero(widths[chunk] == width)
                hashes[chunk][window_indices] = window_hashes(word_hashes, width)[
                    words.bounds[window_indices]
                ]

        order = np.argsort(hashes)
        self._widths = np.unique(widths).tolist()
        self._hashes = hashes[order]
        self._windows = windows.take(order)
        item_lists = table["item_ids"].combine_chunks().take(order)
        self._item_bounds = lengths_to_offsets(item_lists.value_lengths().to_numpy())
        self._items = item_lists.flatten().dictionary_encode()
        prefix_bits = len(hashes).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._flags = np.zeros(1 << prefix_bits, bool)
        self._flags[hashes >> self._shift] = True

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, hit word positions and matched item ids of each non-null text."""
        words = Words.of(texts)
        word_hashes = words.hashes()
        row_indices = words.owners()
        is_hit = np.zeros(len(word_hashes), bool)
        text_window_pairs = [np.zeros((0, 2), np.int64)]
        for width in self._widths:
            starts, window_indices = self._occurrences(
                words, word_hashes, row_indices, width
            )
            is_hit[starts[:, None] + np.arange(width)] = True
            text_window_pairs.append(
                np.column_stack([row_indices[starts], window_indices])
            )

        text_indices, window_indices = np.unique(
            np.concatenate(text_window_pairs), axis=0
        ).T
        pair_indices, entry_indices = expand_ranges(
            self._item_bounds[window_indices], self._item_bounds[window_indices + 1]
        )
        text_item_pairs = np.column_stack(
            [text_indices[pair_indices], self._items.indices.to_numpy()[entry_indices]]
        )
        text_indices, item_indices = np.unique(text_item_pairs, axis=0).T
        hit_indices = np.flatnonzero(is_hit)
        positions = (hit_indices - words.bounds[row_indices[hit_indices]]).astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [
                np.diff(words.bounds),
                to_list_array(row_indices[hit_indices], positions, len(texts)),
                to_list_array(
                    text_indices, self._items.dictionary.take(item_indices), len(texts)
                ),
            ],
            ["n_words", "hit_words", "item_ids"],
        )

    def _occurrences(
        self, words: Words, word_hashes: np.ndarray, row_indices: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and window index of each verified ``width``-word match."""
        probe_hashes = window_hashes(word_hashes, width)
        starts = np.flatnonzero(
            self._flags[(probe_hashes >> self._shift).view(np.int64)]
        )
        starts = starts[row_indices[starts] == row_indices[starts + width - 1]]
        match_bounds = (
            np.searchsorted(self._hashes, probe_hashes[starts], side)
            for side in ("left", "right")
        )
        probe_indices, window_indices = expand_ranges(*match_bounds)
        starts = starts[probe_indices]
        if not len(starts):
            return starts, window_indices
        word_strings = words.strings()
        candidates = pc.binary_join_element_wise(
            *(word_strings.take(starts + i) for i in range(width)), " "
        )
        is_match = pc.equal(candidates, self._windows.take(window_indices)).to_numpy(
            zero_copy_only=False
        )
        return starts[is_match], window_indices[is_match]


def _iter_window_sets(
    benchmark: DataFrame, width: int, broadcast_bytes: int
) -> Iterator[WindowSet]:
    """Estimate the windows' total size, then collect them in sets of about ``broadcast_bytes``."""
    windows = materialize(build_benchmark_windows(benchmark, width))
    size_expr = (
        f"octet_length(concat_ws('    ', window, item_ids)) + {_BYTES_PER_WINDOW}"
    )
    (n_bytes,) = windows.selectExpr(f"coalesce(sum({size_expr}), 1)").first()
    n_sets = math.ceil(n_bytes / broadcast_bytes)
    for bucket in range(n_sets):
        yield WindowSet(
            windows.filter(f"pmod(xxhash64(window), {n_sets}) = {bucket}").toArrow()
        )


def _match_windows(spark: SparkSession, window_set: WindowSet, text: Column) -> Column:
    broadcast_windows = broadcast_value(spark, window_set)

    @arrow_udf(_CONTAMINATION_SCHEMA)
    def scan_windows(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_windows.value.scan(texts[chunk])
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return scan_windows(text)


def _scan_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int, broadcast_bytes: int
) -> DataFrame:
    """Return each row nested in a ``doc`` struct, with its matches across all window sets."""
    match_columns = (
        _match_windows(docs.sparkSession, window_set, text_or_empty("doc.text")).alias(
            "found"
        )
        for window_set in _iter_window_sets(benchmark, width, broadcast_bytes)
    )
    scanned_df = (
        nest_rows(docs).select("doc", next(match_columns)).select("doc", "found.*")
    )
    for match_column in match_columns:
        # Materialise each scan so that an executor holds only one window set in memory at a time.
        scanned_df = materialize_parquet(scanned_df, "scanned").select(
            "*", match_column
        )
        scanned_df = scanned_df.selectExpr(
            "doc",
            "n_words",
            "array_union(hit_words, found.hit_words) AS hit_words",
            "array_union(item_ids, found.item_ids) AS item_ids",
        )
    return scanned_df
