"""Pack documents into fixed-capacity sequences using the minimum bin slack heuristic.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999),
and Fleszar and Hindi (2002), who start each bin with the longest remaining item.

Pieces of equal length are interchangeable, so one global packing plan is computed from a histogram
of piece lengths with at most ``capacity`` entries. Each piece is assigned a slot by its rank among
pieces of the same length. Partition boundaries therefore waste no capacity.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number, struct, when

from emberline.llm.arrays import to_binary_array, iter_chunk_slices, expand_ranges
from emberline.llm.tables import materialize_parquet, select_texts
from emberline.llm.tokens import CHUNK_BYTES, broadcast_encoder
from emberline.operators.relational import create_local_table

CAPACITY = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, per_bin long, first_bin long, offset long"


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian integers of ``id_bytes`` bytes). A token id that does not
    fit raises an error. A null or empty text yields one piece containing only ``end_id``. Each row
    is a separate document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                ids, doc_offsets = encoder.value.encode(batch["text"][chunk])
                if int(ids.max()) >> 8 * id_bytes:
                    raise ValueError(
                        f"The id {ids.max()} does not fit in {id_bytes} bytes."
                    )
                n_pieces = -(-np.diff(doc_offsets) // capacity)
                doc_idx, piece_idx = expand_ranges(np.zeros_like(n_pieces), n_pieces)
                piece_offsets = np.append(
                    doc_offsets[doc_idx] + piece_idx * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": to_binary_array(
                            ids.astype(f"<u{id_bytes}"), piece_offsets * id_bytes
                        ),
                    }
                )

    return select_texts(docs).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other
    columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Pieces
    of equal length are ordered by their values alone, so the result is independent of partitioning.
    Empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = materialize_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")

    # Safe to broadcast: both tables scale with the capacity, not with the number of pieces.
    counts_df = broadcast(
        create_local_table(spark, counts.items(), "length long, n_pieces long")
    )
    slots_df = broadcast(
        create_local_table(spark, _slots(plan_bins(counts, capacity)), _SLOTS_SCHEMA)
    )
    joined = _rank_within_length(pieces, counts_df).join(slots_df, "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
        "offset + (rank - first_rank) % per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids`` and its source pieces in order."""
    parts_expr = (
        "array_sort(collect_list(struct(offset, doc_id, piece, length, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), expr(parts_expr))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.doc_id AS doc_ids",
            "parts.piece AS pieces",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        )
    )


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Return ``(packing pattern, number of bins)`` pairs for the given piece counts per length.

    Each bin takes the longest remaining piece and the subset that best fills the remaining space.
    A pattern stays optimal while its pieces are available, so it is repeated as often as possible.
    """
    remaining = Counter(counts)
    lengths = sorted(remaining)
    plan = []
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_bins = min(remaining[length] // n for length, n in pattern.items())
        for length, n in pattern.items():
            remaining[length] -= n * n_bins
            if not remaining[length]:
                lengths.remove(length)
        plan.append((pattern, n_bins))
    return plan


def solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], target: int
) -> Counter:
    """Return counts per length for the subset with the largest sum not exceeding ``target``.

    ``lengths`` must be sorted ascending. Bit ``s`` of the bitset is set if some subset sums to
    ``s``. Long pieces are tried first and the search stops at an exact fit, which leaves the short
    ones for the bins that need them.
    """
    reachable, mask = 1, (2 << target) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, target)]):
        remaining = min(counts[length], target // length)
        group_size = 1
        while remaining:
            n = min(group_size, remaining)
            steps.append((length, n, reachable))
            reachable |= (reachable << length * n) & mask
            remaining = remaining - n
            group_size = 2 * group_size
        if reachable >> target:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, n, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += n
            total -= length * n
    return selected


def _slots(plan: Iterable[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and bin placement for each piece length in each packing pattern."""
    next_rank, first_bin = Counter(), 0
    for pattern, n_bins in plan:
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += per_bin * n_bins
            yield length, first_rank, next_rank[length], per_bin, first_bin, offset
            offset += length * per_bin
        first_bin += n_bins


def _rank_within_length(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Rank pieces from 0 within each length, salting n pieces into sqrt(n) groups to limit skew."""
    df = pieces.select(struct("*").alias("piece"), "length").join(counts, "length")
    salt_expr = (
        "pmod(xxhash64(piece.doc_id, piece.piece), ceil(sqrt(n_pieces))) AS salt"
    )
    salted = df.selectExpr("piece", "length", salt_expr)

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_counts = salted.groupBy("length", "salt").count()
    offsets = salt_counts.select(
        "length", "salt", (running_total - col("count")).alias("earlier")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy("piece")
    rank = col("earlier") + row_number().over(salt_window) - 1
    return salted.join(offsets, ["length", "salt"]).select(
        "piece", "length", rank.alias("rank")
    )
