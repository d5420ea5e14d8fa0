"""SimHash fingerprinting and near-duplicate search, using only built-in functions.

Each word's hash adds or subtracts its TF-IDF weight at each of 64 bit positions (Charikar, 2002).
Two fingerprints within Hamming distance r differ in at most r blocks, so one hash table per block
combination finds all such pairs (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, broadcast, struct

from emberline.llm.tables import skew_join, text_or_empty
from emberline.operators.relational import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
)
from emberline.runtime import materialize

BITS = 64
RADIUS = 3
N_BLOCKS = 6

# Document frequencies are counted per hash bucket to bound the size of the broadcast weights.
_BUCKETS = 1 << 17
_TILE_SIZE = 512
_WORDS = r"regexp_extract_all(lower(text), r'[\p{L}\p{N}\p{M}]+', 0)"


def term_weights(docs: DataFrame) -> DataFrame:
    """Compute the inverse document frequency ``idf`` of each word hash ``bucket`` over all rows.

    Fingerprints are comparable only under the same weights, so save these to add documents later.
    """
    buckets_expr = (
        f"array_distinct(transform({_WORDS}, word -> pmod(xxhash64(word), {_BUCKETS})))"
    )
    doc_buckets = docs.select(text_or_empty().alias("text")).selectExpr(
        f"explode_outer({buckets_expr}) AS bucket"
    )
    all_buckets = docs.sparkSession.range(_BUCKETS).toDF("bucket")
    counts = all_buckets.join(doc_buckets.groupBy("bucket").count(), "bucket", "left")
    idf_expr = f"ln({docs.count() + 2} / (coalesce(count, 0) + 1)) AS idf"
    return materialize(counts.selectExpr("bucket", idf_expr))


def fingerprints(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Replace each row's ``text`` with its 64-bit SimHash ``fingerprint``.

    ``weights`` defaults to ``term_weights(docs)``. A word that occurs n times has weight
    (1 + ln n) * idf, rounded up to a multiple of 1/64 so that sums are order-independent. Tied bits
    are 0, and a null text or one without words has fingerprint 0. Duplicate rows are preserved.
    Other columns pass through; they should be narrow and cannot be maps. An existing
    ``fingerprint`` column is replaced.
    """
    weights = term_weights(docs) if weights is None else weights
    docs = docs.drop("fingerprint")
    df = docs.select(
        struct("*").dropFields("text").alias("row"), text_or_empty().alias("text")
    )
    df = with_columns_evaluated_once(
        df,
        text_key="xxhash64(text)",
        hashes=f"sort_array(transform({_WORDS}, word -> xxhash64(word)))",
    )
    # Sorting makes equal hashes adjacent, so each run length is a term frequency.
    run_ends = "transform(hashes, (h, i) -> if(h <=> get(hashes, i + 1), NULL, i))"
    df = with_columns_evaluated_once(df.drop("text"), ends=f"array_compact({run_ends})")
    runs = "transform(ends, (e, i) -> struct(hashes[e], e - coalesce(get(ends, i - 1), -1)))"
    terms = df.selectExpr(
        "row", "text_key", f"posexplode_outer({runs}) AS (place, run)"
    )
    terms = with_columns(terms, hash="run.col1", bucket=f"pmod(run.col1, {_BUCKETS})")
    terms = terms.join(broadcast(weights), "bucket", "left").selectExpr(
        "row",
        "text_key",
        "coalesce(place, 0) = 0 AS is_first",
        "coalesce(hash, 0) AS hash",
        "coalesce(ceil(64 * (1 + ln(run.col2)) * idf), 0) AS weight",
    )

    sum_exprs = {
        f"v{bit}": f"sum(weight * ((hash >> {bit} & 1) * 2 - 1))" for bit in range(BITS)
    }
    bit_sums = aggregate(
        terms, ["row", "text_key"], n_rows="count_if(is_first)", **sum_exprs
    )
    bits = ", ".join(f"if(v{bit} > 0, {_long(1 << bit)}, 0L)" for bit in range(BITS))
    bit_sums = with_columns(
        bit_sums, fingerprint=f"aggregate(array({bits}), 0L, (all, bit) -> all | bit)"
    )
    exploded = bit_sums.selectExpr("row", "fingerprint", "explode(sequence(1, n_rows))")
    return exploded.select("row.*", "fingerprint")


def likeness(one: Column, other: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - bit_count(one.bitwiseXOR(other)) / BITS


def near_pairs(
    df: DataFrame, radius: int = RADIUS, n_blocks: int = N_BLOCKS
) -> DataFrame:
    """Return unique pairs of distinct fingerprints within ``radius``, with Hamming ``distance``.

    Fingerprints are deduplicated first, so rows that share one produce no extra pairs.
    """
    neighbours = _neighbours(_distinct(df), radius, n_blocks)
    pairs = neighbours.selectExpr("fingerprint", "explode(near.fingerprint) AS other")
    return with_columns(
        pairs.filter("fingerprint < other"), distance="bit_count(fingerprint ^ other)"
    )


def with_near_documents(
    df: DataFrame, radius: int = RADIUS, n_blocks: int = N_BLOCKS
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius``, and ``first_near``.

    ``first_near`` is the minimum ``doc_id`` within the radius, including the row's own. Both
    columns are null for a null fingerprint and replace existing columns of the same name. Rows are
    never expanded into pairs. ``df`` is read more than once.
    """
    distinct = _distinct(df)
    neighbour_stats = _neighbours(distinct, radius, n_blocks).selectExpr(
        "fingerprint",
        "aggregate(near.n_rows, 0L, (total, n) -> total + n) AS n_rows",
        "array_min(near.doc_id) AS doc_id",
        "0L AS n_own",
    )
    totals = aggregate(
        with_columns(distinct, n_own="n_rows").unionByName(neighbour_stats),
        ["fingerprint"],
        n_own="sum(n_own)",
        n_near="sum(n_rows) - 1",
        first_near="min(doc_id)",
    )
    nested = df.drop("n_near", "first_near").select(
        struct("*").alias("row"), "fingerprint"
    )
    joined = skew_join(nested, totals, ["fingerprint"], "n_own", "left")
    return joined.select("row.*", "n_near", "first_near")


def _long(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL long literal."""
    return f"({bits - (bits >> 63 << 64)}L)"


def _distinct(df: DataFrame) -> DataFrame:
    non_null = df.filter("fingerprint IS NOT NULL")
    return materialize(
        aggregate(non_null, ["fingerprint"], n_rows="count(*)", doc_id="min(doc_id)")
    )


def _tables(radius: int, n_blocks: int) -> tuple[str, str]:
    """Build SQL arrays of each hash table's key mask and skipped-block masks.

    A pair is assigned to the table keyed on its first matching blocks, that is, the table whose
    skipped blocks all differ. More blocks mean more tables and longer keys.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(f"Need 0 <= radius < n_blocks <= {BITS}.")
    bounds = [1 << BITS * block // n_blocks for block in range(n_blocks + 1)]
    masks = [high - low for low, high in zip(bounds, bounds[1:])]
    key_masks, skipped_masks = [], []
    for key_blocks in combinations(range(n_blocks), n_blocks - radius):
        key_masks.append(_long(sum(masks[block] for block in key_blocks)))
        skipped = (
            _long(masks[block])
            for block in range(key_blocks[-1])
            if block not in key_blocks
        )
        skipped_masks.append(f"cast(array({', '.join(skipped)}) AS array<long>)")
    return f"array({', '.join(key_masks)})", f"array({', '.join(skipped_masks)})"


def _neighbours(distinct: DataFrame, radius: int, n_blocks: int) -> DataFrame:
    """Return ``near`` arrays of neighbours per ``fingerprint``; each neighbour is in exactly one.

    Buckets are split into tiles of bounded size, and each pair of tiles is compared independently.
    """
    key_masks, skipped_masks = _tables(radius, n_blocks)
    bucket_cols = ["table_no", "key"]
    entries = distinct.selectExpr("*", f"posexplode({key_masks}) AS (table_no, mask)")
    entries = with_columns(entries, key="fingerprint & mask").drop("mask")
    bucket_sizes = aggregate(entries, bucket_cols, size="count(*)").filter("size > 1")
    bucket_sizes = with_columns(bucket_sizes, n_tiles=f"ceil(size / {_TILE_SIZE})")
    members = skew_join(entries, bucket_sizes, bucket_cols, "size")
    tiles = aggregate(
        with_columns(members, tile="pmod(xxhash64(fingerprint), n_tiles)"),
        [*bucket_cols, "n_tiles", "tile"],
        members="collect_list(struct(fingerprint, n_rows, doc_id))",
    )
    tiles = materialize(tiles).selectExpr(
        "*", "explode(sequence(0, n_tiles - 1)) AS partner"
    )
    right_tiles = tiles.selectExpr(
        *bucket_cols, "partner AS tile", "tile AS partner", "members AS others"
    )

    xor_expr = "(one.fingerprint ^ other.fingerprint)"
    is_near = (
        f"bit_count({xor_expr}) <= {radius} AND {xor_expr} != 0"
        f" AND forall({skipped_masks}[table_no], mask -> ({xor_expr} & mask) != 0)"
    )
    near_expr = f"struct(one.fingerprint AS fingerprint, filter(others, other -> {is_near}) AS near)"
    tile_pairs = tiles.join(right_tiles, [*bucket_cols, "tile", "partner"])
    return tile_pairs.selectExpr(
        f"inline(transform(members, one -> {near_expr}))"
    ).filter("size(near) > 0")
