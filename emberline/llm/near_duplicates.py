"""Cluster near-duplicate texts with Order MinHash, verifying candidates by banded alignment.

Two texts *match* if they share a sketch and their word k-mer sequences have an edit similarity
(1 - edits / longer length) of at least the threshold. Duplicate classes are the connected
components of the match graph, computed without enumerating the pairs in any bucket:

1. Exact duplicates are collapsed into one node.
2. Buckets with the same best-connected member, their *pivot*, are merged into one neighbourhood,
   so a text is shuffled once per pivot rather than once per sketch.
3. Each neighbourhood is split into bounded-size tiles that all contain the pivot. Within a tile,
   only texts that are not yet connected are aligned. This fully resolves small neighbourhoods,
   and connects the true duplicates in a large one in linear time.
4. Large neighbourhoods that still contain multiple classes are compared exhaustively. Texts with
   too many unique k-mers provably have no match and are pruned. The remaining texts outside the
   largest class are compared with all members, tile by tile.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, md5, unhex

from emberline.functions.windows import SeriesWindow
from emberline.llm.arrays import (
    iter_chunk_slices,
    to_list_array,
    offsets_to_row_indices,
)
from emberline.llm.order_minhash import Kmers, is_within_edit_distance
from emberline.llm.tables import (
    nest_rows,
    skew_join,
    materialize_parquet,
    materialize_with_row_ids,
    text_or_empty,
    select_texts,
)
from emberline.operators.components import connected_components
from emberline.operators.groups import map_groups
from emberline.operators.relational import aggregate, with_columns
from emberline.runtime import materialize, materialize_lookup

# Fixed load per text, added to its k-mer count to limit the number of texts in a tile.
_LOAD_PER_TEXT = 256
_ROUNDING_TOLERANCE = 1e-9
_SHARED_OWNER = -1
_HOT_BUCKET = 1000
_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class NearSpec:
    """Similarity threshold and search parameters for near-duplicate detection.

    Texts at the threshold ``s`` share roughly ``s / (2 - s)`` of their k-mers or more, and each
    sketch collides with that probability raised to the power ``n_minima``. The defaults miss two
    in 10,000 such pairs. ``tile_kmers`` limits the work per tile and does not affect results.
    """

    k: int = 5
    similarity: float = 0.8
    n_minima: int = 3
    n_sketches: int = 24
    tile_kmers: int = 200_000

    def __post_init__(self):
        if min(self.k, self.n_minima, self.n_sketches, self.tile_kmers) < 1:
            raise ValueError("k, n_minima, n_sketches and tile_kmers must be positive.")
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be in (0, 1].")


def find_near_duplicate_classes(
    docs: DataFrame, spec: NearSpec = NearSpec()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` (in rows) and ``is_kept`` for each row.

    Each class is identified by its lowest ``doc_id`` and keeps exactly one row, which has that id;
    null ids sort last, and ties are broken by text hash. Tokenization ignores punctuation and
    ASCII case. Texts with fewer than ``k`` words match only if their words are the same, and texts
    with no words only if they are identical. Null texts are treated as empty. Other columns are
    ignored, and empty input produces empty output.
    """
    return _assign_classes(select_texts(docs), spec).drop("digest")


def drop_near_duplicates(docs: DataFrame, spec: NearSpec = NearSpec()) -> DataFrame:
    """Keep one row per near-duplicate class, preserving all columns.

    Ties between rows with the same ``doc_id`` and text are broken arbitrarily.
    """
    keep_flags = aggregate(
        _assign_classes(select_texts(docs), spec).filter("class_size > 1"),
        ["doc_id", "digest"],
        is_kept="bool_or(is_kept)",
        n_rows="count(*)",
    )
    duplicate_keys = materialize_lookup(keep_flags.filter("NOT is_kept OR n_rows > 1"))
    hashed_docs = nest_rows(docs).withColumn(
        "own_digest", unhex(md5(text_or_empty("doc.text")))
    )
    join_condition = expr("bigint(doc.doc_id) <=> doc_id AND own_digest = digest")
    deduplicated = hashed_docs.join(duplicate_keys, join_condition, "left_anti")
    retained_keys = duplicate_keys.filter("is_kept")
    if not retained_keys.isEmpty():
        representatives = hashed_docs.join(
            retained_keys, join_condition, "left_semi"
        ).dropDuplicates(["own_digest"])
        deduplicated = deduplicated.unionByName(representatives)
    return deduplicated.select("doc.*")


def _assign_classes(docs: DataFrame, spec: NearSpec) -> DataFrame:
    docs = with_columns(docs, digest="unhex(md5(text))")
    rows = materialize_with_row_ids(_compute_sketches(docs, spec), "sketches")
    sort_key_expr = "struct(doc_id IS NULL, doc_id, digest, row_id)"
    content_columns = ["digest", "n_kmers", "sketches"]
    nodes = aggregate(
        rows, content_columns, n_rows="count(*)", first=f"min({sort_key_expr})"
    )
    nodes = materialize_parquet(with_columns(nodes, node="first.row_id"), "nodes")

    nodes_with_roots = nodes.drop("n_kmers", "sketches").join(
        _find_components(docs, nodes, spec), "node", "left"
    )
    nodes = materialize(with_columns(nodes_with_roots, root="coalesce(root, node)"))
    classes = aggregate(
        nodes, ["root"], n_nodes="count(*)", class_size="sum(n_rows)", kept="min(first)"
    )
    duplicates = skew_join(nodes, classes.filter("class_size > 1"), ["root"], "n_nodes")
    duplicates = duplicates.select("digest", "n_rows", "class_size", "kept")
    rows = rows.select("row_id", "doc_id", "digest")
    return skew_join(rows, duplicates, ["digest"], "n_rows", "left").selectExpr(
        "doc_id",
        "digest",
        "if(kept IS NULL, doc_id, kept.doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(kept.row_id = row_id, true) AS is_kept",
    )


def _compute_sketches(docs: DataFrame, spec: NearSpec) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in iter_chunk_slices(batch["text"])):
                kmers = Kmers.of(chunk["text"], chunk["text_key"].to_numpy(), spec.k)
                sketches = kmers.sketches(spec.n_sketches, spec.n_minima)
                offsets = np.arange(
                    0, sketches.size + 1, spec.n_sketches, dtype=np.int32
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "digest": chunk["digest"],
                        "n_kmers": np.diff(kmers.bounds),
                        "sketches": pa.ListArray.from_arrays(offsets, sketches.ravel()),
                    }
                )

    schema = "doc_id long, digest binary, n_kmers long, sketches array<long>"
    return with_columns(docs, text_key="xxhash64(text)").mapInArrow(
        sketch_batches, schema
    )


def _find_components(docs: DataFrame, nodes: DataFrame, spec: NearSpec) -> DataFrame:
    """Return the component ``root`` of each ``node`` connected to a node with a lower id."""
    members = _build_neighbourhoods(nodes)
    candidates = nodes.join(members, "node", "left_semi")
    keys = materialize_lookup(candidates.select("node", "first"))
    texts = docs.join(keys, expr("doc_id <=> first.doc_id AND digest = first.digest"))
    texts = texts.select("node", "text").dropDuplicates(["node"])
    texts = texts.join(candidates.select("node", "n_kmers", "sketches"), "node")
    contents = materialize_parquet(
        with_columns(texts, text_key="xxhash64(text)"), "candidates"
    )

    chunked = _assign_chunks(members, spec)
    tile_ids_expr = "if(node = pivot, sequence(0, n_chunks - 1), array(chunk))"
    tiles = chunked.selectExpr(
        "pivot", "node", "node AS root", f"explode({tile_ids_expr}) AS tile"
    )
    roots = connected_components(_find_duplicate_edges(tiles, contents, spec))

    large_groups = (
        chunked.filter("n_chunks > 1")
        .select(members.columns)
        .join(roots, "node", "left")
    )
    unresolved = materialize(
        _filter_mixed_neighbourhoods(
            with_columns(large_groups, root="coalesce(root, node)")
        )
    )
    if unresolved.isEmpty():
        return roots
    unmatchable = _find_unmatchable_nodes(
        contents.join(unresolved, "node", "left_semi"), spec
    )
    remaining = materialize(unresolved.join(unmatchable, "node", "left_anti"))
    merged_roots = connected_components(
        _find_duplicate_edges(_build_remaining_tiles(remaining, spec), contents, spec)
    )
    remapped = skew_join(
        roots, merged_roots.toDF("root", "new_root"), ["root"], how="left"
    )
    return remapped.selectExpr("node", "coalesce(new_root, root) AS root").unionByName(
        merged_roots
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return distinct (``pivot``, ``node``, ``load``) rows for nodes that share a sketch bucket."""
    entries = nodes.selectExpr(
        "node", f"n_kmers + {_LOAD_PER_TEXT} AS load", "explode(sketches) AS bucket"
    )
    collisions = _with_bucket_sizes(entries).filter("size > 1")
    collisions = materialize(
        with_columns(collisions, reach="sum(size) OVER (PARTITION BY node)")
    )
    pivots = aggregate(
        collisions, ["bucket", "size"], pivot="max(struct(reach, node)).node"
    )
    members = skew_join(collisions.drop("size"), pivots, ["bucket"], "size")
    return materialize(members.select("pivot", "node", "load").distinct())


def _with_bucket_sizes(entries: DataFrame) -> DataFrame:
    """Add each bucket's exact ``size``, shuffling the entries only once.

    Hot buckets are detected by sampling, and their entries are counted map-side.
    """
    sample_counts = aggregate(
        entries.sample(_SAMPLE_FRACTION, seed=0), ["bucket"], n="count(*)"
    )
    hot_buckets = materialize_lookup(
        sample_counts.filter(f"n > {_HOT_BUCKET * _SAMPLE_FRACTION}").drop("n")
    )
    hot_sizes = aggregate(
        entries.join(hot_buckets, "bucket", "left_semi"), ["bucket"], size="count(*)"
    )
    regular_entries = entries.join(hot_buckets, "bucket", "left_anti")
    sized_entries = with_columns(
        regular_entries, size="count(*) OVER (PARTITION BY bucket)"
    )
    return sized_entries.unionByName(
        entries.join(materialize_lookup(hot_sizes), "bucket")
    )


def _assign_chunks(members: DataFrame, spec: NearSpec) -> DataFrame:
    """Hash each member to a ``chunk``, one of its neighbourhood's ``n_chunks`` tile-sized chunks."""
    n_chunks_expr = f"least(ceil(sum(load) / {spec.tile_kmers}), count(*))"
    groups = aggregate(members, ["pivot"], size="count(*)", n_chunks=n_chunks_expr)
    joined = skew_join(members, groups, ["pivot"], "size").drop("size")
    return with_columns(joined, chunk="pmod(xxhash64(node), n_chunks)")


def _filter_mixed_neighbourhoods(members: DataFrame) -> DataFrame:
    members = materialize(members)
    groups = aggregate(
        members, ["pivot"], size="count(*)", is_mixed="min(root) != max(root)"
    )
    return skew_join(members, groups.filter("is_mixed"), ["pivot"], "size").select(
        members.columns
    )


def _find_unmatchable_nodes(contents: DataFrame, spec: NearSpec) -> DataFrame:
    """Find nodes that share too few k-mers with all other nodes combined to match any of them.

    Each batch emits its distinct k-mers, tagged with the owning node if there is only one. These
    are hash-partitioned into bounded-size shards, where the same reduction is applied again.
    """
    (n_kmers,) = contents.selectExpr("coalesce(sum(n_kmers), 1)").first()
    n_shards = -(-n_kmers // spec.tile_kmers)

    def shard_kmers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in iter_chunk_slices(batch["text"])):
                kmers = Kmers.of(chunk["text"], chunk["text_key"].to_numpy(), spec.k)
                nodes = chunk["node"].to_numpy()[offsets_to_row_indices(kmers.bounds)]
                distinct_kmers, owners = _find_kmer_owners(
                    kmers.labelled().view(np.int64), nodes
                )
                order = np.argsort(distinct_kmers % n_shards)
                shards, rows = np.unique(
                    distinct_kmers[order] % n_shards, return_inverse=True
                )
                list_arrays = [
                    to_list_array(rows, column[order], len(shards))
                    for column in (distinct_kmers, owners)
                ]
                yield pa.record_batch(
                    [shards, *list_arrays], ["shard", "kmers", "owners"]
                )

    def count_unique_kmers(shard: pa.Table) -> pa.Table:
        flattened = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("kmers", "owners")
        )
        _, owners = _find_kmer_owners(*flattened)
        nodes, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
        return pa.table({"node": nodes, "n": counts})

    sharded = contents.select("node", "text", "text_key").mapInArrow(
        shard_kmers, "shard long, kmers array<long>, owners array<long>"
    )
    partial_counts = sharded.groupBy("shard").applyInArrow(
        count_unique_kmers, "node long, n long"
    )
    counts = aggregate(partial_counts, ["node"], n_own="sum(n)").join(
        contents["node", "n_kmers"], "node"
    )
    return counts.filter(
        col("n_own") > col("n_kmers") * (1 - spec.similarity) + _ROUNDING_TOLERANCE
    )


def _find_kmer_owners(
    kmers: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct_kmers, first_indices, counts = np.unique(
        kmers, return_index=True, return_counts=True
    )
    return distinct_kmers, np.where(counts == 1, owners[first_indices], _SHARED_OWNER)


def _build_remaining_tiles(members: DataFrame, spec: NearSpec) -> DataFrame:
    """Build tiles pairing each chunk outside a neighbourhood's largest class with every chunk."""
    classes = aggregate(members, ["pivot", "root"], size="count(*)", load="sum(load)")
    chunk_counts = aggregate(
        classes,
        ["pivot"],
        size="sum(size)",
        main="max(struct(load, root)).root",
        n_main=f"ceil(max(load) / {spec.tile_kmers})",
        n_rest=f"ceil((sum(load) - max(load)) / {spec.tile_kmers})",
    )
    chunk_expr = "if(root = main, n_rest + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_rest))"
    partners_expr = (
        "explode(sequence(0, n_rest + if(root = main, 0, n_main) - 1)) AS partner"
    )
    joined = skew_join(members, chunk_counts.filter("n_rest > 0"), ["pivot"], "size")
    tile_expr = (
        "least(chunk, partner) * (n_rest + n_main) + greatest(chunk, partner) AS tile"
    )
    paired = with_columns(joined, chunk=chunk_expr).selectExpr("*", partners_expr)
    return paired.selectExpr("pivot", "node", "root", tile_expr)


def _find_duplicate_edges(
    tiles: DataFrame, contents: DataFrame, spec: NearSpec
) -> DataFrame:
    """Return ``(node, other)`` edges between the roots of classes merged within each tile."""

    def cluster_tiles(
        table: pa.Table, offsets: np.ndarray
    ) -> tuple[np.ndarray, dict[str, pa.Array]]:
        (batch,) = table.to_batches()
        roots = np.concatenate(
            [_cluster_tile(batch[start:end], spec) for start, end in pairwise(offsets)]
        )
        changed_indices = np.flatnonzero(roots != batch["root"].to_numpy())
        return changed_indices, {"other": pa.array(roots[changed_indices])}

    window = SeriesWindow(("pivot", "tile"), "node")
    tile_contents = tiles.join(contents, "node")
    edges = map_groups(
        tile_contents,
        window,
        cluster_tiles,
        "other long",
        keep=["root"],
        is_costly=True,
    )
    return edges.withColumnRenamed("root", "node")


def _cluster_tile(tile: pa.RecordBatch, spec: NearSpec) -> np.ndarray:
    """Merge the classes of matching texts within a tile and return each text's updated root."""
    roots = tile["root"].to_numpy().copy()
    kmers = Kmers.of(tile["text"], tile["text_key"].to_numpy(), spec.k)
    sketches = tile["sketches"].flatten().to_numpy().reshape(len(roots), -1)
    lengths = np.diff(kmers.bounds)
    overlaps = kmers.overlaps()
    max_lengths = np.maximum.outer(lengths, lengths)
    max_edits = (max_lengths * (1 - spec.similarity) + _ROUNDING_TOLERANCE).astype(
        np.int64
    )
    is_candidate = np.triu(max_lengths - overlaps <= max_edits, 1)

    for i in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[i] & (roots != roots[i]))
        for j in candidates[(sketches[candidates] == sketches[i]).any(axis=1)]:
            min_root, max_root = sorted((roots[i], roots[j]))
            if min_root != max_root and is_within_edit_distance(
                kmers[i], kmers[j], int(max_edits[i, j])
            ):
                roots[roots == max_root] = min_root
    return roots
