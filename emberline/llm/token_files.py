"""Read and write binary token id files with Elias-Fano encoded document offsets.

A dataset is a folder of shards plus a Parquet ``manifest`` that lists each shard with its global
token offset. Shards are little-endian and have the following layout:

1. a header: magic bytes, bytes per token id (2 or 4), and the minimum ``doc_id``;
2. the encoded document offsets into the token array, one per document plus the end offset;
3. each ``doc_id`` encoded relative to the minimum; null ids sort first and have no entry;
4. the concatenated token ids of all documents.

Every task attempt writes to unique file names, and only committed attempts are added to the
manifest, so orphaned files from a lost executor are never read. Shards are opened through PyArrow,
so the folder must be on a file system it supports: a shared mount, HDFS, S3, GCS or Azure.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, substring

from emberline import files
from emberline.llm.arrays import to_binary_array, lengths_to_offsets, iter_chunk_slices
from emberline.llm.elias_fano import EliasFano
from emberline.llm.tables import materialize_parquet, select_texts
from emberline.llm.tokens import CHUNK_BYTES, TOKEN_ID_DTYPE, Encoder, broadcast_encoder
from emberline.operators.relational import create_local_table
from emberline.runtime import get_shuffle_partitions

SHARD_TOKENS = 8 << 20

_MAGIC = b"EMBTOK01"
_HEADER = "<8sBq"
_DOCUMENTS_PER_READ = 1024
_SHARDS_SCHEMA = "part int, serial int, file string, n_documents long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# A batch of documents as (doc_ids, token count per document, concatenated token ids).
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class ShardReader:
    """Random-access reader for an open shard. Holds only the two Elias-Fano sequences in memory."""

    def __init__(self, stream: BinaryIO):
        header = stream.read(struct.calcsize(_HEADER))
        if not header.startswith(_MAGIC):
            raise ValueError("This is not a shard of token ids.")
        _, bytes_per_id, self._least_doc_id = struct.unpack(_HEADER, header)
        self._stream = stream
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        self._boundaries = EliasFano.read(stream)
        self._doc_ids = EliasFano.read(stream)
        self._ids_at = stream.tell()

    def __len__(self) -> int:
        return self._boundaries.size - 1

    def read(self, start_doc: int, end_doc: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and shard-relative offsets of documents ``start_doc:end_doc``."""
        offsets = self._boundaries.select(np.arange(start_doc, end_doc + 1)).astype(
            np.int64
        )
        start_byte, end_byte = (
            int(offset) * self._id_type.itemsize for offset in offsets[[0, -1]]
        )
        self._stream.seek(self._ids_at + start_byte)
        data = self._stream.read(end_byte - start_byte)
        if len(data) < end_byte - start_byte:
            raise ValueError("The shard is cut short.")
        return np.frombuffer(data, self._id_type).astype(TOKEN_ID_DTYPE), offsets

    def doc_ids(self, start_doc: int, end_doc: int) -> pa.Array:
        """Return the ``doc_id`` of each document in ``start_doc:end_doc``."""
        indices = np.arange(start_doc, end_doc) - (len(self) - self._doc_ids.size)
        non_null_ids = (
            self._doc_ids.select(indices[indices >= 0]).view(np.int64)
            + self._least_doc_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(indices) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    A shard is closed once it reaches ``shard_tokens`` tokens, and documents never span shards. Null
    or empty text is encoded as just ``end_id``. Rows with a null ``doc_id`` sort first; rows with a
    duplicate ``doc_id`` are all written, ordered by text. Empty input produces an empty manifest.
    Other columns are ignored. Raises ``FileExistsError`` if ``folder`` already contains a dataset.
    """
    spark = docs_df.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_file_system(folder)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for shard_index, encoded_batches in enumerate(
            _encode_into_shards(batches, encoder.value, shard_tokens)
        ):
            file_name = (
                f"shard-{partition_id:06d}-{shard_index:04d}-{attempt_id}.tokens"
            )
            file_system.create_dir(root)
            with file_system.open_output_stream(f"{root}/{file_name}") as stream:
                offsets = _write_shard(stream, encoded_batches)
            yield pa.record_batch(
                {
                    "part": np.int32([partition_id]),
                    "serial": np.int32([shard_index]),
                    "file": [file_name],
                    "n_documents": [len(offsets) - 1],
                    "n_tokens": offsets[-1:],
                }
            )

    # A text prefix spreads a skewed doc_id across partitions without full texts in range bounds.
    partitioned_df = select_texts(docs_df).repartitionByRange(
        "doc_id", substring("text", 1, 32)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    shards_df = materialize_parquet(
        sorted_df.mapInArrow(write_partition, _SHARDS_SCHEMA), "shards"
    )
    _with_start_offsets(shards_df).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_file_system(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{entry['file']}") as stream:
                yield from _iter_document_batches(ShardReader(stream), entry["start"])

    manifest_df = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return manifest_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _encode_into_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[list[_EncodedBatch]]:
    shard, n_tokens = [], 0
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], min(CHUNK_BYTES, shard_tokens)):
            token_ids, offsets = encoder.encode(batch["text"][chunk])
            # Copy the doc_ids, since a slice would keep the whole batch of texts in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][chunk]])
            shard.append(
                (doc_ids, np.diff(offsets), token_ids.astype(encoder.narrowest_type))
            )
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                yield shard
                shard, n_tokens = [], 0
    if shard:
        yield shard


def _write_shard(stream: BinaryIO, encoded_batches: list[_EncodedBatch]) -> np.ndarray:
    """Write one shard and return its document offsets."""
    doc_ids, lengths, token_arrays = zip(*encoded_batches)
    non_null_ids = pa.concat_arrays(doc_ids).drop_null().to_numpy()
    min_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    offsets = lengths_to_offsets(np.concatenate(lengths))
    stream.write(struct.pack(_HEADER, _MAGIC, token_arrays[0].itemsize, min_doc_id))
    stream.write(EliasFano.encode(offsets).to_bytes())
    stream.write(
        EliasFano.encode((non_null_ids - min_doc_id).view(np.uint64)).to_bytes()
    )
    for token_ids in token_arrays:
        stream.write(token_ids.tobytes())
    return offsets


def _with_start_offsets(shards_df: DataFrame) -> DataFrame:
    """Add each shard's global token offset as ``start``, collecting only per-partition totals."""
    partition_totals = sorted(shards_df.groupBy("part").sum("n_tokens").collect())
    partition_offsets = zip(
        (partition_id for partition_id, _ in partition_totals),
        lengths_to_offsets([n for _, n in partition_totals]).tolist(),
    )
    offsets_df = create_local_table(
        shards_df.sparkSession, partition_offsets, "part int, start long"
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("serial"))
    start = col("start") + running_total - col("n_tokens")
    return shards_df.join(broadcast(offsets_df), "part").withColumn("start", start)


def _iter_document_batches(reader: ShardReader, start: int) -> Iterator[pa.RecordBatch]:
    for start_doc in range(0, len(reader), _DOCUMENTS_PER_READ):
        end_doc = min(start_doc + _DOCUMENTS_PER_READ, len(reader))
        token_ids, offsets = reader.read(start_doc, end_doc)
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids(start_doc, end_doc),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    token_ids, (offsets - offsets[0]) * TOKEN_ID_DTYPE.itemsize
                ),
            }
        )
