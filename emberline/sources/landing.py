"""Read and write landing files: one file per delivery, in a folder per market or source.

A manually uploaded file is identified by its path and modification time. Tools with their own ids
use a stamped file name instead, ``<id>@<time>@<percent-encoded name>``, so that deliveries with the
same name do not collide. An ``@absent`` suffix on a stamped name marks a delivery with no content.

Spark's built-in file sources skip empty files and list the rest in a single process. Here, tasks
list and open files through PyArrow, so every delivery is listed and only required files are opened.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline import files
from emberline.functions.text import sql_literal
from emberline.operators.relational import column_ddl, with_columns, create_local_table
from emberline.runtime import materialize, get_shuffle_partitions

LANDED_COLUMNS = "folder string, name string, delivery_id bigint, delivered_at timestamp_ntz, content binary"

# File systems limit a name to 255 bytes, so longer names are split across subfolders.
_MAX_NAME_LENGTH = 200
_CONTINUATION_SEPARATOR = "+/+"
_STAMPED_NAME_PATTERN = r"^-?[0-9]+@[^@/]+@[^@/]*(@absent)?$"

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified": pa.timestamp("us", "UTC")}
)
_BATCH_BYTES = 16 << 20


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list non-hidden files without opening them; empty if ``root`` is missing.

    Returns ``LANDED_COLUMNS`` with a ``location`` for ``with_file_content`` instead of the content.
    ``name`` is the path relative to ``folder``; ``folder`` is null for files directly in ``root``.
    """
    uri = _folder_uri(spark, root)
    filesystem, base_path = pyarrow.fs.FileSystem.from_uri(uri)
    root_entries = filesystem.get_file_info(
        pyarrow.fs.FileSelector(base_path, allow_not_found=True)
    )

    def list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            entries = filesystem.get_file_info(batch["top"].to_pylist())
            for folder in [
                entry
                for entry in entries
                if entry.type == pyarrow.fs.FileType.Directory
            ]:
                entries += filesystem.get_file_info(
                    pyarrow.fs.FileSelector(folder.path, recursive=True)
                )
            entries = [entry for entry in entries if entry.is_file]
            paths = [entry.path[len(base_path) + 1 :] for entry in entries]
            yield pa.record_batch(
                [paths, [entry.mtime for entry in entries]], _LISTING_SCHEMA
            )

    listing = create_local_table(
        spark, ([entry.path] for entry in root_entries), "top string"
    )
    listing = materialize(
        listing.mapInArrow(list_files, "path string, modified timestamp")
    )
    visible_files = listing.filter(r"NOT path RLIKE r'(^|/)(\.|_SUCCESS\z)'")
    paths = with_columns(
        visible_files,
        parts=f"split(replace(path, '{_CONTINUATION_SEPARATOR}', ''), '/', 2)",
    )
    parsed_paths = with_columns(
        paths,
        top="if(size(parts) = 2, parts[0], NULL)",
        stamp=f"CASE WHEN get(parts, 1) RLIKE '{_STAMPED_NAME_PATTERN}' THEN split(parts[1], '@') END",
    )
    return parsed_paths.selectExpr(
        "if(stamp IS NULL, top, try_url_decode(replace(top, '+', ''))) AS folder",
        "coalesce(try_url_decode(stamp[2]), element_at(parts, -1)) AS name",
        f"coalesce(try_cast(stamp[0] AS BIGINT), {path_id_expr('parts')}) AS delivery_id",
        "coalesce(try_cast(translate(stamp[1], '_', ':') AS TIMESTAMP_NTZ), "
        "CAST(modified AS TIMESTAMP_NTZ)) AS delivered_at",
        f"if(get(stamp, 3) IS NULL, array({sql_literal(uri)}, path), NULL) AS location",
    )


def path_id_expr(folder_and_name: str) -> str:
    """Build the id expression for a manual upload from an array of its folder and relative name."""
    return f"xxhash64({folder_and_name})"


def with_file_content(listing: DataFrame) -> DataFrame:
    """Replace ``location`` with the file's ``content``. Opens every listed file, so filter first."""

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(pyarrow.fs.FileSystem.from_uri)

        def read_file(uri: str, path: str) -> bytes:
            filesystem, base_path = get_filesystem(uri)
            with filesystem.open_input_file(f"{base_path}/{path}") as stream:
                return stream.read()

        for batch in batches:
            contents, n_bytes = [], 0
            for end, location in enumerate(batch["location"].to_pylist(), 1):
                contents.append(location and read_file(*location))
                n_bytes += len(contents[-1] or b"")
                if n_bytes >= _BATCH_BYTES or end == len(batch):
                    rows = batch[end - len(contents) : end].drop_columns("location")
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, n_bytes = [], 0

    repartitioned_df = listing.repartition(
        get_shuffle_partitions(listing.sparkSession), "location"
    )
    return repartitioned_df.mapInArrow(
        read_batches, f"{column_ddl(listing.drop('location'))}, content binary"
    )


def read_texts_by_source(
    spark: SparkSession,
    root: str,
    id_column: str,
    time: str,
    text_column: str,
    sources: Iterable[str] | None = None,
) -> DataFrame:
    """Read UTF-8 files at ``<root>/<source_name>/<market_id>.<ext>`` for the given or all sources.

    ``id_column``, ``time`` and ``text_column`` name the output id, timestamp and content columns.
    ``market_id`` is null if the file's path does not identify a source and a market.
    """
    listing = list_landed_files(spark, root)
    if sources is not None:
        listing = listing.filter(col("folder").isin(list(sources)))
    market_id_expr = (
        "try_cast(regexp_extract(name, '(?:^|/)(-?[0-9]+)[^/]*$') AS BIGINT)"
    )
    return with_file_content(listing).selectExpr(
        f"delivery_id AS {id_column}",
        f"if(folder IS NULL, NULL, {market_id_expr}) AS market_id",
        "folder AS source_name",
        f"delivered_at AS {time}",
        f"make_valid_utf8(string(content)) AS {text_column}",
    )


def write_landed_files(deliveries: DataFrame, root: str) -> None:
    """Write each ``LANDED_COLUMNS`` row as a file with a stamped name. Retries are idempotent."""

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{base_path}/{_stamped_path(row)}"
                folder = path.rpartition("/")[0]
                # Readers skip dot files, so a task failure never exposes a partial write.
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                filesystem.create_dir(folder)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(row["content"] or b"")
                filesystem.move(temp_path, path)
            yield batch.select(["stamp"])

    uri = _folder_uri(deliveries.sparkSession, root)
    stamp_expr = (
        "concat(delivery_id, '@', translate(string(delivered_at), ' :', 'T_')) AS stamp"
    )
    stamped_df = deliveries.selectExpr("folder", "name", stamp_expr, "content")
    stamped_df.mapInArrow(write_batches, "stamp string").write.format("noop").mode(
        "append"
    ).save()


def _folder_uri(spark: SparkSession, folder: str) -> str:
    return quote(
        files.qualify_path(spark, folder).replace("s3a://", "s3://", 1), safe=":/@"
    )


def _stamped_path(row: dict) -> str:
    folder = quote(row["folder"], safe="")
    # Add a prefix because readers skip dot folders and '..' would allow path traversal.
    if not folder[:1].isalnum():
        folder = "+" + folder
    name = f"{row['stamp']}@{quote(row['name'], safe='')}"
    if row["content"] is None:
        name += "@absent"
    return "/".join(
        _CONTINUATION_SEPARATOR.join(
            part[i : i + _MAX_NAME_LENGTH]
            for i in range(0, len(part), _MAX_NAME_LENGTH)
        )
        for part in (folder, name)
    )
