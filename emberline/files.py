"""File listing and marker file helpers built on the Hadoop file systems that Spark uses."""

import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark reports it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directory, unless the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file by renaming a temporary one, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has created {path}.")


def count_numbered_files(
    spark: SparkSession, path_for_index: Callable[[int], str]
) -> int:
    """Count files numbered consecutively from 0, using exponential search instead of a listing."""
    upper_bound = 1
    while exists(spark, path_for_index(upper_bound - 1)):
        upper_bound *= 2
    indices = range(upper_bound - 1)
    return bisect_left(
        indices,
        True,
        upper_bound // 2,
        key=lambda i: not exists(spark, path_for_index(i)),
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap file listing at one task per core. By default Spark starts one per small directory."""
    with _LISTING_LOCK:
        original_value = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            min(int(original_value), spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_value)


def glob(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match ``pattern``."""
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", base_dir)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of an uncompressed UTF-8 file, stripping any byte-order mark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    io = spark._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    try:
        return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")
    finally:
        reader.close()
