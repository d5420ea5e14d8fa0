"""Spark session setup, shared scratch space and size-based execution tuning."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

T = TypeVar("T")

BROADCAST_ROWS = 200_000

ROWS_PER_TASK_SETTING = "spark.emberline.rowsPerTask"
ROWS_PER_TASK = 400_000

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches plan many short queries; these three settings reduce the overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, applying ``overrides`` on top of the package defaults."""
    conf = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("emberline").config(map=conf).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="emberline-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context for reuse across outputs; lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def broadcast_if_small(
    df: DataFrame, n_rows: int | None, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``n_rows`` is known and at most ``max_rows``."""
    return broadcast(df) if n_rows is not None and n_rows <= max_rows else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table for reuse across joins, count it, and broadcast it if small."""
    checkpointed_df = materialize(df)
    return broadcast_if_small(checkpointed_df, checkpointed_df.count())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: float) -> int | None:
    """Return a task count that bounds rows per task, rounded up to a multiple of the core count.

    Spark coalesces partitions by compressed size, which can leave one task sorting or hashing
    millions of rows. Returns None if ``n_rows`` fits in one task, so Spark can coalesce freely.
    """
    min_tasks = n_rows / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_tasks / cores) * cores if min_tasks > 1 else None


def repartition_by_keys(
    df: DataFrame, n_tasks: int | None, *keys: str | Column
) -> DataFrame:
    """Repartition by ``keys`` into ``n_tasks`` partitions, if set (see ``estimate_task_count``)."""
    return df.repartition(n_tasks, *keys) if n_tasks else df


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan ahead of expensive decoding if it has fewer splits than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all and raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
