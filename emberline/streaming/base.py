"""Base class for streaming jobs: file source, checkpointing and exactly-once table writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberline.sinks.merged import MergedTable
from emberline.sources.archive import TABLE_SCHEMAS


class StreamJob(ABC):
    """Read files with the schema of archive table ``arrives`` and maintain tables in ``store``.

    The ``store`` directory must not be shared with another job.

    Writes are idempotent: batch ``n`` reads every table as it was before version ``n`` and writes
    version ``n``. A batch that Spark replays after a restart overwrites its earlier attempt, so no
    data is lost or duplicated.
    """

    arrives: ClassVar[str]

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.spark = spark
        self.store = store

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        file_format: str = "parquet",
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the new files in ``input_dir``.

        The query stops after processing the available files, unless a trigger ``interval`` such
        as '1 minute' is given.
        """
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.arrives]).format(
            file_format
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            reader.load(input_dir)
            .writeStream.foreachBatch(self.process)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.store}/checkpoint").start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files and return the result."""
        self.start(input_dir, files_per_batch).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        distribute_by: str | None = "market_id",
        dated_by: str | None = None,
        latest_by: Sequence[str] = (),
    ) -> MergedTable:
        """Return a handle to the table ``name`` under this job's ``store`` directory."""
        path = f"{self.store}/{name}"
        return MergedTable(
            self.spark, path, schema, key, distribute_by, dated_by, latest_by
        )
