"""An output table with atomic overwrites, using only plain Spark writes.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a
new subdirectory, ``v<version>-<attempt>-full``, and is committed by Spark's ``_SUCCESS`` marker.
Interrupted writes are therefore invisible to readers, and files are never deleted or renamed, which
also suits object stores. Concurrent writers are not supported.
"""

import logging
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline import files
from emberline.operators.relational import create_local_table

logger = logging.getLogger(__name__)

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true", "emptyValue": ""},
    "json": {"ignoreNullFields": "false"},
}
_SUCCESS_MARKER_PATTERN = re.compile(r"(.*/v(\d+)-\d+-full)/_SUCCESS")


@dataclass(frozen=True)
class StoredTable:
    """A versioned, file-based table with DDL schema ``columns``.

    Rewriting a version supersedes its earlier attempt.
    """

    spark: SparkSession
    path: str
    columns: str
    format: str = "parquet"

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, used for both reads and writes."""
        return StructType.fromDDL(self.columns)

    def next_version(self) -> int:
        """Return the version for the next write, or 0 if the table does not exist."""
        return int(latest[2]) + 1 if (latest := self._last_finished()) else 0

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.next_version() > 0

    def live_folders(self) -> list[str]:
        """Return a list containing the current version's directory, or an empty list if none."""
        return [latest[1]] if (latest := self._last_finished()) else []

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if the table does not exist."""
        folders = self.live_folders()
        if not folders:
            return create_local_table(self.spark, [], self.columns)
        reader = self.spark.read.schema(self.columns).options(
            **FORMAT_OPTIONS[self.format]
        )
        return reader.load(folders, format=self.format)

    def overwrite(self, df: DataFrame, version: int | None = None) -> None:
        """Replace all rows."""
        expected = self.next_version()
        version = expected if version is None else version
        if version < expected - 1:
            raise ValueError(
                f"{self.path} is at version {expected - 1}; cannot write {version}."
            )
        attempt = len(files.glob(self.spark, self.path, f"v{version:08d}-*"))
        write_dir = f"{self.path}/v{version:08d}-{attempt:03d}-full"
        writer = df.to(self.schema).write.options(**FORMAT_OPTIONS[self.format])
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(write_dir, format=self.format)
        logger.info("Wrote %s", write_dir)

    def _last_finished(self) -> re.Match | None:
        markers = reversed(files.glob(self.spark, self.path, "v*/_SUCCESS"))
        return next(filter(None, map(_SUCCESS_MARKER_PATTERN.fullmatch, markers)), None)
