"""A merge-on-read Parquet table whose upsert and append costs scale with the size of the change.

Rows are partitioned by a hash bucket of one column and, optionally, by date period, and are sorted
within their files. Each write is a plain partitioned Spark write to a new directory,
``_write=<n>/_part=<p>``. It becomes visible once a small commit file lists it among the live writes
of its partitions. Lookups use partition pruning, and each partition is compacted independently when
it accumulates too many writes. Files are never deleted. Concurrent writers are not supported.
"""

import json
import logging
import math
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from emberline import files
from emberline.functions.dates import to_calendar_date
from emberline.functions.text import sql_literals
from emberline.operators.relational import (
    aggregate,
    with_columns,
    keep_latest,
    approx_key_count_expr,
    create_local_table,
    filter_by_incoming_keys,
    union_all,
)
from emberline.runtime import (
    get_shuffle_partitions,
    repartition_by_keys,
    estimate_task_count,
)

logger = logging.getLogger(__name__)

# Both settings are read at table creation and are fixed for the table's lifetime.
BUCKETS_SETTING = "spark.emberline.tableBuckets"
MONTHS_SETTING = "spark.emberline.monthsPerPartition"
MONTHS_PER_PARTITION = 12
MAX_WRITES_PER_PARTITION = 8

# Observed metrics cannot use GROUP BY. This aggregate is exact for up to a million partitions.
_ROW_COUNTS_BY_PARTITION = (
    "map_from_entries(approx_top_k(_part, 1000000, 1000000)) AS rows_by_part"
)


@dataclass(frozen=True)
class _Commit:
    """Table metadata after one write. ``live`` lists each partition's writes, oldest first.

    ``sizes`` maps each live '<partition>/<write>' segment to its row count, used to size read
    tasks. It is tracked only for bucketed tables that support merges.
    """

    n_buckets: int
    n_months: int
    number: int = -1
    version: int = -1
    write: int = -1
    live: dict[int, list[int]] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)

    def pieces(self, skip: int = 0) -> list[str]:
        """List live '<partition>/<write>' segments, omitting each partition's ``skip`` oldest."""
        return [
            f"{part}/{write}"
            for part, writes in self.live.items()
            for write in writes[skip:]
        ]


@dataclass(frozen=True)
class MergedTable:
    """A versioned table with DDL schema ``columns``, partitioned by ``spread_by`` and ``dated_by``.

    If ``key`` is set, it must include both partition columns, and a merge replaces all rows with a
    matching key, using null-safe equality. Without a key, rows are appended. Setting ``latest_by``
    makes a keyed table an append-only log: each write is deduplicated to the latest row per key,
    ordered by those columns. Readers may still see superseded rows from other writes.

    Rewriting a version supersedes its earlier attempt, so a step that reads the snapshot
    ``before`` its own version and then writes that version is idempotent.
    """

    spark: SparkSession
    path: str
    columns: str
    key: Sequence[str] = ()
    spread_by: str | None = None
    dated_by: str | None = None
    latest_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.key and not {self.spread_by, self.dated_by} <= {None, *self.key}:
            raise ValueError(
                f"{self.path} can be partitioned only by columns of its key."
            )

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, used for both reads and writes."""
        return StructType.fromDDL(self.columns)

    def next_version(self) -> int:
        """Return the version for the next write, or 0 if the table does not exist."""
        return self._commit().version + 1

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.next_version() > 0

    def live_folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return self._folders(self._commit().live)

    def depth(self, before: int | None = None) -> int:
        """Return the maximum live writes per partition, now or ``before`` a version; 0 if empty."""
        return max(map(len, self._commit(before).live.values()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot ``before`` the given version."""
        return self._read(self._commit(before))

    def read_touched(
        self,
        incoming_df: DataFrame,
        keys: Sequence[str],
        before: int | None = None,
        period: str | None = None,
    ) -> DataFrame:
        """Like ``read``, but return only rows matching ``incoming_df`` on ``keys`` and ``period``.

        ``keys`` must include ``spread_by``. ``period`` is an expression over ``dated_by`` that
        spans at most one month. If it is omitted, the full history of the matching keys is read.
        """
        if self.spread_by not in (None, *keys):
            raise ValueError(f"{self.path} is looked up by {self.spread_by}.")
        commit = self._commit(before)
        if not commit.live:
            return self._read(commit)
        keys = [*keys, period] if period else keys
        pruning_expr = self._part(commit) if period else self._bucket(commit)
        target_ids, n_keys = incoming_df.selectExpr(
            f"collect_set({pruning_expr})", approx_key_count_expr(keys)
        ).first()
        target_ids = set(target_ids)
        matched_parts = {
            part: writes
            for part, writes in commit.live.items()
            if (part if period else part % commit.n_buckets) in target_ids
        }
        return filter_by_incoming_keys(
            self._read(replace(commit, live=matched_parts)), incoming_df, keys, n_keys
        )

    def overwrite(self, df: DataFrame, version: int | None = None) -> None:
        """Replace all rows."""
        self._write(df.to(self.schema), replace(self._base(version), live={}))

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Add rows to an append-only table."""
        if self._replaces:
            raise ValueError(f"{self.path} has a key; merge into it instead.")
        self._add(self._condensed(df.to(self.schema)), self._base(version))

    def merge(
        self,
        df: DataFrame,
        version: int | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows per key, and delete keys found only in ``cleared``."""
        if not self._replaces:
            raise ValueError(f"{self.path} is a log; append to it instead.")
        base = self._base(version)
        changes_df = df.to(self.schema)
        if cleared is not None and base.live:
            changes_df = union_all(
                [changes_df, cleared.selectExpr(*self.key, "true AS _cleared")]
            )
        self._add(changes_df, base)

    def compact(self, max_writes: int = 1) -> None:
        """Rewrite only the partitions that have more than ``max_writes`` live writes."""
        commit = self._commit()
        to_compact = {
            part: writes
            for part, writes in commit.live.items()
            if len(writes) > max_writes
        }
        if to_compact:
            unchanged = {
                part: writes
                for part, writes in commit.live.items()
                if part not in to_compact
            }
            df = self._read(replace(commit, live=to_compact))
            self._write(self._condensed(df), replace(commit, live=unchanged))

    @property
    def _replaces(self) -> bool:
        return bool(self.key) and not self.latest_by

    def _condensed(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, self.key, self.latest_by) if self.latest_by else df

    def _bucket(self, commit: _Commit) -> str:
        hash_expr = f"xxhash64(string({self.spread_by}))"
        return f"int(pmod({hash_expr}, {commit.n_buckets}))" if self.spread_by else "0"

    def _part(self, commit: _Commit) -> str:
        if not self.dated_by:
            return self._bucket(commit)
        day = to_calendar_date(self.dated_by)
        period = (
            f"coalesce((year({day}) * 12 + month({day}) - 1) DIV {commit.n_months}, 0)"
        )
        return f"{period} * {commit.n_buckets} + {self._bucket(commit)}"

    def _folders(self, live: dict[int, Collection[int]]) -> list[str]:
        return [
            f"{self.path}/_write={w}/_part={p}"
            for p, writes in live.items()
            for w in writes
        ]

    def _read(self, commit: _Commit) -> DataFrame:
        live = commit.live
        if not live:
            return create_local_table(self.spark, [], self.columns)
        reader = self.spark.read.schema(
            f"{self.columns}, _cleared boolean, _write int, _part long"
        )
        with files.few_listing_tasks(self.spark):
            scan = reader.option("basePath", self.path).parquet(*self._folders(live))
        scan = scan.filter(f"_part IN ({sql_literals(live)})")
        df = (
            self._unreplaced(scan, commit)
            if self._replaces and commit.pieces(skip=1)
            else scan
        )
        return df.filter("_cleared IS NULL").select(*self.schema.names)

    def _unreplaced(self, scan: DataFrame, commit: _Commit) -> DataFrame:
        """Keep the rows of each key's latest write. Runs a count job only if a size is missing."""
        segments = commit.pieces()
        deltas = commit.pieces(skip=1)
        is_delta = f"concat(_part, '/', _write) IN ({sql_literals(deltas)})"
        if all(segment in commit.sizes for segment in segments):
            n_rows, n_delta_rows = (
                sum(map(commit.sizes.get, ids)) for ids in (segments, deltas)
            )
        else:
            n_rows, n_delta_rows = scan.selectExpr(
                "count(*)", f"count_if({is_delta})"
            ).first()
        if estimate_task_count(self.spark, n_delta_rows):
            # Based on compressed file sizes, Spark would put all these keys in one hash table.
            partitioned_df = repartition_by_keys(
                scan, estimate_task_count(self.spark, n_rows), *self.key
            )
            last_write = f"max(_write) OVER (PARTITION BY {', '.join(self.key)})"
            return with_columns(partitioned_df, _last_write=last_write).filter(
                "_write = _last_write"
            )
        # Shuffle only the small set of delta keys, not the stored rows.
        latest_writes = aggregate(
            scan.filter(is_delta), self.key, _write="max(_write)"
        ).alias("last")
        keys_match = " AND ".join(f"stored.{name} <=> last.{name}" for name in self.key)
        is_superseded = expr(f"{keys_match} AND stored._write < last._write")
        return scan.alias("stored").join(latest_writes, is_superseded, "left_anti")

    def _add(self, df: DataFrame, base: _Commit) -> None:
        self._write(df, base)
        self.compact(MAX_WRITES_PER_PARTITION)

    def _write(self, df: DataFrame, base: _Commit) -> None:
        """Write ``df`` and commit it on top of the ``live`` writes of ``base``."""
        candidates = ((n, f"{self.path}/_write={n}") for n in count(base.write + 1))
        write_id, write_dir = next(
            c for c in candidates if not files.exists(self.spark, c[1])
        )
        output_df = with_columns(df, _part=self._part(base))
        observation = None
        if self.spread_by:
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            output_df = output_df.hint("rebalance", "_part")
            if self._replaces:
                observation = Observation()
                output_df = output_df.observe(
                    observation, expr(_ROW_COUNTS_BY_PARTITION)
                )
            sort_cols = dict.fromkeys(
                filter(None, [self.spread_by, *self.key, self.dated_by])
            )
            output_df = output_df.sortWithinPartitions("_part", *sort_cols)
        output_df.write.partitionBy("_part").parquet(write_dir)
        row_counts = observation.get["rows_by_part"] if observation else {}

        live = dict(base.live)
        for path in files.glob(self.spark, write_dir, "_part=*"):
            part = int(path.rpartition("=")[2])
            live[part] = [*live.get(part, ()), write_id]
        commit = replace(base, number=base.number + 1, write=write_id, live=live)
        sizes = base.sizes | {
            f"{part}/{write_id}": n_rows for part, n_rows in row_counts.items()
        }
        commit = replace(
            commit, sizes={x: sizes[x] for x in commit.pieces() if x in sizes}
        )
        files.publish_text(
            self.spark, self._commit_file(commit.number), json.dumps(asdict(commit))
        )
        logger.info("Wrote %s", write_dir)

    def _base(self, version: int | None) -> _Commit:
        """Return the base commit for a write of ``version``."""
        latest = self._commit()
        version = latest.version + 1 if version is None else version
        if version < latest.version:
            raise ValueError(
                f"{self.path} is at version {latest.version}; cannot write {version}."
            )
        previous = self._commit(version) if version == latest.version else latest
        return replace(
            latest, version=version, live=previous.live, sizes=previous.sizes
        )

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}.json"

    def _commit(self, before: int | None = None) -> _Commit:
        """Load the latest commit, optionally restricted to versions less than ``before``."""
        for number in reversed(
            range(files.count_numbered_files(self.spark, self._commit_file))
        ):
            commit = _Commit(
                **json.loads(
                    files.read_first_line(self.spark, self._commit_file(number))
                )
            )
            if before is None or commit.version < before:
                return replace(
                    commit, live={int(part): w for part, w in commit.live.items()}
                )
        default_buckets = math.isqrt(2 * get_shuffle_partitions(self.spark))
        return _Commit(
            int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets))),
            int(self.spark.conf.get(MONTHS_SETTING, str(MONTHS_PER_PARTITION))),
        )
