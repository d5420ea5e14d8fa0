"""Projection, aggregation and filtering helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.functions.text import sql_literal
from emberline.functions.windows import SeriesWindow
from emberline.runtime import broadcast_if_small, materialize

MAX_BROADCAST_HASHES = 2_000_000
MAX_BITMAP_WORDS = 1 << 19


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame whose size the planner knows and that needs no Python worker."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def column_ddl(df: DataFrame, names: Sequence[str] | None = None) -> str:
    """Return the DDL schema string for the named columns of ``df``, or all columns by default."""
    dtypes = dict(df.dtypes)
    return ", ".join(
        f"{name} {dtypes[name]}" for name in (dtypes if names is None else names)
    )


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the input's columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def with_columns_evaluated_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Like ``with_columns``, for expensive new columns reused by a later filter or projection.

    Predicate pushdown copies a projection's expressions into every pushed filter. Generator output
    acts as an optimization barrier, so these columns are produced by a single-row generator.
    """
    fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute each measure, given as a SQL aggregate expression."""
    agg_exprs = (F.expr(f"{expr} AS {name}") for name, expr in measures.items())
    return df.groupBy(*keys).agg(*agg_exprs)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def explode_cases(
    df: DataFrame,
    keep_cols: Sequence[str],
    label_col: str,
    cases: Mapping[str | int, Mapping[str, str]],
) -> DataFrame:
    """Unpivot to one row per input row and case.

    Each output row has ``keep_cols``, the case name in ``label_col``, and that case's columns.
    """
    value_cols = list(next(iter(cases.values())))
    stack_args = ", ".join(
        ", ".join([sql_literal(case), *(exprs[name] for name in value_cols)])
        for case, exprs in cases.items()
    )
    return df.selectExpr(
        *keep_cols,
        f"stack({len(cases)}, {stack_args}) AS ({', '.join([label_col, *value_cols])})",
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by``.

    Tied rows must be identical. Using an aggregate instead of a window deduplicates before the
    shuffle, so each task emits one row per key regardless of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Flat aggregation buffers let numeric tables use the code-generated hash aggregate.
        latest_df = aggregate(
            df, keys, **{name: f"max_by({name}, {order_by[0]})" for name in value_cols}
        )
        return latest_df.selectExpr(*df.columns)
    latest_expr = (
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)}))"
    )
    # This runs as a sort aggregate, which is fastest with the most granular key first.
    latest_df = aggregate(df, keys[::-1], _winner=latest_expr)
    return latest_df.selectExpr(
        *(c if c in keys else f"_winner.{c}" for c in df.columns)
    )


def approx_key_count_expr(keys: Sequence[str]) -> str:
    """Return a SQL aggregate that estimates the number of distinct ``keys`` to about 10%."""
    return f"approx_count_distinct(xxhash64({', '.join(keys)}), 0.1)"


def filter_by_incoming_keys(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    n_keys: int | None = None,
) -> DataFrame:
    """Return the existing rows whose ``keys``, which may be expressions, match an incoming row.

    The semi join uses 64-bit key hashes, and a Spark job counts them unless ``n_keys`` is given.
    Up to a few million are broadcast to avoid shuffling the existing rows. Larger sets use a
    shuffle join, where adaptive query execution splits skewed partitions.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    if n_keys is None:
        (n_keys,) = incoming_df.selectExpr(approx_key_count_expr(keys)).first()
    hashes_df = incoming_df.selectExpr(f"{key_hash} AS _touched").distinct()
    hashes_df = broadcast_if_small(hashes_df, n_keys, MAX_BROADCAST_HASHES)
    return existing_df.join(hashes_df, F.expr(f"{key_hash} = _touched"), "left_semi")


def mark_candidates(
    df: DataFrame,
    lookup_df: DataFrame,
    key_hash: str,
    n_keys: int | None = None,
    /,
    **bounds: str,
) -> DataFrame:
    """Add ``_is_candidate``, which flags rows whose 64-bit ``key_hash`` may be in ``lookup_df``.

    The lookup hashes are broadcast as a bounded-size bitmap, so non-matching rows can be pruned
    before a shuffle. Like a Bloom filter, it has occasional false positives but no false negatives.
    Pass ``n_keys``, if known, to keep the bitmap small. ``bounds`` adds aggregates computed over a
    superset of the lookup rows that match the row's key.
    """
    n_words = (
        MAX_BITMAP_WORDS if n_keys is None else min(n_keys // 2 + 1, MAX_BITMAP_WORDS)
    )
    word_idx = f"pmod(shiftright({key_hash}, 6), {n_words})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap_df = aggregate(
        with_columns(lookup_df, _word=word_idx),
        ["_word"],
        _bits=f"bit_or({bit_mask})",
        **bounds,
    )
    joined_df = with_columns(df, _word=word_idx).join(
        broadcast(materialize(bitmap_df)), "_word", "left"
    )
    return with_columns(
        joined_df, _is_candidate=f"coalesce(_bits & {bit_mask}, 0) != 0"
    ).drop("_word", "_bits")


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per ``keys`` by the SQL sort keys ``order_by``, numbered from 1.

    Spark applies the limit in every task before the shuffle, so a group may be of any size.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return with_columns(df, **{place: row_number_expr}).where(f"{place} <= {n}")


def tail(df: DataFrame, window: SeriesWindow, n: int) -> DataFrame:
    """Return the latest ``n`` rows of each series, with ``recency`` 1 for the most recent."""
    return top_rows(df, window.keys, [f"{window.time} DESC"], n, place="recency")


def get_boundary_rows(
    df: DataFrame, window: SeriesWindow, required: Sequence[str] = (), last: bool = True
) -> DataFrame:
    """Return each series' latest (or earliest) row with no nulls in the ``required`` columns."""
    fields = ", ".join(name for name in df.columns if name not in window.keys)
    boundary_expr = f"{'max_by' if last else 'min_by'}(struct({fields}), {window.time})"
    complete_df = df.dropna(subset=[window.time, *required])
    return aggregate(complete_df, window.keys, _edge=boundary_expr).selectExpr(
        *window.keys, "_edge.*"
    )
