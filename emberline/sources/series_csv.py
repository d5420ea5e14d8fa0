"""Read cleaned series from CSVs published by this package's loaders or exported by other tools."""

import csv
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline import files
from emberline.functions.text import sql_literal
from emberline.operators.relational import (
    with_columns,
    with_columns_evaluated_once,
    create_local_table,
    union_all,
)
from emberline.runtime import run_concurrently
from emberline.series import SIDE_SOURCES
from emberline.sinks.outputs import get_output_table
from emberline.sources.archive import TABLE_SCHEMAS

DEFAULT_MARKET_ID = 0

_KEY_TYPES = {"row_id": "bigint", "market_id": "bigint", "obs_date": "date"}
_STRICT_CSV_OPTIONS = (
    "map('mode', 'FAILFAST', 'positiveInf', 'inf', 'negativeInf', '-inf')"
)

# The split's byte offset plus the row number within its task (the low 33 bits of the id).
_FILE_POSITION_EXPR = (
    f"_metadata.file_block_start + monotonically_increasing_id() % {2**33}"
)


def scan_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an uncompressed CSV file or folder with a header and one column per series.

    Types are assigned by name, never inferred: ``obs_date`` (or ``date``) is a date, ``market_id``
    and ``row_id`` are integers, and the rest are doubles. If ``row_id`` is missing, later lines in
    a file take precedence. If ``market_id`` is missing, it defaults to ``DEFAULT_MARKET_ID``, and a
    placeholder row with a null date marks the source as present even if the file has no rows.

    The read fails on a truncated line, a type mismatch, or a part file whose header differs from
    the first part's.
    """
    part_files = files.glob(spark, path, "*.csv") or [path]
    header = files.read_first_line(spark, part_files[0])
    columns = [
        "obs_date" if name == "date" else name for name in next(csv.reader([header]))
    ]
    if "obs_date" not in columns:
        raise ValueError(f"{path} has no date column.")
    schema = ", ".join(f"`{name}` {_KEY_TYPES.get(name, 'double')}" for name in columns)
    # Read as text: the CSV source validates only the columns a query uses and accepts open quotes.
    lines = spark.read.text(path).filter(f"value NOT IN ('', {sql_literal(header)})")
    error_expr = f"raise_error({sql_literal(f'{path} has a line with an open quote: ')} || value)"
    checked_line_expr = f"""if(contains(value, '"') AND regexp_count(value, '"') % 2 = 1, {error_expr}, value)"""
    extra_columns = {} if "row_id" in columns else {"row_id": _FILE_POSITION_EXPR}
    parsed_expr = (
        f"from_csv({checked_line_expr}, {sql_literal(schema)}, {_STRICT_CSV_OPTIONS})"
    )
    df = with_columns_evaluated_once(
        with_columns(lines, **extra_columns), fields=parsed_expr
    ).select("fields.*", *extra_columns)
    if "market_id" in columns:
        return df
    placeholder_df = create_local_table(
        spark, [(DEFAULT_MARKET_ID, -1)], "market_id bigint, row_id bigint"
    )
    return union_all(
        [with_columns(df, market_id=f"{DEFAULT_MARKET_ID}L"), placeholder_df]
    )


def scan_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read published output ``name``, falling back to ``<name>.csv``; None if neither exists."""
    table = get_output_table(spark, folder, name)
    if table.exists():
        return with_columns(table.read(), row_id="0L")
    path = f"{folder}/{name}.csv"
    return scan_series_csv(spark, path) if files.exists(spark, path) else None


def scan_master(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a master table via ``scan_optional``, raising ``FileNotFoundError`` if it is missing."""
    master = scan_optional(spark, folder, name)
    if master is None:
        raise FileNotFoundError(f"{folder} holds no {name}.")
    return master


def scan_side_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the side sources in ``folder`` in long format, skipping any that are missing."""

    def scan_source(source: str) -> DataFrame:
        df = scan_optional(spark, folder, source)
        if df is None:
            return create_local_table(spark, [], TABLE_SCHEMAS["side_series"])
        name_expr = f"{sql_literal(source)} AS source_name"
        value_expr = f"{source} AS obs_value"
        return df.selectExpr("row_id", "market_id", name_expr, "obs_date", value_expr)

    # Scan concurrently: each source needs several file system round trips before any task starts.
    return union_all(
        run_concurrently(
            spark, *(partial(scan_source, source) for source in SIDE_SOURCES)
        )
    )
