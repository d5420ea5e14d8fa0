"""Helpers for building small test inputs and comparing tables."""

import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from emberline.queries import definitions
from emberline.sources.archive import TABLE_SCHEMAS

Table = DataFrame | pa.Table | pd.DataFrame

ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "date": "date32",
    "timestamp_ntz": "timestamp[us]",
}


def get_sample_archive_path(scale: str = "sf0.001") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample archives.")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_archive_table(archive: str, name: str) -> pa.Table:
    return pq.read_table(f"{archive}/{name}.parquet")


def make_arrow_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of archive table ``name``; omitted columns are null."""
    fields = map(str.split, TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        (column, ARROW_TYPES.get(sql_type, sql_type)) for column, sql_type in fields
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession, name: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_archive(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write the given tables as a Parquet archive and return its path. Other tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_reference_sql(archive: str, name: str, **overrides: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB, optionally overriding input tables with queries."""
    connection = duckdb.connect()
    connection.execute("SET enable_progress_bar = false")
    for view in sorted(TABLE_SCHEMAS, key=overrides.__contains__):
        source = f"read_parquet('{archive}/{view}.parquet')"
        query = overrides.get(view, "SELECT * FROM {}").format(source)
        connection.execute(f"CREATE VIEW {view} AS {query}")
    return pa.table(connection.sql(definitions.build_statement(name)))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda r: [(c is not None, c) for c in r]
    )


def to_pandas_df(data: Table) -> pd.DataFrame:
    if isinstance(data, DataFrame):
        data = data.toArrow()
    return data.to_pandas() if isinstance(data, pa.Table) else data


def normalize_column_types(schema: pa.Schema) -> dict[str, str]:
    """Map each column to its type, ignoring width differences between SQL engines."""

    def normalize_type(dtype: pa.DataType) -> str:
        is_integral = pa.types.is_integer(dtype) or (
            pa.types.is_decimal(dtype) and dtype.scale == 0
        )
        return "integer" if is_integral else str(dtype).removeprefix("large_")

    return {field.name: normalize_type(field.type) for field in schema}


def assert_same_rows(actual: Table, expected: Table, tolerance: float = 1e-9) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floating-point values are compared within ``tolerance``, and ``actual`` must not contain NaN.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else pa.table(actual)
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    if isinstance(expected, pa.Table):
        assert normalize_column_types(actual.schema) == normalize_column_types(
            expected.schema
        )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_columns = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns
    left, right = to_pandas_df(actual), to_pandas_df(expected)
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    if left.empty:
        return
    assert list(left.columns) == list(right.columns)
    left, right = (
        df.sort_values(sort_columns, ignore_index=True) for df in (left, right)
    )
    for name in sort_columns:
        assert actual[name].null_count == left[name].isna().sum(), f"NaN in {name}"
        if name in float_columns:
            expected_values = right[name].astype(float)
            matches = np.isclose(
                left[name], expected_values, tolerance, tolerance, equal_nan=True
            )
        else:
            matches = (left[name] == right[name]) | (
                left[name].isna() & right[name].isna()
            )
        mismatch_samples = (df[~matches].head(3).to_string() for df in (left, right))
        assert (
            matches.all()
        ), f"{name} differs in {(~matches).sum()} rows:\n" + "\n".join(mismatch_samples)
