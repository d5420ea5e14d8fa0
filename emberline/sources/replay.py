"""Replay archived rows into a landing folder, unchanged, to backfill or rerun a job."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline import files
from emberline.functions.text import sql_literal
from emberline.operators.relational import with_columns
from emberline.runtime import run_concurrently, new_scratch_path, ensure_min_parallelism
from emberline.series import SIDE_SOURCES
from emberline.sources.archive import read_table
from emberline.sources.landing import write_landed_files

# Sort columns that define each table's arrival order.
ARRIVAL_ORDER = {
    "observations": ("received_at", "obs_id"),
    "api_payloads": ("fetched_at", "payload_id"),
    "workbook_files": ("modified_at", "file_id"),
    "daily_panel": ("row_id",),
    "monthly_panel": ("row_id",),
}


def prepare_scratch_folders(
    spark: SparkSession,
    data_dir: str,
    *writers: Callable[[SparkSession, str, str], None],
) -> tuple[str, str]:
    """Run ``writers`` to fill a new landing folder; return its path and a sibling output path."""
    scratch_dir = new_scratch_path(spark, "replay")
    landing = f"{scratch_dir}/landing"
    run_concurrently(
        spark, *(partial(writer, spark, data_dir, landing) for writer in writers)
    )
    return landing, f"{scratch_dir}/output"


def land_payloads(spark: SparkSession, data_dir: str, landing: str) -> None:
    """Write the archived responses as JSON Lines to ``<landing>/payloads``."""
    ensure_min_parallelism(read_table(spark, data_dir, "api_payloads")).write.option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(f"{landing}/payloads")


def land_pages(spark: SparkSession, data_dir: str, landing: str) -> None:
    """Write each archived page as an HTML file to ``<landing>/pages``."""
    pages = read_table(spark, data_dir, "source_pages")
    write_landed_files(
        _as_source_deliveries(pages, "page_id", "fetched_at", "html", ".html"),
        f"{landing}/pages",
    )


def land_corrections(spark: SparkSession, data_dir: str, landing: str) -> None:
    """Write each archived correction as a CSV file to ``<landing>/corrections``."""
    csv_files = read_table(spark, data_dir, "csv_files")
    deliveries = _as_source_deliveries(
        csv_files, "csv_id", "landed_at", "csv_text", ".csv"
    )
    write_landed_files(deliveries, f"{landing}/corrections")


def land_workbooks(spark: SparkSession, data_dir: str, landing: str) -> None:
    """Write archived uploads to ``<landing>/workbooks`` and cell grids to ``<landing>/grids``."""
    uploads = read_table(spark, data_dir, "workbook_files").selectExpr(
        "string(market_id) AS folder",
        "file_path AS name",
        "file_id AS delivery_id",
        "modified_at AS delivered_at",
        "content",
    )
    run_concurrently(
        spark,
        lambda: write_landed_files(uploads, f"{landing}/workbooks"),
        lambda: read_table(spark, data_dir, "sheet_cells").write.parquet(
            f"{landing}/grids"
        ),
    )


def land_master(
    spark: SparkSession, data_dir: str, landing: str, frequency: str
) -> None:
    """Export the raw 'daily' or 'monthly' panel as ``<landing>/<frequency>_master.csv``."""
    panel = ensure_min_parallelism(read_table(spark, data_dir, f"{frequency}_panel"))
    panel.write.csv(f"{landing}/{frequency}_master.csv", header=True)


def land_side_series(spark: SparkSession, data_dir: str, landing: str) -> None:
    """Export each side source's raw rows as ``<landing>/<source_name>.csv``."""
    side_series = read_table(spark, data_dir, "side_series")

    def export_source(source: str) -> None:
        df = side_series.filter(f"source_name = {sql_literal(source)}")
        df = df.selectExpr("row_id", "market_id", "obs_date", f"obs_value AS {source}")
        df.write.csv(f"{landing}/{source}.csv", header=True)

    run_concurrently(
        spark, *(partial(export_source, source) for source in SIDE_SOURCES)
    )


def land_in_arrival_order(
    spark: SparkSession, data_dir: str, table: str, folder: str, n_deliveries: int = 3
) -> list[list[str]]:
    """Write a table as Parquet files, range-partitioned by arrival order.

    Returns the file paths, earliest first, grouped into at most ``n_deliveries`` deliveries.
    """
    df = read_table(spark, data_dir, table)
    n_tasks = max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    n_files = n_deliveries * math.ceil(n_tasks / n_deliveries)
    # Use scan position as a tiebreaker so that many duplicates of one message can span files.
    indexed_df = with_columns(df, _place="monotonically_increasing_id()")
    repartitioned_df = indexed_df.repartitionByRange(
        n_files, *ARRIVAL_ORDER[table], "_place"
    )
    repartitioned_df.drop("_place").write.parquet(folder)
    paths = files.glob(spark, folder, "*.parquet")
    batch_size = math.ceil(len(paths) / n_deliveries)
    return [
        paths[start : start + batch_size] for start in range(0, len(paths), batch_size)
    ]


def _as_source_deliveries(
    df: DataFrame, id_column: str, time: str, text_column: str, extension: str
) -> DataFrame:
    return df.selectExpr(
        "source_name AS folder",
        f"concat(market_id, {sql_literal(extension)}) AS name",
        f"{id_column} AS delivery_id",
        f"{time} AS delivered_at",
        f"binary({text_column}) AS content",
    )
