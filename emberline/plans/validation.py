"""Data quality checks on the raw rows of the stored master tables."""

from pyspark.sql import DataFrame

from emberline.functions.arithmetic import count_present, finite_or_null
from emberline.functions.windows import SeriesWindow
from emberline.operators.relational import aggregate, with_columns
from emberline.operators.splitting import MAX, split_by_length
from emberline.series import MASTER_SERIES

FAULT_COLUMNS = (
    "n_undated",
    "n_repeated",
    "n_conflicting",
    "n_non_finite",
    "n_out_of_order",
    "n_off_month_end",
)


def validate_panels(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Count violations of each check and find the longest date gap, per panel and market."""
    keys = ("panel_name", "market_id")
    combined = with_columns(daily, panel_name="'daily'").unionByName(
        with_columns(monthly, panel_name="'monthly'")
    )

    # Duplicate dates make the raw row count unbounded, so check the write order in blocks.
    blocks = split_by_length(combined, SeriesWindow(keys, "row_id")).split()
    distinct_rows = aggregate(
        blocks.with_running(MAX, furthest="obs_date").rows(),
        [*keys, "obs_date", *MASTER_SERIES],
        n="count(*)",
        late="count_if(obs_date < furthest)",
    )
    n_finite = count_present([finite_or_null(name) for name in MASTER_SERIES])
    per_date = aggregate(
        distinct_rows,
        [*keys, "obs_date"],
        n="sum(n)",
        conflicts="obs_date IS NOT NULL AND count(*) > 1",
        non_finite=f"sum(n * ({count_present(MASTER_SERIES)} - {n_finite}))",
        late="sum(late)",
    )
    gap = f"datediff(obs_date, {SeriesWindow(keys, 'obs_date').lag('obs_date')})"
    counts = aggregate(
        with_columns(per_date, gap=gap),
        keys,
        n_rows="sum(n)",
        n_undated="sum(if(obs_date IS NULL, n, 0))",
        n_repeated="sum(if(obs_date IS NULL, 0, n - 1))",
        n_conflicting="count_if(conflicts)",
        n_non_finite="sum(non_finite)",
        n_out_of_order="sum(late)",
        n_off_month_end="sum(if(panel_name = 'monthly' AND obs_date != last_day(obs_date), n, 0))",
        max_gap_days="max(gap)",
    )
    return with_columns(
        counts, is_valid=" AND ".join(f"{column} = 0" for column in FAULT_COLUMNS)
    )
