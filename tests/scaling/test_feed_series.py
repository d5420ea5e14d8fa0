import pytest

from emberline.operators.percentiles import expanding_percentile
from emberline.plans import feed
from emberline.plans.ingest import default_catalog
from emberline.runtime import ROWS_PER_TASK_SETTING
from tests.scaling.support import spy_on_partition_sizes
from tests.support import rows_of


@pytest.fixture
def messages(spark, configure):
    """Return messages for 400 markets over five days, with every price revised once."""
    configure(ROWS_PER_TASK_SETTING, 500)
    configure("spark.emberline.maxSeriesRows", 1000)
    return spark.range(4000).selectExpr(
        "id AS obs_id",
        "id DIV 10 AS market_id",
        "if(id >= 0, 'SP500', 'DGS2') AS series_id",
        "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(int(id % 10 DIV 2)) AS observed_at",
        "double(id) AS obs_value",
        "TIMESTAMP_NTZ '2021-01-01' AS received_at",
    )


def test_many_short_series_are_aligned_across_partitions(spark, messages, monkeypatch):
    sizes = spy_on_partition_sizes(monkeypatch, feed, "align_outer")
    panel_df = feed.daily_panel(messages, default_catalog(spark))
    assert sum(sizes) == 2000 and max(sizes) <= 400
    assert rows_of(panel_df, "market_id", "sp500") == [
        (n // 10, n) for n in range(1, 4000, 2)
    ]


def test_series_partitioned_by_size_are_ranked_without_extra_shuffle(messages, capsys):
    expanding_percentile(
        feed.split_readings_by_length(messages).split(), "obs_value"
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
