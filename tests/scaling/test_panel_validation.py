from pyspark.sql.functions import spark_partition_id

from emberline.plans.validation import validate_panels
from emberline.runtime import ROWS_PER_TASK_SETTING
from emberline.series import MASTER_SERIES
from tests.support import to_pandas_df


def test_many_small_markets_are_validated_across_partitions(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 1000)
    configure("spark.emberline.maxSeriesRows", 1000)
    panel_df = spark.range(4000).selectExpr(
        "id AS row_id",
        "id DIV 10 AS market_id",
        "last_day(add_months(DATE '2020-01-01', int(id % 10))) AS obs_date",
        *(f"1D AS {name}" for name in MASTER_SERIES),
    )
    report = to_pandas_df(
        validate_panels(panel_df, panel_df).withColumn("task", spark_partition_id())
    )
    assert len(report) == 800 and report.is_valid.all() and (report.n_rows == 10).all()
    assert report.groupby("task").n_rows.sum().max() <= 1500
