"""Scaling test helpers for measuring partition sizes and building synthetic API responses."""

import json
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

START_DATE = date(2020, 1, 1)


def count_rows_per_task(df: DataFrame) -> list[int]:
    partition_ids = df.withColumn("_task", spark_partition_id()).toArrow()["_task"]
    return partition_ids.value_counts().field("counts").to_pylist()


def spy_on_partition_sizes(monkeypatch, target: object, name: str) -> list[int]:
    """Patch a function and return a list recording its first DataFrame argument's partition sizes."""
    original, sizes = getattr(target, name), []

    def spy(*args, **kwargs):
        sizes.extend(
            count_rows_per_task(next(a for a in args if isinstance(a, DataFrame)))
        )
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return sizes


def make_price_payloads(n_markets: int, n_days: int) -> list[tuple]:
    """Build one API response per market, using each day's index as its price."""
    observations = [
        {"date": str(START_DATE + timedelta(n)), "value": str(n)} for n in range(n_days)
    ]
    payload = json.dumps({"observations": observations})
    return [
        (n, n, "SP500", datetime(2021, 1, 1), 200, payload) for n in range(n_markets)
    ]
