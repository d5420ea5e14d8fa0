"""Test that AUC intervals distinguish predictive skill from chance. All market data is synthetic."""

import numpy as np
import pandas as pd
import pyarrow as pa

from emberline.operators.events import Barrier
from emberline.plans.evaluation import auc_intervals
from emberline.plans.features import TacticalSpec
from emberline.series import MASTER_SERIES

SPEC = TacticalSpec(barrier=Barrier(horizon=21, threshold=0.03), n_folds=3)
N_DAYS, N_WALKS, N_PLANTED = 500, 150, 5


def market(number: int) -> pd.DataFrame:
    """Generate independent random walks. For ``number >= N_WALKS``, VIX predicts the forward return."""
    log_returns = np.random.default_rng(number).normal(
        0, 0.01, (N_DAYS, len(MASTER_SERIES))
    )
    daily_pdf = pd.DataFrame(
        100 * np.exp(log_returns.cumsum(axis=0)), columns=MASTER_SERIES
    )
    if number >= N_WALKS:
        daily_pdf["vix"] = (
            daily_pdf.sp500.rolling(21).mean().shift(-21) / daily_pdf.sp500
        ).fillna(1)
    dates = pd.bdate_range("2020-01-01", periods=N_DAYS).date
    return daily_pdf.assign(row_id=0, market_id=number, obs_date=dates)


def test_auc_intervals_limit_false_positives_and_detect_injected_signal(spark):
    daily_pdf = pd.concat(map(market, range(N_WALKS + N_PLANTED)), ignore_index=True)
    intervals = (
        auc_intervals(spark.createDataFrame(pa.table(daily_pdf)), spec=SPEC)
        .toArrow()
        .to_pandas()
    )
    random_walks = intervals[intervals.market_id < N_WALKS]
    with_signal = intervals[intervals.market_id >= N_WALKS]
    assert (random_walks.verdict != "too_short").sum() >= 1.95 * N_WALKS
    assert (random_walks.verdict == "skill").mean() <= 0.05
    assert (random_walks.verdict == "inconclusive").mean() >= 0.9
    assert 0.8 < random_walks.std_error.mean() / random_walks.mean_auc.std() < 1.2
    assert list(with_signal.verdict) == ["skill"] * 2 * N_PLANTED
