"""Tests for point-in-time features, which are computed only for the last day of a history."""

from datetime import datetime

import numpy as np
import pytest

from quotemill.kernels import trailing
from quotemill.operators.point_in_time import compute_features_as_of
from quotemill.settings import Ewma, MovingAverage, rolling_stats
from tests.support import INF, NAN, make_daily_df, day

MEASURES = [
    Ewma(0.1),
    Ewma(1.0),
    Ewma(span=5, adjust=False),
    MovingAverage(20, min_samples=15),
    *rolling_stats(50),
]


@pytest.mark.parametrize("measure", MEASURES)
def test_last_measure_matches_final_value_of_full_history(measure):
    rng = np.random.default_rng(0)
    values = 1e6 + rng.normal(size=(12, 300))
    present = rng.random((12, 300)) < 0.8
    values[0], values[1, 5], values[2, -3], values[3, -9:-7], values[4, -2] = (
        0.1,
        INF,
        NAN,
        (INF, -INF),
        -INF,
    )
    present[:5], present[5], present[6, :-1] = True, False, False
    values[~present] = NAN
    with np.errstate(all="ignore"):
        expected, expected_valid = (
            array[:, -1]
            for array in trailing.make_measure_evaluator(values, present)(measure)
        )
        actual, actual_valid = trailing.compute_last_measure(values, present, measure)
    assert list(actual_valid) == list(expected_valid) and actual[0] == expected[0]
    np.testing.assert_allclose(actual[actual_valid], expected[actual_valid], rtol=1e-12)


def test_last_moving_average_matches_full_history_exactly():
    values = np.random.default_rng(1).uniform(1, 99, (50, 200)).round(2)
    measure = MovingAverage(200)
    with np.errstate(all="ignore"):
        expected, _ = trailing.make_measure_evaluator(values, values > 0)(measure)
    assert list(trailing.compute_last_measure(values, values > 0, measure)[0]) == list(
        expected[:, -1]
    )


def test_features_are_not_computed_for_days_before_update(spark, monkeypatch):
    for name in ("weighted_mean", "frame_moments"):
        monkeypatch.delattr(trailing, name)
    update = ("a", day(1), datetime(2024, 1, 3), 1, 5.0)
    updates = spark.createDataFrame(
        [update], ["series", "quote_date", "received_at", "update_id", "price"]
    )
    (row,) = compute_features_as_of(
        make_daily_df(spark, "price", a=[2, 3]), updates
    ).collect()
    assert (row.field_value, row.was_null, row.ma_20d, row.log_return) == (5, 1, 4, 0)
