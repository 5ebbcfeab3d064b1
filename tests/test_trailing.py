"""Tests for rolling window statistics, EWMAs and returns, checked against exact arithmetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.kernels.trailing import frame_moments, weighted_mean
from quotemill.operators import trailing
from quotemill.operators.returns import add_returns
from quotemill.operators.trailing import add_trailing_features
from quotemill.settings import Ewma, MovingAverage, RollingStd, RollingVar
from quotemill.timeline import INTRADAY
from tests import brute_force
from tests.support import INF, NAN, assert_close, collect_columns, make_daily_df

VALUE_STRATEGY = st.one_of(
    st.integers(1, 10**6).map(lambda cents: cents / 100),
    st.integers(0, 9).map(lambda tenths: 1e9 + tenths / 10),
    st.sampled_from([None, None, None, 0.1, 0.1, 0.0, NAN, INF, -INF]),
)
SERIES = st.lists(VALUE_STRATEGY, min_size=1, max_size=40)
EWMA_STRATEGY = st.builds(
    Ewma,
    alpha=st.sampled_from([0.001, 0.1, 0.5, 0.99, 1.0]),
    adjust=st.booleans(),
    ignore_nulls=st.booleans(),
)
EDGE_CASE_VALUES = [
    None,
    0.1,
    0.1,
    0.1,
    1e12,
    None,
    1e9 + 0.1,
    1e9 + 0.2,
    1e9,
    NAN,
    1,
    2,
    3,
    INF,
    4,
    -INF,
    None,
    None,
    None,
    5,
]


def to_values_and_mask(values):
    return np.array([values], dtype=float), np.array(
        [[value is not None for value in values]]
    )


def mask_expected_nulls(actual, expected):
    return [
        None if expected_value is None else value
        for value, expected_value in zip(actual, expected)
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(SERIES, st.integers(1, 45))
def test_frame_moments_match_brute_force(values, window):
    with np.errstate(all="ignore"):
        _, mean, variance = frame_moments(*to_values_and_mask(values), window)
    for stat, actual in (("mean", mean[0]), ("var", variance[0])):
        expected = brute_force.frame_statistic(values, stat, window)
        assert_close(
            mask_expected_nulls(actual, expected), expected, rtol=1e-12, atol=0
        )


@settings(deadline=None, max_examples=300, database=None)
@given(SERIES, EWMA_STRATEGY)
def test_weighted_mean_matches_ewma_recurrence(values, ewma):
    with np.errstate(all="ignore"):
        actual = weighted_mean(*to_values_and_mask(values), ewma)[0]
    expected = brute_force.ewma(values, ewma)
    assert_close(mask_expected_nulls(actual, expected), expected, rtol=1e-12, atol=0)


@pytest.mark.parametrize("budget", [0, 1000], ids=["running sums", "window functions"])
def test_running_sums_and_window_functions_match_brute_force(
    spark, monkeypatch, budget
):
    monkeypatch.setattr(trailing, "WINDOW_ROW_BUDGET", budget)
    measures = [
        MovingAverage(3),
        MovingAverage(4, 3),
        RollingStd(3),
        RollingVar(1),
        RollingVar(50, 4),
    ]
    result = collect_columns(
        add_trailing_features(
            make_daily_df(spark, "Vol.", a=EDGE_CASE_VALUES, b=[7]), measures
        )
    )
    for measure in measures:
        expected = brute_force.compute_measure(
            EDGE_CASE_VALUES, measure
        ) + brute_force.compute_measure([7], measure)
        assert_close(result[f"Vol._{measure.suffix}"], expected, rtol=1e-6, atol=0)
    assert result["Vol._ma_3d"][1:4] == [0.1] * 3


def test_ewma_options(spark):
    expected_by_options = {
        (True, False): [15.333333, 10.64],
        (True, True): [14, 10.571429],
        (False, False): [14.8, 11.4],
        (False, True): [13, 10.5],
    }
    features = {
        str(key): ("x", Ewma(0.5, adjust=key[0], ignore_nulls=key[1]))
        for key in expected_by_options
    }
    result = collect_columns(
        trailing.add_named_trailing_features(
            make_daily_df(spark, a=[None, 10, None, None, 16, 8, None]), features
        )
    )
    for key, expected in expected_by_options.items():
        assert_close(
            result[str(key)], [None, 10, None, None, *expected, None], rtol=1e-7
        )


def test_ewma_preserves_constants_and_propagates_infinity(spark):
    result = collect_columns(
        add_trailing_features(
            make_daily_df(spark, a=[0.1] * 3000, b=[INF] + [1] * 2999),
            [Ewma(alpha=0.7)],
        )
    )
    assert result["x_ewma_alpha_0_7"] == [0.1] * 3000 + [INF] * 3000


def test_returns_handle_zero_and_negative_values(spark):
    result = collect_columns(
        add_returns(
            make_daily_df(spark, a=[100, 110, 0, 0, 5, -5, None, 4, -0.0, 1]),
            ["log", "percent"],
        )
    )
    assert list(result)[3:] == [
        "x_percent_return",
        "x_log_return",
        "x_percent_return_log_return",
    ]
    assert_close(
        result["x_percent_return"], [None, 0.1, -1, NAN, INF, -2, None, None, -1, -INF]
    )
    assert_close(
        result["x_log_return"],
        [None, np.log(1.1), -INF, NAN, INF, NAN, None, None, -INF, INF],
    )
    with pytest.raises(ValueError):
        add_returns(make_daily_df(spark, a=[1]), [])


def test_trailing_features_reject_unbounded_series(spark):
    quotes = spark.createDataFrame(
        [], "series STRING, quoted_at TIMESTAMP_NTZ, quote_id BIGINT, price DOUBLE"
    )
    with pytest.raises(ValueError, match="long_series"):
        add_trailing_features(quotes, [MovingAverage(3)], timeline=INTRADAY)
