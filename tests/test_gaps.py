import numpy as np
import pytest

from quotemill.operators.gaps import (
    drop_incomplete_days,
    drop_incomplete_rows,
    fill_gaps,
    flag_nulls,
)
from quotemill.operators.panel_checks import cross_validate_curve_fills
from quotemill.settings import PLACEHOLDER_FILLS, Curve
from tests import brute_force
from tests.support import INF, NAN, assert_close, collect_columns, make_daily_df, day

PRICES_WITH_GAPS = [None, 10, None, None, 16, 8, None]


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("ffill", [None, 10, 10, 10, 16, 8, 8]),
        ("bfill", [10, 10, 16, 16, 16, 8, None]),
        ("linear", [None, 10, 12, 14, 16, 8, None]),
        ("None", PRICES_WITH_GAPS),
    ],
)
def test_fills_preserve_null_flags_and_are_idempotent(spark, method, expected):
    filled_df = fill_gaps(
        flag_nulls(make_daily_df(spark, "Vol.", a=PRICES_WITH_GAPS, b=[None])), method
    )
    assert filled_df.dtypes[-1] == ("Vol._was_null", "tinyint")
    assert collect_columns(filled_df)["Vol."] == [*expected, None]
    assert collect_columns(filled_df)["Vol._was_null"] == [1, 0, 1, 1, 0, 0, 1, 1]
    assert collect_columns(fill_gaps(filled_df, method)) == collect_columns(filled_df)


@pytest.mark.parametrize("method", PLACEHOLDER_FILLS)
def test_placeholder_methods_warn_and_fill_nothing(spark, method):
    with pytest.warns(UserWarning, match="fills nothing"):
        assert (
            collect_columns(
                fill_gaps(make_daily_df(spark, a=PRICES_WITH_GAPS), method)
            )["x"]
            == PRICES_WITH_GAPS
        )


def test_nan_is_not_treated_as_null(spark):
    df = make_daily_df(spark, a=[1, NAN, None, 2])
    assert_close(collect_columns(fill_gaps(df, "ffill"))["x"], [1, NAN, NAN, 2])
    assert_close(collect_columns(drop_incomplete_rows(df))["x"], [1, NAN, 2])


def test_gap_in_one_series_drops_day_from_all_series(spark):
    panel = make_daily_df(spark, a=[1, None, 3, 4], b=[1, 2, NAN], never_quoted=[None])
    result = collect_columns(drop_incomplete_days(panel))
    assert result["quote_date"] == [day(0), day(2), day(0), day(2), day(0)]


@pytest.mark.parametrize("curve", Curve)
def test_curve_fills_outperform_linear_fill_on_smooth_series(spark, curve):
    actual = 100 + 10 * np.sin(np.arange(203) / 6)
    masked_df = make_daily_df(
        spark, a=[None if row % 7 == 3 else value for row, value in enumerate(actual)]
    )
    errors = [
        np.abs(collect_columns(fill_gaps(masked_df, method))["x"] - actual).mean()
        for method in (curve, "linear")
    ]
    assert errors[0] < 0.5 * errors[1]


@pytest.mark.parametrize("curve", Curve)
def test_curve_fills_handle_sparse_and_non_finite_values(spark, curve):
    panel = make_daily_df(
        spark,
        a=[None, 1, None, NAN, None, 5, None, INF],
        b=[None, 2, None],
        c=[None],
        d=[3, None, 3, 3],
    )
    expected = (
        [None, 1, 2, NAN, 4, 5, None, INF] + [None, 2, None] + [None] + [3, 3, 3, 3]
    )
    assert_close(collect_columns(fill_gaps(panel, curve))["x"], expected)


def test_cross_validation_holds_out_each_interior_price_once(spark):
    prices = [3, 1, None, 4, 1, NAN, 5, 9, 2, None, None, 6, 5]
    observed_idx = np.flatnonzero(np.isfinite(np.array(prices, dtype=float)))
    values = np.array(prices, dtype=float)
    linear_errors = []
    spline_errors = []
    for fold in range(3):
        train_idx = np.setdiff1d(observed_idx, observed_idx[fold::3])
        holdout_idx = np.array(
            [row for row in observed_idx[fold::3] if train_idx[0] < row < train_idx[-1]]
        )
        linear_errors.extend(
            np.interp(holdout_idx, train_idx, values[train_idx]) - values[holdout_idx]
        )
        spline_errors.extend(
            brute_force.natural_spline(train_idx, values[train_idx], holdout_idx)
            - values[holdout_idx]
        )
    report = collect_columns(
        cross_validate_curve_fills(
            make_daily_df(spark, "price", a=prices, b=[1, None]), folds=3
        ),
        ["series"],
    )
    assert report["tested"] == [len(observed_idx) - 2, 0]
    assert_close(report["linear_error"], [np.abs(linear_errors).mean(), None])
    assert_close(report["cubic_spline_error"], [np.abs(spline_errors).mean(), None])
