"""Tests for interpolating gaps along a fitted path."""

import numpy as np

from quotemill.kernels.regimes import interpolate_along_path
from quotemill.models.regimes import fill_by_regime
from tests.support import INF, NAN, assert_close, make_daily_df


def test_interpolation_follows_path_and_preserves_edge_gaps_and_observed_values():
    values = np.array([NAN, 1, NAN, INF, 4, NAN, -2, NAN])
    with np.errstate(all="ignore"):
        filled, present = interpolate_along_path(
            values, ~np.isnan(values), np.log([1, 1, 3, 1, 1, 1, 1, 1]), np.arange(8.0)
        )
    assert list(present) == [False, *[True] * 6, False]
    assert_close(filled[present], [1, 3 * 4 ** (1 / 3), INF, 4, 1, -2])


def test_regime_fill_does_not_use_lead_window_function(spark, capsys):
    panel = make_daily_df(spark, "price", a=[1, None, 4])
    fill_by_regime(
        panel, panel.selectExpr("series", "0 AS cluster_no").distinct()
    ).explain()
    assert "lead(" not in capsys.readouterr().out
