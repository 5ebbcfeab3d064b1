"""Correlate every series with a target series. Both operators take the output of ``compute_daily_returns``."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.sql import aggregate, assign
from quotemill.kernels.trailing import frame_moments
from quotemill.operators.by_series import map_series
from quotemill.operators.matrices import CORRELATION_EXPR
from quotemill.timeline import DAILY


def _broadcast_target_returns(returns: DataFrame, target: str) -> DataFrame:
    """Broadcast the target's non-null returns. They are small: at most one row per calendar day."""
    target_returns = returns.filter(F.col("series") == target).filter(
        "log_return IS NOT NULL"
    )
    return F.broadcast(
        target_returns.selectExpr(
            "quote_date AS target_date", "log_return AS target_return"
        )
    )


def compute_rolling_correlation(
    returns: DataFrame, target: str, window: int = 50, min_shared: int = 20
) -> DataFrame:
    """Compute correlation and beta against the target over a trailing window of ``window`` rows."""
    joined = returns.join(
        _broadcast_target_returns(returns, target),
        F.expr("quote_date = target_date"),
        "left",
    )

    def kernel(values: np.ndarray, not_null: np.ndarray):
        shared_mask = np.tile(not_null.all(axis=0), (3, 1))
        count, _, covariances = frame_moments(
            values[[0, 1, 0]], shared_mask, window, partners=[0, 1, 1]
        )
        return (count[0], count[0] >= 0), *(
            (moment, count[0] >= 2) for moment in covariances
        )

    input_cols = ["log_return", "target_return"]
    output_cols = ["shared_days", "squares_a", "squares_b", "products"]
    moments = map_series(
        joined.drop("target_date"), DAILY, input_cols, output_cols, kernel
    )
    is_valid = f"shared_days >= {min_shared} AND squares_a > 0 AND squares_b > 0"
    return moments.selectExpr(
        "series",
        "quote_date",
        "bigint(shared_days) AS shared_days",
        f"if({is_valid}, {CORRELATION_EXPR}, NULL) AS correlation",
        f"if({is_valid}, products / squares_b, NULL) AS beta",
    )


def compute_lead_lag_correlation(
    returns: DataFrame, target: str, max_lag: int = 5
) -> DataFrame:
    """Correlate each series with the target ``lag_days`` later. A peak at a positive lag means the series leads."""
    lagged = assign(returns, {"lag_days": f"explode(sequence({-max_lag}, {max_lag}))"})
    join_condition = F.expr("date_add(quote_date, lag_days) = target_date")
    joined = lagged.join(
        _broadcast_target_returns(returns, target), join_condition, "left"
    ).selectExpr(
        "series",
        "lag_days",
        "nvl2(target_return, log_return, NULL) AS a",
        "nvl2(log_return, target_return, NULL) AS b",
    )
    moments = aggregate(
        joined,
        ["series", "lag_days"],
        {"shared_days": "count(a)", "products": "regr_sxy(a, b)"}
        | {
            f"squares_{x}": f"if(min({x}) < max({x}), var_pop({x}) * count(a), 0)"
            for x in "ab"
        },
    )
    return moments.selectExpr(
        "series", "lag_days", "shared_days", f"{CORRELATION_EXPR} AS correlation"
    )
