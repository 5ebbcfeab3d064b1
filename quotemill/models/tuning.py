"""Per-series tuning of the EWMA smoothing factor by one-step-ahead forecast error."""

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions.sql import assign
from quotemill.kernels.trailing import solve_linear_recurrence
from quotemill.operators.by_series import summarise_series
from quotemill.operators.returns import compute_quote_returns
from quotemill.timeline import DAILY


def tune_alpha(
    panel: DataFrame, min_returns: int = 50, candidates: int = 100
) -> DataFrame:
    """Find, for each series, the alpha whose EWMA of absolute returns best predicts the next absolute return.

    Runs a grid search over ``candidates`` evenly spaced values in (0, 1], in a single pass over the series.
    """
    alphas = np.arange(1, candidates + 1) / candidates

    def grid_search(values: np.ndarray, not_null: np.ndarray):
        abs_returns = np.abs(values[0])
        decay = 1 - alphas[:, None]
        if len(abs_returns) < max(min_returns, 2):
            return len(abs_returns), None, None
        weights = (
            -np.expm1(np.log(decay) * np.arange(1, len(abs_returns))) / alphas[:, None]
        )
        mse = (
            (
                solve_linear_recurrence(decay, abs_returns[:-1]) / weights
                - abs_returns[1:]
            )
            ** 2
        ).mean(axis=1)
        return len(abs_returns), alphas[mse.argmin()], mse.min()

    outputs = ["return_count", "alpha", "mean_squared_error"]
    tuned = summarise_series(
        compute_quote_returns(panel), DAILY, ["log_return"], outputs, grid_search
    )
    return assign(
        tuned.filter("alpha IS NOT NULL"), {"return_count": "bigint(return_count)"}
    )
