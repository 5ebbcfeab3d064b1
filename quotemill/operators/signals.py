"""Market signals: volatility rankings, moving average crossovers and EWMA volatility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions import ieee
from quotemill.functions.sql import assign, quote
from quotemill.operators.gaps import fill_gaps
from quotemill.operators.returns import compute_daily_returns, compute_quote_returns
from quotemill.operators.trailing import (
    add_named_trailing_features,
    add_trailing_features,
)
from quotemill.settings import DEFAULT_EWMAS, Ewma, MovingAverage, RollingStd
from quotemill.timeline import DAILY


def find_most_volatile_series(
    panel: DataFrame, count: int = 10, window: int = 20
) -> DataFrame:
    """Return each day's top ``count`` series by standard deviation over a full window of finite returns.

    Spark keeps only each task's top rows before shuffling by date.
    """
    features = {"volatility": ("log_return", RollingStd(window, window))}
    volatility_df = add_named_trailing_features(
        compute_daily_returns(panel), features
    ).filter("volatility > 0")
    rank_expr = "row_number() OVER (PARTITION BY quote_date ORDER BY round(volatility, 9) DESC, series)"
    return volatility_df.selectExpr(
        "quote_date", f"{rank_expr} AS place", "series", "volatility"
    ).filter(f"place <= {count}")


def find_moving_average_crossovers(
    panel: DataFrame, fast_window: int = 50, slow_window: int = 200
) -> DataFrame:
    """Find the dates on which the fast moving average of the forward-filled price crosses the slow one."""
    prices_df = fill_gaps(panel.select("series", "quote_date", "price"), "ffill")
    averages_df = add_trailing_features(
        prices_df,
        [
            MovingAverage(fast_window, fast_window),
            MovingAverage(slow_window, slow_window),
        ],
    )
    fast_ma = f"price_ma_{fast_window}d"
    slow_ma = f"price_ma_{slow_window}d"
    # Ignore differences within rounding error; otherwise a flat series would produce a crossover every day.
    directions_df = averages_df.filter(
        f"{ieee.is_finite(slow_ma)} AND abs({fast_ma} - {slow_ma}) > 1e-9 * abs({slow_ma})"
    ).selectExpr(
        "series",
        "quote_date",
        f"if({fast_ma} > {slow_ma}, 'up', 'down') AS direction",
        fast_ma,
        slow_ma,
    )
    lagged_df = assign(directions_df, {"earlier": f"lag(direction) {DAILY.over()}"})
    return lagged_df.filter("direction != earlier").drop("earlier")


def compute_ewma_volatility(
    panel: DataFrame, ewmas: Sequence[Ewma] = DEFAULT_EWMAS
) -> DataFrame:
    """Compute volatility as the square root of the EWMA of squared quote-to-quote returns."""
    squared_returns_df = compute_quote_returns(panel).selectExpr(
        "series", "quote_date", "log_return", "log_return * log_return AS square"
    )
    features = {
        ewma.suffix.replace("ewma", "volatility"): ("square", ewma) for ewma in ewmas
    }
    variances_df = add_named_trailing_features(squared_returns_df, features).drop(
        "square"
    )
    return assign(variances_df, {name: f"sqrt({quote(name)})" for name in features})
