"""Percent and log returns between consecutive rows of a series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions import ieee
from quotemill.functions.sql import assign, quote
from quotemill.operators.columns import base_columns
from quotemill.operators.gaps import fill_gaps
from quotemill.settings import require_return_kinds
from quotemill.timeline import DAILY, Timeline


def add_percent_returns(
    df: DataFrame, columns: Sequence[str] | None = None, timeline: Timeline = DAILY
) -> DataFrame:
    """Add ``{column}_percent_return``, computed as ``value / previous_value - 1``."""
    timeline.require_bounded(df)
    columns = base_columns(df, timeline) if columns is None else columns
    value_exprs = {
        f"{column}_percent_return": f"double({quote(column)})" for column in columns
    }
    lagged_df = assign(
        df,
        {name: f"lag({expr}) {timeline.over()}" for name, expr in value_exprs.items()},
    )
    return assign(
        lagged_df,
        {
            name: f"{ieee.divide(expr, quote(name))} - 1"
            for name, expr in value_exprs.items()
        },
    )


def add_log_returns(
    df: DataFrame, columns: Sequence[str] | None = None, timeline: Timeline = DAILY
) -> DataFrame:
    """Add ``{column}_log_return``, computed as ``ln(value) - ln(previous_value)``."""
    timeline.require_bounded(df)
    columns = base_columns(df, timeline) if columns is None else columns
    log_exprs = {f"{column}_log_return": ieee.ln(quote(column)) for column in columns}
    diff_exprs = {
        name: f"{quote(name)} - lag({quote(name)}) {timeline.over()}"
        for name in log_exprs
    }
    return assign(assign(df, log_exprs), diff_exprs)


def add_returns(
    df: DataFrame,
    kinds: Sequence[str],
    columns: Sequence[str] | None = None,
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Add percent returns, log returns or both.

    Percent returns are always computed first and count as base columns, so requesting both also adds
    ``{column}_percent_return_log_return``. Call ``add_percent_returns`` and ``add_log_returns`` directly to avoid this.
    """
    require_return_kinds(kinds)
    if not kinds:
        raise ValueError("name at least one kind of return")
    columns = base_columns(df, timeline) if columns is None else list(columns)
    if "percent" in kinds:
        df = add_percent_returns(df, columns, timeline)
        columns = [*columns, *(f"{column}_percent_return" for column in columns)]
    return add_log_returns(df, columns, timeline) if "log" in kinds else df


def compute_daily_returns(panel: DataFrame) -> DataFrame:
    """Compute ``log_return`` of the forward-filled price for every panel row. Non-finite returns become null."""
    prices_df = fill_gaps(panel.select("series", "quote_date", "price"), "ffill")
    return add_log_returns(prices_df, ["price"]).selectExpr(
        "series",
        "quote_date",
        f"{ieee.finite_or_null('price_log_return')} AS log_return",
    )


def compute_quote_returns(panel: DataFrame) -> DataFrame:
    """Compute log returns between consecutive finite, positive prices, regardless of date gaps.

    Output columns: series, quote_date, price, previous_date, previous_price and log_return.
    """
    quotes_df = DAILY.spread(panel.filter(f"price > 0 AND {ieee.is_finite('price')}"))
    lagged_df = quotes_df.selectExpr(
        "series",
        "quote_date",
        "price",
        f"lag(quote_date) {DAILY.over()} AS previous_date",
        f"lag(price) {DAILY.over()} AS previous_price",
    )
    return lagged_df.filter("previous_price IS NOT NULL").selectExpr(
        "*", "ln(price) - ln(previous_price) AS log_return"
    )
