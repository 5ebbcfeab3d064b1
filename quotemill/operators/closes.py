"""As-of lookup of daily closes for intraday quotes."""

from pyspark.sql import DataFrame

from quotemill.functions import ieee
from quotemill.functions.sql import assign
from quotemill.operators.joins import join_with_salting
from quotemill.timeline import DAILY, Timeline


def add_prior_close(quotes: DataFrame, panel: DataFrame) -> DataFrame:
    """Add close_date, prior_close and percent_return, based on the last close before each quote's date.

    The as-of lookup runs once per series and day, so its size is bounded by the number of days. The result
    is equi-joined back to the quotes, which avoids sorting a high-volume series in full.
    """
    dated = assign(quotes, {"quote_date": "date(quoted_at)"})
    lookup_keys = (
        dated.select(*DAILY.columns).distinct().selectExpr("*", "double(NULL) AS close")
    )
    closes = panel.filter("price IS NOT NULL").selectExpr(
        *DAILY.columns, "price AS close"
    )
    # Nulls sort first, so each lookup row precedes the close for the same day.
    window = Timeline(order=("quote_date", "close")).over()
    prior_closes = lookup_keys.unionByName(closes).selectExpr(
        "*",
        f"lag(nvl2(close, quote_date, NULL)) IGNORE NULLS {window} AS close_date",
        f"lag(close) IGNORE NULLS {window} AS prior_close",
    )
    joined = join_with_salting(
        dated,
        prior_closes.filter("close IS NULL").drop("close"),
        DAILY.columns,
        ["quote_id"],
    )
    return_expr = f"{ieee.divide('price', 'prior_close')} - 1 AS percent_return"
    return joined.selectExpr(*quotes.columns, "close_date", "prior_close", return_expr)
