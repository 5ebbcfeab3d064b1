"""Approximate aggregations using fixed-size, mergeable sketches that are partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.sql import aggregate, assign
from quotemill.operators.cleaning import parse_dates
from quotemill.operators.returns import compute_quote_returns

# 2**14 HyperLogLog registers give distinct counts with a standard error below 1%.
REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def estimate_monthly_overlap(lines: DataFrame) -> DataFrame:
    """Return each month's exact export line count and approximate distinct counts of series and (series, date) pairs."""
    dated_df = parse_dates(lines).filter("quote_date IS NOT NULL")
    return aggregate(
        assign(dated_df, {"month_start": "trunc(quote_date, 'month')"}),
        ["month_start"],
        {
            "line_count": "count(*)",
            "series_estimate": f"hll_sketch_estimate(hll_sketch_agg(xxhash64(series), {REGISTER_BITS}))",
            "quote_estimate": f"hll_sketch_estimate(hll_sketch_agg(xxhash64(series, quote_date), {REGISTER_BITS}))",
        },
    )


def estimate_commodity_return_quantiles(
    panel: DataFrame, catalog: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate return quantiles per commodity across all markets. Series not in the catalog are grouped as ``unlisted``."""
    returns_df = (
        compute_quote_returns(panel)
        .join(catalog, "series", "left")
        .fillna("unlisted", "commodity")
    )
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_df = aggregate(
        returns_df,
        ["commodity"],
        {
            "return_count": "count(*)",
            "quantiles": f"percentile_approx(log_return, array({probabilities}), {QUANTILE_ACCURACY})",
        },
    )
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    return quantiles_df.selectExpr(
        "commodity",
        "return_count",
        f"inline(arrays_zip({percentiles_expr}, quantiles)) AS (percent_point, return_quantile)",
    ).select("commodity", "percent_point", "return_count", "return_quantile")
