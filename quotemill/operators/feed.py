"""Aggregations over the intraday feed. Partial aggregates can be merged in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions import ieee
from quotemill.functions.sql import aggregate, assign, literal, quote
from quotemill.operators.long_series import split_series
from quotemill.operators.reshape import stack_fields
from quotemill.schema import FEED_FIELDS
from quotemill.settings import Ewma, require_positive_int
from quotemill.timeline import (
    DAILY,
    INTRADAY,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    Timeline,
)


def to_daily_bars(quotes: DataFrame) -> DataFrame:
    """Convert each quote to a single-quote daily bar. Non-finite prices and volumes become null."""
    price = ieee.finite_or_null("price")
    sort_key = f"if({ieee.is_finite('price')}, struct(quoted_at, quote_id), NULL)"
    return quotes.selectExpr(
        "series",
        "date(quoted_at) AS quote_date",
        *(
            f"{price} AS {field}"
            for field in ("price", "open_price", "high_price", "low_price")
        ),
        f"{ieee.finite_or_null('volume')} AS volume",
        "1L AS quote_count",
        f"{sort_key} AS opened",
        f"{sort_key} AS closed",
    )


def combine_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars into one bar per series and day."""
    return aggregate(
        bars,
        DAILY.columns,
        {
            "price": "max_by(price, closed)",
            "open_price": "min_by(open_price, opened)",
            "high_price": "max(high_price)",
            "low_price": "min(low_price)",
            "volume": "sum(volume)",
            "quote_count": "sum(quote_count)",
            "opened": "min(opened)",
            "closed": "max(closed)",
        },
    )


def assign_time_slots(quotes: DataFrame, minutes: int) -> DataFrame:
    """Bucket quotes with a non-null price into intraday time slots of length ``minutes``."""
    require_positive_int("minutes", minutes)
    return quotes.filter("price IS NOT NULL").selectExpr(
        "series",
        "date(quoted_at) AS quote_date",
        f"int((hour(quoted_at) * 60 + minute(quoted_at)) DIV {minutes}) AS slot",
        "quoted_at AS first_at",
        "quoted_at AS last_at",
    )


def combine_slots(slots: DataFrame) -> DataFrame:
    """Return the first and last timestamp in each slot. Duplicate quotes do not affect the result."""
    return aggregate(
        slots,
        [*DAILY.columns, "slot"],
        {"first_at": "min(first_at)", "last_at": "max(last_at)"},
    )


def find_feed_gaps(slots: DataFrame, minutes: int) -> DataFrame:
    """Find intraday gaps longer than ``minutes``. Such a gap cannot fit inside one slot, so none is missed."""
    by_day = Timeline(tuple(DAILY.columns), ("slot",))
    gaps = slots.selectExpr(
        "series",
        f"lag(last_at) {by_day.over()} AS silent_from",
        "first_at AS silent_until",
    )
    return gaps.filter(
        f"silent_until > silent_from + INTERVAL {minutes} MINUTES"
    ).selectExpr(
        "*", "(silent_until - silent_from) DIV INTERVAL 1 SECOND AS silent_seconds"
    )


def compute_field_statistics(quotes: DataFrame) -> DataFrame:
    """Compute the count, mean, population standard deviation and range of each series' finite prices and volumes."""
    values = stack_fields(
        quotes.select("series", *FEED_FIELDS), ["series"], FEED_FIELDS
    )
    x = ieee.finite_or_null("field_value")
    return _aggregate_statistics(
        values, f"count({x})", f"avg({x})", f"stddev_pop({x})", f"min({x})", f"max({x})"
    )


def combine_statistics(parts: DataFrame) -> DataFrame:
    """Merge partial results of ``compute_field_statistics``.

    Centring on the pooled mean keeps the variance numerically stable for large, nearly equal values.
    """
    window = "OVER (PARTITION BY series, field_name)"
    pooled_mean = (
        f"try_divide(sum(value_count * mean_value) {window}, sum(value_count) {window})"
    )
    sum_of_squares = (
        "sum(value_count * (pow(std_value, 2) + pow(mean_value - joint_mean, 2)))"
    )
    return _aggregate_statistics(
        assign(parts, {"joint_mean": pooled_mean}),
        "sum(value_count)",
        "max(joint_mean)",
        f"sqrt(try_divide({sum_of_squares}, sum(value_count)))",
        "min(min_value)",
        "max(max_value)",
    )


def _aggregate_statistics(
    df: DataFrame,
    count_expr: str,
    mean_expr: str,
    std_expr: str,
    min_expr: str,
    max_expr: str,
) -> DataFrame:
    return aggregate(
        df,
        ["series", "field_name"],
        {
            "value_count": count_expr,
            "mean_value": f"if({min_expr} = {max_expr}, {min_expr}, {mean_expr})",
            "std_value": f"if({min_expr} = {max_expr}, 0, {std_expr})",
            "min_value": min_expr,
            "max_value": max_expr,
        },
    )


def compute_daily_ewma_sums(quotes: DataFrame, ewmas: Sequence[Ewma]) -> DataFrame:
    """Return the latest quote per series and day, with the exponentially weighted price sums as of that quote."""
    by_day = Timeline(tuple(DAILY.columns), INTRADAY.order)
    blocks = split_series(assign(quotes, {"quote_date": "date(quoted_at)"}), by_day)
    initial_sums = {
        "quote_count": "1L",
        "latest_at": "quoted_at",
        "latest_price": "price",
    }
    for ewma in ewmas:
        initial_sums |= {f"total_{ewma.suffix}": "price", f"weight_{ewma.suffix}": "1D"}
    return _merge_ewma_sums(
        _merge_ewma_sums(assign(blocks.rows, initial_sums), blocks.within, ewmas),
        blocks.across,
        ewmas,
    )


def compute_latest_ewmas(daily_sums: DataFrame, ewmas: Sequence[Ewma]) -> DataFrame:
    """Merge the output of ``compute_daily_ewma_sums`` into one row per series, with its latest quote and EWMAs."""
    mean_exprs = (
        f"`total_{ewma.suffix}` / `weight_{ewma.suffix}` AS `price_{ewma.suffix}`"
        for ewma in ewmas
    )
    return _merge_ewma_sums(daily_sums, DAILY, ewmas).selectExpr(
        "series", "quote_count", "latest_at", "latest_price", *mean_exprs
    )


def _merge_ewma_sums(
    partial_sums: DataFrame, timeline: Timeline, ewmas: Sequence[Ewma]
) -> DataFrame:
    """Merge consecutive partial sums, decaying each by the number of quotes that follow it."""
    following_count = f"sum(quote_count) {timeline.over(UNBOUNDED_FRAME)} - sum(quote_count) {timeline.over(CUMULATIVE_FRAME)}"
    agg_exprs = {
        "quote_count": "sum(quote_count)",
        "latest_at": "max(latest_at)",
        "latest_price": f"max_by(latest_price, {quote(timeline.time)})",
    }
    for ewma in ewmas:
        for name in (f"total_{ewma.suffix}", f"weight_{ewma.suffix}"):
            agg_exprs[name] = (
                f"sum({quote(name)} * pow({literal(1.0 - ewma.rate)}, later_quotes))"
            )
    return aggregate(
        assign(partial_sums, {"later_quotes": following_count}),
        timeline.keys,
        agg_exprs,
    )
