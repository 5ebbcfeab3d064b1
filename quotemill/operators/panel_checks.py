"""Data quality reports on a panel's missing and invalid values, to help choose a fill method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions import ieee
from quotemill.functions.sql import aggregate, assign, literal, quote
from quotemill.operators.gaps import (
    ROW_NUMBER_COLUMN,
    build_fill_expr,
    fill_from_curves,
    fill_gaps,
    add_neighbours,
)
from quotemill.operators.reshape import stack
from quotemill.operators.returns import add_log_returns, compute_quote_returns
from quotemill.operators.trailing import add_named_trailing_features
from quotemill.schema import FIELDS
from quotemill.settings import DEFAULT_WINDOWS, Curve, RollingStd
from quotemill.timeline import DAILY, CUMULATIVE_FRAME, Timeline


def _build_series_report(
    df: DataFrame, labels: Sequence[str], metrics: dict[tuple, dict[str, str]]
) -> DataFrame:
    """Aggregate each series once, then unpivot to one row per entry of ``{label values: {column: SQL}}``."""
    distinct_exprs = dict.fromkeys(
        sql for columns in metrics.values() for sql in columns.values()
    )
    aliases = {sql: f"_figure{i}" for i, sql in enumerate(distinct_exprs)}
    aggregated_df = aggregate(
        df, ["series"], {alias: sql for sql, alias in aliases.items()}
    )
    sources = {
        label: {name: aliases[sql] for name, sql in columns.items()}
        for label, columns in metrics.items()
    }
    return stack(aggregated_df, ["series"], labels, sources)


def profile_missing_values(
    panel: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Count leading, interior and trailing nulls per series and field, showing what each fill method can cover."""
    metrics = {}
    for field in fields:
        column = quote(field)
        non_null_row = f"if({column} IS NULL, NULL, {ROW_NUMBER_COLUMN})"
        non_null_date = f"if({column} IS NULL, NULL, quote_date)"
        metrics[(field,)] = {
            "row_count": "count(*)",
            "leading_nulls": f"coalesce(min({non_null_row}) - 1, count(*))",
            "inner_nulls": f"coalesce(max({non_null_row}) - min({non_null_row}) + 1 - count({column}), 0)",
            "trailing_nulls": f"coalesce(count(*) - max({non_null_row}), 0)",
            "nonfinite_values": f"count_if(NOT {ieee.is_finite(column)})",
            "first_date": f"min({non_null_date})",
            "last_date": f"max({non_null_date})",
        }
    return _build_series_report(
        assign(panel, {ROW_NUMBER_COLUMN: f"row_number() {DAILY.over()}"}),
        ["field_name"],
        metrics,
    )


def find_price_gaps(panel: DataFrame) -> DataFrame:
    """Return one row per run of consecutive null prices, with the prices before and after it."""
    prices_df = panel.selectExpr(
        "series",
        "quote_date",
        "price",
        f"count(price) {DAILY.over(CUMULATIVE_FRAME)} AS prices_so_far",
        f"lag(price) {DAILY.over()} AS price_before",
        f"lead(price) {DAILY.over()} AS price_after",
    )
    gaps_df = aggregate(
        prices_df.filter("price IS NULL"),
        ["series", "prices_so_far"],
        {
            "gap_start": "min(quote_date)",
            "gap_end": "max(quote_date)",
            "gap_rows": "count(*)",
            "price_before": "max(price_before)",
            "price_after": "max(price_after)",
        },
    )
    return gaps_df.drop("prices_so_far")


def compute_fill_errors(panel: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Compute each fill method's leave-one-out mean absolute error over the finite values."""
    methods = {
        "forward_error": "ffill",
        "backward_error": "bfill",
        "linear_error": "linear",
    }
    metrics = {}
    for field in fields:
        column = quote(field)
        is_testable = f"{column} IS NOT NULL AND {build_fill_expr(field, 'ffill')} + {build_fill_expr(field, 'bfill')} IS NOT NULL"
        metrics[(field,)] = {"tested": f"count_if({is_testable})"} | {
            name: f"avg(if({is_testable}, abs({build_fill_expr(field, method)} - {column}), NULL))"
            for name, method in methods.items()
        }
    finite_df = assign(
        panel, {field: ieee.finite_or_null(quote(field)) for field in fields}
    )
    return _build_series_report(
        add_neighbours(finite_df, fields), ["field_name"], metrics
    )


def cross_validate_curve_fills(panel: DataFrame, folds: int = 5) -> DataFrame:
    """Cross-validate curve fills per series, returning the number of prices tested and each curve's mean absolute error.

    Every finite price is held out in exactly one of ``folds`` copies of its series. Linear interpolation is
    included as a baseline.
    """
    actuals_df = panel.selectExpr(
        *DAILY.columns, f"{ieee.finite_or_null('price')} AS actual"
    )
    folds_df = assign(
        DAILY.spread(actuals_df),
        {"own_fold": f"count(actual) {DAILY.over(CUMULATIVE_FRAME)} % {folds}"},
    )
    curves = {curve.value: curve for curve in Curve}
    fold_timeline = Timeline(keys=("series", "fold"))
    replicated_df = assign(folds_df, {"fold": f"explode(sequence(0, {folds - 1}))"})
    masked_df = assign(
        replicated_df,
        dict.fromkeys(["linear", *curves], "if(fold = own_fold, NULL, actual)"),
    )
    filled_df = fill_from_curves(
        fill_gaps(masked_df, "linear", ["linear"], fold_timeline), curves, fold_timeline
    )
    error_exprs = {
        name: f"if(fold = own_fold, abs({name} - actual), NULL)"
        for name in ("linear", *curves)
    }
    mae_exprs = {
        f"{name}_error": f"avg({error})" for name, error in error_exprs.items()
    }
    return aggregate(
        filled_df, ["series"], {"tested": f"count({error_exprs['linear']})"} | mae_exprs
    )


def count_nan_volatilities(
    panel: DataFrame,
    fields: Sequence[str] = FIELDS,
    windows: Sequence[int] = DEFAULT_WINDOWS,
) -> DataFrame:
    """For each window size, count the rows whose volatility is NaN because the window contains a non-finite return.

    Each row only needs its distance from the last non-finite return, which avoids sliding window aggregations.
    """
    returns_df = add_log_returns(fill_gaps(panel, "ffill", fields), fields)
    numbered_df = assign(
        returns_df, {ROW_NUMBER_COLUMN: f"row_number() {DAILY.over()}"}
    )
    min_window_exprs, metrics = {}, {}
    for field in fields:
        return_column = quote(f"{field}_log_return")
        min_window_column = f"_reach:{field}"
        is_nonfinite = f"NOT {ieee.is_finite(return_column)}"
        # Find the smallest window that contains a non-finite return and at least two returns in total.
        rows_since_nonfinite = f"{ROW_NUMBER_COLUMN} - max(if({is_nonfinite}, {ROW_NUMBER_COLUMN}, NULL)) {DAILY.over(CUMULATIVE_FRAME)}"
        min_window_exprs[min_window_column] = (
            f"if(count({return_column}) {DAILY.over(CUMULATIVE_FRAME)} >= 2, {rows_since_nonfinite} + if({is_nonfinite}, 2, 1), NULL)"
        )
        for window in windows:
            is_affected = f"{quote(min_window_column)} <= {window}"
            metrics[(field, window)] = {
                "bad_returns": f"count_if({is_nonfinite})",
                "spoiled_rows": f"count_if({is_affected})",
                "last_spoiled_date": f"max(if({is_affected}, quote_date, NULL))",
            }
    return _build_series_report(
        assign(numbered_df, min_window_exprs), ["field_name", "window_size"], metrics
    )


def find_price_jumps(
    panel: DataFrame, window: int = 50, min_returns: int = 20, threshold: float = 5.0
) -> DataFrame:
    """Find returns whose magnitude exceeds ``threshold`` standard deviations of up to ``window`` preceding returns."""
    returns_df = assign(
        compute_quote_returns(panel), {"prior_std": f"lag(log_return) {DAILY.over()}"}
    )
    features = {"prior_std": ("prior_std", RollingStd(window, min_returns))}
    with_std_df = add_named_trailing_features(
        returns_df.drop("previous_date"), features
    )
    return with_std_df.filter(
        f"prior_std > 0 AND abs(log_return) > {literal(threshold)} * prior_std"
    )
