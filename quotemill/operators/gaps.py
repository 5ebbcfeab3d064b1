"""Flag, drop and fill missing values. Only null counts as missing; NaN is treated as a value."""

import warnings
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions.names import flag_name
from quotemill.functions.sql import aggregate, assign, quote, quote_all
from quotemill.kernels.curves import fill_from_curve
from quotemill.operators.by_series import map_series
from quotemill.operators.columns import value_columns
from quotemill.operators.joins import broadcast_if_small
from quotemill.settings import (
    NEIGHBOUR_FILLS,
    PLACEHOLDER_FILLS,
    Curve,
    require_fill_method,
)
from quotemill.sources.scratch import materialize
from quotemill.timeline import DAILY, UNBOUNDED_FRAME, Timeline

ROW_NUMBER_COLUMN = "_row"


class Neighbours(NamedTuple):
    """Names of the helper columns holding a column's previous and next non-null values and their row numbers."""

    before: str
    before_row: str
    after: str
    after_row: str

    @classmethod
    def of(cls, column: str) -> "Neighbours":
        return cls(*(f"_{field}:{column}" for field in cls._fields))


def flag_nulls(
    df: DataFrame, columns: Sequence[str] | None = None, timeline: Timeline = DAILY
) -> DataFrame:
    """Add a ``{column}_was_null`` flag (1 or 0) for each of ``columns``, by default every value column."""
    columns = value_columns(df, timeline) if columns is None else columns
    return assign(
        df,
        {flag_name(column): f"tinyint({quote(column)} IS NULL)" for column in columns},
    )


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``DataFrame.dropna``, this keeps NaN."""
    null_checks = ", ".join(
        f"{name} IS NULL"
        for name in quote_all(df.columns if columns is None else columns)
    )
    return df.filter(f"NOT array_contains(array(false, {null_checks}), true)")


def drop_incomplete_days(
    df: DataFrame,
    group_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Keep the days on which every series in a group has a value in every column that it ever populates.

    This is the long-format equivalent of ``drop_incomplete_rows``: a null or missing row in one series
    drops that day for the whole group. Series are grouped by the ``group_by`` columns.
    """
    partitioned = timeline.spread(df)
    time_column = quote(timeline.time)
    columns = quote_all(value_columns(df, timeline) if columns is None else columns)
    populated_count = " + ".join(
        f"int(count({name}) {timeline.over(UNBOUNDED_FRAME)} > 0)" for name in columns
    )
    # Count each series' populated columns on its first row only, so the sum is the cell count of a complete day.
    counted = assign(
        partitioned,
        {"_used": f"if(row_number() {timeline.over()} = 1, {populated_count}, 0)"},
    )
    count_exprs = {
        "_used": "sum(_used)",
        "_found": " + ".join(f"count({name})" for name in columns),
    }
    expected_count = (
        f"sum(_used) {Timeline(tuple(group_by), timeline.order).over(UNBOUNDED_FRAME)}"
    )
    daily_counts = assign(
        aggregate(counted, [*group_by, timeline.time], count_exprs),
        {"_needed": expected_count},
    )
    complete_days = materialize(
        daily_counts.filter("_found = _needed").select(
            *quote_all(group_by), time_column
        )
    )
    return df.join(
        broadcast_if_small(complete_days), [*group_by, timeline.time], "left_semi"
    ).select(*quote_all(df.columns))


def add_neighbours(
    df: DataFrame, columns: Sequence[str], timeline: Timeline = DAILY
) -> DataFrame:
    """Add each column's ``Neighbours`` helper columns, and ``ROW_NUMBER_COLUMN`` if it is missing.

    The lookahead uses ``lead`` because an UNBOUNDED FOLLOWING frame takes quadratic time.
    Catalyst prunes any helper columns that the caller does not use.
    """
    partitioned = timeline.spread(df)
    window = timeline.over()
    numbered = (
        partitioned
        if ROW_NUMBER_COLUMN in df.columns
        else assign(partitioned, {ROW_NUMBER_COLUMN: f"row_number() {window}"})
    )
    helper_exprs = {}
    for column in columns:
        names = Neighbours.of(column)
        non_null_row = f"if({quote(column)} IS NULL, NULL, {ROW_NUMBER_COLUMN})"
        helper_exprs |= {
            names.before: f"lag({quote(column)}) IGNORE NULLS {window}",
            names.before_row: f"lag({non_null_row}) IGNORE NULLS {window}",
            names.after: f"lead({quote(column)}) IGNORE NULLS {window}",
            names.after_row: f"lead({non_null_row}) IGNORE NULLS {window}",
        }
    return assign(numbered, helper_exprs)


def build_fill_expr(column: str, method: str) -> str:
    """Build SQL for a row's ``ffill``, ``bfill`` or ``linear`` fill value. Requires ``add_neighbours``."""
    before, before_row, after, after_row = quote_all(Neighbours.of(column))
    return {
        "ffill": before,
        "bfill": after,
        "linear": f"{before} + (double({after}) - {before}) * ({ROW_NUMBER_COLUMN} - {before_row}) / ({after_row} - {before_row})",
    }[method]


def filled(column: str, method: str) -> str:
    """Build SQL that fills the nulls in ``column`` using ``method``. Requires ``add_neighbours``."""
    if method in NEIGHBOUR_FILLS:
        return f"coalesce({quote(column)}, {build_fill_expr(column, method)})"
    if method in PLACEHOLDER_FILLS:
        warnings.warn(
            f"fill method {method!r} fills nothing; pass a Curve to fit one",
            stacklevel=2,
        )
    return quote(column)


def fill_from_curves(
    df: DataFrame, curves: Mapping[str, Curve], timeline: Timeline = DAILY
) -> DataFrame:
    """Fill the interior gaps of each column in ``{column: curve}`` from a curve fitted to its finite values."""

    def fit_each_column(values: np.ndarray, not_null: np.ndarray):
        return map(fill_from_curve, curves.values(), values, not_null)

    return map_series(df, timeline, list(curves), list(curves), fit_each_column)


def fill_gaps(
    df: DataFrame,
    method: str | Curve,
    columns: Sequence[str] | None = None,
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Fill nulls, by default in every value column. Non-null values are left unchanged.

    ``ffill`` fills forward and ``bfill`` fills backward, with no limit on gap length. ``linear`` and a
    ``Curve`` interpolate interior gaps by row position. Every method except ``ffill`` reads later rows,
    which introduces look-ahead bias if the output is used for forecasting.
    """
    require_fill_method(method)
    columns = value_columns(df, timeline) if columns is None else list(columns)
    if isinstance(method, Curve):
        return fill_from_curves(df, dict.fromkeys(columns, method), timeline)
    fill_exprs = {column: filled(column, method) for column in columns}
    return assign(add_neighbours(df, columns, timeline), fill_exprs).select(
        *quote_all(df.columns)
    )
