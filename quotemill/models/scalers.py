"""Scalers fitted per series and column, using finite values only.

Fitting returns a DataFrame with one row per series, which can be stored and later applied to other data.
Fitting and scaling the same rows introduces look-ahead bias, so for forecasting, fit on past data only.
Null, NaN and infinite values always scale to null.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions import ieee
from quotemill.functions.sql import aggregate, assign, quote, quote_all
from quotemill.kernels.power import fit_power
from quotemill.operators.by_series import summarise_series
from quotemill.operators.joins import join_with_salting
from quotemill.schema import FIELDS
from quotemill.sources.scratch import materialize
from quotemill.timeline import DAILY, Timeline

# A quantile scaler stores 2**8 - 1 evenly spaced quantiles, so a binary search ranks a value in eight steps.
QUANTILE_STEPS = 8
SKETCH_ACCURACY = 1000

POWER_PARAMETERS = ("exponent", "pivot", "centre", "spread")

# The centre and spread of each linear scaler, as SQL aggregates over ``{x}``.
LINEAR_SCALERS = {
    "standard": ("avg({x})", "stddev_pop({x})"),
    "minmax": ("min({x})", "max({x}) - min({x})"),
    "robust": ("{quartiles}[1]", "{quartiles}[2] - {quartiles}[0]"),
}


def quartiles(x: str) -> str:
    """Return SQL for the exact quartiles of ``x``."""
    return f"percentile({x}, array(0.25, 0.5, 0.75))"


def linear_parameters(method: str, x: str) -> tuple[str, str]:
    """Return SQL for a linear scaler's centre and spread. If the spread is zero, values are only centred."""
    if method not in LINEAR_SCALERS:
        raise ValueError(
            f"unknown scaler {method!r}; choose from {list(LINEAR_SCALERS)}"
        )
    centre, spread = (
        sql.format(x=x, quartiles=quartiles(x)) for sql in LINEAR_SCALERS[method]
    )
    is_constant = f"min({x}) = max({x})"
    return (
        f"if({is_constant}, min({x}), {centre})",
        f"if({is_constant} OR {spread} = 0, 1, {spread})",
    )


def fit_linear(
    df: DataFrame,
    method: str = "standard",
    columns: Sequence[str] = FIELDS,
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Fit ``{column}_centre`` and ``{column}_spread`` for ``standard``, ``minmax`` or ``robust`` scaling."""
    if method == "robust":
        # Exact quantiles need all of a series' values in one partition, so partial aggregation does not help.
        df = timeline.spread(df)
    parameters = {}
    for column in columns:
        centre, spread = linear_parameters(method, ieee.finite_or_null(quote(column)))
        parameters |= {f"{column}_centre": centre, f"{column}_spread": spread}
    return aggregate(df, timeline.keys, parameters)


def apply_linear(
    df: DataFrame,
    params_df: DataFrame,
    columns: Sequence[str] = FIELDS,
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Add ``{column}_scaled`` without clipping. The result is null for series with no fitted parameters."""

    def scale(joined_df: DataFrame) -> DataFrame:
        return assign(
            joined_df,
            {
                f"{c}_scaled": _standardised(ieee.finite_or_null(quote(c)), c)
                for c in columns
            },
        )

    return _apply_scaler(
        df, params_df, scale, [f"{column}_scaled" for column in columns], timeline
    )


def quantile_knots(x: str) -> str:
    """Return SQL for evenly spaced approximate quantiles of ``x``, using a sketch that merges across tasks."""
    num_bins = 2**QUANTILE_STEPS
    probabilities = ", ".join(f"{i / num_bins}D" for i in range(1, num_bins))
    return f"percentile_approx({x}, array({probabilities}), {SKETCH_ACCURACY})"


def fit_quantile(
    df: DataFrame, columns: Sequence[str] = FIELDS, timeline: Timeline = DAILY
) -> DataFrame:
    """Fit ``{column}_knots``. Series may be of any length.

    The sketch depends on row order, so the knots are checkpointed. Otherwise, a retried task could scale
    its part of a series with slightly different knots.
    """
    knots = {
        f"{column}_knots": quantile_knots(ieee.finite_or_null(quote(column)))
        for column in columns
    }
    return materialize(aggregate(df, timeline.keys, knots))


def add_quantile_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``{column}_scaled``: the fraction of knots below each value, with ties counting as half."""
    searches = {
        f"_{side}:{column}": (quote(f"{column}_knots"), f"{comparison} {quote(column)}")
        for column in columns
        for side, comparison in (("below", "<"), ("up_to", "<="))
    }
    df = assign(df, dict.fromkeys(searches, "0"))
    for stride in (2**step for step in reversed(range(QUANTILE_STEPS))):
        df = assign(
            df,
            {
                name: f"{quote(name)} + if({knots}[{quote(name)} + {stride - 1}] {predicate}, {stride}, 0)"
                for name, (knots, predicate) in searches.items()
            },
        )
    rank_exprs = {
        f"{c}_scaled": f"if({ieee.is_finite(quote(c))} AND {quote(f'{c}_knots')} IS NOT NULL, "
        f"({quote(f'_below:{c}')} + {quote(f'_up_to:{c}')}) / {2 * (2**QUANTILE_STEPS - 1)}, NULL)"
        for c in columns
    }
    return assign(df, rank_exprs).drop(*searches)


def apply_quantile(
    df: DataFrame,
    params_df: DataFrame,
    columns: Sequence[str] = FIELDS,
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Add ``{column}_scaled``: the value's quantile rank from 0 to 1, accurate to about half a percent."""
    outputs = [f"{column}_scaled" for column in columns]
    return _apply_scaler(
        df,
        params_df,
        lambda joined_df: add_quantile_ranks(joined_df, columns),
        outputs,
        timeline,
    )


def fit_power_transform(
    df: DataFrame, columns: Sequence[str] = FIELDS, timeline: Timeline = DAILY
) -> DataFrame:
    """Fit each column's Yeo-Johnson exponent by maximum likelihood, plus the z-score parameters for its output."""

    def fit_each_column(values: np.ndarray, present: np.ndarray):
        return (parameter for column in values for parameter in fit_power(column))

    outputs = [
        f"{column}_{parameter}" for column in columns for parameter in POWER_PARAMETERS
    ]
    return summarise_series(df, timeline, columns, outputs, fit_each_column)


def power_scaled(column: str) -> str:
    """Return SQL for the z-score of a column's power transform, given its fitted parameters."""
    x = quote(column)
    exponent = quote(f"{column}_exponent")
    pivot = quote(f"{column}_pivot")
    power = f"if({x} < 0, 2 - {exponent}, {exponent})"
    centred = f"(log1p(abs({x})) - {pivot})"
    transformed = f"if({x} < 0, -1, 1) * if({power} = 0, {centred}, expm1({power} * {centred}) / {power})"
    return f"if({ieee.is_finite(x)}, {_standardised(f'coalesce({transformed}, 0)', column)}, NULL)"


def apply_power_transform(
    df: DataFrame,
    params_df: DataFrame,
    columns: Sequence[str] = FIELDS,
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Add ``{column}_exponent`` and ``{column}_scaled``. A constant series has no exponent and scales to zero."""

    def scale(joined_df: DataFrame) -> DataFrame:
        return assign(
            joined_df, {f"{column}_scaled": power_scaled(column) for column in columns}
        )

    outputs = [
        f"{column}_{suffix}" for column in columns for suffix in ("exponent", "scaled")
    ]
    return _apply_scaler(df, params_df, scale, outputs, timeline)


def _standardised(x: str, column: str) -> str:
    return f"({x} - {quote(f'{column}_centre')}) / {quote(f'{column}_spread')}"


def _apply_scaler(
    df: DataFrame,
    params_df: DataFrame,
    scale_fn: Callable[[DataFrame], DataFrame],
    outputs: Sequence[str],
    timeline: Timeline,
) -> DataFrame:
    if not timeline.keys:
        raise ValueError(
            "scalers are fitted per series, so the table needs a key column"
        )
    if timeline.fits_one_task(df):
        joined_df = df.join(params_df, list(timeline.keys), "left")
    else:
        joined_df = join_with_salting(df, params_df, timeline.keys, timeline.order)
    return scale_fn(joined_df).select(*quote_all([*df.columns, *outputs]))
