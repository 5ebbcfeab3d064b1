"""Moving averages, exponentially weighted averages, rolling standard deviations and rolling variances."""

from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions.sql import assign, quote
from quotemill.kernels.trailing import make_measure_evaluator
from quotemill.operators.by_series import map_series
from quotemill.operators.columns import base_columns
from quotemill.settings import Ewma, RollingWindowStat, Measure, require_distinct_names
from quotemill.timeline import DAILY, Timeline, trailing_frame

# Output column name -> (source column, measure).
Features = Mapping[str, tuple[str, Measure]]

# Spark recomputes every sliding window frame from scratch. Up to this many frame rows per output row,
# that is still cheaper than a round trip to a Python worker.
WINDOW_ROW_BUDGET = 32


def build_feature_specs(
    columns: Sequence[str], measures: Sequence[Measure]
) -> dict[str, tuple[str, Measure]]:
    """Map ``{column}_{suffix}`` to each (column, measure) combination, ordered by measure and then by column."""
    require_distinct_names(measures)
    return {
        f"{column}_{measure.suffix}": (column, measure)
        for measure in measures
        for column in columns
    }


def add_trailing_features(
    df: DataFrame,
    measures: Sequence[Measure],
    columns: Sequence[str] | None = None,
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Add each measure for each of ``columns`` (default: all base columns), without look-ahead."""
    columns = base_columns(df, timeline) if columns is None else columns
    return add_named_trailing_features(
        df, build_feature_specs(columns, measures), timeline
    )


def add_named_trailing_features(
    df: DataFrame,
    features: Features,
    timeline: Timeline = DAILY,
    only: str | None = None,
) -> DataFrame:
    """Add any mix of measures under the given column names, in a single pass over each series.

    If ``only`` names a boolean column, rows where it is not true are used as lookback history and then dropped.
    """
    timeline.require_bounded(df)
    measures = [measure for _, measure in features.values()]
    if (
        any(isinstance(m, Ewma) for m in measures)
        or sum(m.window_size for m in measures) > WINDOW_ROW_BUDGET
    ):
        return _add_running_sum_features(df, features, timeline, only)
    features_df = assign(
        df,
        {
            name: _build_window_expr(*feature, timeline)
            for name, feature in features.items()
        },
    )
    return features_df.filter(quote(only)) if only else features_df


def _build_window_expr(
    column: str, measure: RollingWindowStat, timeline: Timeline
) -> str:
    x = f"double({quote(column)})"
    frame = timeline.over(trailing_frame(measure.window_size))
    stat_expr = {
        # sum / count is subject to floating-point error, but the mean of a constant window must be exact.
        "mean": f"if(min({x}) {frame} = max({x}) {frame}, min({x}) {frame}, avg({x}) {frame})",
        "std": f"stddev_samp({x}) {frame}",
        "var": f"var_samp({x}) {frame}",
    }[measure.stat]
    return f"if(count({x}) {frame} >= {measure.min_samples}, {stat_expr}, NULL)"


def _add_running_sum_features(
    df: DataFrame, features: Features, timeline: Timeline, only: str | None
) -> DataFrame:
    input_cols = list(dict.fromkeys(column for column, _ in features.values()))
    # Compute each EWMA or window size once, and only for the input columns that use it.
    indices_by_window: dict[Ewma | int, dict[int, None]] = {}
    output_specs = []
    for column, measure in features.values():
        indices = indices_by_window.setdefault(
            measure if isinstance(measure, Ewma) else measure.window_size, {}
        )
        indices[input_cols.index(column)] = None
        output_specs.append(
            (measure, indices, list(indices).index(input_cols.index(column)))
        )

    def kernel(values: np.ndarray, not_null: np.ndarray):
        get_evaluator = cache(
            lambda *indices: make_measure_evaluator(
                values[list(indices)], not_null[list(indices)]
            )
        )
        for measure, indices, position in output_specs:
            results, valid_mask = get_evaluator(*indices)(measure)
            yield results[position], valid_mask[position]

    return map_series(df, timeline, input_cols, list(features), kernel, only)
