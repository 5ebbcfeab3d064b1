"""Parameter sweeps over every setting in a user-supplied settings table."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce
from itertools import batched
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row

from quotemill.functions.sql import assign
from quotemill.operators.gaps import filled, add_neighbours
from quotemill.operators.long_series import split_series
from quotemill.operators.reshape import stack
from quotemill.operators.trailing import add_named_trailing_features
from quotemill.settings import (
    Ewma,
    Measure,
    MovingAverage,
    require_fill_method,
    rolling_stats,
)
from quotemill.timeline import DAILY, Timeline

log = logging.getLogger(__name__)

# Each setting adds one column to a pass over the panel. Larger sweeps are split into multiple passes.
SETTINGS_PER_PASS = 500


class SettingsValidationResult(NamedTuple):
    """Parsed valid settings and error messages for invalid ones, both keyed by setting_id."""

    valid: dict[int, Any]
    invalid: dict[int, str]


def _parse_fill(row: Row) -> str:
    require_fill_method(row.fill_method)
    return row.fill_method


def _parse_ewma(row: Row) -> Ewma:
    adjust = row.adjust is not False
    min_samples = max(row.min_samples or 1, 1)
    return Ewma(
        row.alpha, row.span, row.half_life, adjust, bool(row.ignore_nulls), min_samples
    )


_SETTING_PARSERS = {
    "fill": _parse_fill,
    "moving_average": lambda row: MovingAverage(row.window_size, row.min_samples),
    "ewma": _parse_ewma,
    "rolling": lambda row: rolling_stats(
        row.window_size, ("std", "var") if row.stat_names is None else row.stat_names
    ),
}


def validate_settings(settings: DataFrame, stage: str) -> SettingsValidationResult:
    """Validate one stage's rows with the same rules as settings defined in code, and log each invalid row."""
    if stage not in _SETTING_PARSERS:
        raise ValueError(
            f"unknown stage {stage!r}; choose from {list(_SETTING_PARSERS)}"
        )
    result = SettingsValidationResult({}, {})
    for row in sorted(
        settings.filter(f"stage = '{stage}'").collect(), key=lambda row: row.setting_id
    ):
        try:
            result.valid[row.setting_id] = _SETTING_PARSERS[stage](row)
        except ValueError as error:
            result.invalid[row.setting_id] = str(error)
            log.warning("%s setting %d is invalid: %s", stage, row.setting_id, error)
    return result


def sweep_fills(
    panel: DataFrame, settings: DataFrame, column: str = "price"
) -> DataFrame:
    """Return one row per valid fill setting and panel row, with ``column`` filled by that setting's method."""
    methods = {
        (key,): method
        for key, method in validate_settings(settings, "fill").valid.items()
    }
    neighbours_df = add_neighbours(panel, [column])

    def add_filled_columns(methods_by_name: Mapping[str, str]) -> DataFrame:
        return assign(
            neighbours_df,
            {name: filled(column, method) for name, method in methods_by_name.items()},
        )

    return _compute_per_setting(
        add_filled_columns, {"setting_id": "BIGINT"}, methods, column
    )


def sweep_moving_averages(
    panel: DataFrame, settings: DataFrame, column: str = "price"
) -> DataFrame:
    """Return one row per valid moving-average setting and panel row, with the result in ``{column}_ma``."""
    averages = {
        (key,): average
        for key, average in validate_settings(settings, "moving_average").valid.items()
    }
    return _run_sweep(panel, column, {"setting_id": "BIGINT"}, averages, f"{column}_ma")


def sweep_ewmas(
    panel: DataFrame,
    settings: DataFrame,
    column: str = "price",
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Return ``{column}_ewma`` in one row per valid EWMA setting and panel row. Supports series of any length."""
    ewmas = {
        (key,): ewma for key, ewma in validate_settings(settings, "ewma").valid.items()
    }
    return _run_sweep(
        panel, column, {"setting_id": "BIGINT"}, ewmas, f"{column}_ewma", timeline
    )


def sweep_rolling_stats(
    panel: DataFrame, settings: DataFrame, column: str = "price"
) -> DataFrame:
    """Return one row per valid rolling setting, stat_name and panel row, with the result in ``stat_value``."""
    valid_settings = validate_settings(settings, "rolling").valid
    measures = {
        (key, measure.stat): measure
        for key, stats in valid_settings.items()
        for measure in stats
    }
    return _run_sweep(
        panel,
        column,
        {"setting_id": "BIGINT", "stat_name": "STRING"},
        measures,
        "stat_value",
    )


def _run_sweep(
    panel: DataFrame,
    column: str,
    key_schema: Mapping[str, str],
    measures: Mapping[tuple, Measure],
    output_col: str,
    timeline: Timeline = DAILY,
) -> DataFrame:
    df = panel.select(*timeline.columns, column)
    blocks = None if timeline.fits_one_task(df) else split_series(df, timeline)

    def add_measure_columns(measures_by_name: Mapping[str, Measure]) -> DataFrame:
        features = {
            name: (column, measure) for name, measure in measures_by_name.items()
        }
        return (
            blocks.add_ewmas(features).result()
            if blocks
            else add_named_trailing_features(df, features, timeline)
        )

    return _compute_per_setting(
        add_measure_columns, key_schema, measures, output_col, timeline
    )


def _compute_per_setting(
    add_columns: Callable[[Mapping[str, Any]], DataFrame],
    key_schema: Mapping[str, str],
    settings: Mapping[tuple, Any],
    output_col: str,
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Add one column per setting and unpivot them into ``output_col``. ``key_schema`` maps key columns to SQL types."""
    batch_dfs = []
    for keys in batched(settings, SETTINGS_PER_PASS):
        result_cols = {key: f"_result{index}" for index, key in enumerate(keys)}
        wide_df = add_columns(
            {name: settings[key] for key, name in result_cols.items()}
        )
        batch_dfs.append(
            stack(
                wide_df,
                timeline.columns,
                list(key_schema),
                {key: {output_col: result_cols[key]} for key in keys},
            )
        )
    batch_dfs = batch_dfs or [
        assign(
            add_columns({}), dict.fromkeys([*key_schema, output_col], "double(NULL)")
        ).limit(0)
    ]
    cast_exprs = (
        f"CAST({name} AS {data_type})" for name, data_type in key_schema.items()
    )
    return reduce(DataFrame.union, batch_dfs).selectExpr(
        *cast_exprs, *timeline.columns, output_col
    )
