"""The end-to-end feature pipeline: null flags, gap filling, averages, returns and volatilities."""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import aggregate, assign, quote, quote_all
from quotemill.operators.columns import base_columns
from quotemill.operators.gaps import (
    drop_incomplete_days,
    drop_incomplete_rows,
    fill_gaps,
    flag_nulls,
)
from quotemill.operators.long_series import split_series
from quotemill.operators.reshape import unpivot_to_long
from quotemill.operators.returns import add_returns
from quotemill.operators.trailing import (
    Features,
    add_named_trailing_features,
    build_feature_specs,
)
from quotemill.plans.ingest import (
    Ingested,
    aligned_panel,
    fields_from_folder,
    panel_from_folder,
)
from quotemill.schema import DATE_HEADER
from quotemill.settings import RETURN_KINDS, Ewma, FeatureSettings
from quotemill.sources.market_files import (
    BY_COLUMN,
    BY_COLUMN_OF_MARKET,
    load_market_cells,
    save_market_columns,
)
from quotemill.sources.panels import normalize_panel, load_table
from quotemill.timeline import FIELD_TIMELINE, DAILY, Timeline

DEFAULT_SETTINGS = FeatureSettings()


def add_features(
    panel: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    columns: Sequence[str] | None = None,
    timeline: Timeline = DAILY,
    data_set: Sequence[str] = (),
    only: str | None = None,
    input_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add features for ``columns`` (default: all base columns) to a long or wide panel.

    New columns are ordered by stage, then setting, then source column. The stages are flags, moving averages, EWMAs,
    returns, and rolling statistics of the values and their plain returns. With ``drop_incomplete``, an incomplete
    day is dropped from all series with the same ``data_set`` column values. If ``only`` names a boolean column, rows
    where it is not true are used as lookback history and then dropped. For daily series, ``input_exprs`` maps an
    average's name to a SQL expression over the filled rows, which replaces its source column.

    Daily series need one shuffle and one pass. Series with any other ordering are split into blocks first, and the
    columns of a single wide panel are distributed across tasks as separate series.
    """
    timeline.require_columns(panel)
    columns = base_columns(panel, timeline) if columns is None else list(columns)
    if not timeline.keys and len(columns) > 1 and timeline.fits_one_task(panel):
        features_df = _compute_features_per_column(panel, settings, columns, timeline)
        return features_df.filter(quote(only)) if only else features_df
    if settings.flag_nulls:
        if settings.drop_incomplete:
            warnings.warn(
                "nulls are flagged, so no incomplete day is dropped", stacklevel=2
            )
        panel = flag_nulls(panel, columns)
    elif settings.drop_incomplete:
        panel = drop_incomplete_days(panel, data_set, columns, timeline)

    return_cols = [
        f"{column}_{kind}_return"
        for kind in RETURN_KINDS
        if kind in settings.returns
        for column in columns
    ]
    averages = build_feature_specs(
        columns, [*settings.moving_averages, *settings.ewmas]
    )
    rolling_stats = build_feature_specs([*columns, *return_cols], settings.rolling)
    features = averages | rolling_stats

    def derive_features(
        filled_df: DataFrame, series_timeline: Timeline, specs: Features
    ) -> DataFrame:
        returns_df = (
            add_returns(filled_df, settings.returns, columns, series_timeline)
            if settings.returns
            else filled_df
        )
        return add_named_trailing_features(returns_df, specs, series_timeline, only)

    if timeline.fits_one_task(panel):
        filled_df = assign(
            fill_gaps(panel, settings.fill, columns, timeline), input_exprs or {}
        )
        features_df = derive_features(
            filled_df,
            timeline,
            features | {name: (name, averages[name][1]) for name in input_exprs or {}},
        )
    else:
        ewmas = {
            name: feature
            for name, feature in features.items()
            if isinstance(feature[1], Ewma)
        }
        window_features = {
            name: feature for name, feature in features.items() if name not in ewmas
        }
        # A window of n returns needs n preceding rows, and a return of a return needs two.
        lookback = max(
            [2, *(measure.window_size for _, measure in window_features.values())]
        )
        blocks = split_series(panel, timeline).fill(
            {column: (column, settings.fill) for column in columns}
        )
        features_df = (
            blocks.add_ewmas(ewmas)
            .with_history(lookback, partial(derive_features, specs=window_features))
            .result()
        )

    other_cols = [name for name in features_df.columns if name not in rolling_stats]
    return features_df.select(
        *quote_all(
            dict.fromkeys([*panel.columns, *averages, *other_cols, *rolling_stats])
        )
    )


def build_features_from_folder(
    spark: SparkSession,
    root: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    keep_extra_columns: bool = False,
) -> Ingested:
    """Build the daily feature table from a folder with one subfolder of CSV exports per series.

    With ``keep_extra_columns``, numeric columns such as ``Open Int.`` get features too. Fields then vary by
    series, so the table has one row per field, as described in ``fields_from_folder``.
    """
    if not keep_extra_columns:
        panel, rejected = panel_from_folder(spark, root)
        return Ingested(add_features(panel, settings), rejected)
    fields, rejected = fields_from_folder(spark, root)
    # Carry each name through the sort only once: null out field_name for extra fields and restore it afterwards.
    field_name_expr = "if(is_extra, NULL, field_name) AS field_name"
    input_df = fields.selectExpr(
        *DAILY.columns, field_name_expr, "extra_name", "field_value"
    )
    restore_exprs = {
        "field_name": "coalesce(extra_name, field_name)",
        "extra_name": "extra_name IS NOT NULL",
    }
    features_df = assign(
        add_features(input_df, settings, timeline=FIELD_TIMELINE), restore_exprs
    ).withColumnRenamed("extra_name", "is_extra")
    return Ingested(
        features_df.toDF(
            *(name.removeprefix("field_value_") for name in features_df.columns)
        ),
        rejected,
    )


def build_features_from_lines(
    lines: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the daily feature table from export lines that are already split into columns."""
    return add_features(aligned_panel(lines), settings)


def build_features_from_saved_panel(
    spark: SparkSession,
    path: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Build the feature table from a saved long or wide panel, without reading any exports.

    A panel with ``Date`` and columns such as ``Gold_Vol.`` is unpivoted to long format, unless ``timeline`` is wide.
    """
    panel = load_table(spark, path)
    if (
        timeline == DAILY
        and DATE_HEADER in panel.columns
        and "series" not in panel.columns
    ):
        panel = unpivot_to_long(panel)
    return add_features(normalize_panel(panel, timeline), settings, timeline=timeline)


def save_market_features(
    spark: SparkSession,
    panels: str,
    root: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> None:
    """Write a wide feature table to ``root`` for each market's saved wide panel, overwriting any previous output.

    Columns are named like ``Gold_High_ewma_alpha_0.1`` and ordered by feature, then by position in the panel.

    Features are about 20x the size of their panel, so a small market's are written by the task that computes them.
    A large market is partitioned by column, and its features are then shuffled into files by day.
    """
    large_df, small_df = (
        load_market_cells(spark, panels, small=is_small) for is_small in (False, True)
    )
    large_features = add_features(
        large_df, settings, ["value"], BY_COLUMN, data_set=["market"]
    )
    small_features = add_features(
        small_df, settings, ["value"], BY_COLUMN_OF_MARKET, data_set=["market"]
    )
    # The EWMA pass already emits whole series in key order. Other plans do not guarantee that ordering.
    if not settings.ewmas:
        small_features = small_features.sortWithinPartitions("market")
    ewma_aliases = {
        f"value_{ewma.suffix}": f"value_{ewma.title}" for ewma in settings.ewmas
    }
    feature_cols = [
        name for name in large_features.columns if name not in large_df.columns
    ]
    suffixes = {
        name: ewma_aliases.get(name, name).removeprefix("value")
        for name in ["value", *feature_cols]
    }
    save_market_columns(large_features, suffixes, root, small_features)


def _compute_features_per_column(
    panel: DataFrame, settings: FeatureSettings, columns: list[str], timeline: Timeline
) -> DataFrame:
    """Unpivot a single wide panel to one series per column, compute the features, and pivot back to one row per day."""
    if settings.drop_incomplete and not settings.flag_nulls:
        panel, settings = drop_incomplete_rows(panel, columns), replace(
            settings, drop_incomplete=False
        )
    values_sql = ", ".join(f"double({name})" for name in quote_all(columns))
    long_df = panel.selectExpr(
        *quote_all(timeline.order),
        f"posexplode(array({values_sql})) AS (column_no, value)",
    )
    features_df = add_features(
        long_df, settings, ["value"], replace(timeline, keys=("column_no",))
    )
    result_cols = [name for name in features_df.columns if name not in timeline.order]
    collect_expr = (
        f"sort_array(collect_list(struct({', '.join(quote_all(result_cols))})))"
    )
    daily_df = aggregate(features_df, timeline.order, {"_cells": collect_expr})
    if len(panel.columns) > len(columns) + len(timeline.order):
        daily_df = daily_df.join(panel.drop(*columns), list(timeline.order))
    select_exprs = {name: quote(name) for name in panel.columns} | {
        column
        + result_col.removeprefix("value"): f"_cells[{index}].{quote(result_col)}"
        for result_col in result_cols[1:]
        for index, column in enumerate(columns)
    }
    return daily_df.selectExpr(
        *(f"{sql} AS {quote(name)}" for name, sql in select_exprs.items())
    )
