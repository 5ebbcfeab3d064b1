"""Queries that build feature tables and the reports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import panel_checks, signals
from quotemill.operators.cleaning import LINE_ORDER, clean_quotes
from quotemill.operators.columns import base_columns, select_features
from quotemill.operators.ordering import mark_latest_rows
from quotemill.operators.point_in_time import compute_features_as_of
from quotemill.operators.reshape import stack_fields
from quotemill.operators.returns import add_log_returns, add_percent_returns
from quotemill.operators.sketches import estimate_commodity_return_quantiles
from quotemill.operators.trailing import (
    add_named_trailing_features,
    build_feature_specs,
)
from quotemill.plans import sweeps
from quotemill.plans.features import (
    add_features,
    build_features_from_folder,
    build_features_from_lines,
    build_features_from_saved_panel,
)
from quotemill.queries.exports import restore_download_folder
from quotemill.queries.panels import BY_PANEL, listed_panel, wide_panels
from quotemill.schema import FIELDS
from quotemill.settings import (
    Ewma,
    FeatureSettings,
    MovingAverage,
    RollingStd,
    rolling_stats,
)
from quotemill.sources.tables import read_table, table_path
from quotemill.timeline import DAILY

CUSTOM_SETTINGS = FeatureSettings(
    fill="linear",
    moving_averages=[
        MovingAverage(7, min_samples=4),
        MovingAverage(30, min_samples=15),
    ],
    ewmas=[Ewma(span=12, adjust=False)],
    returns=["percent"],
    rolling=rolling_stats(30),
)
UNFILLED_SETTINGS = FeatureSettings(
    fill="None",
    moving_averages=[],
    ewmas=[],
    returns=["log", "percent"],
    rolling=[RollingStd(20)],
)
COMPLETE_DAY_SETTINGS = FeatureSettings(
    fill="None", flag_nulls=False, drop_incomplete=True
)
VOLATILITY_SETTINGS = FeatureSettings(moving_averages=[], ewmas=[])

TRADING_DAY_WINDOWS = (20, 50, 200)


def saved_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default features from the saved panel: 105 columns per series and day."""
    return build_features_from_saved_panel(spark, table_path(data_dir, "saved_panel"))


def features_from_saved_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ``saved_feature_table`` to one row per series, day and field."""
    return stack_fields(saved_feature_table(spark, data_dir), DAILY.columns)


def default_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full default pipeline on the download folder, producing 105 columns per series and day."""
    return build_features_from_folder(
        spark, restore_download_folder(spark, data_dir)
    ).table


def build_default_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ``default_feature_table`` to one row per series, day and field."""
    return stack_fields(default_feature_table(spark, data_dir), DAILY.columns)


def build_extra_column_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default features for extra numeric export columns, such as open interest."""
    features = build_features_from_folder(
        spark, restore_download_folder(spark, data_dir), keep_extra_columns=True
    ).table
    return features.filter("is_extra").drop("is_extra")


def build_custom_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with linear fill, stricter moving averages, a recursive EWMA, percent returns and variances."""
    return build_features_from_lines(
        read_table(spark, data_dir, "quote_lines"), CUSTOM_SETTINGS
    )


def build_unfilled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log and percent returns and their volatility, disabling fills and averages to avoid imputed values."""
    return add_features(read_table(spark, data_dir, "saved_panel"), UNFILLED_SETTINGS)


def complete_day_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default features, without null flags, using only days with complete data for the whole market."""
    panel = listed_panel(spark, data_dir).select("market", *DAILY.columns, *FIELDS)
    return add_features(panel, COMPLETE_DAY_SETTINGS, data_set=["market"])


def build_complete_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ``complete_day_feature_table`` to one row per market, series, day and field."""
    return stack_fields(
        complete_day_feature_table(spark, data_dir), ["market", *DAILY.columns]
    )


def wide_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the default features for each value column of the saved wide panels, keeping one row per panel and day."""
    return build_features_from_saved_panel(
        spark, table_path(data_dir, "wide_panels"), timeline=BY_PANEL
    )


def build_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ``wide_feature_table`` to one row per panel, day and value column."""
    value_columns = base_columns(wide_panels(spark, data_dir), BY_PANEL)
    return stack_fields(
        wide_feature_table(spark, data_dir),
        BY_PANEL.columns,
        value_columns,
        "column_name",
    )


def daily_high_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings
) -> DataFrame:
    """Return the daily high and its features without reading the other fields."""
    high_prices = select_features(
        read_table(spark, data_dir, "saved_panel"), prefix="high_price"
    )
    return add_features(high_prices, settings)


def latest_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default features of the daily high for the last five days of each series."""
    high_prices = select_features(
        read_table(spark, data_dir, "saved_panel"), prefix="high_price"
    )
    return add_features(mark_latest_rows(high_prices, 5), only="is_latest").drop(
        "is_latest"
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default price features as of each date an update was received, excluding later corrections."""
    return compute_features_as_of(
        read_table(spark, data_dir, "saved_panel"),
        read_table(spark, data_dir, "quote_updates"),
    )


def volatility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default volatility features of the daily high over time, for use in volatility charts."""
    return select_features(
        daily_high_features(spark, data_dir, VOLATILITY_SETTINGS),
        containing=["std", "var"],
    )


def trading_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, returns and volatility on trading days only, so filled weekends do not dampen them."""
    lines = read_table(spark, data_dir, "quote_lines").select(
        "series", *LINE_ORDER, "date_text", "price_text"
    )
    prices = (
        clean_quotes(lines)
        .select(*DAILY.columns, "price")
        .filter("quote_date IS NOT NULL AND price IS NOT NULL")
    )
    returns = prices.transform(add_percent_returns, ["price"]).transform(
        add_log_returns, ["price"]
    )
    moving_average_specs = build_feature_specs(
        ["price"], [MovingAverage(size) for size in TRADING_DAY_WINDOWS]
    )
    volatility_specs = build_feature_specs(
        ["price_log_return"], [RollingStd(size) for size in TRADING_DAY_WINDOWS]
    )
    return add_named_trailing_features(returns, moving_average_specs | volatility_specs)


def rolling_variance_min_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-day standard deviation and variance of unfilled quotes, requiring at least 30 non-null values."""
    feature_specs = build_feature_specs(FIELDS, rolling_stats(50, min_samples=30))
    return add_named_trailing_features(
        read_table(spark, data_dir, "saved_panel"), feature_specs
    ).drop(*FIELDS)


def moving_average_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price moving averages for each valid configured window size and minimum sample count."""
    settings = read_table(spark, data_dir, "feature_settings")
    return sweeps.sweep_moving_averages(
        read_table(spark, data_dir, "saved_panel"), settings
    )


def ewma_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price EWMAs for each valid configured combination of decay and options."""
    settings = read_table(spark, data_dir, "feature_settings")
    return sweeps.sweep_ewmas(read_table(spark, data_dir, "saved_panel"), settings)


def rolling_stats_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling price standard deviations and variances for each valid configured window."""
    settings = read_table(spark, data_dir, "feature_settings")
    return sweeps.sweep_rolling_stats(
        read_table(spark, data_dir, "saved_panel"), settings
    )


def nonfinite_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NaNs in the default return volatilities caused by zero, negative or non-finite quotes."""
    return panel_checks.count_nan_volatilities(
        read_table(spark, data_dir, "saved_panel")
    )


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price jumps that far exceed recent volatility, such as those caused by misplaced decimal points."""
    return panel_checks.find_price_jumps(read_table(spark, data_dir, "saved_panel"))


def daily_volatility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most volatile series for each day."""
    return signals.find_most_volatile_series(read_table(spark, data_dir, "saved_panel"))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where a series' 50-day moving average crosses its 200-day moving average."""
    return signals.find_moving_average_crossovers(
        read_table(spark, data_dir, "saved_panel")
    )


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' volatility from the EWMA of its squared returns, using the default decays."""
    return signals.compute_ewma_volatility(read_table(spark, data_dir, "saved_panel"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return quantiles, including the tails, for each commodity across all its markets."""
    catalog = read_table(spark, data_dir, "series_catalog")
    return estimate_commodity_return_quantiles(
        read_table(spark, data_dir, "saved_panel"), catalog
    )
