"""Correlation and covariance queries across features and across series."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models.clusters import cluster_series
from quotemill.models.factors import principal_components
from quotemill.operators import peers, target
from quotemill.operators.columns import select_features, value_columns
from quotemill.operators.matrices import (
    compute_pairwise_statistics,
    repair_correlations,
)
from quotemill.operators.pair_search import strong_pairs
from quotemill.operators.returns import compute_daily_returns
from quotemill.queries.features import VOLATILITY_SETTINGS, daily_high_features
from quotemill.queries.panels import BY_PANEL, wide_panels
from quotemill.settings import FeatureSettings
from quotemill.sources.tables import read_table

# The benchmark series that analysts compare all others against.
TARGET_SERIES = "Tarnuvia Cocoa"


def _load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_returns(read_table(spark, data_dir, "saved_panel"))


def _compute_series_statistics(features: DataFrame) -> DataFrame:
    return compute_pairwise_statistics(
        features, value_columns(features), ["series"], clustered=True
    )


def _compute_feature_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    matrices = _compute_series_statistics(
        daily_high_features(spark, data_dir, FeatureSettings())
    )
    return matrices.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


def feature_covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-series covariance matrix of the daily high's default features."""
    return _compute_feature_matrices(spark, data_dir).drop("correlation")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-series correlation matrix of the daily high's default features, to identify redundant ones."""
    return _compute_feature_matrices(spark, data_dir).drop("covariance")


def volatility_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series covariance and correlation between the five volatility horizons of the daily high."""
    features = daily_high_features(spark, data_dir, VOLATILITY_SETTINGS)
    matrices = _compute_series_statistics(
        select_features(features, containing=["return_rolling_std"])
    )
    window_size_exprs = (
        f"int(regexp_extract(column_{side}, '([0-9]+)d$')) AS window_{side}"
        for side in "ab"
    )
    return matrices.selectExpr(
        "series", *window_size_exprs, "shared_rows", "covariance", "correlation"
    )


def wide_covariance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariance and correlation for all columns of each unfilled wide panel, using pairwise-complete days."""
    panels = wide_panels(spark, data_dir)
    return compute_pairwise_statistics(
        panels, value_columns(panels, BY_PANEL), BY_PANEL.keys
    )


def repair_correlation_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wide panel's correlation matrix, which gaps can make indefinite, and the nearest valid one."""
    return repair_correlations(
        wide_covariance_correlation(spark, data_dir), BY_PANEL.keys
    )


def market_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariance and correlation of daily returns between the series in each market."""
    return peers.compute_market_correlations(
        _load_daily_returns(spark, data_dir),
        read_table(spark, data_dir, "series_catalog"),
    )


def rolling_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' 50-day rolling correlation and beta against the target."""
    return target.compute_rolling_correlation(
        _load_daily_returns(spark, data_dir), TARGET_SERIES
    )


def target_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' correlation with the target at leads and lags of up to five days."""
    return target.compute_lead_lag_correlation(
        _load_daily_returns(spark, data_dir), TARGET_SERIES
    )


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' five most correlated peers among all other series."""
    return peers.closest_peers(_load_daily_returns(spark, data_dir))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly correlated series pairs without an all-pairs comparison. A few pairs may be missed."""
    return strong_pairs(_load_daily_returns(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group strongly correlated series into connected components, so that one series can represent each group."""
    return peers.linked_groups(_load_daily_returns(spark, data_dir))


def common_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of all series' returns, and each series' loadings."""
    return principal_components(_load_daily_returns(spark, data_dir))


def cluster_series_by_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the series into twelve groups based only on their returns."""
    return cluster_series(_load_daily_returns(spark, data_dir))
