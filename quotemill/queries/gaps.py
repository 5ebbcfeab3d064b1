"""Queries that detect and fill gaps in the saved panel."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models.clusters import cluster_series
from quotemill.models.regimes import fill_by_regime
from quotemill.operators import panel_checks
from quotemill.operators.gaps import fill_gaps, flag_nulls
from quotemill.operators.returns import compute_daily_returns
from quotemill.plans.sweeps import sweep_fills
from quotemill.settings import Curve
from quotemill.sources.tables import read_table


def flag_and_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag nulls, then forward-fill them with the last non-null value."""
    return fill_gaps(flag_nulls(read_table(spark, data_dir, "saved_panel")), "ffill")


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill gaps with the next non-null value."""
    return fill_gaps(read_table(spark, data_dir, "saved_panel"), "bfill")


def fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps by linear interpolation between the surrounding non-null values."""
    return fill_gaps(read_table(spark, data_dir, "saved_panel"), "linear")


def fill_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill prices with each configured method; unknown methods are logged and skipped."""
    return sweep_fills(
        read_table(spark, data_dir, "saved_panel"),
        read_table(spark, data_dir, "feature_settings"),
    )


def fill_cubic_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag null prices and fill interior gaps using a natural cubic spline through all finite prices."""
    prices = read_table(spark, data_dir, "saved_panel").select(
        "series", "quote_date", "price"
    )
    return fill_gaps(flag_nulls(prices), Curve.CUBIC_SPLINE)


def fill_b_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag nulls in every field and fill each interior gap using a locally fitted cubic B-spline."""
    return fill_gaps(
        flag_nulls(read_table(spark, data_dir, "saved_panel")), Curve.B_SPLINE
    )


def fill_chebyshev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag nulls in every field and fill each interior gap using a locally fitted Chebyshev polynomial."""
    return fill_gaps(
        flag_nulls(read_table(spark, data_dir, "saved_panel")), Curve.CHEBYSHEV
    )


def fill_radial_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag nulls in every field and fill interior gaps by radial basis function interpolation of nearby values."""
    return fill_gaps(
        flag_nulls(read_table(spark, data_dir, "saved_panel")), Curve.RADIAL_BASIS
    )


def fill_regime_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps in every field from the returns of peer clusters, conditioned on their volatility regime."""
    panel = read_table(spark, data_dir, "saved_panel")
    return fill_by_regime(panel, cluster_series(compute_daily_returns(panel)))


def missing_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per series and field, showing how many each fill method could impute."""
    return panel_checks.profile_missing_values(
        read_table(spark, data_dir, "saved_panel")
    )


def price_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive days without a price, with the prices before and after it."""
    return panel_checks.find_price_gaps(read_table(spark, data_dir, "saved_panel"))


def compare_fill_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of forward, backward and linear fill against known values, per series and field."""
    return panel_checks.compute_fill_errors(read_table(spark, data_dir, "saved_panel"))


def compare_curve_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each curve fill with linear fill on held-out prices, to help select a method per series."""
    return panel_checks.cross_validate_curve_fills(
        read_table(spark, data_dir, "saved_panel")
    )
