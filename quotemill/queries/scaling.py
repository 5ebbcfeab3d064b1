"""Feature scaling queries."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import scalers
from quotemill.models.scaler_choice import apply_chosen_scalers, choose_scalers
from quotemill.operators.cleaning import deduplicate_quotes
from quotemill.schema import FEED_FIELDS, FIELDS
from quotemill.sources.panels import load_table, save_table
from quotemill.sources.scratch import materialize, scratch_path
from quotemill.sources.tables import read_table
from quotemill.timeline import INTRADAY, Timeline

DELIVERY_TIMELINE = Timeline(order=("update_id",))


def _scale_panel(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    panel = read_table(spark, data_dir, "saved_panel")
    return scalers.apply_linear(panel, scalers.fit_linear(panel, method)).drop(*FIELDS)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each field to z-scores within each series."""
    return _scale_panel(spark, data_dir, "standard")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each field to [0, 1] within each series."""
    return _scale_panel(spark, data_dir, "minmax")


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each field by its per-series median and interquartile range to limit the effect of outliers."""
    return _scale_panel(spark, data_dir, "robust")


def scale_new_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize quote updates using scalers fitted on the saved panel and reloaded from storage."""
    path = scratch_path(spark, "scalers")
    save_table(scalers.fit_linear(read_table(spark, data_dir, "saved_panel")), path)
    updates = read_table(spark, data_dir, "quote_updates").drop("received_at")
    scaled = scalers.apply_linear(
        updates, load_table(spark, path), timeline=DELIVERY_TIMELINE
    )
    return deduplicate_quotes(scaled.drop(*FIELDS), DELIVERY_TIMELINE)


def quantile_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map intraday prices and volumes to a uniform [0, 1] distribution per series, regardless of its length."""
    quotes = materialize(
        deduplicate_quotes(
            read_table(spark, data_dir, "intraday_quotes").drop("received_at")
        )
    )
    scaler_params = scalers.fit_quantile(quotes, FEED_FIELDS, INTRADAY)
    scaled = scalers.apply_quantile(quotes, scaler_params, FEED_FIELDS, INTRADAY)
    return scaled.select("quote_id", "series", "price_scaled", "volume_scaled")


def power_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply a power transform per series to make skewed volumes approximately normal."""
    volumes = read_table(spark, data_dir, "saved_panel").select(
        "series", "quote_date", "volume"
    )
    scaler_params = scalers.fit_power_transform(volumes, ["volume"])
    return scalers.apply_power_transform(
        volumes, scaler_params, ["volume"]
    ).withColumnRenamed("volume_exponent", "exponent")


def choose_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and apply a scaler for each series and field based on its distribution."""
    panel = read_table(spark, data_dir, "saved_panel")
    return apply_chosen_scalers(panel, choose_scalers(panel))
