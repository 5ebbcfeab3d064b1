"""Queries that fit models to each series' history: EWMA decay tuning, regime detection and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import forecasts
from quotemill.models.regimes import label_regimes
from quotemill.models.tuning import tune_alpha
from quotemill.sources.scratch import scratch_path
from quotemill.sources.tables import read_table

# Train/test cutoff: models are trained on earlier dates and evaluated from this date onward.
FIRST_FORECAST_DAY = date(2024, 7, 1)


def tune_ewma_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each series, select the EWMA alpha that best predicts the magnitude of the next return."""
    return tune_alpha(read_table(spark, data_dir, "saved_panel"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series' history into low- and high-volatility regimes."""
    return label_regimes(read_table(spark, data_dir, "saved_panel"))


def forecast_next_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a price model, then forecast each quote in the test period with a 90% prediction interval."""
    panel = read_table(spark, data_dir, "saved_panel")
    model_path = scratch_path(spark, "price-model")
    forecasts.train_price_model(panel, FIRST_FORECAST_DAY, model_path)
    return forecasts.forecast_prices(panel, FIRST_FORECAST_DAY, model_path)


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and realized volatility of each series over its next 20 quotes."""
    panel = read_table(spark, data_dir, "saved_panel")
    model = forecasts.train_volatility_model(panel, FIRST_FORECAST_DAY)
    return forecasts.forecast_volatilities(panel, FIRST_FORECAST_DAY, model).filter(
        f"future_std > {forecasts.MIN_VOLATILITY}"
    )
