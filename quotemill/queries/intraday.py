"""Queries that build features for intraday quote series of arbitrary length."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.cleaning import deduplicate_quotes
from quotemill.operators.closes import add_prior_close
from quotemill.operators.gaps import flag_nulls
from quotemill.operators.long_series import split_series
from quotemill.operators.reshape import stack_fields
from quotemill.operators.trailing import build_feature_specs
from quotemill.plans.features import add_features
from quotemill.plans.sweeps import sweep_ewmas
from quotemill.schema import FEED_FIELDS
from quotemill.settings import DEFAULT_EWMAS, DEFAULT_WINDOWS, Ewma, FeatureSettings
from quotemill.sources.tables import read_table
from quotemill.timeline import INTRADAY


def _load_quotes(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    quotes = read_table(spark, data_dir, "intraday_quotes")
    return deduplicate_quotes(quotes.select("quote_id", "series", "quoted_at", *fields))


def long_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag null intraday prices and compute their forward, backward and linear fills."""
    fill_methods = {
        "price_forward": "ffill",
        "price_backward": "bfill",
        "price_linear": "linear",
    }
    blocks = split_series(flag_nulls(_load_quotes(spark, data_dir, "price"), ["price"]))
    return (
        blocks.fill({name: ("price", method) for name, method in fill_methods.items()})
        .result()
        .drop("price")
    )


def long_series_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default moving averages, returns and return volatilities of intraday prices with row-based windows."""
    settings = FeatureSettings(flag_nulls=False, ewmas=[])
    features = add_features(
        _load_quotes(spark, data_dir, "price"), settings, timeline=INTRADAY
    )
    return features.selectExpr(
        "quote_id",
        "series",
        "quoted_at",
        "price",
        "price_log_return",
        *(f"price_ma_{size}d AS price_ma_{size}" for size in DEFAULT_WINDOWS),
        *(
            f"price_log_return_rolling_std_{size}d AS return_std_{size}"
            for size in DEFAULT_WINDOWS
        ),
    )


def long_series_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default EWMAs of intraday prices, plus one with a half-life of 10,000 quotes."""
    feature_specs = build_feature_specs(
        ["price"], [*DEFAULT_EWMAS, Ewma(half_life=10_000)]
    )
    return (
        split_series(_load_quotes(spark, data_dir, "price"))
        .add_ewmas(feature_specs)
        .result()
        .drop("price")
    )


def long_series_ewma_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday price EWMAs for each valid configured combination of decay and options."""
    settings = read_table(spark, data_dir, "feature_settings")
    ewmas = sweep_ewmas(
        _load_quotes(spark, data_dir, "price"), settings, timeline=INTRADAY
    )
    return ewmas.select("setting_id", "quote_id", "series", "quoted_at", "price_ewma")


def long_series_default_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all default features for intraday prices and volumes, with one row per quote and field."""
    features = add_features(
        _load_quotes(spark, data_dir, *FEED_FIELDS), timeline=INTRADAY
    )
    return stack_fields(features, ["quote_id", "series", "quoted_at"], FEED_FIELDS)


def prior_close_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each intraday quote to the last daily close before its date and compute the return from that close."""
    # Deduplicate last so the lookup's scans of the quotes do not each require a shuffle.
    quotes = read_table(spark, data_dir, "intraday_quotes").select(
        "quote_id", "series", "quoted_at", "price"
    )
    return deduplicate_quotes(
        add_prior_close(quotes, read_table(spark, data_dir, "saved_panel")).drop(
            "price"
        )
    )
