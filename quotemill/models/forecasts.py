"""Forecasting models for the next price and for future volatility.

Both are linear models on features independent of price scale, so one model is pooled over all series.
Each is fitted with a single aggregation, and its coefficients are applied as SQL expressions.
"""

import json
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.sql import aggregate, assign, literal
from quotemill.operators.returns import compute_quote_returns
from quotemill.operators.trailing import add_named_trailing_features
from quotemill.settings import Ewma, RollingStd
from quotemill.sources.files import escape_glob
from quotemill.sources.panels import save_table
from quotemill.sources.scratch import materialize
from quotemill.timeline import DAILY, PRECEDING_FRAME, CUMULATIVE_FRAME

HORIZON = 20
WARM_UP_RETURNS = 50

# Every fit starts from a naive persistence forecast as its prior, weighted as this many rows.
PRIOR_ROWS = 20

# Clip returns to this multiple of the typical return, so that a bad print does not distort later forecasts.
MAX_MOVE = 15.0

# Volatility below this threshold is treated as zero.
MIN_VOLATILITY = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def fit(self, df: DataFrame, label: str, shrinkage: float) -> "LinearModel":
        """Fit a ridge regression towards this model, weighted as ``PRIOR_ROWS`` rows plus ``shrinkage`` of the data."""
        terms = ["1D", *self.weights]
        products = [
            f"coalesce(sum({a} * {b}), 0)"
            for a in terms
            for b in (*terms, f"({label} - {self.prediction})")
        ]
        sums = np.array(df.selectExpr(*products).first()).reshape(len(terms), -1)
        gram, row_count = sums[:, :-1], sums[0, 0]
        if not row_count:
            warnings.warn(
                "there is nothing to train on, so the model is its prior", stacklevel=3
            )
        scatter = gram.diagonal() - gram[0] ** 2 / max(row_count, 1)
        weight_deltas = np.linalg.solve(
            gram + np.diag(PRIOR_ROWS + shrinkage * scatter), sums[:, -1]
        )
        # Floating-point sums depend on task order, so round to keep the model reproducible.
        weights = (
            (weight_deltas + [self.intercept, *self.weights.values()]).round(8).tolist()
        )
        return LinearModel(weights[0], dict(zip(self.weights, weights[1:])))

    @property
    def prediction(self) -> str:
        """The SQL expression for the model's prediction."""
        terms = (f"{literal(weight)} * {name}" for name, weight in self.weights.items())
        return f"({' + '.join([literal(self.intercept), *terms])})"


@dataclass(frozen=True)
class PriceModel:
    """A model of the next return and its prediction interval, in units of a series' recent absolute return."""

    drift: LinearModel
    lower: float
    upper: float

    def save(self, spark: SparkSession, path: str) -> None:
        save_table(
            spark.range(1, numPartitions=1).select(
                F.lit(json.dumps(asdict(self))).alias("model")
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        params = json.loads(
            spark.read.schema("model STRING").parquet(escape_glob(path)).first().model
        )
        return cls(LinearModel(**params["drift"]), params["lower"], params["upper"])


def _compute_clipped_returns(panel: DataFrame) -> DataFrame:
    """Extend ``compute_quote_returns`` with return_no and ``size``, the absolute return clipped using past returns."""
    returns = assign(
        compute_quote_returns(panel),
        {
            "return_no": f"row_number() {DAILY.over()}",
            "typical": f"exp(avg(ln(abs(log_return))) {DAILY.over(PRECEDING_FRAME)})",
        },
    )
    return assign(
        returns, {"size": f"least(abs(log_return), {MAX_MOVE} * typical)"}
    ).drop("typical")


def _build_price_features(panel: DataFrame) -> DataFrame:
    """Build each quote's lagged features and its label ``move``, the return in units of ``scale``."""
    lagged_df = assign(
        _compute_clipped_returns(panel),
        {
            "size": f"lag(size) {DAILY.over()}",
            "last": f"lag(sign(log_return) * size) {DAILY.over()}",
        },
    )
    feature_specs = {
        "fast_size": ("size", Ewma(half_life=5)),
        "slow_size": ("size", Ewma(half_life=120)),
        "week": ("last", Ewma(span=5)),
        "month": ("last", Ewma(span=20)),
    }
    # Variance grows with the number of trading days since the last quote, which excludes weekends.
    time_factor = "sqrt(greatest(1, (datediff(quote_date, previous_date) - 2) * 5 / 7))"
    scale = f"greatest((0.7 * fast_size + 0.3 * slow_size) * {time_factor}, {MIN_VOLATILITY})"
    features_df = assign(
        add_named_trailing_features(lagged_df, feature_specs).filter(
            f"return_no >= {WARM_UP_RETURNS}"
        ),
        {"scale": scale},
    )
    scaled_exprs = {name: f"{name} / scale" for name in ("last", "week", "month")}
    return assign(
        features_df,
        scaled_exprs
        | {"move": f"sign(log_return) * least(abs(log_return) / scale, {MAX_MOVE})"},
    )


def train_price_model(
    panel: DataFrame, cutoff_date: date, model_path: str, coverage: float = 0.9
) -> PriceModel:
    """Train a price model on quotes before ``cutoff_date`` and save it.

    The prediction interval contains a ``coverage`` fraction of the training residuals.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")
    features = ["last", "week", "month"]
    train_df = materialize(
        _build_price_features(
            panel.filter(f"quote_date < DATE '{cutoff_date}'")
        ).select(*features, "move")
    )
    drift = LinearModel(0.0, dict.fromkeys(features, 0.0)).fit(
        train_df, "move", shrinkage=1.0
    )
    tail_prob = (1 - coverage) / 2
    lower, upper = _histogram_quantiles(
        train_df, f"move - {drift.prediction}", [tail_prob, 1 - tail_prob]
    )
    model = PriceModel(drift, min(lower, 0.0), max(upper, 0.0))
    model.save(panel.sparkSession, model_path)
    return model


def _histogram_quantiles(
    df: DataFrame, residual_sql: str, probabilities: Sequence[float]
) -> list[float]:
    """Estimate quantiles from a histogram with a Laplace prior. Unlike a sketch, this is deterministic."""
    bin_offset = round(100 * MAX_MOVE)
    bins = np.arange(-bin_offset, bin_offset + 1) / 100
    counts = PRIOR_ROWS * np.exp(-np.abs(bins)) / 200
    binned_df = assign(
        df,
        {
            "bin": f"int(rint(100 * greatest({-MAX_MOVE}, least({MAX_MOVE}, {residual_sql})))) + {bin_offset}"
        },
    )
    for row in aggregate(binned_df, ["bin"], {"rows": "count(*)"}).collect():
        counts[row.bin] += row.rows
    return bins[
        np.searchsorted(counts.cumsum(), np.multiply(probabilities, counts.sum()))
    ].tolist()


def forecast_prices(panel: DataFrame, start_date: date, model_path: str) -> DataFrame:
    """Forecast each quote on or after ``start_date`` with the saved model, using only the quotes before it."""
    model = PriceModel.load(panel.sparkSession, model_path)

    def build_price_sql(offset: float) -> str:
        # Clip the exponent to keep prices finite and positive for any history.
        log_return = f"scale * ({model.drift.prediction} + {literal(offset)})"
        return f"previous_price * exp(greatest(-20, least(20, {log_return})))"

    features_df = _build_price_features(panel).filter(
        f"quote_date >= DATE '{start_date}'"
    )
    return features_df.selectExpr(
        *DAILY.columns,
        "price",
        "previous_price",
        f"{build_price_sql(0.0)} AS forecast",
        f"{build_price_sql(model.lower)} AS lower_bound",
        f"{build_price_sql(model.upper)} AS upper_bound",
    )


_VOLATILITY_HALF_LIVES = {"size_3": 3, "size_10": 10, "size_40": 40}
_VOLATILITY_FEATURES = (*_VOLATILITY_HALF_LIVES, "size_ever")


def _build_volatility_features(panel: DataFrame) -> DataFrame:
    """Compute each return's trailing and forward standard deviations, and log volatilities relative to ``level``."""
    returns = _compute_clipped_returns(panel).selectExpr(
        *DAILY.columns,
        "return_no",
        "log_return",
        "size",
        f"avg(size) {DAILY.over(CUMULATIVE_FRAME)} AS size_ever",
        f"sqrt(avg(size * size) {DAILY.over(CUMULATIVE_FRAME)}) AS level",
        f"lead(log_return, {HORIZON}) {DAILY.over()} AS later_return",
    )
    feature_specs = {
        name: ("size", Ewma(half_life=half_life))
        for name, half_life in _VOLATILITY_HALF_LIVES.items()
    }
    feature_specs["trailing_std"] = ("log_return", RollingStd(HORIZON))
    feature_specs["future_std"] = (
        "later_return",
        RollingStd(HORIZON, min_samples=HORIZON),
    )
    features_df = add_named_trailing_features(returns, feature_specs).filter(
        f"return_no >= {WARM_UP_RETURNS} AND trailing_std > {MIN_VOLATILITY}"
    )
    return assign(
        features_df,
        {name: f"ln(0.05 + {name} / level)" for name in _VOLATILITY_FEATURES},
    )


def train_volatility_model(panel: DataFrame, cutoff_date: date) -> LinearModel:
    """Train a mean-reverting volatility model using only prices before ``cutoff_date``."""
    features_df = _build_volatility_features(
        panel.filter(f"quote_date < DATE '{cutoff_date}'")
    )
    train_df = features_df.selectExpr(
        *_VOLATILITY_FEATURES, "ln(try_divide(future_std, level)) AS outcome"
    )
    prior = LinearModel(
        0.0,
        dict.fromkeys(_VOLATILITY_FEATURES, 0.0) | {"size_10": 0.5, "size_ever": -0.5},
    )
    # Exclude extreme outcomes: they come from bad prints or stale prices, which cannot be predicted.
    return prior.fit(train_df.filter("abs(outcome) < 2"), "outcome", shrinkage=0.01)


def forecast_volatilities(
    panel: DataFrame, start_date: date, model: LinearModel
) -> DataFrame:
    """Forecast the standard deviation of the next 20 returns; future_std is the realised value, null until known."""
    features_df = _build_volatility_features(panel).filter(
        f"quote_date >= DATE '{start_date}'"
    )
    forecast_sql = f"level * exp({model.prediction}) AS forecast_std"
    return features_df.selectExpr(
        *DAILY.columns, "trailing_std", "future_std", forecast_sql
    )
