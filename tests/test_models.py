"""Tests for scalers, factors, clusters, regimes and forecasters on small inputs with known results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from quotemill.functions.sql import assign
from quotemill.models import clusters, forecasts, scalers
from quotemill.models.clusters import cluster_series
from quotemill.models.factors import principal_components
from quotemill.models.regimes import fill_by_regime, label_regimes
from quotemill.models.scaler_choice import choose_scalers
from quotemill.models.tuning import tune_alpha
from quotemill.sources.tables import read_table
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_close,
    assert_same_table,
    collect_columns,
    make_daily_df,
    day,
    make_returns_df,
)

CUTOFF = date(2024, 7, 1)


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("standard", [-1.341641, -0.447214, 0.447214, 1.341641]),
        ("minmax", [0, 1 / 3, 2 / 3, 1]),
        ("robust", [-1, -1 / 3, 1 / 3, 1]),
    ],
)
def test_linear_scalers(spark, method, expected):
    panel = make_daily_df(
        spark, a=[1, 2, 3, 4, None, NAN, INF], constant=[0.1] * 3, unfitted=[1]
    )
    fitted = scalers.fit_linear(panel.where("series != 'unfitted'"), method, ["x"])
    scaled = collect_columns(scalers.apply_linear(panel, fitted, ["x"]))["x_scaled"]
    assert_close(
        scaled, [*expected, None, None, None, 0, 0, 0, None], rtol=1e-6, atol=0
    )


def test_power_transform_handles_any_sign_and_magnitude(spark):
    rng = np.random.default_rng(0)
    samples = {
        "huge": 1e10 / rng.uniform(1, 2, 80) ** 3,
        "mixed": rng.lognormal(size=80) - 2,
        "negative": -rng.lognormal(8, 1, 80),
        "zeros": np.r_[np.zeros(40), rng.lognormal(3, 1, 40)],
    }
    panel = make_daily_df(spark, **samples, constant=[2, 2, NAN], unfitted=[1, 2])
    fitted = scalers.fit_power_transform(panel.where("series != 'unfitted'"), ["x"])
    by_series = pd.DataFrame(
        collect_columns(scalers.apply_power_transform(panel, fitted, ["x"]))
    ).groupby("series")
    for name, values in samples.items():
        exponent = by_series.get_group(name).x_exponent.iloc[0]
        assert exponent == pytest.approx(
            brute_force.fit_yeo_johnson_exponent(values), abs=5e-4
        )
        y = brute_force.yeo_johnson(values, exponent)
        np.testing.assert_allclose(
            by_series.get_group(name).x_scaled,
            ((y - y.mean()) / y.std()).astype(float),
            atol=1e-7,
        )
    np.testing.assert_array_equal(by_series.get_group("constant").x_scaled, [0, 0, NAN])
    assert by_series.get_group("unfitted").x_scaled.isna().all()


def test_scaler_is_selected_by_distribution(spark):
    rng = np.random.default_rng(0)
    samples = {
        "standard": rng.normal(size=500),
        "minmax": rng.uniform(size=500),
        "robust": np.r_[rng.normal(100, 1, 499), 1000],
        "power": rng.lognormal(9, 0.8, 500),
        "quantile": np.r_[np.zeros(400), rng.lognormal(size=100)],
    }
    selected = (
        choose_scalers(make_daily_df(spark, **samples), ["x"])
        .select("series", "scaler")
        .collect()
    )
    assert dict(selected) == dict(zip(samples, samples))


def generate_grouped_returns(num_groups=4, group_size=8, num_days=150) -> pd.DataFrame:
    rng = np.random.default_rng(0)
    values = np.repeat(
        rng.normal(size=(num_days, num_groups)), group_size, axis=1
    ) + rng.normal(size=(num_days, num_groups * group_size))
    return pd.DataFrame(values * rng.uniform(0.1, 10, num_groups * group_size)).rename(
        columns="s{:02}".format
    )


def test_iterative_pca_matches_single_pass(spark):
    returns = make_returns_df(spark, generate_grouped_returns())
    iterative_result = principal_components(returns, matrix_cells=150 * 14).toArrow()
    assert_same_table(
        iterative_result, principal_components(returns).toArrow(), atol=1e-4
    )


@pytest.mark.parametrize("copies", [0, 1, 2, 5])
def test_components_are_orthonormal_for_duplicate_series(spark, copies):
    matrix = pd.DataFrame(
        {f"c{n}": generate_grouped_returns().s00 for n in range(copies)}
        | {"flat": np.zeros(150)}
    )
    result = collect_columns(
        principal_components(make_returns_df(spark, matrix)), ["series", "component"]
    )
    num_components = min(copies, 3)
    loadings = np.reshape(result["loading"], (copies, num_components))
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(num_components), atol=1e-9)
    np.testing.assert_allclose(
        np.ones((copies, copies)) @ loadings,
        loadings * result["eigenvalue"][:num_components],
        atol=1e-9,
    )


def test_clustering_recovers_synthetic_groups(spark):
    labels = collect_columns(
        cluster_series(make_returns_df(spark, generate_grouped_returns()), 4),
        ["series"],
    )["cluster_no"]
    assert sorted(tuple(set(group)) for group in np.reshape(labels, (4, 8))) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("distinct", "copies"), [(0, 0), (1, 20), (3, 2), (5, 4), (12, 1), (13, 1)]
)
def test_no_cluster_is_empty(spark, distinct, copies):
    columns = {
        f"{n}-{copy}": generate_grouped_returns().iloc[:, n]
        for n in range(distinct)
        for copy in range(copies)
    }
    returns = make_returns_df(spark, pd.DataFrame(columns | {"flat": np.zeros(150)}))
    result = collect_columns(cluster_series(returns), ["series"])
    assert set(result["cluster_no"]) == set(range(min(distinct, 12)))
    assert distinct > 12 or max(result["distance"], default=0) < 1e-9


def make_regime_mask(length=600) -> np.ndarray:
    return np.arange(length) // 60 % 3 == 2


def test_synthetic_regimes_are_recovered_despite_price_outlier(spark):
    prices = np.exp(
        np.cumsum(
            np.random.default_rng(0).normal(size=600)
            * np.where(make_regime_mask(), 0.03, 0.01)
        )
    )
    prices[30] *= 10
    result = collect_columns(
        label_regimes(
            make_daily_df(spark, "price", a=prices, flat=[1] * 300, short=prices[:200])
        )
    )
    assert set(result["series"]) == {"a"}
    assert (
        np.mean((np.array(result["regime"]) == "turbulent") == make_regime_mask()[1:])
        > 0.93
    )


def test_halted_series_is_filled_from_cluster_peers(spark):
    rng = np.random.default_rng(0)
    log_returns = (rng.normal(size=600) + 0.2 * rng.normal(size=(6, 600))) * np.where(
        make_regime_mask(), 0.03, 0.01
    )
    actual = dict(zip("abcdef", np.exp(log_returns.cumsum(axis=1))))
    halted = [
        None if 280 <= row < 380 else price for row, price in enumerate(actual["a"])
    ]
    panel = make_daily_df(
        spark, "price", **actual | {"a": halted, "z": [-1, None, 3, None]}
    )
    single_cluster_df = spark.createDataFrame(
        [(name, 0) for name in actual], "series STRING, cluster_no INT"
    )
    filled = collect_columns(fill_by_regime(panel, single_cluster_df))

    def mean_abs_log_error(predicted):
        return np.abs(np.log(predicted[:600] / actual["a"])).mean()

    assert mean_abs_log_error(filled["price"]) < 0.4 * mean_abs_log_error(
        brute_force.fill(halted, "linear")
    )
    assert set(filled["regime"][305:355]) == {"turbulent"} and filled["price"][-4:] == [
        -1,
        1,
        3,
        None,
    ]


def test_alpha_is_high_only_where_volatility_shifts(spark):
    signs = np.random.default_rng(0).choice([-1, 1], 600)
    series = {
        "shifting": np.exp(np.cumsum(signs * np.where(make_regime_mask(), 0.05, 0.01))),
        "steady": np.exp(np.cumsum(signs * np.tile([0.01, 0.03], 300))),
    }
    result = collect_columns(
        tune_alpha(make_daily_df(spark, "price", **series, short=range(1, 51))),
        ["series"],
    )
    assert (result["series"], result["alpha"]) == (["shifting", "steady"], [1.0, 0.01])


def test_forecasts_have_no_lookahead_bias(spark, odd_tables, tmp_path):
    def train_and_forecast(panel, name):
        forecasts.train_price_model(panel, CUTOFF, str(tmp_path / name))
        prices = forecasts.forecast_prices(panel, CUTOFF, str(tmp_path / name)).where(
            "quote_date <= '2024-08-01'"
        )
        volatilities = forecasts.forecast_volatilities(
            panel, CUTOFF, forecasts.train_volatility_model(panel, CUTOFF)
        )
        return (
            prices.drop("price").toArrow(),
            volatilities.where("quote_date < '2024-08-01'")
            .drop("future_std")
            .toArrow(),
        )

    panel = read_table(spark, odd_tables.folder, "saved_panel")
    perturbed_df = assign(
        panel,
        {"price": "price * if(quote_date < '2024-08-01', 1, day(quote_date) + 1)"},
    )
    for original, rerun in zip(
        train_and_forecast(panel, "original"),
        train_and_forecast(perturbed_df, "changed"),
    ):
        assert original.num_rows > 100
        assert_same_table(rerun, original, rtol=0, atol=0)


def test_fitted_weights_change_smoothly_with_training_size(spark):
    train_df = spark.range(2000).selectExpr("id", "sin(id) AS x", "3 * sin(id) AS y")
    prior = forecasts.LinearModel(0.0, {"x": 1.0})
    weight_5, weight_199, weight_200, weight_2000 = (
        prior.fit(train_df.where(f"id < {n}"), "y", 0).weights["x"]
        for n in (5, 199, 200, 2000)
    )
    assert (
        1 < weight_5 < weight_199 <= weight_200 < weight_199 + 0.01 < weight_2000
        and weight_2000 == pytest.approx(3, abs=0.05)
    )
    with pytest.warns(UserWarning, match="nothing to train on"):
        assert prior.fit(train_df.limit(0), "y", 0) == prior


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "SETTLED", -1)
    monkeypatch.setattr(clusters, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        cluster_series(
            make_daily_df(spark, "log_return", a=np.sin(range(70)), b=np.cos(range(70)))
        )


@pytest.mark.filterwarnings("ignore:there is nothing to train on")
def test_forecasts_work_without_any_training_rows(spark, tmp_path):
    panel = make_daily_df(
        spark,
        "price",
        a=np.exp(np.random.default_rng(0).normal(0, 0.01, 80).cumsum()),
        flat=[2] * 80,
    )
    model = forecasts.train_price_model(panel, day(0), str(tmp_path / "model"))
    assert forecasts.PriceModel.load(spark, str(tmp_path / "model")) == model
    prices = forecasts.forecast_prices(panel, day(0), str(tmp_path / "model"))
    assert (
        prices.where(
            "0 < lower_bound AND forecast = previous_price AND forecast < upper_bound"
        ).count()
        == 60
    )
    volatilities = forecasts.forecast_volatilities(
        panel, day(0), forecasts.train_volatility_model(panel, day(0))
    )
    assert volatilities.where("forecast_std BETWEEN 0.005 AND 0.02").count() == 30
