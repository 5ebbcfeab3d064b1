"""Tests for queries with no SQL equivalent, using brute-force references, invariants or held-out values."""

import math

import numpy as np
import pandas as pd
import pytest

from quotemill.models.clusters import cluster_series
from quotemill.models.regimes import fill_by_regime
from quotemill.operators.gaps import fill_gaps
from quotemill.operators.returns import compute_daily_returns
from quotemill.queries import (
    correlations,
    exports,
    exports_sql,
    features,
    forecasting,
    gaps,
    scaling,
)
from quotemill.queries.correlations_sql import WIDE_MATRICES
from quotemill.queries.shared_sql import BY_DAY, DAILY_RETURNS, QUOTE_RETURNS
from quotemill.schema import FIELDS
from quotemill.settings import Curve
from quotemill.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_close,
    assert_same_table,
    collect_columns,
    make_daily_df,
)

ROW_KEYS = ["series", "quote_date"]


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_saved_panel_columns(tables) -> dict[str, list]:
    return tables.sql("FROM saved_panel ORDER BY series, quote_date").to_pydict()


def read_returns_matrix(tables) -> pd.DataFrame:
    return (
        tables.sql(DAILY_RETURNS)
        .to_pandas()
        .pivot(index="quote_date", columns="series", values="r")
    )


def test_cubic_spline_matches_a_dense_solve(spark, tables):
    saved = read_saved_panel_columns(tables)
    filled = collect_columns(gaps.fill_cubic_spline(spark, tables.folder))
    expected = list(saved["price"])
    prices = np.array(saved["price"], dtype=float)
    for series_idx in (
        pd.Series(saved["series"]).groupby(saved["series"]).indices.values()
    ):
        knots = series_idx[np.isfinite(prices[series_idx])]
        if len(knots) > 1:
            missing_idx = np.array(
                [row for row in range(knots[0], knots[-1]) if expected[row] is None],
                dtype=int,
            )
            for row, value in zip(
                missing_idx,
                brute_force.natural_spline(knots, prices[knots], missing_idx),
            ):
                expected[row] = value
    assert_close(filled["price"], expected, atol=1e-9)
    assert filled["price_was_null"] == [int(price is None) for price in saved["price"]]


@pytest.mark.parametrize(
    "query", [gaps.fill_b_spline, gaps.fill_chebyshev, gaps.fill_radial_basis]
)
def test_local_curves_match_a_dense_solve(spark, tmp_path, query):
    rng = np.random.default_rng(0)
    prices = 100 + rng.normal(size=60).cumsum()
    observed_idx = np.union1d([0, 59], rng.choice(60, 40))
    panel = make_daily_df(
        spark,
        "price",
        a=[price if row in observed_idx else None for row, price in enumerate(prices)],
    )
    panel.write.parquet(str(tmp_path / "saved_panel.parquet"))
    for missing_idx in np.setdiff1d(np.arange(60), observed_idx):
        prices[missing_idx] = brute_force.interpolate_locally(
            query.__name__.removeprefix("fill_").upper(),
            observed_idx,
            prices[observed_idx],
            missing_idx,
        )
    assert_close(collect_columns(query(spark, str(tmp_path)))["price"], prices)


def test_compare_curve_fills_reports_holdout_errors(spark, tmp_path):
    prices = 100 + np.random.default_rng(0).normal(size=30).cumsum()
    errors = []
    make_daily_df(spark, "price", a=prices).write.parquet(
        str(tmp_path / "saved_panel.parquet")
    )
    for holdout_idx in range(1, 29):
        train_idx = np.flatnonzero((np.arange(30) - holdout_idx) % 5)
        predictions = [np.interp(holdout_idx, train_idx, prices[train_idx])]
        predictions += list(
            brute_force.natural_spline(
                train_idx, prices[train_idx], np.array([holdout_idx])
            )
        )
        predictions += [
            brute_force.interpolate_locally(
                curve.name, train_idx, prices[train_idx], holdout_idx
            )
            for curve in list(Curve)[1:]
        ]
        errors.append(np.abs(np.array(predictions) - prices[holdout_idx]))
    assert gaps.compare_curve_fills(spark, str(tmp_path)).first()[1:] == pytest.approx(
        (28, *np.mean(errors, axis=0))
    )


@pytest.mark.parametrize(
    "query",
    [
        gaps.fill_b_spline,
        gaps.fill_chebyshev,
        gaps.fill_radial_basis,
        gaps.fill_regime_aware,
    ],
)
def test_fitted_fills_impute_only_interior_gaps(spark, tables, query):
    saved = read_saved_panel_columns(tables)
    filled = collect_columns(query(spark, tables.folder))
    assert [filled[key] for key in ROW_KEYS] == [saved[key] for key in ROW_KEYS]
    for field in FIELDS:
        before, after = (
            np.array(table[field], dtype=object) for table in (saved, filled)
        )
        was_null = np.array([value is None for value in before])
        knots = pd.Series(np.isfinite(before.astype(float))).groupby(saved["series"])
        is_interior_gap = (
            was_null & (knots.cumsum() > 0) & (knots.cumsum() < knots.transform("sum"))
        )
        assert np.isfinite(after[is_interior_gap].astype(float)).all()
        assert_close(
            list(after[~is_interior_gap]),
            list(before[~is_interior_gap]),
            rtol=0,
            atol=0,
        )
        assert filled[f"{field}_was_null"] == was_null.astype(int).tolist()


@pytest.mark.parametrize(
    ("method", "error_vs_linear"),
    [
        (Curve.B_SPLINE, 1.15),
        (Curve.CHEBYSHEV, 1.15),
        (Curve.RADIAL_BASIS, 1.15),
        ("by regime", 0.97),
    ],
)
def test_fitted_fills_recover_held_out_prices(spark, data_set, method, error_vs_linear):
    actual_df = read_table(spark, data_set.folder, "saved_panel").select(
        *ROW_KEYS, "price"
    )
    masked_df = actual_df.selectExpr(
        *ROW_KEYS,
        "if(pmod(xxhash64(series, quote_date), 10) = 0, NULL, price) AS price",
    )
    if method == "by regime" and actual_df.select("series").distinct().count() < 24:
        pytest.skip("too few series to have peers")

    def median_error(filled_df):
        actual, masked, predicted = (
            np.array(collect_columns(df)["price"], dtype=float)
            for df in (actual_df, masked_df, filled_df)
        )
        is_holdout = np.isnan(masked) & (actual > 0)
        return np.nanmedian(np.abs(predicted[is_holdout] / actual[is_holdout] - 1))

    if method == "by regime":
        filled_df = fill_by_regime(
            masked_df, cluster_series(compute_daily_returns(masked_df))
        )
    else:
        filled_df = fill_gaps(masked_df, method)
    assert median_error(filled_df) < error_vs_linear * median_error(
        fill_gaps(masked_df, "linear")
    )


def test_approx_correlated_pairs_have_exact_values_and_high_recall(spark, tables):
    returns = read_returns_matrix(tables)
    expected_pairs = brute_force.find_correlated_pairs(returns)
    result = correlations.approx_correlated_pairs(spark, tables.folder).collect()
    assert (
        len({row[:2] for row in result})
        == len(result)
        >= math.floor(0.9 * len(expected_pairs))
    )
    for a, b, shared_days, correlation in result:
        assert correlation == pytest.approx(expected_pairs[a, b], abs=1e-10)
        assert shared_days == len(returns[[a, b]].dropna())


def test_factors_are_the_leading_eigenvectors(spark, tables):
    vectors = brute_force.unit_vectors(read_returns_matrix(tables))
    matrix = (vectors.T @ vectors).to_numpy()
    result = to_pandas_df(correlations.common_return_factors(spark, tables.folder))
    loadings = (
        result.pivot(index="series", columns="component", values="loading")
        .loc[vectors.columns]
        .to_numpy()
    )
    eigenvalues = np.linalg.eigvalsh(matrix)[::-1][:3]
    assert len(result) == loadings.size
    np.testing.assert_allclose(
        result.eigenvalue, eigenvalues[result.component - 1], rtol=1e-9
    )
    np.testing.assert_allclose(result.explained_share * len(matrix), result.eigenvalue)
    np.testing.assert_allclose(matrix @ loadings, loadings * eigenvalues, atol=1e-8)
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-8)
    assert (loadings.sum(axis=0) >= 0).all()


def test_repair_returns_nearest_valid_correlation_matrix(spark, tables):
    result = correlations.repair_correlation_matrices(spark, tables.folder).toArrow()
    expected_sql = f"""SELECT panel_id, column_a, column_b,
        if(column_a = column_b, 1, coalesce(correlation, 0)) AS raw_correlation FROM ({WIDE_MATRICES})"""
    assert_same_table(
        result.drop_columns("repaired_correlation"), tables.sql(expected_sql)
    )
    for _, cells in (
        result.to_pandas().sort_values(["column_a", "column_b"]).groupby("panel_id")
    ):
        raw, repaired = (
            cells[f"{kind}_correlation"].to_numpy().reshape(15, 15)
            for kind in ("raw", "repaired")
        )
        assert np.array_equal(repaired, repaired.T) and (np.diag(repaired) == 1).all()
        assert np.linalg.eigvalsh(repaired)[0] >= -1e-8
        # Optimality: up to a diagonal term, the correction is positive semidefinite and orthogonal to the repaired matrix.
        correction = repaired - raw - np.diag(np.diag((repaired - raw) @ repaired))
        assert (
            np.linalg.eigvalsh(correction)[0] >= -1e-6
            and np.abs(correction @ repaired).max() <= 1e-6
        )


def test_clusters_are_compact_and_converged(spark, tables):
    vectors = brute_force.unit_vectors(read_returns_matrix(tables)).T
    result = to_pandas_df(
        correlations.cluster_series_by_returns(spark, tables.folder)
    ).set_index("series")
    assert sorted(result.index) == sorted(vectors.index)
    result = result.loc[vectors.index]
    n = len(vectors)
    k = min(12, len(vectors.drop_duplicates()))
    assert set(result.cluster_no) == set(range(k))
    centroids = vectors.groupby(result.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(vectors.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(n), result.cluster_no], atol=1e-9
    )
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    if n > 20:
        total_sum_of_squares = ((vectors - vectors.mean()) ** 2).to_numpy().sum()
        assert (result.distance**2).sum() <= 0.95 * (n - k) / (
            n - 1
        ) * total_sum_of_squares


def test_quantile_scale_approximates_exact_rank_and_preserves_order(spark, tables):
    quotes = tables.sql("SELECT DISTINCT * FROM intraday_quotes").to_pandas()
    result = to_pandas_df(scaling.quantile_scale(spark, tables.folder))
    joined_df = quotes.merge(result, on=["quote_id", "series"], validate="1:1")
    assert len(joined_df) == len(quotes) == len(result)
    for field in ("price", "volume"):
        assert (
            joined_df[f"{field}_scaled"].notna() == np.isfinite(joined_df[field])
        ).all()
        for _, group in (
            joined_df[np.isfinite(joined_df[field])]
            .sort_values(field)
            .groupby("series")
        ):
            values, scaled = (
                group[field].to_numpy(),
                group[f"{field}_scaled"].to_numpy(),
            )
            min_rank, max_rank = (
                np.searchsorted(values, values, side) / len(values)
                for side in ("left", "right")
            )
            assert ((min_rank - 0.01).clip(0) <= scaled).all() and (
                scaled <= (max_rank + 0.01).clip(0, 1)
            ).all()
            assert (np.diff(scaled) >= 0).all() and (
                np.diff(scaled)[np.diff(values) == 0] == 0
            ).all()


def test_power_scale_finds_maximum_likelihood_exponent(spark, tables):
    result = collect_columns(scaling.power_scale(spark, tables.folder))
    assert_close(
        result["volume"], read_saved_panel_columns(tables)["volume"], rtol=0, atol=0
    )
    df = pd.DataFrame(result)
    assert (df.volume_scaled.notna() == np.isfinite(df.volume)).all()
    assert (df.groupby("series").exponent.nunique(dropna=False) == 1).all()
    for _, group in df[np.isfinite(df.volume)].groupby("series"):
        if group.volume.nunique() < 2:
            assert group.exponent.isna().all() and (group.volume_scaled == 0).all()
            continue
        assert group.exponent.iloc[0] == pytest.approx(
            brute_force.fit_yeo_johnson_exponent(group.volume.to_numpy()), abs=5e-4
        )
        y = brute_force.yeo_johnson(group.volume, group.exponent.iloc[0])
        np.testing.assert_allclose(
            group.volume_scaled, ((y - y.mean()) / y.std()).astype(float), atol=1e-6
        )


def test_each_selected_scaler_satisfies_its_invariants(spark, tables):
    df = to_pandas_df(scaling.choose_scaler(spark, tables.folder))
    assert len(df) == len(FIELDS) * len(read_saved_panel_columns(tables)["series"])
    assert (
        df.scaled_value.notna() == np.isfinite(df.field_value)
    ).all() and df.scaler.nunique() > 1
    for _, group in (
        df[df.scaled_value.notna()]
        .sort_values("field_value")
        .groupby(["series", "field_name"])
    ):
        (scaler,), scaled = group.scaler.unique(), group.scaled_value.to_numpy()
        assert (np.diff(scaled) >= -1e-12).all()
        if group.field_value.nunique() == 1:
            assert (scaled == 0).all()
        elif scaler in ("standard", "power"):
            assert (scaled.mean(), scaled.std()) == pytest.approx((0, 1), abs=1e-6)
        elif scaler == "minmax":
            assert (scaled.min(), scaled.max()) == (0, 1)
        elif scaler == "robust":
            q1, median, q3 = np.quantile(scaled, [0.25, 0.5, 0.75])
            assert (median, q3 - q1) == pytest.approx((0, 1), abs=1e-6)
        else:
            assert scaler == "quantile" and scaled.mean() == pytest.approx(
                0.5, abs=0.01
            )


def test_tuned_alpha_minimizes_mean_squared_error(spark, tables):
    returns = (
        tables.sql(f"FROM ({QUOTE_RETURNS}) ORDER BY quote_date")
        .to_pandas()
        .groupby("series")
        .log_return
    )
    result = forecasting.tune_ewma_alpha(spark, tables.folder).collect()
    assert {row.series: row.return_count for row in result} == returns.size()[
        returns.size() >= 50
    ].to_dict()
    for row in result:
        abs_returns = returns.get_group(row.series).abs()
        errors = {
            a: ((abs_returns.ewm(alpha=a).mean().shift() - abs_returns) ** 2).mean()
            for a in np.arange(1, 101) / 100
        }
        assert row.mean_squared_error == pytest.approx(
            errors[row.alpha], rel=1e-9, abs=0
        )
        assert row.mean_squared_error == pytest.approx(
            min(errors.values()), rel=1e-9, abs=0
        )


def test_regimes_are_distinct_and_persistent(spark, tables):
    result = forecasting.volatility_regimes(spark, tables.folder).toArrow()
    expected_sql = f"""SELECT series, quote_date, log_return FROM ({QUOTE_RETURNS})
        WINDOW own AS (PARTITION BY series) QUALIFY count(*) OVER own >= 200 AND var_pop(log_return) OVER own > 0"""
    assert_same_table(result.drop_columns("regime"), tables.sql(expected_sql))
    df = result.to_pandas().sort_values(ROW_KEYS)
    mean_abs_returns = (
        df.log_return.abs().groupby([df.series, df.regime]).mean().unstack()
    )
    assert (
        list(mean_abs_returns.columns) == ["calm", "turbulent"]
        and mean_abs_returns.notna().all(axis=1).mean() >= 0.8
    )
    assert (mean_abs_returns.turbulent / mean_abs_returns.calm).median() >= 1.6
    assert 0.1 <= (df.regime == "turbulent").mean() <= 0.6
    assert len(df) / (df.regime != df.groupby("series").regime.shift()).sum() >= 15


def test_price_forecasts_are_accurate_out_of_sample(spark, tables):
    result = forecasting.forecast_next_price(spark, tables.folder).toArrow()
    expected_sql = f"SELECT * EXCLUDE (log_return, t) FROM ({QUOTE_RETURNS}) WHERE t >= 50 AND quote_date >= '2024-07-01'"
    assert_same_table(
        result.select([*ROW_KEYS, "price", "previous_price"]), tables.sql(expected_sql)
    )
    df = result.to_pandas()
    assert df.eval("0 < lower_bound <= forecast <= upper_bound < inf").all()
    if len(df) >= 2000:
        naive_error = np.log(df.previous_price / df.price).abs().median()
        assert np.log(df.forecast / df.price).abs().median() <= 1.05 * naive_error
        assert 0.86 <= df.eval("lower_bound <= price <= upper_bound").mean() <= 0.94
        assert np.log(df.upper_bound / df.lower_bound).median() <= 8 * naive_error


def test_volatility_forecasts_outperform_trailing_std(spark, tables):
    result = forecasting.forecast_volatility(spark, tables.folder).toArrow()
    expected_sql = f"""SELECT series, quote_date, stddev_samp(log_return) OVER ({BY_DAY} ROWS 19 PRECEDING) AS trailing_std,
            stddev_samp(log_return) OVER ahead AS future_std
        FROM ({QUOTE_RETURNS}) WINDOW ahead AS ({BY_DAY} ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)
        QUALIFY t >= 50 AND count(*) OVER ahead = 20 AND least(trailing_std, future_std) > 1e-12
            AND quote_date >= '2024-07-01'"""
    assert_same_table(result.drop_columns("forecast_std"), tables.sql(expected_sql))
    df = result.to_pandas()
    assert df.eval("0 < forecast_std < inf").all()
    model_error, naive_error = (
        np.log(df[column] / df.future_std).abs().mean()
        for column in ("forecast_std", "trailing_std")
    )
    if len(df) >= 2000:
        assert model_error <= (0.95 if len(df) >= 20_000 else 0.99) * naive_error


def test_return_quantiles_are_within_their_rank_error(spark, tables):
    pooled_returns_sql = f"""SELECT coalesce(commodity, 'unlisted') AS commodity, list(log_return ORDER BY log_return) AS returns
        FROM ({QUOTE_RETURNS}) LEFT JOIN series_catalog USING (series) GROUP BY ALL"""
    returns = dict(zip(*tables.sql(pooled_returns_sql).to_pydict().values()))
    result = sorted(features.approx_return_quantiles(spark, tables.folder).collect())
    assert [row[:2] for row in result] == [
        (name, p) for name in sorted(returns) for p in (1, 5, 25, 50, 75, 95, 99)
    ]
    for commodity, percentile, count, quantile in result:
        assert count == len(returns[commodity])
        ranks = (
            math.floor((percentile / 100 - 0.001) * count),
            math.ceil((percentile / 100 + 0.001) * count) + 1,
        )
        low, high = (returns[commodity][rank - 1] for rank in np.clip(ranks, 1, count))
        assert low - 1e-12 <= quantile <= high + 1e-12


def test_overlap_estimates_are_within_five_percent(spark, tables):
    exact = tables.sql(f"{exports_sql.EXACT_OVERLAP} ORDER BY month_start").to_pydict()
    result = collect_columns(
        exports.approx_export_overlap(spark, tables.folder), ["month_start"]
    )
    assert (result["month_start"], result["line_count"]) == (
        exact["month_start"],
        exact["line_count"],
    )
    for kind in ("series", "quote"):
        assert result[f"{kind}_estimate"] == pytest.approx(
            exact[f"{kind}_count"], rel=0.05, abs=2
        )
