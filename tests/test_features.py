"""Tests for the end-to-end feature pipeline and parameter sweeps over a settings table."""

import pytest

from quotemill.operators.reshape import side_by_side
from quotemill.plans import sweeps
from quotemill.plans.features import add_features, build_features_from_folder
from quotemill.settings import Curve, FeatureSettings
from quotemill.sources.tables import read_table
from tests.support import NAN, assert_same_table, collect_columns, make_daily_df, day

NO_FEATURES = {"moving_averages": [], "ewmas": [], "returns": [], "rolling": []}


def test_default_settings_produce_21_columns_per_field(spark, downloads):
    features_df = build_features_from_folder(spark, str(downloads)).table
    assert (features_df.count(), len(features_df.columns)) == (12, 107)
    assert [name for name in features_df.columns if name.startswith("volume")][:13] == [
        "volume",
        "volume_was_null",
        *(f"volume_ma_{window_size}d" for window_size in (20, 50, 200, 365, 730)),
        *(f"volume_ewma_{decay}" for decay in ("alpha_0_1", "span_20", "hl_10")),
        "volume_log_return",
        "volume_rolling_std_20d",
        "volume_log_return_rolling_std_20d",
    ]


def test_features_have_no_lookahead_or_cross_series_leakage(spark):
    values = [None if i % 7 > 4 else 100 + (i * 37) % 11 for i in range(120)]
    baseline_df = add_features(make_daily_df(spark, a=values))
    extended_df = add_features(
        make_daily_df(spark, a=[*values, NAN, 1e9], b=[5] * 40).repartition(7)
    )
    assert_same_table(
        extended_df.filter(f"series = 'a' AND quote_date < '{day(120)}'").toArrow(),
        baseline_df.toArrow(),
        0,
        0,
    )


def test_incomplete_days_are_dropped_only_when_nulls_are_not_flagged(spark):
    panel_df = make_daily_df(spark, a=[1, None, 3], b=[1, 2, 3])
    with pytest.warns(UserWarning, match="no incomplete day is dropped"):
        assert (
            add_features(
                panel_df, FeatureSettings(drop_incomplete=True, **NO_FEATURES)
            ).count()
            == 6
        )
    complete_df = add_features(
        panel_df, FeatureSettings(drop_incomplete=True, flag_nulls=False, **NO_FEATURES)
    )
    assert complete_df.columns == panel_df.columns and collect_columns(complete_df)[
        "x"
    ] == [1, 3, 1, 3]


def test_supports_spline_interpolation_as_fill_method(spark):
    result_df = add_features(
        make_daily_df(spark, a=[0, None, 4, 9]),
        FeatureSettings(Curve.CUBIC_SPLINE, **NO_FEATURES),
    )
    assert collect_columns(result_df)["x"] == [0, 1.25, 4, 9]


def test_invalid_settings_are_logged_with_reason(spark, odd_tables, caplog):
    validation = sweeps.validate_settings(
        read_table(spark, odd_tables.folder, "feature_settings"), "moving_average"
    )
    assert len(validation.valid) == len(validation.invalid) == 2
    assert all(
        f"setting {key} is invalid: {reason}" in caplog.text
        for key, reason in validation.invalid.items()
    )
    assert "min_samples 4 does not fit a window of 3" in validation.invalid.values()


@pytest.mark.parametrize(
    "sweep",
    [
        sweeps.sweep_fills,
        sweeps.sweep_moving_averages,
        sweeps.sweep_ewmas,
        sweeps.sweep_rolling_stats,
    ],
)
@pytest.mark.filterwarnings("ignore:fill method")
def test_sweep_without_valid_settings_returns_no_rows(spark, odd_tables, sweep):
    panel_df = make_daily_df(spark, "price", a=[1])
    settings_df = read_table(spark, odd_tables.folder, "feature_settings")
    empty_df = sweep(panel_df, settings_df.limit(0))
    assert empty_df.isEmpty() and empty_df.dtypes == sweep(panel_df, settings_df).dtypes
