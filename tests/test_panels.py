"""Tests for panel unions, long/wide reshaping and column selection."""

import pytest

from quotemill.functions.sql import assign
from quotemill.operators.columns import base_columns, prefix_columns, select_features
from quotemill.operators.reshape import (
    union_series,
    unpivot_to_long,
    side_by_side,
    union_relaxed,
    pivot_to_wide,
)
from tests.support import INF, NAN, assert_same_table, collect_columns, make_daily_df

PANEL_SCHEMA = "series STRING, quote_date DATE, x INT"


def test_union_of_numeric_and_string_columns_casts_to_string(spark):
    union_df = union_relaxed(
        [spark.sql("SELECT 1L AS `Vol.`"), spark.sql("SELECT '2K' AS `Vol.`")]
    )
    assert sorted(row[0] for row in union_df.collect()) == ["1", "2K"]


def test_pivot_and_unpivot_round_trip(spark):
    long_df = make_daily_df(
        spark, "Vol.", **{"a_b.": [1, None, NAN], "it's `c` \\": [INF, None, 0]}
    )
    wide_df = pivot_to_wide(long_df, ["a_b.", "it's `c` \\"], fields=["Vol."])
    assert wide_df.columns == ["quote_date", "a_b._Vol.", "it's `c` \\_Vol."]
    assert_same_table(
        unpivot_to_long(wide_df, fields=["Vol."]).toArrow().select(long_df.columns),
        long_df.toArrow(),
    )
    assert unpivot_to_long(wide_df.withColumnRenamed("quote_date", "Date")).columns == [
        "quote_date",
        "series",
        "volume",
    ]
    with pytest.raises(ValueError, match="none of the fields"):
        unpivot_to_long(wide_df, fields=["price"])


def test_series_names_are_not_subject_to_variable_substitution(spark):
    union_df = union_series({"${env:HOME}": make_daily_df(spark, a=[1]).drop("series")})
    assert collect_columns(union_df)["series"] == ["${env:HOME}"]
    with pytest.raises(ValueError, match="variable"):
        pivot_to_wide(union_df, ["${env:HOME}"], fields=["x"])


def test_columns_are_selected_by_name(spark):
    base = ["x", "x_log_return", "x_percent_return", "Copper_ma_blend_Price", "Vol."]
    derived = [
        "x_was_null",
        "x_ma_3d",
        "x_ewma_alpha_0.1",
        "x_rolling_var_2d",
        "x_percent_return_log_return",
    ]
    df = assign(
        spark.createDataFrame([], PANEL_SCHEMA),
        {"market": "'m'"} | dict.fromkeys(base + derived, "1"),
    )
    assert base_columns(df) == base
    selected_df = select_features(
        df, prefix="x_", containing=["ma", "var"], without=["x_ma_3d"]
    )
    assert selected_df.columns == [
        "series",
        "quote_date",
        "x_ewma_alpha_0.1",
        "x_rolling_var_2d",
    ]
    assert prefix_columns(selected_df, "Gold").columns[1:3] == [
        "quote_date",
        "Gold_x_ewma_alpha_0.1",
    ]
