"""Tests that processing a series in small blocks matches processing it in a single pass."""

import itertools
import random
from datetime import datetime, timedelta
from functools import partial

import pytest

from quotemill.operators.joins import join_with_salting
from quotemill.operators.long_series import BLOCK_COLUMN, split_series
from quotemill.operators.trailing import add_trailing_features
from quotemill.plans import features
from quotemill.settings import (
    NEIGHBOUR_FILLS,
    Ewma,
    FeatureSettings,
    MovingAverage,
    RollingStd,
)
from quotemill.timeline import Timeline
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_close,
    assert_same_table,
    collect_columns,
    make_daily_df,
)

_rng = random.Random(0)
PRICES = {
    "hot": [
        None if 100 < row < 190 or _rng.random() < 0.3 else _rng.uniform(1, 9)
        for row in range(500)
    ],
    "late": [None] * 70 + [2.0, 3.0] + [None] * 70,
    "mute": [None] * 40,
    "spoiled": [1.0, INF, *[2.0] * 70, None, -INF, 3.0, None, NAN, *[4.0] * 40],
    "tiny": [5.0],
}


@pytest.fixture(scope="module")
def blocks(spark):
    # Most rows of the "hot" series share one timestamp, so their order depends on the quote_id tiebreaker.
    rows = [
        (name, datetime(2024, 1, 1) + timedelta(hours=min(row, 150)), row, price)
        for name, prices in PRICES.items()
        for row, price in enumerate(prices)
    ]
    quotes = spark.createDataFrame(
        rows[::-1],
        "series STRING, quoted_at TIMESTAMP_NTZ, quote_id BIGINT, price DOUBLE",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield split_series(quotes, block_rows=1)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def assert_columns_close(result, expected_by_column):
    columns = collect_columns(result, ["series", "quote_id"])
    for name, expected_fn in expected_by_column.items():
        assert_close(
            columns[name],
            [value for prices in PRICES.values() for value in expected_fn(prices)],
            label=name,
        )


def test_block_size_is_capped_at_sqrt_of_row_count(blocks):
    sizes = blocks.rows.groupBy("series", BLOCK_COLUMN).count().collect()
    assert max(row["count"] for row in sizes) == blocks.size == 28


def test_fills_cross_block_boundaries(blocks):
    result = blocks.fill(
        {method: ("price", method) for method in NEIGHBOUR_FILLS}
    ).result()
    assert_columns_close(
        result,
        {
            method: lambda prices, m=method: brute_force.fill(prices, m)
            for method in NEIGHBOUR_FILLS
        },
    )


def test_window_frames_can_exceed_block_size(blocks):
    measures = [MovingAverage(2), MovingAverage(100, 20), RollingStd(29)]
    result = blocks.with_history(
        99,
        lambda df, timeline: add_trailing_features(df, measures, ["price"], timeline),
    ).result()
    assert_columns_close(
        result,
        {
            f"price_{m.suffix}": lambda prices, m=m: brute_force.compute_measure(
                prices, m
            )
            for m in measures
        },
    )


def test_ewma_state_carries_across_blocks(blocks):
    options = itertools.product([0.001, 0.3, 1.0], [True, False], [True, False])
    ewmas = {
        f"e{n}": Ewma(alpha, None, None, adjust, ignore_nulls, 1 + n % 5 * 10)
        for n, (alpha, adjust, ignore_nulls) in enumerate(options)
    }
    result = blocks.add_ewmas(
        {name: ("price", ewma) for name, ewma in ewmas.items()}
    ).result()
    assert_columns_close(
        result,
        {
            name: lambda prices, e=ewma: brute_force.ewma(prices, e)
            for name, ewma in ewmas.items()
        },
    )


def test_empty_input_produces_empty_result(blocks):
    empty_blocks = split_series(blocks.result().limit(0))
    assert (
        empty_blocks.fill({"price": ("price", "linear")})
        .add_ewmas({"e": ("price", Ewma(0.1))})
        .result()
        .isEmpty()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_spreads_hot_key_across_partitions(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000).selectExpr(
        "CASE WHEN id < 2500 THEN 0 WHEN id < 2700 THEN NULL ELSE id END AS key", "id"
    )
    lookup_df = spark.range(2900).selectExpr("id AS key", "-id AS found")
    joined_df = join_with_salting(
        skewed_df, lookup_df, ["key"], ["id"], how, rows_per_slice=50
    )
    assert_same_table(
        joined_df.toArrow(), skewed_df.join(lookup_df, "key", how).toArrow()
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 1500


@pytest.mark.parametrize("rolling", [[], [RollingStd(40)]])
def test_blockwise_features_match_single_pass(spark, monkeypatch, rolling):
    monkeypatch.setattr(features, "split_series", partial(split_series, block_rows=1))
    settings = FeatureSettings(
        "linear", moving_averages=[], returns=["percent", "log"], rolling=rolling
    )
    panel = make_daily_df(spark, **PRICES)
    indexed_df = panel.selectExpr("*", "unix_date(quote_date) AS step")
    blockwise_df = features.add_features(
        indexed_df, settings, timeline=Timeline(order=("step",))
    ).drop("step")
    assert_same_table(
        blockwise_df.toArrow(), features.add_features(panel, settings).toArrow()
    )
