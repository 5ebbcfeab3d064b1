"""Tests for correlation matrices and series comparisons, using tiles and batches much smaller than the input."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quotemill.operators import peers, target
from quotemill.operators.components import connected_components
from quotemill.operators.matrices import (
    compute_pairwise_statistics,
    repair_correlations,
)
from quotemill.operators.pair_search import strong_pairs
from quotemill.operators.returns import compute_daily_returns
from quotemill.queries import correlations, correlations_sql
from quotemill.sources.tables import read_table
from tests import brute_force
from tests.support import (
    INF,
    assert_close,
    assert_same_table,
    collect_columns,
    make_returns_df,
)


@pytest.fixture
def returns(spark, odd_tables):
    return compute_daily_returns(read_table(spark, odd_tables.folder, "saved_panel"))


def test_statistics_use_pairwise_complete_observations(spark):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, None, 9e9),
        (3.0, 7.0, 0.1),
        (4.0, 8.0, 0.1),
        (INF, None, None),
    ]
    result_df = compute_pairwise_statistics(
        spark.createDataFrame(rows, "x DOUBLE, y DOUBLE, c DOUBLE"), ["x", "y", "c"]
    )
    stats_by_pair = {row[:2]: row[2:] for row in result_df.collect()}
    assert len(stats_by_pair) == 9
    assert stats_by_pair["x", "x"] == pytest.approx((4, 1.666667, 1))
    assert (
        stats_by_pair["x", "y"]
        == stats_by_pair["y", "x"]
        == pytest.approx((3, 4.833333, 0.984324))
    )
    assert stats_by_pair["y", "c"] == (3, 0, None)


def test_groups_can_span_multiple_arrow_batches(spark, odd_tables, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "1000")
    result_df = correlations.wide_covariance_correlation(spark, odd_tables.folder)
    assert_same_table(
        result_df.toArrow(), odd_tables.sql(correlations_sql.WIDE_MATRICES)
    )


def test_nearest_correlation_matrix_matches_published_result(spark):
    rows = [(a, b, float(abs(a - b) < 2)) for a in range(3) for b in range(3)]
    repaired_df = repair_correlations(
        spark.createDataFrame(rows, ["column_a", "column_b", "correlation"])
    )
    first_row = collect_columns(repaired_df, ["column_a", "column_b"])[
        "repaired_correlation"
    ][:3]
    assert_close(first_row, [1, 0.7607, 0.1573], atol=1e-4)


def test_closest_peers_match_reference_sql_with_small_tiles(returns, odd_tables):
    result_df = peers.closest_peers(returns, tile_series=3)
    assert_same_table(result_df.toArrow(), odd_tables.sql(correlations_sql.TOP_PEERS))


def test_linked_groups_match_reference_sql_with_small_tiles(returns, odd_tables):
    result_df = peers.linked_groups(returns, tile_series=2)
    assert_same_table(
        result_df.toArrow(), odd_tables.sql(correlations_sql.CORRELATION_GROUPS)
    )


def test_market_can_span_multiple_tiles(spark, returns, odd_tables):
    result_df = peers.compute_market_correlations(
        returns, read_table(spark, odd_tables.folder, "series_catalog"), tile_series=1
    )
    assert_same_table(
        result_df.toArrow(), odd_tables.sql(correlations_sql.MARKET_CORRELATIONS)
    )


def test_peer_ties_are_broken_by_name(spark):
    identical_series_pdf = pd.DataFrame(
        dict.fromkeys("hgfedcba", np.random.default_rng(0).normal(size=70))
    )
    result = collect_columns(
        peers.closest_peers(
            make_returns_df(spark, identical_series_pdf), 2, tile_series=3
        ),
        ["series", "place"],
    )
    assert "".join(result["peer"]) == "bc" + "ac" + "ab" * 6


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = np.random.default_rng(0).permutation(60).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])] + [
        (200, leaf) for leaf in range(100, 130)
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, ["node", "root"])).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )


def test_lsh_finds_pairs_near_threshold_with_partial_histories(spark):
    rng = np.random.default_rng(0)
    series = np.repeat(rng.normal(size=(400, 150)), 2, axis=1) + 0.58 * rng.normal(
        size=(400, 300)
    )
    series[:310, 0:100:2] = np.nan
    series[100:, 100:160:2] = np.nan
    series[:160, 160:220:2] = series[240:, 161:220:2] = np.nan
    returns_pdf = pd.DataFrame(series).rename(columns="s{:03}".format)
    expected = brute_force.find_correlated_pairs(returns_pdf)
    actual = strong_pairs(
        make_returns_df(spark, returns_pdf), bucket_series=4, tile_series=16
    ).collect()
    assert len(expected) > 100 and len({row[:2] for row in actual}) == len(
        actual
    ) >= 0.95 * len(expected)
    assert [row.correlation for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual]
    )


@pytest.mark.parametrize(
    ("lacking", "partner_lacking"),
    [(slice(600, None), slice(500)), (slice(20, 550), slice(600, 1070))],
)
def test_lsh_finds_pairs_with_few_overlapping_dates(spark, lacking, partner_lacking):
    rng = np.random.default_rng(0)
    num_days = 1094
    num_series = 4200
    series = np.repeat(
        rng.normal(size=(num_series // 2, num_days)), 2, axis=0
    ) + 0.42 * rng.normal(size=(num_series, num_days))
    series[0::2, lacking] = series[1::2, partner_lacking] = np.nan
    vectors_df = spark.createDataFrame(
        pa.table(
            {"series": [f"{n:04}" for n in range(num_series)], "returns": list(series)}
        )
    )
    exploded_df = vectors_df.repartition(4).selectExpr("series", "posexplode(returns)")
    returns_df = exploded_df.selectExpr(
        "series",
        "date_from_unix_date(pos) AS quote_date",
        "nanvl(col, NULL) AS log_return",
    )
    pairs = strong_pairs(returns_df).collect()
    assert all(int(row.series_a) // 2 == int(row.series_b) // 2 for row in pairs)
    assert len({row.series_a for row in pairs}) == len(pairs) >= 0.99 * num_series / 2


def test_missing_target_returns_zero_overlap_and_null_correlation(returns):
    for result_df in (
        target.compute_rolling_correlation(returns, "absent"),
        target.compute_lead_lag_correlation(returns, "absent"),
    ):
        assert result_df.select("shared_days", "correlation").distinct().collect() == [
            (0, None)
        ]


@pytest.mark.parametrize(
    "job", [peers.closest_peers, peers.linked_groups, strong_pairs]
)
def test_empty_input_returns_no_rows(returns, job):
    assert job(returns.limit(0)).isEmpty()
