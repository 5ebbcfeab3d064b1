"""Exact return correlations between series: per-market matrices, closest peers and connected components.

All operators take the output of ``compute_daily_returns``. Each pair uses the days on which both series have a return.
"""

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions.sql import aggregate, assign
from quotemill.operators.components import connected_components
from quotemill.operators.joins import join_with_salting
from quotemill.operators.matrices import CORRELATION_EXPR, COVARIANCE_EXPR
from quotemill.operators.tiles import (
    SERIES_PER_TILE,
    TilePair,
    compare_all_pairs,
    compare_within_groups,
    build_tile_id_expr,
    build_tile_count_expr,
)
from quotemill.operators.vectors import (
    MIN_RETURNS,
    filter_comparable_vectors,
    build_return_vectors,
)
from quotemill.sources.scratch import materialize

STRONG_CORRELATION = 0.7


def compute_market_correlations(
    returns: DataFrame, catalog: DataFrame, tile_series: int = SERIES_PER_TILE
) -> DataFrame:
    """Compute the upper triangle of each market's covariance and correlation matrices. Large markets are tiled."""
    vectors_df = materialize(
        build_return_vectors(returns).join(catalog.select("series", "market"), "series")
    )
    tile_counts_df = aggregate(
        vectors_df,
        ["market"],
        {"meets": build_tile_count_expr("count(*)", tile_series)},
    )
    tiled_df = assign(
        join_with_salting(vectors_df, tile_counts_df, ["market"], ["series"]),
        {"tile": build_tile_id_expr("meets")},
    )
    moment_names = ("shared", "squares_a", "squares_b", "products")

    def extract_upper_triangle(pair: TilePair) -> dict:
        a, b = pair.ends(pair.once)
        key_columns = {
            "market": pair.members["market"].take(a),
            "series_a": pair.names(a),
            "series_b": pair.names(b),
        }
        return key_columns | {
            name: getattr(pair.moments, name)[pair.once] for name in moment_names
        }

    schema = "market STRING, series_a STRING, series_b STRING, " + ", ".join(
        f"{name} DOUBLE" for name in moment_names
    )
    return compare_within_groups(
        tiled_df, extract_upper_triangle, schema, ["market"]
    ).selectExpr(
        "market",
        "series_a",
        "series_b",
        "bigint(shared) AS shared_days",
        f"{COVARIANCE_EXPR} AS covariance",
        f"{CORRELATION_EXPR} AS correlation",
    )


def closest_peers(
    returns: DataFrame,
    count: int = 5,
    min_shared: int = MIN_RETURNS,
    tile_series: int = SERIES_PER_TILE,
) -> DataFrame:
    """Return each series' top ``count`` peers by signed correlation, breaking ties by ascending name.

    Exact search is quadratic in the number of series, but only each tile's top peers are shuffled.
    If this is too expensive, see ``pair_search``.
    """

    def select_top_peers(pair: TilePair) -> dict:
        correlation = pair.correlations(min_shared)
        scores = correlation.round(9)
        rows, columns = _top_k_per_row(scores, count)
        series = pair.left[rows]
        peers = pair.right[columns]
        if not np.array_equal(pair.left, pair.right):
            reverse_columns, reverse_rows = _top_k_per_row(scores.T, count)
            series = np.append(series, pair.right[reverse_columns])
            peers = np.append(peers, pair.left[reverse_rows])
            rows = np.append(rows, reverse_rows)
            columns = np.append(columns, reverse_columns)
        return {
            "series": pair.names(series),
            "peer": pair.names(peers),
            "shared_days": pair.moments.shared[rows, columns].astype(np.int64),
            "correlation": correlation[rows, columns],
            "score": scores[rows, columns],
        }

    vectors_df = materialize(
        filter_comparable_vectors(build_return_vectors(returns), min_shared)
    )
    schema = "series STRING, peer STRING, shared_days BIGINT, correlation DOUBLE, score DOUBLE"
    rank_expr = (
        "row_number() OVER (PARTITION BY series ORDER BY score DESC, peer) AS place"
    )
    candidates_df = compare_all_pairs(vectors_df, select_top_peers, schema, tile_series)
    return candidates_df.selectExpr(
        "series", rank_expr, "peer", "shared_days", "correlation"
    ).filter(f"place <= {count}")


def _top_k_per_row(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top scores, ignoring NaN. Ties go to the lowest column index."""
    top_columns = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    rows, ranks = np.nonzero(~np.isnan(np.take_along_axis(scores, top_columns, axis=1)))
    return rows, top_columns[rows, ranks]


def linked_groups(
    returns: DataFrame,
    threshold: float = STRONG_CORRELATION,
    min_shared: int = MIN_RETURNS,
    tile_series: int = SERIES_PER_TILE,
) -> DataFrame:
    """Find connected components of strongly correlated series, labeling each with its minimum series name.

    Each task emits a series once, with its local degree and component root, so a clique of near-duplicates
    produces one row per member rather than one per pair.
    """

    def find_local_components(pair: TilePair) -> dict:
        a, b = pair.ends(pair.once & (pair.correlations(min_shared) >= threshold))
        num_nodes = pair.members.num_rows
        degrees = np.bincount(np.append(a, b), minlength=num_nodes)
        linked_nodes = np.flatnonzero(degrees)
        roots = _label_components(a, b, num_nodes)
        return {
            "node": pair.names(linked_nodes),
            "root": pair.names(roots[linked_nodes]),
            "links": degrees[linked_nodes],
        }

    vectors_df = materialize(build_return_vectors(returns))
    schema = "node STRING, root STRING, links BIGINT"
    local_components_df = materialize(
        compare_all_pairs(
            filter_comparable_vectors(vectors_df, min_shared),
            find_local_components,
            schema,
            tile_series,
        )
    )
    roots_df = connected_components(local_components_df.filter("node != root"))
    assignments_df = (
        vectors_df.selectExpr("series", "series AS root", "0L AS links")
        .union(local_components_df.select("node", "root", "links"))
        .union(roots_df.selectExpr("node", "root", "0L"))
    )
    members_df = aggregate(
        assignments_df,
        ["series"],
        {"group_name": "min(root)", "link_count": "sum(links)"},
    )
    group_sizes_df = aggregate(
        roots_df.withColumnRenamed("root", "group_name"),
        ["group_name"],
        {"others": "count(*)"},
    )
    return join_with_salting(
        members_df, group_sizes_df, ["group_name"], ["series"]
    ).selectExpr(
        "series", "group_name", "coalesce(others, 0) + 1 AS group_size", "link_count"
    )


def _label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the minimum node index in its connected component, given the edges ``a``-``b``."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
