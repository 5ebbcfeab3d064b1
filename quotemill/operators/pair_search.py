"""Find strongly correlated series with locality-sensitive hashing (Charikar, 2002) instead of comparing all pairs.

Each return vector is bucketed by the signs of a few random projections, so correlated vectors tend to collide.
This holds only if both vectors are hashed over exactly the days they share. Series with identical days are
therefore grouped into cohorts, and each pair of cohorts is hashed over its own common days. Series in small
cohorts do not benefit from hashing and are compared exactly.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.sql import aggregate, assign
from quotemill.operators.peers import STRONG_CORRELATION
from quotemill.operators.tiles import (
    SERIES_PER_TILE,
    StoredTiles,
    TilePair,
    count_tiles,
    build_tile_id_expr,
    generate_tile_pairs,
)
from quotemill.operators.vectors import (
    MIN_RETURNS,
    filter_comparable_vectors,
    split_batches,
    build_return_vectors,
    normalize_rows,
    to_dense_matrix,
)
from quotemill.sources.scratch import materialize

# At about this bucket size, comparing a sketch costs as much as shuffling it.
SERIES_PER_BUCKET = 64

# Each series is hashed once per cohort, so only the largest cohorts are hashed. The rest are compared exactly.
MAX_HASHED_COHORTS = 32

# Sketch length in 64-bit words, with one bit per hyperplane.
SKETCH_WORDS = 8


class _CohortPair(NamedTuple):
    """LSH parameters for a pair of cohorts (possibly the same one) over their common ``days``."""

    left: int
    right: int
    days: np.ndarray
    bits: int
    tables: int


def strong_pairs(
    returns: DataFrame,
    threshold: float = STRONG_CORRELATION,
    min_shared: int = MIN_RETURNS,
    miss_rate: float = 0.01,
    bucket_series: int = SERIES_PER_BUCKET,
    tile_series: int = SERIES_PER_TILE,
) -> DataFrame:
    """Find distinct pairs with a correlation of at least ``threshold``, with approximate recall but exact statistics.

    Regardless of date coverage, the false negative rate is at most about ``miss_rate`` at the threshold and much
    lower for stronger correlations. Buckets hold only compact sketches; the vectors are stored once, in tiles.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    vectors_df = filter_comparable_vectors(build_return_vectors(returns), min_shared)
    vectors_df = materialize(
        assign(vectors_df, {"cohort": "xxhash64(sort_array(days))"})
    )
    cohort_sizes_df = aggregate(
        vectors_df, ["cohort"], {"members": "count(*)", "days": "first(days)"}
    )
    cohorts = (
        cohort_sizes_df.filter(f"members >= {bucket_series}")
        .orderBy(F.desc("members"), "cohort")
        .take(MAX_HASHED_COHORTS)
    )

    is_hashed = (
        f"cohort IN ({', '.join(f'{row.cohort}L' for row in cohorts)})"
        if cohorts
        else "false"
    )
    num_exact_tiles, num_hashed_tiles = (
        count_tiles(vectors_df.filter(condition), tile_series)
        for condition in (f"NOT {is_hashed}", is_hashed)
    )
    tiled_df = assign(
        vectors_df,
        {
            "tile": f"if({is_hashed}, {num_exact_tiles} + {build_tile_id_expr(str(num_hashed_tiles))}, {build_tile_id_expr(str(num_exact_tiles))})"
        },
    )
    tile_pairs_df = generate_tile_pairs(
        returns.sparkSession, num_exact_tiles, num_exact_tiles + num_hashed_tiles
    )
    collision_prob = 1 - math.acos(threshold) / math.pi
    if cohort_pairs := list(
        _plan_cohort_pairs(
            cohorts, collision_prob, miss_rate / 2, min_shared, bucket_series
        )
    ):
        tile_pairs_df = tile_pairs_df.union(
            _find_candidate_pairs(
                materialize(_hash_into_buckets(tiled_df, cohort_pairs)),
                collision_prob,
                miss_rate / 2,
            )
        )

    def select_correlated_pairs(pair: TilePair) -> dict:
        correlation = pair.correlations(min_shared)
        mask = pair.once & (correlation >= threshold)
        a, b = pair.ends(mask)
        return {
            "series_a": pair.names(a),
            "series_b": pair.names(b),
            "shared_days": pair.moments.shared[mask].astype(np.int64),
            "correlation": correlation[mask],
        }

    schema = "series_a STRING, series_b STRING, shared_days BIGINT, correlation DOUBLE"
    return StoredTiles.of(tiled_df).compare(
        tile_pairs_df, select_correlated_pairs, schema
    )


def _plan_cohort_pairs(
    cohorts: list,
    collision_prob: float,
    miss_rate: float,
    min_shared: int,
    bucket_size: int,
) -> Iterator[_CohortPair]:
    for left, right in combinations_with_replacement(cohorts, 2):
        shared_days = np.intersect1d(left.days, right.days)
        num_bits = math.floor(math.log2(min(left.members, right.members) / bucket_size))
        num_tables = (
            math.ceil(math.log(miss_rate) / math.log1p(-(collision_prob**num_bits)))
            if num_bits
            else 1
        )
        if len(shared_days) >= max(min_shared, 2):
            yield _CohortPair(
                left.cohort, right.cohort, shared_days, num_bits, num_tables
            )


def _hash_into_buckets(
    vectors_df: DataFrame, cohort_pairs: list[_CohortPair]
) -> DataFrame:
    """Return one narrow row per series and bucket, with its sketch and join sides. All tasks use the same hyperplanes."""
    sketch_columns = [f"word{i}" for i in range(SKETCH_WORDS)]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, max(len(pair.days) for pair in cohort_pairs)
        ):
            cohort_ids = batch["cohort"].to_numpy()
            bucket_offset = 0
            for pair in cohort_pairs:
                in_pair = np.isin(cohort_ids, pair[:2])
                members = batch.filter(in_pair)
                rng = np.random.default_rng(0)
                unit_vectors = normalize_rows(to_dense_matrix(members, pair.days))
                sign_bits = (
                    unit_vectors
                    @ rng.standard_normal((len(pair.days), 64 * SKETCH_WORDS))
                    > 0
                )
                columns = {"series": members["series"], "tile": members["tile"]}
                columns |= {
                    "on_left": cohort_ids[in_pair] == pair.left,
                    "on_right": cohort_ids[in_pair] == pair.right,
                }
                columns |= zip(
                    sketch_columns,
                    np.packbits(sign_bits, axis=1).view(np.int64).T,
                    strict=True,
                )
                for _ in range(pair.tables):
                    sign_bits = (
                        unit_vectors @ rng.standard_normal((len(pair.days), pair.bits))
                        > 0
                    )
                    yield pa.record_batch(
                        columns
                        | {
                            "bucket": bucket_offset
                            + sign_bits @ (1 << np.arange(pair.bits))
                        }
                    )
                    bucket_offset += 1 << pair.bits

    bigint_fields = ", ".join(f"{name} BIGINT" for name in (*sketch_columns, "bucket"))
    return vectors_df.mapInArrow(
        hash_batches,
        f"series STRING, tile INT, on_left BOOLEAN, on_right BOOLEAN, {bigint_fields}",
    )


def _find_candidate_pairs(
    buckets_df: DataFrame, collision_prob: float, miss_rate: float
) -> DataFrame:
    """Return candidate tile pairs, with ``only`` listing the series that match by Hamming distance within a bucket."""
    num_bits = 64 * SKETCH_WORDS
    max_distance = NormalDist(
        num_bits * (1 - collision_prob),
        math.sqrt(num_bits * collision_prob * (1 - collision_prob)),
    ).inv_cdf(1 - miss_rate)
    hamming_distance = " + ".join(
        f"bit_count(a.word{i} ^ b.word{i})" for i in range(SKETCH_WORDS)
    )
    join_condition = f"a.bucket = b.bucket AND (NOT a.on_right OR a.series < b.series) AND {hamming_distance} <= {math.ceil(max_distance)}"
    pairs_df = (
        buckets_df.filter("on_left")
        .alias("a")
        .join(buckets_df.filter("on_right").alias("b"), F.expr(join_condition))
    )
    tile_exprs = ("least(a.tile, b.tile) AS low", "greatest(a.tile, b.tile) AS high")
    candidates_df = pairs_df.selectExpr(
        *tile_exprs, "explode(array(a.series, b.series)) AS series"
    )
    return aggregate(candidates_df, ["low", "high"], {"only": "collect_set(series)"})
