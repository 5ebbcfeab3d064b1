"""Blocked matrix products for pairwise comparison of many series in tasks of bounded size.

Series are partitioned into tiles, and a task compares two tiles at a time. Series pairs exist only as
entries of that task's matrices; the task emits only what the caller selects from them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import assign, quote_all
from quotemill.kernels.moments import CoMoments, co_moments
from quotemill.operators.vectors import MAX_MATRIX_CELLS, to_dense_matrix
from quotemill.session import full_parallelism
from quotemill.sources.files import Location, resolve_file_system, write_file_atomically
from quotemill.sources.scratch import scratch_path

# Target tile size. Tiles shrink to as little as a third of this if task slots would otherwise be idle.
SERIES_PER_TILE = 1024

_MEMBER_COLUMNS = ["tile", "series", "days", "returns"]


class TilePair(NamedTuple):
    """Two tiles compared within one task.

    ``members`` is sorted by series, and ``left`` and ``right`` are row indices into it. ``moments`` and
    ``once`` are left-by-right matrices; across all tasks, the ``once`` mask selects each series pair exactly once.
    """

    members: pa.Table
    left: np.ndarray
    right: np.ndarray
    moments: CoMoments
    once: np.ndarray

    def names(self, indices: np.ndarray) -> pa.ChunkedArray:
        return self.members["series"].take(indices)

    def correlations(self, min_shared: int) -> np.ndarray:
        """Return the correlation matrix, with NaN for self-pairs and pairs sharing fewer than ``min_shared`` days."""
        valid_mask = (self.moments.shared >= min_shared) & (
            self.left[:, None] != self.right
        )
        return np.where(valid_mask, self.moments.correlation(), np.nan)

    def ends(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and the higher ``members`` index of each pair selected by ``mask``, in row-major order."""
        rows, columns = np.nonzero(mask)
        a, b = self.left[rows], self.right[columns]
        return np.minimum(a, b), np.maximum(a, b)


PairSelector = Callable[[TilePair], dict]


def build_tile_count_expr(
    series_count: str,
    tile_size: int,
    day_count: str = "max(array_max(days)) - min(array_min(days)) + 1",
) -> str:
    """Build a SQL aggregate for the number of tiles needed. Tiles hold fewer series on a long calendar."""
    return f"int(ceil({series_count} / greatest(1, least({tile_size}, {MAX_MATRIX_CELLS} / ({day_count})))))"


def build_tile_id_expr(tile_count: str) -> str:
    """Build SQL that hashes a series to one of ``tile_count`` tiles, deterministically across task retries."""
    return f"int(pmod(xxhash64(series), {tile_count}))"


def count_tiles(vectors: DataFrame, tile_size: int = SERIES_PER_TILE) -> int:
    """Return the number of tiles to use, at least one. This triggers an action, so materialize ``vectors`` first."""
    min_tiles, series_count = vectors.selectExpr(
        build_tile_count_expr("count(*)", tile_size), "count(*)"
    ).first()
    tiles_for_parallelism = math.ceil(
        2 * math.sqrt(full_parallelism(vectors.sparkSession))
    )
    return max(1, min_tiles, min(tiles_for_parallelism, 3 * series_count // tile_size))


def generate_tile_pairs(
    spark: SparkSession, low_tile_count: int, tile_count: int
) -> DataFrame:
    """Pair each of the first ``low_tile_count`` tiles with itself and every later tile, with no series filter."""
    high_expr = f"explode(sequence(int(id), {tile_count - 1})) AS high"
    return spark.range(low_tile_count).selectExpr(
        "int(id) AS low", high_expr, "CAST(NULL AS ARRAY<STRING>) AS only"
    )


def compare_all_pairs(
    vectors: DataFrame,
    selector: PairSelector,
    schema: str,
    tile_size: int = SERIES_PER_TILE,
) -> DataFrame:
    """Compare every pair of series once. ``selector`` returns the columns of ``schema`` for a tile pair."""
    tile_count = count_tiles(vectors, tile_size)
    tiles = StoredTiles.of(
        assign(vectors, {"tile": build_tile_id_expr(str(tile_count))})
    )
    return tiles.compare(
        generate_tile_pairs(vectors.sparkSession, tile_count, tile_count),
        selector,
        schema,
    )


class StoredTiles(NamedTuple):
    """Tiles stored as Arrow files in shared scratch storage. Each vector is shuffled once, whatever the tile count."""

    url: str
    filled: frozenset[int]

    @classmethod
    def of(cls, vectors: DataFrame) -> "StoredTiles":
        """Write the vectors to one file per ``tile``."""
        url = Location(
            vectors.sparkSession, scratch_path(vectors.sparkSession, "tiles")
        ).url

        def write_tile(members: pa.Table) -> pa.Table:
            sink, (file_system, folder) = pa.BufferOutputStream(), resolve_file_system(
                url
            )
            with pa.ipc.new_file(sink, members.schema) as writer:
                writer.write(members)
            write_file_atomically(
                file_system,
                f"{folder}/{members['tile'][0].as_py()}.arrow",
                sink.getvalue(),
            )
            return members.select(["tile"])[:1]

        written_tiles = (
            vectors.select(_MEMBER_COLUMNS)
            .groupBy("tile")
            .applyInArrow(write_tile, "tile INT")
        )
        return cls(url, frozenset(row.tile for row in written_tiles.collect()))

    def compare(
        self, tile_pairs: DataFrame, selector: PairSelector, schema: str
    ) -> DataFrame:
        """Compare each (``low``, ``high``) tile pair, restricted to the series in ``only`` unless that is null."""

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            read_tile = lru_cache(2)(self._read)
            for low, high, subset in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                if {low, high} <= self.filled:
                    members = pa.concat_tables(map(read_tile, sorted({low, high})))
                    members = (
                        members.filter(pc.is_in(members["series"], pa.array(subset)))
                        if subset
                        else members
                    )
                    yield from pa.table(
                        selector(_build_tile_pair(members, low, high))
                    ).to_batches()

        partitioned = tile_pairs.repartition(
            full_parallelism(tile_pairs.sparkSession), "low", "high"
        ).sortWithinPartitions("low")
        return partitioned.select("low", "high", "only").mapInArrow(
            compare_partition, schema
        )

    def _read(self, tile_id: int) -> pa.Table:
        file_system, folder = resolve_file_system(self.url)
        with file_system.open_input_file(f"{folder}/{tile_id}.arrow") as file:
            return pa.ipc.open_file(file).read_all()


def compare_within_groups(
    vectors: DataFrame, selector: PairSelector, schema: str, group_keys: Sequence[str]
) -> DataFrame:
    """Compare all tile pairs within each group. ``tile`` is a vector's tile ID and ``meets`` its group's tile count.

    This suits large numbers of small groups, most of which fit in one tile and do not justify a file each.
    """
    replicated = assign(vectors, {"other": "explode(sequence(0, meets - 1))"})
    paired = assign(
        replicated, {"low": "least(tile, other)", "high": "greatest(tile, other)"}
    )

    def compare_tile_pair(members: pa.Table) -> pa.Table:
        return pa.table(
            selector(
                _build_tile_pair(
                    members, members["low"][0].as_py(), members["high"][0].as_py()
                )
            )
        )

    keys = quote_all([*group_keys, "low", "high"])
    partitioned = paired.select(*keys, *_MEMBER_COLUMNS).repartition(
        full_parallelism(vectors.sparkSession), *keys
    )
    return partitioned.groupBy(*keys).applyInArrow(compare_tile_pair, schema)


def _build_tile_pair(members: pa.Table, low: int, high: int) -> TilePair:
    members = members.sort_by("series")
    tile_ids = members["tile"].to_numpy()
    matrix = to_dense_matrix(members)
    left = np.flatnonzero(tile_ids == low)
    right = np.flatnonzero(tile_ids == high)
    unique_pair_mask = (left[:, None] <= right) | (low != high)
    return TilePair(
        members, left, right, co_moments(matrix[left], matrix[right]), unique_pair_mask
    )
