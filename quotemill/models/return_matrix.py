"""The distributed series-by-day matrix X of standardised returns.

Each row holds one series' returns, centred, zero-filled on missing days and scaled to unit norm, so the dot
product of two rows is their correlation. Matrices collected to the driver grow only with the number of
days, not with the number of series.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotemill.operators.vectors import (
    MAX_MATRIX_CELLS,
    MIN_RETURNS,
    filter_comparable_vectors,
    split_batches,
    build_return_vectors,
    normalize_rows,
    to_dense_matrix,
)
from quotemill.session import full_parallelism
from quotemill.sources.scratch import materialize

# Each task shuffles a full matrix of partial sums, in stripes of this many doubles, so avoid tasks with few series.
STRIPE_CELLS = 20_000
MIN_SERIES_PER_TASK = 400

MAX_PASSES = 200


@dataclass(frozen=True)
class ReturnMatrix:
    """``vectors`` holds the ``series_count`` rows, and ``days`` gives the day number of each column."""

    vectors: DataFrame
    series_count: int
    days: np.ndarray

    @classmethod
    def of(cls, returns: DataFrame, min_returns: int = MIN_RETURNS) -> "ReturnMatrix":
        """Build the matrix from ``compute_daily_returns`` output, excluding series with too few or constant returns."""
        vectors = materialize(
            filter_comparable_vectors(build_return_vectors(returns), min_returns)
        )
        series_count = vectors.count()
        days = vectors.selectExpr("explode(days) AS day").distinct().toArrow()["day"]
        num_partitions = min(
            full_parallelism(returns.sparkSession),
            1 + series_count // MIN_SERIES_PER_TASK,
        )
        return cls(
            vectors.coalesce(num_partitions), series_count, np.sort(days.to_numpy())
        )

    def rows(self, vectors: DataFrame) -> dict[str, np.ndarray]:
        """Collect the matrix rows for a small set of ``vectors`` to the driver, keyed by series."""
        table = vectors.toArrow()
        return dict(
            zip(
                table["series"].to_pylist(),
                normalize_rows(to_dense_matrix(table, self.days)),
            )
        )

    def map(
        self, batch_fn: Callable[[pa.Array, np.ndarray], dict], schema: str
    ) -> DataFrame:
        """Apply ``batch_fn`` to each batch of series names and rows to produce the columns of ``schema``."""
        days = self.days

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, len(days)):
                yield pa.record_batch(
                    batch_fn(
                        batch["series"], normalize_rows(to_dense_matrix(batch, days))
                    )
                )

        return self.vectors.mapInArrow(map_partition, schema)

    def sum(
        self, batch_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        """Sum the matrices ``batch_fn`` returns for each batch of rows, first per partition and then via a shuffle."""
        days = self.days
        num_stripes = math.ceil(math.prod(shape) / STRIPE_CELLS)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in split_batches(batches, len(days)):
                total += batch_fn(normalize_rows(to_dense_matrix(batch, days)))
            yield pa.record_batch(
                {
                    "stripe": np.arange(num_stripes),
                    "cells": np.array_split(total.ravel(), num_stripes),
                }
            )

        def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
            cells = (
                pc.list_flatten(partial_sums["cells"])
                .to_numpy()
                .reshape(partial_sums.num_rows, -1)
                .sum(axis=0)
            )
            return pa.table({"stripe": partial_sums["stripe"][:1], "cells": [cells]})

        schema = "stripe BIGINT, cells ARRAY<DOUBLE>"
        partial_sums_df = self.vectors.mapInArrow(sum_partition, schema)
        totals = (
            partial_sums_df.groupBy("stripe")
            .applyInArrow(merge_partial_sums, schema)
            .toArrow()
            .sort_by("stripe")
        )
        return pc.list_flatten(totals["cells"]).to_numpy().reshape(shape)

    def leading_directions(
        self,
        num_components: int,
        tolerance: float,
        matrix_cells: int = MAX_MATRIX_CELLS,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``num_components`` eigenvalues and eigenvectors v of X' X, signed so that sum(X v) >= 0.

        Runs subspace iteration with as many basis vectors as ``matrix_cells`` allows, until residuals are at most
        ``tolerance`` times the largest eigenvalue. For up to 2,000 days the full basis fits, and one pass is exact.
        """
        num_days = len(self.days)
        subspace_dim = min(num_days, max(4 * num_components, matrix_cells // num_days))
        basis = (
            np.eye(num_days)
            if subspace_dim == num_days
            else np.linalg.qr(
                np.random.default_rng(0).normal(size=(num_days, subspace_dim))
            ).Q
        )
        for _ in range(MAX_PASSES):
            product, day_totals = self._times_gram(basis)
            eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
            eigenvalues = eigenvalues[::-1][:num_components]
            rotation = rotation[:, ::-1][:, :num_components]
            eigenvectors = basis @ rotation
            if (
                np.linalg.norm(
                    product @ rotation - eigenvectors * eigenvalues, axis=0
                ).max()
                <= tolerance * eigenvalues[0]
            ):
                return eigenvalues, eigenvectors * np.where(
                    day_totals @ eigenvectors < 0, -1, 1
                )
            basis = np.linalg.qr(product).Q
        raise ArithmeticError(
            f"the leading directions did not converge in {MAX_PASSES} passes"
        )

    def _times_gram(self, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the Gram matrix X' X multiplied by ``basis``, and the column sums of X."""
        num_days, subspace_dim = basis.shape
        total = self.sum(
            lambda x: x.T @ np.column_stack([x @ basis, np.ones(len(x))]),
            (num_days, subspace_dim + 1),
        )
        return total[:, :subspace_dim], total[:, subspace_dim]
