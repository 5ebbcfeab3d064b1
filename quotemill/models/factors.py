"""Principal component analysis (PCA) of returns across all series."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotemill.models.return_matrix import ReturnMatrix
from quotemill.operators.vectors import MAX_MATRIX_CELLS, MIN_RETURNS

TOLERANCE = 1e-5

# Variance below this fraction of the first component's variance is treated as zero.
MIN_VARIANCE = 1e-10

_SCHEMA = "series STRING, component INT, eigenvalue DOUBLE, explained_share DOUBLE, loading DOUBLE"


def principal_components(
    returns: DataFrame,
    num_components: int = 3,
    min_returns: int = MIN_RETURNS,
    matrix_cells: int = MAX_MATRIX_CELLS,
) -> DataFrame:
    """Compute each series' loadings on the top ``num_components`` components of ``compute_daily_returns`` output.

    The correlation matrix X X' has the same leading eigenvalues as X' X, whose size depends only on the
    number of days, so pairwise correlations between series are never computed.
    """
    matrix = ReturnMatrix.of(returns, min_returns)
    series_count = matrix.series_count
    if series_count == 0:
        return returns.sparkSession.createDataFrame([], _SCHEMA)
    num_components = min(num_components, series_count, len(matrix.days))
    eigenvalues, eigenvectors = matrix.leading_directions(
        num_components, TOLERANCE, matrix_cells
    )
    has_variance = eigenvalues > MIN_VARIANCE * eigenvalues[0]
    weights = (
        has_variance * eigenvectors / np.sqrt(np.where(has_variance, eigenvalues, 1.0))
    )
    eigenvalues = np.where(has_variance, eigenvalues, 0.0)
    null_space_by_series = (
        {}
        if has_variance.all()
        else _null_space_loadings(matrix, weights, ~has_variance)
    )

    def compute_loadings(series_names: pa.Array, rows: np.ndarray) -> dict:
        loadings = rows @ weights
        for name, extra_loadings in null_space_by_series.items():
            loadings[np.asarray(pc.equal(series_names, name))] += extra_loadings
        series_indices, component_indices = np.divmod(
            np.arange(loadings.size), num_components
        )
        return {
            "series": series_names.take(series_indices),
            "component": (component_indices + 1).astype(np.int32),
            "eigenvalue": eigenvalues[component_indices],
            "explained_share": eigenvalues[component_indices] / series_count,
            "loading": loadings.ravel(),
        }

    return matrix.map(compute_loadings, _SCHEMA)


def _null_space_loadings(
    matrix: ReturnMatrix, weights: np.ndarray, zero_variance: np.ndarray
) -> dict[str, np.ndarray]:
    """Build loadings for zero-variance components, which arise when all series duplicate just one or two.

    Any unit vectors orthogonal to the other components are valid, so they are built from only a few series.
    """
    sample_rows = matrix.rows(
        matrix.vectors.orderBy("series").limit(len(zero_variance))
    )
    null_basis = (
        np.linalg.svd(np.array(list(sample_rows.values())) @ weights).U * zero_variance
    )
    return dict(
        zip(sample_rows, null_basis * np.where(null_basis.sum(axis=0) < 0, -1, 1))
    )
