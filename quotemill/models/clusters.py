"""K-means clustering of series by return correlation."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.models.return_matrix import ReturnMatrix
from quotemill.operators.vectors import MIN_RETURNS
from quotemill.sources.scratch import materialize

MAX_STEPS = 60

# Convergence threshold: stop once at most this fraction of the series would be reassigned.
SETTLED = 0.02

# Rows closer than this are treated as duplicates.
SAME_ROW_TOLERANCE = 1e-6

_SCHEMA = "series STRING, cluster_no INT, distance DOUBLE"


def cluster_series(
    returns: DataFrame, k: int = 12, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return the cluster_no and distance to the cluster mean for each series in ``compute_daily_returns`` output.

    Distance reflects correlation, regardless of volatility. No cluster is empty, so fewer than ``k``
    clusters are returned if there are fewer than ``k`` distinct series.
    """
    matrix = ReturnMatrix.of(returns, min_returns)
    if matrix.series_count == 0:
        return returns.sparkSession.createDataFrame([], _SCHEMA)
    centroids = _initialize_centroids(matrix, k)
    means, sizes, _ = _kmeans_step(matrix, centroids, centroids)
    for _ in range(MAX_STEPS):
        next_centroids = np.vstack(
            [
                means[sizes > 0],
                *_find_farthest_rows(matrix, centroids, means, k - (sizes > 0).sum()),
            ]
        )
        next_means, next_sizes, reassigned_count = _kmeans_step(
            matrix, next_centroids, centroids
        )
        if (
            sizes.all()
            and len(next_centroids) == len(centroids)
            and reassigned_count <= SETTLED * matrix.series_count
        ):
            return _assign_clusters(matrix, centroids, means)
        centroids = next_centroids
        means = next_means
        sizes = next_sizes
    raise ArithmeticError(f"the clusters did not settle in {MAX_STEPS} steps")


def _initialize_centroids(matrix: ReturnMatrix, k: int) -> np.ndarray:
    """Compute initial centroids by running k-means on the leading principal components.

    With a thousand noisy daily dimensions, each series is closest to whichever mean includes it, so k-means
    stalls after a random initialization. The leading components retain the common signal and drop that noise.
    """
    if matrix.series_count <= k or k == 1:
        return np.array(
            list(matrix.rows(matrix.vectors.orderBy("series").limit(k)).values())
        )
    _, eigenvectors = matrix.leading_directions(
        min(k, len(matrix.days)), tolerance=0.01
    )

    def project(series_names: pa.Array, rows: np.ndarray) -> dict:
        projected = rows @ eigenvectors
        return {
            "point": list(
                projected
                / np.linalg.norm(projected, axis=1, keepdims=True).clip(
                    SAME_ROW_TOLERANCE
                )
            )
        }

    features_df = matrix.map(project, "point ARRAY<DOUBLE>").select(
        array_to_vector(F.col("point")).alias("features")
    )
    model = KMeans(k=k, seed=0).fit(materialize(features_df))
    return np.array(model.clusterCenters()) @ eigenvectors.T


def _find_nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        ((centroids**2).sum(axis=1) - 2 * rows @ centroids.T).round(13).argmin(axis=1)
    )


def _kmeans_step(
    matrix: ReturnMatrix, centroids: np.ndarray, earlier: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the cluster means, cluster sizes and number of rows reassigned since the ``earlier`` centroids."""

    def sum_by_cluster(rows: np.ndarray) -> np.ndarray:
        labels = _find_nearest_centroids(rows, centroids)
        augmented_rows = np.column_stack(
            [rows, np.ones(len(rows)), labels != _find_nearest_centroids(rows, earlier)]
        )
        return np.eye(len(centroids))[:, labels] @ augmented_rows

    totals = matrix.sum(sum_by_cluster, (len(centroids), len(matrix.days) + 2))
    sizes = totals[:, -2]
    return totals[:, :-2] / sizes.clip(1)[:, None], sizes, totals[:, -1].sum()


def _find_farthest_rows(
    matrix: ReturnMatrix, centroids: np.ndarray, means: np.ndarray, limit: int
) -> list[np.ndarray]:
    """Return up to ``limit`` rows farthest from their cluster means, to seed new clusters."""
    if limit == 0:
        return []
    candidates_df = _assign_clusters(matrix, centroids, means).filter(
        f"distance > {SAME_ROW_TOLERANCE}"
    )
    series_names = [
        row.series
        for row in candidates_df.orderBy(F.desc("distance"), "series").take(int(limit))
    ]
    return list(
        matrix.rows(matrix.vectors.filter(F.col("series").isin(series_names))).values()
    )


def _assign_clusters(
    matrix: ReturnMatrix, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    def assign_batch(series_names: pa.Array, rows: np.ndarray) -> dict:
        labels = _find_nearest_centroids(rows, centroids)
        distances = np.linalg.norm(rows - means[labels], axis=1)
        return {
            "series": series_names,
            "cluster_no": labels.astype(np.int32),
            "distance": distances,
        }

    return matrix.map(assign_batch, _SCHEMA)
