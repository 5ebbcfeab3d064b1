"""Pairwise second moments of series, computed over the positions where both are finite."""

from typing import NamedTuple

import numpy as np

# To avoid catastrophic cancellation, recompute a pair if centring leaves less than this fraction of its sum of squares.
_CANCELLATION_THRESHOLD = 1e-4


class CoMoments(NamedTuple):
    """Per-pair overlap count, means, centred sums of squares and centred sum of cross products."""

    shared: np.ndarray
    mean_a: np.ndarray
    mean_b: np.ndarray
    squares_a: np.ndarray
    squares_b: np.ndarray
    products: np.ndarray

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation, or NaN where either series is constant."""
        scale = np.sqrt(self.squares_a) * np.sqrt(self.squares_b)
        return np.divide(
            self.products, scale, out=np.full_like(scale, np.nan), where=scale > 0
        ).clip(-1, 1)


def centre(values: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred rows and their means. Invalid entries and constant rows become exact zeros."""
    first = np.take_along_axis(values, valid.argmax(axis=1, keepdims=True), axis=1)
    shift = np.where(valid.any(axis=1, keepdims=True), first, 0.0)
    offsets = np.where(valid, values - shift, 0.0)
    mean_offset = offsets.sum(axis=1, keepdims=True) / np.maximum(
        valid.sum(axis=1, keepdims=True), 1
    )
    return np.where(valid, offsets - mean_offset, 0.0), shift + mean_offset


def co_moments(left: np.ndarray, right: np.ndarray) -> CoMoments:
    """Compute co-moments of every row of ``left`` with every row of ``right`` using six matrix products."""
    finite_a = np.isfinite(left)
    finite_b = np.isfinite(right)
    (a, centre_a), (b, centre_b) = centre(left, finite_a), centre(right, finite_b)
    mask_a = finite_a.astype(float)
    mask_b = finite_b.astype(float)
    overlap_count = mask_a @ mask_b.T
    sum_a = a @ mask_b.T
    sum_b = mask_a @ b.T
    sum_sq_a = (a * a) @ mask_b.T
    sum_sq_b = mask_a @ (b * b).T
    offset_a = sum_a / np.maximum(overlap_count, 1)
    offset_b = sum_b / np.maximum(overlap_count, 1)
    moments = CoMoments(
        overlap_count,
        centre_a + offset_a,
        centre_b.T + offset_b,
        sum_sq_a - sum_a * offset_a,
        sum_sq_b - sum_b * offset_b,
        a @ b.T - sum_a * offset_b,
    )

    unstable = (moments.squares_a < _CANCELLATION_THRESHOLD * sum_sq_a) | (
        moments.squares_b < _CANCELLATION_THRESHOLD * sum_sq_b
    )
    for row in np.flatnonzero(unstable.any(axis=1)):
        right_rows = np.flatnonzero(unstable[row])
        both_finite = finite_a[row] & finite_b[right_rows]
        a, mean_a = centre(np.broadcast_to(left[row], both_finite.shape), both_finite)
        b, mean_b = centre(right[right_rows], both_finite)
        recomputed = (
            mean_a[:, 0],
            mean_b[:, 0],
            (a * a).sum(axis=1),
            (b * b).sum(axis=1),
            (a * b).sum(axis=1),
        )
        for moment, values in zip(moments[1:], recomputed):
            moment[row, right_rows] = values
    return moments


def nearest_correlation(
    matrix: np.ndarray, tolerance: float = 1e-9, max_steps: int = 10_000
) -> np.ndarray:
    """Find the nearest valid correlation matrix using Higham's (2002) alternating projections."""
    if np.linalg.eigvalsh(matrix)[0] >= -tolerance:
        return matrix
    corrected = matrix
    for _ in range(max_steps):
        eigenvalues, eigenvectors = np.linalg.eigh(corrected)
        psd_matrix = (eigenvectors * np.maximum(eigenvalues, 0)) @ eigenvectors.T
        diagonal_error = np.diag(psd_matrix) - 1
        if np.abs(diagonal_error).max() <= tolerance:
            scale = np.sqrt(np.diag(psd_matrix))
            normalized = (psd_matrix + psd_matrix.T) / 2 / np.outer(scale, scale)
            np.fill_diagonal(normalized, 1.0)
            return normalized.clip(-1, 1)
        corrected = corrected - np.diag(diagonal_error)
    raise ArithmeticError(
        f"the correlation matrix did not converge in {max_steps} steps"
    )
