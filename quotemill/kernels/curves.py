"""Curve interpolation for filling gaps in a single series."""

import numpy as np
from numpy.polynomial import chebyshev

from quotemill.settings import Curve

# Number of known values on each side of a gap, and number of basis terms, used in a local fit.
POINTS_PER_SIDE = 4
NUM_BASIS_TERMS = 6

# Least-squares settings: each point's weight relative to its neighbour nearer the gap, and the ridge
# penalty, which is scaled by the squared gap length in rows.
NEIGHBOUR_WEIGHT_DECAY = 0.25
REGULARIZATION = {Curve.B_SPLINE: 1e-4, Curve.CHEBYSHEV: 1e-3}

# Length scale of the radial basis function, in rows.
RBF_LENGTH_SCALE = 1.0


def fill_from_curve(
    curve: Curve, values: np.ndarray, present: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate nulls between the first and last finite value; return the values and their non-null mask."""
    knots = np.flatnonzero(np.isfinite(values))
    if len(knots) < 2:
        return values, present
    null_idx = knots[0] + np.flatnonzero(~present[knots[0] : knots[-1]])
    values, present = values.copy(), present.copy()
    if curve is Curve.CUBIC_SPLINE:
        values[null_idx] = natural_spline(knots, values[knots], null_idx)
    elif len(null_idx):
        values[null_idx] = interpolate_local_curve(
            curve, knots, values[knots], null_idx
        )
    present[null_idx] = True
    return values, present


def natural_spline(x: np.ndarray, y: np.ndarray, x_new: np.ndarray) -> np.ndarray:
    """Interpolate at ``x_new`` with a natural cubic spline (zero second derivative at both ends)."""
    widths = np.diff(x).astype(float)
    second_derivs = np.array(
        _second_derivatives(
            widths.tolist(), (6 * np.diff(np.diff(y) / widths)).tolist()
        )
    )
    segment = np.searchsorted(x, x_new) - 1
    w_right = (x_new - x[segment]) / widths[segment]
    w_left = 1 - w_right
    cubic_term = (w_left**3 - w_left) * second_derivs[segment] + (
        w_right**3 - w_right
    ) * second_derivs[segment + 1]
    return (
        y[segment]
        + w_right * (y[segment + 1] - y[segment])
        + cubic_term * widths[segment] ** 2 / 6
    )


def _second_derivatives(widths: list[float], rhs: list[float]) -> list[float]:
    """Solve the spline's tridiagonal system with the Thomas algorithm."""
    ratios, second_derivs = [0.0], [0.0]
    for left, right, rhs_value in zip(widths, widths[1:], rhs):
        pivot = 2 * (left + right) - left * ratios[-1]
        ratios.append(right / pivot)
        second_derivs.append((rhs_value - left * second_derivs[-1]) / pivot)
    second_derivs.append(0.0)
    for knot in range(len(rhs), 0, -1):
        second_derivs[knot] -= ratios[knot] * second_derivs[knot + 1]
    return second_derivs


def interpolate_local_curve(
    curve: Curve, x: np.ndarray, y: np.ndarray, x_new: np.ndarray
) -> np.ndarray:
    """Interpolate each gap from its neighbouring points, solving all gaps as one batch of small linear systems.

    Each curve is fitted to the residuals from the straight line across the gap. Regularization in
    least-squares fits grows with gap length, which prevents overshoot across long trading halts. If no
    neighbour is negative, non-positive results are replaced with the minimum neighbouring value.
    """
    gaps, gap_idx = np.unique(np.searchsorted(x, x_new) - 1, return_inverse=True)
    offsets = np.arange(1 - POINTS_PER_SIDE, 1 + POINTS_PER_SIDE)
    neighbours = (gaps[:, None] + offsets).clip(0, len(x) - 1)
    in_bounds = neighbours == gaps[:, None] + offsets
    slope = (np.diff(y) / np.diff(x))[gaps, None]
    residuals = (
        (y[neighbours] - y[gaps, None] - slope * (x[neighbours] - x[gaps, None]))
        * in_bounds
    )[..., None]

    if curve is Curve.RADIAL_BASIS:
        kernel_matrix = _matern_kernel(
            x[neighbours][:, :, None] - x[neighbours][:, None, :]
        )
        system = np.where(
            in_bounds[:, :, None] & in_bounds[:, None, :],
            kernel_matrix,
            np.eye(len(offsets)),
        )
        coefficients = np.linalg.solve(system, residuals)
        terms = _matern_kernel(x_new[:, None] - x[neighbours][gap_idx])
    else:
        basis = _b_spline_basis if curve is Curve.B_SPLINE else _chebyshev_basis
        start = x[neighbours[:, 0]]
        length = x[neighbours[:, -1]] - x[neighbours[:, 0]]
        design = basis((x[neighbours] - start[:, None]) / length[:, None])
        weighted_design = (
            design
            * (in_bounds * NEIGHBOUR_WEIGHT_DECAY ** (np.abs(offsets - 0.5) - 0.5))[
                ..., None
            ]
        )
        ridge_penalty = (
            REGULARIZATION[curve]
            * np.diff(x)[gaps, None, None] ** 2.0
            * np.eye(NUM_BASIS_TERMS)
        )
        coefficients = np.linalg.solve(
            weighted_design.mT @ design + ridge_penalty, weighted_design.mT @ residuals
        )
        terms = basis((x_new - start[gap_idx]) / length[gap_idx])
    interpolated = np.interp(x_new, x, y) + (terms * coefficients[gap_idx, :, 0]).sum(
        axis=1
    )
    neighbour_min = y[neighbours].min(axis=1)[gap_idx]
    return np.where(
        (interpolated <= 0) & (neighbour_min >= 0), neighbour_min, interpolated
    )


def _matern_kernel(row_offsets: np.ndarray) -> np.ndarray:
    """Evaluate the Matern 3/2 kernel, which suits non-smooth series such as prices."""
    distance = np.abs(row_offsets) / RBF_LENGTH_SCALE
    return (1 + distance) * np.exp(-distance)


def _chebyshev_basis(t: np.ndarray) -> np.ndarray:
    return chebyshev.chebvander(2 * t - 1, NUM_BASIS_TERMS - 1)


def _b_spline_basis(t: np.ndarray) -> np.ndarray:
    """Evaluate the cubic B-spline basis with uniform knots on [0, 1]."""
    distance = np.abs(
        t[..., None] * (NUM_BASIS_TERMS - 3) - np.arange(-1, NUM_BASIS_TERMS - 1)
    )
    return (np.maximum(2 - distance, 0) ** 3 - 4 * np.maximum(1 - distance, 0) ** 3) / 6
