"""Brute-force reference implementations of the library's computations, using plain lists and arrays."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd


def frame_statistic(values, stat, window, min_samples=1):
    """Compute a rolling mean, variance or standard deviation using exact arithmetic."""
    results = []
    for end in range(1, len(values) + 1):
        samples = [x for x in values[max(0, end - window) : end] if x is not None]
        if len(samples) < max(min_samples, 1 if stat == "mean" else 2):
            results.append(None)
        elif not all(map(math.isfinite, samples)):
            results.append(sum(samples) if stat == "mean" else math.nan)
        else:
            mean = sum(map(Fraction, samples)) / len(samples)
            variance = sum((Fraction(x) - mean) ** 2 for x in samples) / max(
                len(samples) - 1, 1
            )
            results.append(
                {
                    "mean": float(mean),
                    "var": float(variance),
                    "std": math.sqrt(variance),
                }[stat]
            )
    return results


def compute_measure(values, setting):
    return frame_statistic(
        values, setting.stat, setting.window_size, setting.min_samples
    )


def ewma(values, setting):
    results = []
    mean = None
    old_weight = 0.0
    num_samples = 0
    new_weight = 1.0 if setting.adjust else setting.rate
    for x in values:
        if x is not None or not setting.ignore_nulls:
            old_weight *= 1 - setting.rate
        if x is not None:
            mean = (
                x
                if mean is None
                else (old_weight * mean + new_weight * x) / (old_weight + new_weight)
            )
            old_weight = old_weight + 1 if setting.adjust else 1.0
            num_samples = num_samples + 1
        results.append(
            mean if x is not None and num_samples >= setting.min_samples else None
        )
    return results


def fill(values, method):
    observed = [row for row, x in enumerate(values) if x is not None]
    results = list(values)
    for row in (row for row, x in enumerate(values) if x is None):
        i = max((k for k in observed if k < row), default=None)
        j = min((k for k in observed if k > row), default=None)
        if method == "linear" and None not in (i, j):
            results[row] = values[i] + (values[j] - values[i]) * (row - i) / (j - i)
        elif (source := {"ffill": i, "bfill": j}.get(method)) is not None:
            results[row] = values[source]
    return results


def natural_spline(x, y, x_new):
    """Evaluate a natural cubic spline at ``x_new``, solving a dense linear system for its slopes."""
    widths = np.diff(x)
    secants = np.diff(y) / np.diff(x)
    matrix = np.zeros((len(x), len(x)))
    rhs = np.zeros(len(x))
    for segment, (width, secant) in enumerate(zip(widths, secants)):
        matrix[segment : segment + 2, segment : segment + 2] += (
            np.array([[2, 1], [1, 2]]) / width
        )
        rhs[segment : segment + 2] += 3 * secant / width
    slopes = np.linalg.solve(matrix, rhs)
    segment = np.searchsorted(x, x_new) - 1
    t = (x_new - x[segment]) / widths[segment]
    correction = (1 - t) * (slopes[segment] - secants[segment]) - t * (
        slopes[segment + 1] - secants[segment]
    )
    return y[segment] + widths[segment] * t * (secants[segment] + (1 - t) * correction)


def yeo_johnson(x, exponent):
    """Apply the Yeo-Johnson transform, omitting the constant shift for same-sign inputs to avoid precision loss."""
    x = np.asarray(x, dtype=np.longdouble)
    shift = 0 if (x >= 0).all() or (x < 0).all() else 1
    power = np.where(x >= 0, exponent, 2 - exponent)
    transformed = ((np.abs(x) + 1) ** power - shift) / np.where(power == 0, 1, power)
    return np.where(x >= 0, 1, -1) * np.where(
        power == 0, np.log1p(np.abs(x)), transformed
    )


def fit_yeo_johnson_exponent(x):
    def log_likelihood(exponent):
        variance_term = -len(x) / 2 * np.log(yeo_johnson(x, exponent).var())
        return variance_term + (exponent - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum()

    best_exponent = 0.0
    for step in (0.2, 0.02, 0.002, 0.0002):
        best_exponent = max(
            (best_exponent + step * np.arange(-10, 11)).round(6).clip(-2, 2),
            key=log_likelihood,
        )
    return best_exponent


def unit_vectors(returns: pd.DataFrame, min_returns=60) -> pd.DataFrame:
    """Centre and L2-normalize the non-constant columns of a day-by-series table that have enough observations."""
    eligible = returns.loc[
        :, (returns.count() >= min_returns) & (returns.nunique() > 1)
    ]
    centred = (eligible - eligible.mean()).fillna(0)
    return centred / np.sqrt((centred**2).sum())


def find_correlated_pairs(
    returns: pd.DataFrame, threshold=0.7, min_overlap=60
) -> dict[tuple[str, str], float]:
    correlations = returns.corr(min_periods=min_overlap)
    return {
        (a, b): r
        for a in correlations
        for b, r in correlations[a].items()
        if a < b and r >= threshold
    }


def b_spline(t: float, knots: np.ndarray) -> float:
    """Evaluate the B-spline basis function over ``knots`` at ``t`` using the Cox-de Boor recursion."""
    if len(knots) == 2:
        return float(knots[0] <= t < knots[1])
    left_weight = (t - knots[0]) / (knots[-2] - knots[0])
    right_weight = (knots[-1] - t) / (knots[-1] - knots[1])
    return left_weight * b_spline(t, knots[:-1]) + right_weight * b_spline(t, knots[1:])


def interpolate_locally(method: str, x: np.ndarray, y: np.ndarray, x_new: int) -> float:
    """Interpolate one missing value linearly, then add a curve fitted to residuals at up to four points per side."""
    left = np.searchsorted(x, x_new) - 1
    neighbours = np.arange(max(left - 3, 0), min(left + 5, len(x)))
    linear_fit = np.poly1d(np.polyfit(x[left:][:2], y[left:][:2], 1))
    residuals = y[neighbours] - linear_fit(x[neighbours])
    positions = np.append(x[neighbours], x_new)
    if method == "RADIAL_BASIS":
        distances = np.abs(positions[:, None] - x[neighbours])
        kernel = (1 + distances) * np.exp(-distances)
        return linear_fit(x_new) + kernel[-1] @ np.linalg.solve(kernel[:-1], residuals)
    scaled_positions = (positions - positions[0]) / (positions[-2] - positions[0])
    if method == "CHEBYSHEV":
        basis = np.cos(np.arccos(2 * scaled_positions - 1)[:, None] * np.arange(6))
        ridge_penalty = 1e-3
    else:
        knots = [np.arange(i - 3, i + 2) / 3 for i in range(6)]
        basis = np.array([[b_spline(t, k) for k in knots] for t in scaled_positions])
        ridge_penalty = 1e-4
    weights = 0.5 ** np.where(
        neighbours <= left, left - neighbours, neighbours - left - 1
    )
    matrix = np.vstack(
        [
            basis[:-1] * weights[:, None],
            ridge_penalty**0.5 * (x[left + 1] - x[left]) * np.eye(6),
        ]
    )
    return (
        linear_fit(x_new)
        + basis[-1]
        @ np.linalg.lstsq(matrix, np.append(residuals * weights, np.zeros(6)))[0]
    )
