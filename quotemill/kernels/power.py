"""Maximum likelihood estimation for the Yeo-Johnson (2000) power transform."""

import math

import numpy as np

EXPONENT_RANGE = (-2.0, 2.0)
_SEARCH_TOLERANCE = 1e-5
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def fit_power(values: np.ndarray) -> tuple[float | None, ...]:
    """Fit the transform to the finite values and return its exponent, pivot, mean and standard deviation.

    With a negative exponent, large volumes all transform to nearly the same number. To preserve precision,
    the logarithms are centred on a pivot when the values share a sign, which only shifts and scales the
    result. The exponent is None if there are fewer than two distinct values.
    """
    x = values[np.isfinite(values)]
    sign = np.where(x < 0, -1.0, 1.0)
    logs = np.log1p(np.abs(x))
    if len(x) == 0 or np.ptp(sign * logs) == 0:
        return None, 0.0, 0.0, 1.0
    pivot = float(logs.mean()) if np.ptp(sign) == 0 else 0.0
    centred = logs - pivot
    mean_signed_log = float((sign * logs).mean())

    def transform(exponent: float) -> np.ndarray:
        power = 1 + sign * (exponent - 1)
        return sign * np.where(power == 0, centred, np.expm1(power * centred) / power)

    def log_likelihood(exponent: float) -> float:
        log_std = (1 + sign[0] * (exponent - 1)) * pivot + np.log(
            transform(exponent).std()
        )
        return (
            (exponent - 1) * mean_signed_log - log_std
            if np.isfinite(log_std)
            else -math.inf
        )

    best_exponent = _golden_section_search(log_likelihood, *EXPONENT_RANGE)
    return (
        best_exponent,
        pivot,
        float(transform(best_exponent).mean()),
        float(transform(best_exponent).std()),
    )


def _golden_section_search(objective, low: float, high: float) -> float:
    """Find the argument that maximizes a concave function using golden-section search."""
    best = high - _INVERSE_GOLDEN_RATIO * (high - low)
    best_score = objective(best)
    while abs(high - low) > _SEARCH_TOLERANCE:
        candidate = low + _INVERSE_GOLDEN_RATIO * (high - low)
        candidate_score = objective(candidate)
        if candidate_score > best_score:
            low = best
            best = candidate
            best_score = candidate_score
        else:
            low, high = candidate, low
    return best
