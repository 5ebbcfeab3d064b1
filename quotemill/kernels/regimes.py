"""A two-state hidden Markov model of a single series' volatility, fitted with the Baum-Welch algorithm."""

import numpy as np

FIT_ITERATIONS = 8

# Cap absolute returns at this multiple of their median, so a single outlier cannot form its own regime.
MAX_MOVE = 6.0

# Clip the learned per-row probability of leaving a regime to this range so that regimes persist.
SWITCH_PROBABILITY_RANGE = (1e-3, 0.04)


def estimate_turbulence(returns: np.ndarray) -> np.ndarray:
    """Return each row's posterior probability of the high-volatility regime, given the whole series.

    NaN and zero returns (such as stale quotes) are treated as unobserved; their regime is inferred from neighbours.
    """
    observed = np.isfinite(returns) & (returns != 0)
    if observed.sum() < 2:
        return np.zeros(len(returns))
    abs_returns = np.where(observed, np.abs(returns), 0.0)
    squares = np.minimum(abs_returns / np.median(abs_returns[observed]), MAX_MOVE) ** 2

    variance = squares[observed].mean() * np.array([0.5, 2.5])
    switch_prob = np.array([0.01, 0.03])
    for _ in range(FIT_ITERATIONS):
        log_emissions = (
            -0.5 * (squares[:, None] / variance + np.log(variance)) * observed[:, None]
        )
        emissions = np.exp(log_emissions - log_emissions.max(axis=1, keepdims=True))
        transition_matrix = np.array(
            [[1 - switch_prob[0], switch_prob[0]], [switch_prob[1], 1 - switch_prob[1]]]
        )
        posterior, transition_counts = _forward_backward(emissions, transition_matrix)
        # One pseudo-observation at the current variance keeps an unvisited regime from collapsing.
        variance = (squares @ posterior + variance) / (observed @ posterior + 1)
        switch_prob = (
            np.fliplr(transition_counts).diagonal()
            / (transition_counts.sum(axis=1) + 1)
        ).clip(*SWITCH_PROBABILITY_RANGE)
    return posterior[:, variance.argmax()]


def interpolate_along_path(
    values: np.ndarray,
    present: np.ndarray,
    log_path: np.ndarray,
    cum_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate nulls between finite values along ``log_path``; return the values and their non-null mask.

    The residual at the end of each gap is distributed according to ``cum_weights``. Gaps with a non-positive
    endpoint fall back to linear interpolation.
    """
    finite_idx = np.flatnonzero(np.isfinite(values))
    null_idx = np.flatnonzero(~present)
    positions = np.searchsorted(finite_idx, null_idx)
    interior = (positions > 0) & (positions < len(finite_idx))
    null_idx = null_idx[interior]
    prev_idx = finite_idx[positions[interior] - 1]
    next_idx = finite_idx[positions[interior]]
    start, end = values[prev_idx], values[next_idx]
    residual = np.log(end / start) - (log_path[next_idx] - log_path[prev_idx])
    fraction = (cum_weights[null_idx] - cum_weights[prev_idx]) / (
        cum_weights[next_idx] - cum_weights[prev_idx]
    )
    path_fill = start * np.exp(
        log_path[null_idx] - log_path[prev_idx] + fraction * residual
    )
    linear_fill = start + (end - start) * (null_idx - prev_idx) / (next_idx - prev_idx)
    values, present = values.copy(), present.copy()
    values[null_idx], present[null_idx] = (
        np.where((start > 0) & (end > 0), path_fill, linear_fill),
        True,
    )
    return values, present


def _forward_backward(
    emissions: np.ndarray, transition_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's posterior regime probabilities and the expected transition counts."""
    steps = transition_matrix * emissions[:, None, :]
    forward = _cumulative_matrix_products(steps).sum(axis=1)
    backward = np.vstack(
        [_cumulative_matrix_products(steps[:0:-1].mT).sum(axis=1)[::-1], np.ones(2)]
    )
    posterior = forward * backward
    joint = forward[:-1, :, None] * steps[1:] * backward[1:, None, :]
    return posterior / posterior.sum(axis=1, keepdims=True), (
        joint / joint.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)


def _cumulative_matrix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute prefix products of 2-by-2 matrices, up to a scale factor, by recursive doubling."""
    products = np.moveaxis(matrices, 0, -1).copy()
    stride = 1
    while stride < len(matrices):
        left = products[..., :-stride]
        right = products[..., stride:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[..., stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return np.moveaxis(products, -1, 0)
