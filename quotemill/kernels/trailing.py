"""Rolling statistics whose cost is independent of the window size.

Arrays hold one row per table column, with time along the last axis. ``present`` is the non-null mask:
it is false where the table has a null, and ``values`` is NaN there.
"""

from collections.abc import Callable
from functools import cache

import numpy as np

from quotemill.settings import Ewma, Measure

# Selects the column that each column is paired with in cross products.
PairSelector = slice | list[int]
SELF_PAIRS = slice(None)


def _to_blocks(
    array: np.ndarray, size: int, lag: int, fill_value: float | bool
) -> np.ndarray:
    """Shift the series by ``lag`` rows and reshape it into padded blocks of ``size``."""
    width, length = array.shape
    padded = np.full((width, -(-length // size) * size), fill_value)
    copy_length = min(length, padded.shape[1] - lag)
    padded[:, lag : lag + copy_length] = array[:, :copy_length]
    return padded.reshape(width, -1, size)


def _running_sums(
    values: np.ndarray, present: np.ndarray, partners: PairSelector
) -> tuple[np.ndarray, ...]:
    """Return each block's first finite value, and the running count, sum and sum of products of offsets from it."""
    valid = present & np.isfinite(values)
    first = np.take_along_axis(values, valid.argmax(axis=-1, keepdims=True), axis=-1)
    shift = np.where(valid.any(axis=-1, keepdims=True), first, 0.0)
    offsets = np.where(present, values - shift, 0.0)
    return shift, *(
        term.cumsum(axis=-1, dtype=float)
        for term in (present, offsets, offsets * offsets[partners])
    )


def frame_moments(
    values: np.ndarray,
    present: np.ndarray,
    window: int,
    partners: PairSelector = SELF_PAIRS,
) -> list[np.ndarray]:
    """Compute the sample count, mean and sample variance of every trailing frame of ``window`` rows.

    With ``partners``, the third result is each column's covariance with its paired column; their nulls must match.

    The series is split into window-sized blocks, so each frame is the tail of one block plus the head of the
    next, merged with the formula of Chan, Golub and LeVeque (1983). Values are never subtracted from a running
    sum, so an outlier or NaN has no effect after leaving the frame. Values are shifted by one from the same
    frame before summing, so the variance is never negative and is exactly zero for constant values.
    """
    width, length = values.shape
    size = min(window, length)
    heads = _to_blocks(values, size, 0, np.nan), _to_blocks(present, size, 0, False)
    shift, count, total, products = _running_sums(*heads, partners)
    tails = _to_blocks(values, size, size - 1, np.nan)
    tail_present = _to_blocks(present, size, size - 1, False)
    tail_present[..., -1] = False
    reversed_sums = _running_sums(tails[..., ::-1], tail_present[..., ::-1], partners)
    tail_shift, tail_count, tail_total, tail_products = (
        stat[..., ::-1] for stat in reversed_sums
    )

    num_samples = count + tail_count
    offset = total / np.maximum(count, 1)
    tail_offset = tail_total / np.maximum(tail_count, 1)
    shift_delta = tail_shift - shift
    mean = np.where(
        count > 0,
        shift + (total + tail_total + tail_count * shift_delta) / num_samples,
        tail_shift + tail_offset,
    )
    mean_delta = shift_delta + tail_offset - offset
    within_blocks = (products - total * offset[partners]) + (
        tail_products - tail_total * tail_offset[partners]
    )
    between_blocks = (
        (mean_delta * count) * (mean_delta[partners] * tail_count) / num_samples
    )
    moments = num_samples, mean, (within_blocks + between_blocks) / (num_samples - 1)
    return [moment.reshape(width, -1)[:, :length] for moment in moments]


def solve_linear_recurrence(decay: np.ndarray | float, term: np.ndarray) -> np.ndarray:
    """Solve ``y[t] = decay[t] * y[t - 1] + term[t]`` by recursive doubling, with a zero initial state."""
    decay = np.array(decay, dtype=float, ndmin=1)
    total = term + np.zeros_like(decay)
    stride = 1
    while stride < total.shape[-1]:
        if decay.shape[-1] == 1:
            total[..., stride:] += decay**stride * total[..., :-stride]
        else:
            total[..., stride:] += decay[..., stride:] * total[..., :-stride]
            decay[..., stride:] = decay[..., stride:] * decay[..., :-stride]
        stride *= 2
    return total


def weighted_mean(values: np.ndarray, present: np.ndarray, ewma: Ewma) -> np.ndarray:
    """Compute the exponentially weighted mean at every row; results are only valid where ``present`` is true."""
    decay = 1.0 - ewma.rate
    row_decay = np.where(present | (not ewma.ignore_nulls), decay, 1.0)
    weight = solve_linear_recurrence(
        row_decay if ewma.adjust else row_decay * ~present, present
    )
    old_weight = np.zeros_like(weight)
    old_weight[:, 1:] = row_decay[:, 1:] * weight[:, :-1]
    new_weight = 1.0 if ewma.adjust else ewma.rate

    finite = np.isfinite(values)
    mean = solve_linear_recurrence(
        np.where(present, old_weight / (old_weight + new_weight), 1.0),
        np.where(finite, values * (new_weight / (old_weight + new_weight)), 0.0),
    )
    # Clip to the running min and max so that the mean of a constant series stays exactly constant.
    mean = np.clip(
        mean, np.fmin.accumulate(values, axis=-1), np.fmax.accumulate(values, axis=-1)
    )
    if np.array_equal(finite, present):
        return mean
    # NaN and infinities never decay, so propagate them without the weights, which underflow to zero.
    non_finite_sum = solve_linear_recurrence(
        float(decay > 0), np.where(present & ~finite, values, 0.0)
    )
    return np.where(non_finite_sum == 0, mean, non_finite_sum)


def make_measure_evaluator(
    values: np.ndarray, present: np.ndarray
) -> Callable[[Measure], tuple[np.ndarray, np.ndarray]]:
    """Return a function that computes a measure and its non-null mask. Moments are cached per window size."""
    get_moments = cache(lambda window: frame_moments(values, present, window))

    @cache
    def evaluate(measure: Measure) -> tuple[np.ndarray, np.ndarray]:
        if isinstance(measure, Ewma):
            return weighted_mean(values, present, measure), present & (
                present.cumsum(axis=1) >= measure.min_samples
            )
        count, mean, variance = get_moments(measure.window_size)
        if measure.stat == "mean":
            return mean, count >= measure.min_samples
        return np.sqrt(variance) if measure.stat == "std" else variance, count >= max(
            measure.min_samples, 2
        )

    return evaluate


def compute_last_measure(
    values: np.ndarray, present: np.ndarray, measure: Measure
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the ``make_measure_evaluator`` result for each series' last row directly, without earlier results."""
    if isinstance(measure, Ewma):
        valid = present[:, -1] & (present.sum(axis=1) >= measure.min_samples)
        return _last_weighted_mean(values, present, measure), valid
    values = values[:, -measure.window_size :]
    present = present[:, -measure.window_size :]
    count = present.sum(axis=1)
    first = values[np.arange(len(values)), np.isfinite(values).argmax(axis=1)]
    shift = np.where(np.isfinite(first), first, 0.0)
    offsets = np.where(present, values - shift[:, None], 0.0)
    # Sum sequentially so that the mean is bitwise identical to that of ``frame_moments``.
    mean_offset = offsets.cumsum(axis=1)[:, -1] / count
    if measure.stat == "mean":
        return shift + mean_offset, count >= measure.min_samples
    np.subtract(offsets, mean_offset[:, None], out=offsets, where=present)
    variance = np.vecdot(offsets, offsets) / (count - 1)
    return np.sqrt(variance) if measure.stat == "std" else variance, count >= max(
        measure.min_samples, 2
    )


def _last_weighted_mean(
    values: np.ndarray, present: np.ndarray, ewma: Ewma
) -> np.ndarray:
    if not ewma.adjust or ewma.ignore_nulls or ewma.rate == 1:
        return weighted_mean(values, present, ewma)[:, -1]
    weights = ewma.rate * (1.0 - ewma.rate) ** np.arange(values.shape[1])[::-1]
    finite = np.isfinite(values)
    mean = np.where(finite, values, 0.0) @ weights / (present @ weights)
    mean = np.clip(mean, np.fmin.reduce(values, axis=1), np.fmax.reduce(values, axis=1))
    non_finite_sum = values.sum(axis=1, where=present & ~finite)
    return np.where(non_finite_sum == 0, mean, non_finite_sum)
