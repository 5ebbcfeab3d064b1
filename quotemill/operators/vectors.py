"""Return vectors: one row per series, so that whole series can be compared using matrix products."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotemill.functions.sql import aggregate
from quotemill.kernels.moments import centre

MIN_RETURNS = 60

# Approximate limit on the number of doubles in a dense series-by-day matrix, regardless of calendar length.
MAX_MATRIX_CELLS = 4_000_000


def build_return_vectors(returns: DataFrame) -> DataFrame:
    """Aggregate ``compute_daily_returns`` output to one row per series, with arrays bounded by the calendar length.

    ``days`` holds days since the Unix epoch and ``returns`` is parallel to it. ``varies`` is false for constant returns.
    """
    entry_expr = (
        "if(log_return IS NULL, NULL, struct(unix_date(quote_date) AS day, log_return))"
    )
    aggregated = aggregate(
        returns,
        ["series"],
        {
            "entries": f"collect_list({entry_expr})",
            "varies": "coalesce(min(log_return) < max(log_return), false)",
        },
    )
    return aggregated.selectExpr(
        "series", "entries.day AS days", "entries.log_return AS returns", "varies"
    )


def filter_comparable_vectors(
    vectors: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Keep the vectors that can be correlated: non-constant, with at least ``min_returns`` returns."""
    return vectors.filter(f"varies AND size(days) >= {min_returns}").drop("varies")


def split_batches(
    batches: Iterator[pa.RecordBatch], day_count: int
) -> Iterator[pa.RecordBatch]:
    """Split batches of vectors into slices whose dense matrices have at most ``MAX_MATRIX_CELLS`` cells."""
    max_rows = max(1, MAX_MATRIX_CELLS // max(day_count, 1))
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    )


def to_dense_matrix(
    vectors: pa.Table | pa.RecordBatch, day_axis: np.ndarray | None = None
) -> np.ndarray:
    """Convert vectors to a dense series-by-day matrix, with NaN for missing returns.

    The columns are the sorted day numbers in ``day_axis``, which defaults to all days present in ``vectors``.
    """
    days = pc.list_flatten(vectors["days"]).to_numpy()
    day_axis = np.unique(days) if day_axis is None else day_axis
    row_indices = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["days"]).to_numpy()
    )
    day_mask = np.isin(days, day_axis)
    matrix = np.full((vectors.num_rows, max(len(day_axis), 1)), np.nan)
    returns = pc.list_flatten(vectors["returns"]).to_numpy()
    matrix[row_indices[day_mask], np.searchsorted(day_axis, days[day_mask])] = returns[
        day_mask
    ]
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Mean-centre each row, zero-fill missing values, and scale non-constant rows to unit L2 norm."""
    centred, _ = centre(matrix, np.isfinite(matrix))
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    return centred / np.where(norms > 0, norms, 1.0)
