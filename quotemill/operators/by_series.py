"""The bridge from Spark to NumPy, for the few steps that window functions cannot do well.

Spark partitions and shuffles the series; a task sees one bounded series at a time. Arrow is used and
not pandas, because pandas would confuse null with NaN.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from quotemill.functions.sql import quote_all
from quotemill.timeline import Timeline

# Both kernel types take the values and the not-null mask of one series, shaped (input columns, sorted rows).
RowKernel = Callable[[np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]
SummaryKernel = Callable[[np.ndarray, np.ndarray], Iterable[float | None]]


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert ``columns`` to a matrix of doubles with one row per column. Nulls become NaN."""
    return np.array(
        [table[name].to_numpy(zero_copy_only=False) for name in columns], dtype=float
    )


def build_schema_with_doubles(
    fields: Iterable[StructField], names: Iterable[str]
) -> StructType:
    """Build a schema from ``fields``, adding or replacing a double field for each of ``names``."""
    double_fields = {name: StructField(name, DoubleType()) for name in names}
    return StructType(
        list(({field.name: field for field in fields} | double_fields).values())
    )


def _apply_per_series(
    df: DataFrame,
    timeline: Timeline,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each sorted series. Columns are aliased by position because PySpark mishandles dotted names."""
    names = df.columns
    sort_keys = [(name, "ascending") for name in timeline.order]
    aliased = timeline.spread(df).toDF(*(f"_{index}" for index in range(len(names))))
    groups = aliased.groupBy(*(f"_{names.index(key)}" for key in timeline.keys))
    return groups.applyInArrow(
        lambda series: func(series.rename_columns(names).sort_by(sort_keys)), schema
    )


def _run_kernel(
    kernel: RowKernel | SummaryKernel, series: pa.Table, inputs: Sequence[str]
) -> list:
    not_null = np.array([series[name].is_valid().to_numpy() for name in inputs])
    with np.errstate(all="ignore"):
        return list(kernel(to_matrix(series, inputs), not_null))


def map_series(
    df: DataFrame,
    timeline: Timeline,
    inputs: Sequence[str],
    outputs: Sequence[str],
    kernel: RowKernel,
    filter_column: str | None = None,
) -> DataFrame:
    """Add or replace the double columns ``outputs``; ``kernel`` yields values and a not-null mask for each.

    If a boolean ``filter_column`` is given, the kernel receives all rows but only those where it is true are returned.
    """

    def add_outputs(series: pa.Table) -> pa.Table:
        columns = dict(zip(series.column_names, series.columns))
        for name, (values, not_null) in zip(
            outputs, _run_kernel(kernel, series, inputs), strict=True
        ):
            columns[name] = pa.array(values, pa.float64(), mask=~not_null)
        return (
            pa.table(columns).filter(series[filter_column])
            if filter_column
            else pa.table(columns)
        )

    return _apply_per_series(
        df, timeline, add_outputs, build_schema_with_doubles(df.schema, outputs)
    )


def summarise_series(
    df: DataFrame,
    timeline: Timeline,
    inputs: Sequence[str],
    outputs: Sequence[str],
    kernel: SummaryKernel,
) -> DataFrame:
    """Return one row per series, with its keys and the double columns ``outputs`` computed by ``kernel``."""
    keys = timeline.keys

    def summarise(series: pa.Table) -> pa.Table:
        results = zip(outputs, _run_kernel(kernel, series, inputs), strict=True)
        return pa.table(
            {key: series[key][:1] for key in keys}
            | {name: pa.array([result], pa.float64()) for name, result in results}
        )

    schema = build_schema_with_doubles((df.schema[key] for key in keys), outputs)
    return _apply_per_series(
        df.select(*quote_all([*timeline.columns, *inputs])), timeline, summarise, schema
    )
