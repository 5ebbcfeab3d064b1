"""Covariance and correlation matrices of a DataFrame's columns, with one row per ordered pair."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField

from quotemill.functions.sql import aggregate, assign, literal, quote_all
from quotemill.kernels.moments import CoMoments, co_moments, nearest_correlation
from quotemill.operators.by_series import to_matrix, build_schema_with_doubles

# Sample covariance and Pearson correlation from the columns of ``CoMoments``.
COVARIANCE_EXPR = "if(shared < 2, NULL, if(squares_a > 0 AND squares_b > 0, products / (shared - 1), 0))"
CORRELATION_EXPR = (
    "if(squares_a > 0 AND squares_b > 0, "
    "greatest(-1, least(1, products / sqrt(squares_a) / sqrt(squares_b))), NULL)"
)


def compute_pairwise_statistics(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    clustered: bool = False,
) -> DataFrame:
    """Return column_a, column_b, shared_rows, covariance and correlation per group and ordered column pair.

    Each pair uses the rows where both values are finite. With fewer than two such rows, both statistics
    are null. If either column is constant, the covariance is zero and the correlation is null.

    Twenty columns would need over 800 built-in aggregates, so each Arrow batch is reduced with matrix
    products and Spark merges the partial moments; a group never has to fit in memory. Set ``clustered`` if
    each group's rows are already co-located, as after any per-series step, to shuffle only the moments.
    """
    selected_df = df.select(*quote_all([*keys, *columns]))
    if keys and not clustered:
        selected_df = selected_df.hint(
            "rebalance", *quote_all(keys)
        ).sortWithinPartitions(*quote_all(keys))
    moments_df = _merge_moments(
        _compute_partial_moments(selected_df, list(columns), list(keys)),
        [*keys, "a", "b"],
    )

    names_expr = f"array({', '.join(map(literal, columns))})"
    symmetric_pairs_expr = "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b)))) AS (row_no, column_no)"
    return moments_df.selectExpr("*", symmetric_pairs_expr).selectExpr(
        *quote_all(keys),
        f"{names_expr}[row_no] AS column_a",
        f"{names_expr}[column_no] AS column_b",
        "bigint(shared) AS shared_rows",
        f"{COVARIANCE_EXPR} AS covariance",
        f"{CORRELATION_EXPR} AS correlation",
    )


def _compute_partial_moments(
    df: DataFrame, columns: list[str], keys: list[str]
) -> DataFrame:
    a, b = (index.astype(np.int32) for index in np.triu_indices(len(columns)))

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch, columns)
            for indices in _get_group_indices(batch, keys):
                moments = co_moments(values[:, indices], values[:, indices])
                key_columns = {
                    key: batch[key].take(np.full(len(a), indices[0])) for key in keys
                }
                moment_columns = {
                    name: moment[a, b] for name, moment in moments._asdict().items()
                }
                yield pa.record_batch(key_columns | {"a": a, "b": b} | moment_columns)

    key_fields = [
        *(df.schema[key] for key in keys),
        *(StructField(name, IntegerType()) for name in "ab"),
    ]
    return df.mapInArrow(
        reduce_batches, build_schema_with_doubles(key_fields, CoMoments._fields)
    )


def _get_group_indices(batch: pa.RecordBatch, keys: list[str]) -> list[np.ndarray]:
    """Return the row indices of each group in a batch."""
    row_indices = np.arange(batch.num_rows)
    if not keys:
        return [row_indices]
    table = pa.table({key: batch[key] for key in keys} | {"_number": row_indices})
    grouped = table.group_by(keys, use_threads=False).aggregate([("_number", "list")])
    return [indices.values.to_numpy() for indices in grouped["_number_list"]]


def _merge_moments(partials_df: DataFrame, pair_keys: list[str]) -> DataFrame:
    """Merge partial moments, centering on the largest partial's means so constants have exactly zero variance."""
    pair_window = f"OVER (PARTITION BY {', '.join(quote_all(pair_keys))})"
    offsets = {
        f"off_{side}": f"mean_{side} - max_by(mean_{side}, shared) {pair_window}"
        for side in "ab"
    }

    def build_merge_expr(within: str, x: str, y: str) -> str:
        between = f"sum(shared * {x} * {y}) - sum(shared * {x}) * sum(shared * {y}) / greatest(sum(shared), 1)"
        return f"sum({within}) + ({between})"

    return aggregate(
        assign(partials_df, offsets),
        pair_keys,
        {
            "shared": "sum(shared)",
            "squares_a": build_merge_expr("squares_a", "off_a", "off_a"),
            "squares_b": build_merge_expr("squares_b", "off_b", "off_b"),
            "products": build_merge_expr("products", "off_a", "off_b"),
        },
    )


def repair_correlations(matrices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the raw and nearest valid correlations for each matrix from ``compute_pairwise_statistics``.

    Correlations computed over different rows can be mutually inconsistent. Null correlations are treated
    as zero. Each group is one matrix, so its size depends on the source column count, not the row count.
    """
    raw_df = matrices.selectExpr(
        *quote_all(keys),
        "column_a",
        "column_b",
        "if(column_a = column_b, 1, coalesce(correlation, 0)) AS raw_correlation",
    )

    def repair_matrix(table: pa.Table) -> pa.Table:
        table = table.sort_by([("column_a", "ascending"), ("column_b", "ascending")])
        size = len(table["column_a"].unique())
        repaired = nearest_correlation(
            table["raw_correlation"].to_numpy().reshape(size, size)
        )
        return table.append_column("repaired_correlation", pa.array(repaired.ravel()))

    return raw_df.groupBy(*quote_all(keys)).applyInArrow(
        repair_matrix,
        build_schema_with_doubles(raw_df.schema, ["repaired_correlation"]),
    )
