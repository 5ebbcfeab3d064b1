"""Exact gap filling, window functions and EWMAs for series that are too long for one task.

``split_series`` numbers the rows and splits every series into blocks of bounded length, which are then
processed separately. Cross-block dependencies are resolved either by replicating the preceding rows or
by propagating per-block summaries, so no task has to process a whole series.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions import ieee
from quotemill.functions.sql import aggregate, assign, literal, quote, quote_all
from quotemill.kernels.trailing import solve_linear_recurrence
from quotemill.operators.by_series import map_series, summarise_series
from quotemill.operators.gaps import (
    ROW_NUMBER_COLUMN,
    Neighbours,
    filled,
    add_neighbours,
)
from quotemill.settings import Curve, Ewma, require_fill_method
from quotemill.sources.scratch import materialize
from quotemill.timeline import INTRADAY, Timeline

BLOCK_COLUMN = "_block"
BLOCK_ROWS = 8192


def split_series(
    df: DataFrame, timeline: Timeline = INTRADAY, block_rows: int = BLOCK_ROWS
) -> "Blocks":
    """Add a global ``ROW_NUMBER_COLUMN`` in key and time order, and start a new block every ``block_rows`` rows.

    Range partitioning balances the rows regardless of skew. Its boundaries are sampled, so the result is
    checkpointed: recomputing it after an executor loss could give different boundaries. Keys must not be null.

    For large tables, the block size grows to the square root of the row count. This also bounds the number
    of blocks per series: a trillion rows become a million blocks of a million rows.
    """
    timeline.require_columns(df)
    columns = quote_all(timeline.columns)
    sorted_df = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    checkpointed = materialize(
        assign(
            sorted_df,
            {
                "_part": "spark_partition_id()",
                ROW_NUMBER_COLUMN: "monotonically_increasing_id()",
            },
        )
    )

    # IDs are consecutive within a partition, so one offset per partition makes them consecutive across the table.
    offsets, total_rows = {}, 0
    for partition_id, first_id, count in sorted(
        aggregate(
            checkpointed,
            ["_part"],
            {"first": f"min({ROW_NUMBER_COLUMN})", "n": "count(*)"},
        ).collect()
    ):
        offsets[partition_id], total_rows = total_rows - first_id, total_rows + count
    offset_literals = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    numbered = assign(
        checkpointed,
        {ROW_NUMBER_COLUMN: f"{ROW_NUMBER_COLUMN} + array({offset_literals})[_part]"},
    ).drop("_part")

    block_size = max(block_rows, math.isqrt(total_rows))
    return Blocks(
        assign(numbered, {BLOCK_COLUMN: f"{ROW_NUMBER_COLUMN} DIV {block_size}"}),
        timeline.keys,
        block_size,
    )


@dataclass(frozen=True)
class Blocks:
    """Series split into blocks wherever ``ROW_NUMBER_COLUMN`` is a multiple of ``size``.

    Transformations can be chained; call ``result`` to get the DataFrame.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    size: int

    @property
    def within(self) -> Timeline:
        """Timeline partitioned by series and block, ordered by row number."""
        return Timeline((*self.keys, BLOCK_COLUMN), (ROW_NUMBER_COLUMN,), bounded=True)

    @property
    def across(self) -> Timeline:
        """Timeline for block summaries, partitioned by series and ordered by block."""
        return Timeline(self.keys, (BLOCK_COLUMN,), bounded=True)

    def result(self) -> DataFrame:
        return self.rows.drop(ROW_NUMBER_COLUMN, BLOCK_COLUMN)

    def fill(self, fills: Mapping[str, tuple[str, str]]) -> "Blocks":
        """Add or replace filled columns, given as ``{name: (source column, fill method)}``."""
        for _, method in fills.values():
            require_fill_method(method)
            if isinstance(method, Curve):
                raise ValueError("curves are fitted to daily series only")
        df = self._with_neighbours(
            list(dict.fromkeys(column for column, _ in fills.values()))
        )
        return self._with(df, {name: filled(*fill) for name, fill in fills.items()})

    def with_history(
        self, lookback: int, func: Callable[[DataFrame, Timeline], DataFrame]
    ) -> "Blocks":
        """Apply ``func`` to each block, giving it access to up to ``lookback`` preceding rows."""
        target_blocks = f"explode(sequence({BLOCK_COLUMN}, ({ROW_NUMBER_COLUMN} + {lookback}) DIV {self.size}))"
        transformed = func(
            assign(self.rows, {BLOCK_COLUMN: target_blocks}), self.within
        )
        return replace(
            self,
            rows=transformed.filter(
                f"{BLOCK_COLUMN} = {ROW_NUMBER_COLUMN} DIV {self.size}"
            ),
        )

    def add_ewmas(self, features: Mapping[str, tuple[str, Ewma]]) -> "Blocks":
        """Add EWMAs over each series' full history, given as ``{name: (source column, EWMA settings)}``."""
        if not features:
            return self
        unadjusted_columns = {
            column for column, ewma in features.values() if not ewma.adjust
        }
        df = (
            self._with_neighbours(sorted(unadjusted_columns))
            if unadjusted_columns
            else self.rows
        )
        recurrences, ewma_exprs = {}, {}
        for name, (column, ewma) in features.items():
            feature_recurrences, ewma_exprs[name] = _ewma_as_recurrences(
                name, column, ewma
            )
            recurrences |= feature_recurrences
        return self._with(self._solve(df, recurrences), ewma_exprs)

    def _with(self, df: DataFrame, expressions: Mapping[str, str]) -> "Blocks":
        output_columns = dict.fromkeys([*self.rows.columns, *expressions])
        return replace(
            self, rows=assign(df, expressions).select(*quote_all(output_columns))
        )

    def _with_neighbours(self, columns: Sequence[str]) -> DataFrame:
        """Apply ``gaps.add_neighbours`` per block, falling back to the nearest block with a non-null value."""
        boundary_exprs, carry_exprs = {}, {}
        for column in columns:
            names = Neighbours.of(column)
            non_null_row = f"if({quote(column)} IS NULL, NULL, {ROW_NUMBER_COLUMN})"
            for name, boundary_expr, window_func in (
                (names.before, f"max_by({quote(column)}, {non_null_row})", "lag"),
                (names.before_row, f"max({non_null_row})", "lag"),
                (names.after, f"min_by({quote(column)}, {non_null_row})", "lead"),
                (names.after_row, f"min({non_null_row})", "lead"),
            ):
                boundary_exprs[f"_lent{name}"] = boundary_expr
                carry_exprs[f"_lent{name}"] = (
                    f"{window_func}({quote(f'_lent{name}')}) IGNORE NULLS {self.across.over()}"
                )
        block_neighbours = assign(
            aggregate(self.rows, self.within.keys, boundary_exprs), carry_exprs
        )
        joined = add_neighbours(self.rows, columns, self.within).join(
            block_neighbours, list(self.within.keys)
        )
        helper_columns = [name for column in columns for name in Neighbours.of(column)]
        return assign(
            joined,
            {
                name: f"coalesce({quote(name)}, {quote(f'_lent{name}')})"
                for name in helper_columns
            },
        )

    def _solve(
        self, df: DataFrame, recurrences: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        """Add a column ``y[i] = coeff[i] * y[i - 1] + term[i]`` for each ``{name: (coeff, term)}``.

        Each block reduces to a single coefficient and term, so solving the same recurrence across the
        blocks gives each block's initial value.
        """
        names = list(recurrences)
        # Recurrences share most coefficients and terms, so deduplicate them and send each to the tasks only once.
        exprs = list(
            dict.fromkeys(expr for pair in recurrences.values() for expr in pair)
        )
        coeff_indices, term_indices = (
            [exprs.index(expr) for expr in group]
            for group in zip(*recurrences.values())
        )
        inputs = {
            f"_input{index}": f"double({expr})" for index, expr in enumerate(exprs)
        }
        summary_columns = [*(f"_keep{name}" for name in names), *names]

        def summarise_block(values: np.ndarray, not_null: np.ndarray):
            return (
                *values[coeff_indices].prod(axis=1),
                *solve_linear_recurrence(values[coeff_indices], values[term_indices])[
                    :, -1
                ],
            )

        def solve_across_blocks(values: np.ndarray, not_null: np.ndarray):
            return zip(solve_linear_recurrence(*np.split(values, 2)), not_null)

        def solve_within_block(values: np.ndarray, not_null: np.ndarray):
            coeffs = values[coeff_indices]
            terms = values[term_indices]
            terms[:, 0] += coeffs[:, 0] * np.where(
                not_null[len(exprs) :, 0], values[len(exprs) :, 0], 0.0
            )
            return (
                (solution, not_null[0])
                for solution in solve_linear_recurrence(coeffs, terms)
            )

        with_inputs = assign(df, inputs).select(
            *quote_all([*self.rows.columns, *inputs])
        )
        summaries = summarise_series(
            with_inputs, self.within, list(inputs), summary_columns, summarise_block
        )
        final_values = map_series(
            summaries, self.across, summary_columns, names, solve_across_blocks
        )
        initial_values = final_values.selectExpr(
            *quote_all(self.keys),
            f"{BLOCK_COLUMN} + 1 AS {BLOCK_COLUMN}",
            *quote_all(names),
        )
        seeded = self.within.spread(with_inputs).join(
            initial_values, list(self.within.keys), "left"
        )
        return map_series(
            seeded, self.within, [*inputs, *names], names, solve_within_block
        )


def _ewma_as_recurrences(
    name: str, column: str, ewma: Ewma
) -> tuple[dict[str, tuple[str, str]], str]:
    """Return the linear recurrences for one EWMA, and the SQL that computes it from their solutions."""
    x = quote(column)
    rate = literal(ewma.rate)
    decay = literal(1.0 - ewma.rate)
    value = f"coalesce({ieee.finite_or_null(x)}, 0)"
    not_null = f"int({x} IS NOT NULL)"
    total_column = f"_total:{name}"
    weight_column = f"_weight:{name}"
    count_column = f"_seen:{column}"

    # NaN and infinities never decay, so track them separately from the weights, which underflow to zero.
    retains_history = int(ewma.rate < 1)
    non_finite_column = f"_spoiled{retains_history}:{column}"
    recurrences = {
        non_finite_column: (
            str(retains_history),
            f"if(NOT {ieee.is_finite(x)}, {x}, 0)",
        )
    }
    if ewma.adjust:
        row_decay = f"if({x} IS NULL, 1, {decay})" if ewma.ignore_nulls else decay
        recurrences |= {
            total_column: (row_decay, value),
            weight_column: (row_decay, not_null),
        }
        mean = f"{quote(total_column)} / {quote(weight_column)}"
    else:
        row_distance = (
            f"{ROW_NUMBER_COLUMN} - {quote(Neighbours.of(column).before_row)}"
        )
        prior_weight = f"coalesce(pow({decay}, {f'sign({row_distance})' if ewma.ignore_nulls else row_distance}), 0)"
        recurrences[total_column] = (
            f"if({x} IS NULL, 1, {prior_weight} / ({prior_weight} + {rate}))",
            f"{value} * ({rate} / ({prior_weight} + {rate}))",
        )
        mean = quote(total_column)

    is_defined = f"{x} IS NOT NULL"
    if ewma.min_samples > 1:
        recurrences[count_column] = ("1", not_null)
        is_defined += f" AND {quote(count_column)} >= {ewma.min_samples}"
    return (
        recurrences,
        f"if({is_defined}, if({quote(non_finite_column)} = 0, {mean}, {quote(non_finite_column)}), NULL)",
    )
