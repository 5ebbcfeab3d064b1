"""Mergeable quantile sketches of non-negative values, stored as plain rows (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in bins of equal relative width. Sketches merge by adding counts, so the result is
independent of partitioning, and sketches from earlier loads can be stored and merged with new ones.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quotemill.functions.sql import aggregate, assign, literal, quote_all

RELATIVE_ERROR = 0.005

# Smaller values are clamped to this minimum, which limits a sketch to a few thousand bins.
MIN_VALUE = 1e-6

_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_sql: str) -> DataFrame:
    """Build a sketch of ``value_sql`` for each group, as rows of ``bin`` and ``n``. Nulls are ignored."""
    bin_sql = f"int(ceil(ln(greatest({value_sql}, {literal(MIN_VALUE)})) / {literal(math.log(_BIN_GROWTH_FACTOR))}))"
    return aggregate(
        assign(df.filter(f"{value_sql} IS NOT NULL"), {"bin": bin_sql}),
        [*keys, "bin"],
        {"n": "count(*)"},
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches grouped by ``keys``."""
    return aggregate(sketches, [*keys, "bin"], {"n": "sum(n)"})


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` and the quantiles given as ``{column: probability}``, within ``RELATIVE_ERROR``."""
    partition_by = f"PARTITION BY {', '.join(quote_all(keys))}"
    cdf = assign(
        sketches,
        {
            "reached": f"sum(n) OVER ({partition_by} ORDER BY bin) / sum(n) OVER ({partition_by})"
        },
    )
    bin_centre = (
        f"pow({literal(_BIN_GROWTH_FACTOR)}, bin) * {literal(1 - RELATIVE_ERROR)}"
    )
    quantile_exprs = {
        name: f"min({bin_centre}) FILTER (WHERE reached >= {literal(probability)})"
        for name, probability in probabilities.items()
    }
    return aggregate(cdf, keys, {"n": "sum(n)", **quantile_exprs})
