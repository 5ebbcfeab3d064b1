"""Join helpers that handle unexpectedly large inputs and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.sql import aggregate, assign, quote_all

ROWS_PER_SALT_BUCKET = 2_000_000

# Only the most frequent keys are salted. A key beyond this limit holds at most 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise leave it to a shuffle join.

    Triggers a count, and assumes that ``df`` has only a few small columns.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def enable_skew_split(aggregated: DataFrame) -> DataFrame:
    """Let adaptive query execution (AQE) split skewed partitions in a join with an aggregate, avoiding a counting pass.

    AQE does this only if both sides come directly from a shuffle. The coalesce merges no partitions, but hides
    the aggregate's existing key partitioning from the planner, which forces that shuffle.
    """
    return aggregated.coalesce(2**31 - 1)


def join_with_salting(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting hot keys to spread them across tasks.

    A first pass counts the rows per key. Each hot key's rows are salted by a hash of ``salt_columns``,
    which is deterministic across task retries, and its lookup row is replicated to every salt bucket.
    ``how`` must be ``left``, ``left_semi`` or ``inner``.
    """
    keys = list(keys)
    bucket_counts = aggregate(
        rows, keys, {"_slices": f"ceil(count(*) / {rows_per_slice})"}
    )
    hot_keys_arrow = (
        bucket_counts.filter("_slices > 1")
        .orderBy(F.desc("_slices"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if not hot_keys_arrow.num_rows:
        return rows.join(lookup, keys, how)

    hot_keys = F.broadcast(
        rows.sparkSession.createDataFrame(hot_keys_arrow, bucket_counts.schema)
    )
    salt_expr = (
        f"pmod(xxhash64({', '.join(quote_all(salt_columns))}), coalesce(_slices, 1))"
    )
    all_salts_expr = "explode(sequence(0L, coalesce(_slices, 1) - 1))"
    salted = assign(rows.join(hot_keys, keys, "left"), {"_slice": salt_expr}).drop(
        "_slices"
    )
    replicated_lookup = assign(
        lookup.join(hot_keys, keys, "left"), {"_slice": all_salts_expr}
    ).drop("_slices")
    return salted.join(replicated_lookup, [*keys, "_slice"], how).drop("_slice")
