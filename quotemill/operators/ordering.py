"""Sort series and select their latest rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.sql import assign, quote_all
from quotemill.settings import require_positive_int
from quotemill.timeline import DAILY, Timeline


def sort_series(df: DataFrame, timeline: Timeline = DAILY) -> DataFrame:
    """Order each series by time, nulls first, and add a 1-based ``row_no``.

    DataFrames are unordered, so the row number preserves the ordering across writes and shuffles.
    """
    timeline.require_bounded(df)
    return assign(df, {"row_no": f"bigint(row_number() {timeline.over()})"})


def latest_rows(df: DataFrame, count: int = 5, timeline: Timeline = DAILY) -> DataFrame:
    """Return the latest ``count`` rows of each series. Spark also applies the limit before the shuffle."""
    require_positive_int("count", count)
    descending_window = Window.partitionBy(*quote_all(timeline.keys)).orderBy(
        *map(F.desc, quote_all(timeline.order))
    )
    return (
        df.withColumn("_age", F.row_number().over(descending_window))
        .filter(f"_age <= {count}")
        .drop("_age")
    )


def mark_latest_rows(
    df: DataFrame, count: int = 5, timeline: Timeline = DAILY
) -> DataFrame:
    """Flag the rows that ``latest_rows`` would return as ``is_latest``, reusing the feature windows' sort order."""
    require_positive_int("count", count)
    return assign(
        timeline.spread(df),
        {"is_latest": f"lead(true, {count}) {timeline.over()} IS NULL"},
    )
