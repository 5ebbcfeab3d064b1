"""Parse and deduplicate raw export lines and updates into one typed row per series and day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quotemill.functions.parsing import (
    parse_date,
    parse_number,
    strip_number_formatting,
)
from quotemill.functions.sql import aggregate, assign, quote_all
from quotemill.schema import NUMERIC_CELLS
from quotemill.session import sorting_parallelism
from quotemill.timeline import DAILY, INTRADAY, Timeline

LINE_ORDER = ("file_name", "line_no")
DELIVERY_ORDER = ("received_at", "update_id")

# A series can have any number of lines with a null date, so they are salted into this many buckets to avoid skew.
NULL_DATE_SALT_BUCKETS = 64


def parse_dates(lines: DataFrame) -> DataFrame:
    """Replace ``date_text`` with ``quote_date``, null unless the text is a valid month/day/year date."""
    if "date_text" not in lines.columns:
        raise ValueError("the input has no date_text column")
    return assign(lines, {"date_text": parse_date("date_text")}).withColumnRenamed(
        "date_text", "quote_date"
    )


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Replace each numeric text column with a double column, null for invalid text. Missing columns are skipped."""
    renames = {
        column: name
        for column, name in NUMERIC_CELLS.items()
        if column in lines.columns
    }
    stripped = assign(
        lines, {column: strip_number_formatting(column) for column in renames}
    )
    return assign(
        stripped, {column: parse_number(column) for column in renames}
    ).withColumnsRenamed(renames)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per key, and add any per-key aggregates in ``totals``, given as ``{name: SQL expression}``.

    This uses an aggregate instead of a window, so each task deduplicates its own rows before the shuffle and
    a key with millions of duplicates causes no skew.

    Spark shuffles the entire retained row, regardless of later projections. Columns in ``exclude`` are dropped
    from that row, even if they are part of ``order_by``.
    """
    return _deduplicate_by_key(df, keys, order_by, "min_by", totals or {}, exclude)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep the last row per key. See ``keep_first``."""
    return _deduplicate_by_key(df, keys, order_by, "max_by", totals or {})


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    totals: Mapping[str, str],
    exclude: Sequence[str] = (),
) -> DataFrame:
    fields = ", ".join(
        quote_all(name for name in df.columns if name not in (*keys, *totals, *exclude))
    )
    deduplicated = aggregate(
        df,
        keys,
        {
            "_kept": f"{agg_func}(struct({fields}), struct({', '.join(quote_all(order_by))}))",
            **totals,
        },
    )
    return deduplicated.select(*quote_all(keys), "_kept.*", *quote_all(totals))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the first line per series and date, ordered by file name and then line number."""
    return keep_first(lines, DAILY.columns, LINE_ORDER)


def clean_quotes(lines: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Parse export lines and keep the first per series and date, with its file_name and line_no.

    Lines with an invalid date collapse into one row per series with a null date.
    """
    if not allow_empty and lines.isEmpty():
        raise ValueError("the input holds no export, so there is no series")
    parsed = parse_numbers(
        _pre_deduplicate_lines(parse_dates(lines.drop("fetched_at")))
    )
    return deduplicate_lines(DAILY.spread(parsed))


def _pre_deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Reduce each series to one line per date, plus at most ``NULL_DATE_SALT_BUCKETS`` lines with a null date.

    Spark sorts each partition to find the first row per key. Repartitioning beforehand keeps that sort small regardless
    of the size of the input or of a single split, whose text expands to roughly 20 times its stored size.
    """
    keys = [*DAILY.columns, "_slice"]
    salt_expr = f"if(quote_date IS NULL, pmod(hash({', '.join(LINE_ORDER)}), {NULL_DATE_SALT_BUCKETS}), 0)"
    salted = assign(lines, {"_slice": salt_expr}).repartition(
        sorting_parallelism(lines), *keys
    )
    return keep_first(salted, keys, LINE_ORDER).drop("_slice")


def latest_versions(updates: DataFrame) -> DataFrame:
    """Return the most recently received update per series and date. Updates with a null date are ignored."""
    return keep_last(
        updates.filter("quote_date IS NOT NULL"), DAILY.columns, DELIVERY_ORDER
    )


def deduplicate_quotes(quotes: DataFrame, timeline: Timeline = INTRADAY) -> DataFrame:
    """Deduplicate quotes on the timeline's key and ordering columns."""
    return quotes.dropDuplicates(timeline.columns)
