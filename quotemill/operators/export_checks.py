"""Data quality checks that report what cleaning would skip, set to null or override in the raw exports."""

from pyspark.sql import DataFrame

from quotemill.functions import ieee, parsing
from quotemill.functions.sql import aggregate, assign, literal
from quotemill.operators.cleaning import LINE_ORDER, parse_dates, parse_numbers
from quotemill.operators.joins import join_with_salting
from quotemill.operators.reshape import stack
from quotemill.schema import DATE_HEADER, NUMERIC_CELLS
from quotemill.sources.scratch import materialize
from quotemill.timeline import DAILY

# Exports round the percent change to two decimals, and volumes to whole lots.
CHANGE_TOLERANCE = 0.006
VOLUME_TOLERANCE = 0.5


def audit_files(files: DataFrame) -> DataFrame:
    """Report the ingest status of each (file_path, file_text) row, and which file it duplicates, if any.

    Duplicates are detected by SHA-256 digest, so file contents are read once and never shuffled.
    """
    header = parsing.header_names(parsing.header_line("file_text"))
    file_stats = files.selectExpr(
        "file_path",
        f"array_position({header}, {literal(DATE_HEADER)}) > 0 AS has_date",
        f"bigint(size({parsing.data_lines('file_text')})) AS data_lines",
        "sha2(file_text, 256) AS digest",
    )
    status = """CASE WHEN NOT contains(file_path, '/') THEN 'root_level'
                     WHEN file_path LIKE '%/%/%' THEN 'too_deep'
                     WHEN NOT endswith(lower(file_path), '.csv') THEN 'not_csv'
                     WHEN NOT has_date THEN 'no_date_column'
                     WHEN data_lines = 0 THEN 'header_only'
                     ELSE 'used' END"""
    classified = materialize(
        assign(
            file_stats,
            {"file_status": status, "folder": "substring_index(file_path, '/', 1)"},
        )
    )
    join_keys = ["file_status", "folder", "digest"]
    originals = aggregate(
        classified.filter("file_status = 'used'"),
        join_keys,
        {"original": "min(file_path)"},
    )
    is_accepted = "file_status IN ('used', 'header_only')"
    return join_with_salting(
        classified, originals, join_keys, ["file_path"]
    ).selectExpr(
        "file_path",
        "file_status",
        f"if({is_accepted}, folder, NULL) AS series",
        f"if({is_accepted}, data_lines, NULL) AS data_lines",
        "nullif(original, file_path) AS copy_of",
    )


def find_invalid_cells(lines: DataFrame) -> DataFrame:
    """Return one row per distinct line and non-empty cell that fails to parse."""
    validity_checks = {
        column: parsing.is_number(parsing.strip_number_formatting(column))
        for column in NUMERIC_CELLS
        if column in lines.columns
    }
    validity_checks["date_text"] = f"{parsing.parse_date('date_text')} IS NOT NULL"
    invalid_values = assign(
        lines,
        {
            column: f"if({is_valid}, NULL, {column})"
            for column, is_valid in validity_checks.items()
        },
    )
    cells = stack(
        invalid_values,
        ["series", *LINE_ORDER],
        ["cell_name"],
        {(column,): {"cell_text": column} for column in validity_checks},
    )
    return cells.filter("cell_text != ''").distinct()


def find_conflicting_days(lines: DataFrame) -> DataFrame:
    """Find days on which a series has conflicting prices or volumes, with the file and price that cleaning keeps."""
    raw_quotes = lines.select(
        "series", *LINE_ORDER, "date_text", "price_text", "volume_text"
    )
    quotes = parse_numbers(parse_dates(raw_quotes.distinct())).filter(
        "quote_date IS NOT NULL"
    )
    range_aggs = [
        (agg_func, field)
        for field in ("price", "volume")
        for agg_func in ("min", "max")
    ]
    by_file = aggregate(
        quotes,
        [*DAILY.columns, "file_name"],
        {"line_count": "count(*)", "kept_price": "min_by(price, line_no)"}
        | {
            f"{agg_func}_{field}": f"{agg_func}({ieee.finite_or_null(field)})"
            for agg_func, field in range_aggs
        },
    )
    by_day = aggregate(
        by_file,
        DAILY.columns,
        {"line_count": "sum(line_count)", "file_count": "count(*)"}
        | {
            f"{agg_func}_{field}": f"{agg_func}({agg_func}_{field})"
            for agg_func, field in range_aggs
        }
        | {
            "kept_file": "min(file_name)",
            "kept_price": "min_by(kept_price, file_name)",
        },
    )
    return by_day.filter(
        f"min_price != max_price OR max_volume - min_volume > {literal(VOLUME_TOLERANCE)}"
    )


def find_change_mismatches(quotes: DataFrame) -> DataFrame:
    """Find cleaned quotes whose reported and computed percent changes differ, indicating a missing day or bad price."""
    lagged = quotes.filter("quote_date IS NOT NULL").selectExpr(
        "series",
        "quote_date",
        "price",
        f"lag(price) {DAILY.over()} AS previous_price",
        f"lag(quote_date) {DAILY.over()} AS previous_date",
        "change_pct AS reported_pct",
    )
    changes = assign(
        lagged, {"computed_pct": "100 * (try_divide(price, previous_price) - 1)"}
    )
    all_finite = " AND ".join(
        map(ieee.is_finite, ("price", "previous_price", "reported_pct", "computed_pct"))
    )
    exceeds_tolerance = (
        f"abs(computed_pct - reported_pct) > {literal(CHANGE_TOLERANCE)}"
    )
    return changes.filter(f"{all_finite} AND {exceeds_tolerance}").drop(
        "price", "previous_price"
    )
