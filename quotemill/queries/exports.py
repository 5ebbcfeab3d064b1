"""Queries that read, clean and validate the raw exports."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.parsing import parse_decimal
from quotemill.functions.sql import assign
from quotemill.operators import export_checks
from quotemill.operators.calendar import daily_coverage, series_bounds
from quotemill.operators.cleaning import LINE_ORDER, clean_quotes, parse_dates
from quotemill.operators.ordering import sort_series
from quotemill.operators.sketches import estimate_monthly_overlap
from quotemill.plans.ingest import ingest_folder, ingest_lists, quarantine
from quotemill.schema import CELL_HEADERS
from quotemill.sources.archive import write_archived_files
from quotemill.sources.exports import scan_files
from quotemill.sources.scratch import scratch_path
from quotemill.sources.tables import read_table


def restore_download_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived download folder to shared scratch storage and return its root path."""
    root = scratch_path(spark, "downloads")
    write_archived_files(read_table(spark, data_dir, "export_files"), root)
    return root


def clean_quote_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse overlapping exports, deduplicate by series and date, and number each series' rows by date."""
    return sort_series(
        clean_quotes(read_table(spark, data_dir, "quote_lines")).drop(*LINE_ORDER)
    )


def ingest_quote_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean daily quotes from the download folder, which has one subfolder of CSV exports per series."""
    return ingest_folder(spark, restore_download_folder(spark, data_dir)).table


def bind_export_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean daily quotes from each series' listed exports, resolving duplicates by list order."""
    return ingest_lists(
        read_table(spark, data_dir, "export_lists"),
        restore_download_folder(spark, data_dir),
    ).table


def scan_export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively scan exports of any column layout and return raw cells with their source file and line."""
    root = restore_download_folder(spark, data_dir)
    cell_headers = CELL_HEADERS | {"note_text": "Note", "open_interest": "Open Int."}
    lines = scan_files(spark, [root], cell_headers, relative_to=root)
    return assign(lines, {"open_interest": parse_decimal("open_interest")})


def series_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last quote date of each series, and the date range of the shared calendar."""
    return series_bounds(parse_dates(read_table(spark, data_dir, "quote_lines")))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active series and the quoted series on each day of the shared calendar."""
    return daily_coverage(parse_dates(read_table(spark, data_dir, "quote_lines")))


def audit_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded file would be ingested and whether it is a duplicate."""
    return export_checks.audit_files(read_table(spark, data_dir, "export_files"))


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of export cells that cleaning would silently convert to null."""
    return quarantine(
        read_table(spark, data_dir, "quote_lines"), scratch_path(spark, "quarantine")
    )


def export_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where overlapping exports conflict, so deduplication order affects the result."""
    return export_checks.find_conflicting_days(
        read_table(spark, data_dir, "quote_lines")
    )


def check_reported_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where the reported percent change differs from the change computed from cleaned prices."""
    return export_checks.find_change_mismatches(
        clean_quotes(read_table(spark, data_dir, "quote_lines"))
    )


def approx_export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly export overlap from approximate distinct counts of series and (series, date) pairs."""
    return estimate_monthly_overlap(read_table(spark, data_dir, "quote_lines"))
