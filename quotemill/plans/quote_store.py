"""Incrementally update stored quotes as exports and deliveries arrive. Every step is idempotent."""

from pyspark.sql import DataFrame

from quotemill.functions.parsing import parse_number, strip_number_formatting
from quotemill.functions.sql import assign
from quotemill.operators.calendar import align_calendar, date_range
from quotemill.operators.cleaning import (
    DELIVERY_ORDER,
    LINE_ORDER,
    deduplicate_lines,
    keep_first,
    keep_last,
    parse_dates,
)
from quotemill.schema import FIELDS, NUMERIC_CELLS
from quotemill.sources.scratch import for_each_partition_value
from quotemill.sources.stored_table import StoredTable
from quotemill.timeline import DAILY, Timeline


def merge_exports(
    table: StoredTable, lines: DataFrame, dates_parsed: bool = False
) -> None:
    """Merge one batch of export lines into a table of cleaned quotes.

    Stored rows retain their file_name and line_no, so deduplication keeps the first line regardless of batch
    order, and earlier batches are not cleaned again. Numbers are parsed only after deduplication.
    Set ``dates_parsed`` if ``parse_dates`` has already been applied to ``lines``.
    """
    source_cols = _get_field_source_columns(lines)

    def deduplicate_and_parse(df: DataFrame) -> DataFrame:
        deduplicated = assign(
            deduplicate_lines(df),
            {col: strip_number_formatting(col) for col in source_cols.values()},
        )
        parse_exprs = {
            field: f"coalesce({field}, {parse_number(col)})"
            for field, col in source_cols.items()
        }
        return assign(deduplicated, parse_exprs).drop(*source_cols.values())

    valid_lines = (lines if dates_parsed else parse_dates(lines)).filter(
        "quote_date IS NOT NULL"
    )
    valid_lines = assign(valid_lines, dict.fromkeys(FIELDS, "double(NULL)"))
    table.merge(
        valid_lines.select(*DAILY.columns, *FIELDS, *LINE_ORDER, *source_cols.values()),
        deduplicate_and_parse,
    )


def merge_exports_by_year(table: StoredTable, lines: DataFrame) -> None:
    """Merge a backlog of export lines in one batch per year of fetched_at, oldest first.

    A single pass parses the dates and partitions the backlog by year, so each batch reads only its own partition.
    """
    source_cols = _get_field_source_columns(lines).values()
    backlog = parse_dates(lines).selectExpr(
        *DAILY.columns, *LINE_ORDER, *source_cols, "year(fetched_at) AS fetched_year"
    )
    # Prices and volumes have high cardinality, so dictionary encoding does not pay off in files that are read once.
    write_options = {f"parquet.enable.dictionary#{col}": False for col in source_cols}
    for_each_partition_value(
        backlog,
        "fetched_year",
        lambda batch: merge_exports(table, batch, dates_parsed=True),
        **write_options,
    )
    if not table.exists():
        merge_exports(table, lines)


def extend_panel(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """Add new days and series to a panel, aligned to one calendar, keeping the first version of each day.

    ``origin`` records the source of each row: ``saved``, ``update`` or ``gap``.
    """
    has_value = f"coalesce({', '.join(FIELDS)}) IS NOT NULL"
    valid_updates = updates.filter(f"quote_date IS NOT NULL AND {has_value}")
    span = date_range(
        panel.select(*DAILY.columns).union(valid_updates.select(*DAILY.columns))
    )

    existing = panel.selectExpr(
        *DAILY.columns, *FIELDS, f"if({has_value}, 0, 2) AS standing"
    )
    first_updates = keep_first(valid_updates, DAILY.columns, DELIVERY_ORDER).selectExpr(
        *DAILY.columns, *FIELDS, "1 AS standing"
    )
    # A day has at most two candidate rows, so deduplicate within the shuffle by series that alignment already needs.
    is_duplicate = f"lag(quote_date) {Timeline(order=('quote_date', 'standing')).over()} <=> quote_date"
    deduplicated = (
        assign(existing.union(first_updates), {"outranked": is_duplicate})
        .filter("NOT outranked")
        .drop("outranked")
    )
    origin_expr = "CASE standing WHEN 0 THEN 'saved' WHEN 1 THEN 'update' ELSE 'gap' END AS origin"
    return align_calendar(deduplicated, span=span).selectExpr(
        *DAILY.columns, *FIELDS, origin_expr
    )


def store_for_revision(table: StoredTable, panel: DataFrame) -> None:
    """Store a copy of a panel as the baseline for ``upsert_revisions``."""
    audit_exprs = (
        "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
        "bigint(NULL) AS update_id",
        "'kept' AS outcome",
    )
    table.replace(panel.selectExpr(*DAILY.columns, *FIELDS, *audit_exprs))


def upsert_revisions(table: StoredTable, updates: DataFrame) -> None:
    """Upsert the latest delivery for each series and day. It replaces the whole stored row, even with nulls.

    ``outcome`` describes each row relative to the originally stored panel: ``kept``, ``updated`` or ``inserted``.
    """

    def keep_latest_revision(df: DataFrame) -> DataFrame:
        # Baseline rows have a null received_at and update_id, so they sort before any delivery.
        latest = keep_last(
            df,
            DAILY.columns,
            DELIVERY_ORDER,
            totals={"is_new": "every(outcome = 'inserted')"},
        )
        outcome_expr = "CASE WHEN is_new THEN 'inserted' WHEN update_id IS NULL THEN 'kept' ELSE 'updated' END"
        return assign(latest, {"outcome": outcome_expr}).drop("is_new")

    valid_updates = updates.filter("quote_date IS NOT NULL")
    table.merge(
        valid_updates.selectExpr(
            *DAILY.columns, *FIELDS, *DELIVERY_ORDER, "'inserted' AS outcome"
        ),
        keep_latest_revision,
    )


def _get_field_source_columns(lines: DataFrame) -> dict[str, str]:
    """Map each field to the string column of ``lines`` that it is parsed from."""
    return {
        field: col
        for col, field in NUMERIC_CELLS.items()
        if field in FIELDS and col in lines.columns
    }
