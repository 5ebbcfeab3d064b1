"""Read CSV exports as string columns, resolving columns from each file's own header.

Spark's CSV reader applies one header to the whole scan and does not expose line numbers. Export schemas
vary, and deduplication must keep the first line for each date, so files are read as text and parsed with
SQL expressions instead.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions import parsing
from quotemill.functions.sql import assign, literal, quote, quote_all
from quotemill.schema import CELL_HEADERS, DATE_HEADER
from quotemill.sources.files import Location
from quotemill.sources.text_files import SPLIT_BYTES, list_csv_files, read_splits

log = logging.getLogger(__name__)

MAX_LOGGED_REJECTS = 20


class FolderScan(NamedTuple):
    """The result of scanning an export folder. ``rows`` has series, file_name, line_no, ``accepted`` and the cells.

    Line 0 represents the header and has null cells, so every file and series appears even if it has no data.
    """

    rows: DataFrame

    @property
    def lines(self) -> DataFrame:
        """The rows of the accepted files."""
        return self.rows.filter("accepted").drop("accepted")

    @property
    def rejected(self) -> DataFrame:
        """The series, file_name and reason for each rejected file."""
        return self.rows.filter("NOT accepted").selectExpr(
            "series", "file_name", "'no date column' AS reason"
        )


def scan_files(
    spark: SparkSession,
    paths: Sequence[str],
    column_headers: Mapping[str, str] = CELL_HEADERS,
    relative_to: str | None = None,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read CSV files or folders into a DataFrame with file_path, line_no and the requested string columns.

    ``column_headers`` maps output columns to header names. Every non-empty line after the header is kept.
    Files without a date column are skipped, and missing or empty cells are null.
    """
    if isinstance(paths, str) or not paths:
        raise ValueError("give a list of at least one file")
    urls = list(dict.fromkeys(Location(spark, path).url for path in paths))
    lines = read_lines(list_csv_files(spark, urls), column_headers, piece_bytes).filter(
        "line_no > 0"
    )
    if relative_to is not None:
        lines = assign(
            lines, {"file_path": _relative_path_expr(Location(spark, relative_to))}
        )
    return lines.drop("accepted")


def scan_folder(
    spark: SparkSession, root: str, piece_bytes: int = SPLIT_BYTES, extras: bool = False
) -> FolderScan:
    """Read the ``.csv`` files exactly one folder below ``root``; each folder is a series."""
    folder = require_folder(spark, root)
    files = select_series_files(list_csv_files(spark, [folder.url]), folder)
    return FolderScan(
        read_lines(files, CELL_HEADERS, piece_bytes, extras).drop("file_path")
    )


def select_series_files(files: DataFrame, folder: Location) -> DataFrame:
    """Filter to files in immediate subfolders of ``folder`` and add series and file_name columns."""
    series_files = assign(
        files, {"names": f"split({_relative_path_expr(folder)}, '/')"}
    ).filter("size(names) = 2")
    return assign(
        series_files, {"series": "get(names, 0)", "file_name": "get(names, 1)"}
    ).drop("names")


def read_lines(
    files: DataFrame,
    column_headers: Mapping[str, str] = CELL_HEADERS,
    piece_bytes: int = SPLIT_BYTES,
    extras: bool = False,
) -> DataFrame:
    """Read ``files`` into one row per line, preserving the file metadata columns except ``size``.

    Every file yields a header row as line 0; only ``accepted`` files yield data rows, numbered from 1.
    If ``extras`` is set, add an ``extras`` column listing the ``name`` and ``cell`` of non-empty unmapped cells.
    """
    metadata_cols = quote_all(name for name in files.columns if name != "size")
    header = parsing.header_names(parsing.header_line("first_line"))
    splits = assign(read_splits(files, piece_bytes), {"header": header})
    known_headers = ", ".join(map(literal, column_headers.values()))
    header_exprs = {
        "accepted": f"coalesce(array_contains(header, {literal(DATE_HEADER)}), false)",
        "places": f"transform(array({known_headers}), name -> int(array_position(header, name)) - 1)",
        "others": f"""transform(array_except(array_compact(header), array({known_headers})),
            name -> struct(name, int(array_position(header, name)) - 1 AS place))""",
    }
    data_lines = parsing.data_lines(r"concat('\n', text)")
    lines = assign(splits, header_exprs).selectExpr(
        *metadata_cols,
        *header_exprs,
        "piece",
        "lines_before",
        f"posexplode_outer(concat(array(string(NULL)), if(accepted, {data_lines}, array()))) AS (line_no, line)",
    )
    tokenized = assign(
        lines.filter("piece = 0 OR line_no > 0"), {"line": parsing.split_cells("line")}
    )
    cell_exprs = [
        f"get(line, places[{index}]) AS {quote(name)}"
        for index, name in enumerate(column_headers)
    ]
    if extras:
        extra_struct = f"struct(other.name, {parsing.unquote_cell('get(line, other.place)')} AS cell)"
        cell_exprs.append(
            f"filter(transform(others, other -> {extra_struct}), extra -> extra.cell IS NOT NULL) AS extras"
        )
    projected = tokenized.selectExpr(
        *metadata_cols, "accepted", "lines_before + line_no AS line_no", *cell_exprs
    )
    return assign(
        projected, {name: parsing.unquote_cell(quote(name)) for name in column_headers}
    )


def log_rejected_files(rejected: DataFrame) -> bool:
    """Log up to ``MAX_LOGGED_REJECTS`` rejected files, plus the total if truncated. Return whether any exist."""
    examples = rejected.orderBy("series", "file_name").take(MAX_LOGGED_REJECTS + 1)
    for row in examples[:MAX_LOGGED_REJECTS]:
        log.warning("rejected %s/%s: %s", row.series, row.file_name, row.reason)
    if len(examples) > MAX_LOGGED_REJECTS:
        log.warning("%d files were rejected in all", rejected.count())
    return bool(examples)


def require_folder(spark: SparkSession, root: str) -> Location:
    """Resolve ``root``, raising ValueError if it does not exist or is not a folder."""
    folder = Location(spark, root)
    if not folder.is_folder():
        raise ValueError(
            f"{root} {'is not a folder' if folder.exists() else 'does not exist'}"
        )
    return folder


def _relative_path_expr(folder: Location) -> str:
    return f"substr(file_path, {len(folder.url.rstrip('/')) + 2})"
