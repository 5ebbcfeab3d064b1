"""DuckDB SQL equivalents of the queries in ``exports``."""

from quotemill.queries.shared_sql import (
    BY_DAY,
    clean_export_lines,
    date_of,
    parse_decimal,
    comma_separated,
    finite_or_null,
    number_of,
    parse_export_lines,
)
from quotemill.schema import CELL_HEADERS, NUMERIC_CELLS


def _split_csv_expr(line: str) -> str:
    return f"""[nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


def _cell_by_header_expr(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


_FILES = rf"""
    SELECT file_path, file_text, len(string_split(file_path, '/')) - 1 AS depth,
           file_path ILIKE '%.csv' AS is_csv, {_split_csv_expr("lines[1]")} AS header,
           coalesce(list_contains(header, 'Date'), false) AS has_date,
           [line FOR line IN lines[2:] IF line != ''] AS body
    FROM (SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
          FROM export_files)"""

_SPLIT_LINES = f"""
    SELECT *, {_split_csv_expr("line")} AS cells
    FROM (SELECT file_path, header, unnest(body) AS line, generate_subscripts(body, 1) AS line_no
          FROM ({_FILES}) WHERE has_date)"""

_ALL_CELLS = f"""
    SELECT file_path, line_no, {comma_separated(lambda name: f"{_cell_by_header_expr(CELL_HEADERS[name])} AS {name}", CELL_HEADERS)},
           {_cell_by_header_expr("Note")} AS note_text, {parse_decimal(_cell_by_header_expr("Open Int."))} AS open_interest
    FROM ({_SPLIT_LINES})"""

EXPORT_CELLS = f"FROM ({_ALL_CELLS}) WHERE file_path ILIKE '%.csv'"

FOLDER_SERIES = f"""
    (SELECT split_part(file_path, '/', 1) AS series FROM ({_FILES}) WHERE is_csv AND has_date AND depth = 1)"""

FOLDER_LINES = f"""
    (SELECT *, split_part(file_path, '/', 1) AS series, split_part(file_path, '/', 2) AS file_name
     FROM ({EXPORT_CELLS}) WHERE len(string_split(file_path, '/')) = 2)"""

FOLDER_QUOTES = f"SELECT * EXCLUDE (change_pct, file_name, line_no) FROM ({clean_export_lines(FOLDER_LINES)})"

_LISTED_LINES = f"(SELECT *, place AS file_name FROM export_lists JOIN ({_ALL_CELLS}) USING (file_path))"

LISTED_QUOTES = f"""
    SELECT quotes.* EXCLUDE (file_name, line_no), file_path, line_no
    FROM ({clean_export_lines(_LISTED_LINES)}) quotes
         JOIN export_lists lists ON lists.series = quotes.series AND place = file_name"""

EXTRA_CELLS = f"""
    SELECT * EXCLUDE (cell), {parse_decimal("cell")} AS x
    FROM (SELECT series, file_name, line_no, field_name, cells[list_position(header, field_name)] AS cell
          FROM (SELECT series, file_name, line_no, header, cells, unnest(list_distinct(header)) AS field_name
                FROM ({_SPLIT_LINES}) JOIN {FOLDER_LINES} USING (file_path, line_no)))
    WHERE cell IS NOT NULL AND field_name NOT IN {tuple(CELL_HEADERS.values())}
    QUALIFY bool_and(x IS NOT NULL) OVER (PARTITION BY series, field_name)"""

CLEAN_QUOTES = f"""
    SELECT * EXCLUDE (file_name, line_no), row_number() OVER ({BY_DAY} NULLS FIRST) AS row_no
    FROM ({clean_export_lines()})"""

_DATED_LINES = f"(SELECT series, {date_of('date_text')} AS day FROM quote_lines)"

DATE_BOUNDS = f"""
    SELECT series, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS quoted_days,
           min(min(day)) OVER () AS calendar_start, max(max(day)) OVER () AS calendar_end
    FROM {_DATED_LINES} GROUP BY series"""

CALENDAR_COVERAGE = f"""
    WITH dated AS {_DATED_LINES}, bounds AS ({DATE_BOUNDS})
    SELECT quote_date, (SELECT count(DISTINCT series) FROM dated WHERE day = quote_date) AS quoted_series,
           (SELECT count(*) FROM bounds WHERE quote_date BETWEEN first_date AND last_date) AS live_series
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS quote_date FROM dated)"""

FILE_AUDIT = f"""
    SELECT file_path, file_status, if(accepted, folder, NULL) AS series, if(accepted, len(body), NULL) AS data_lines,
           CASE WHEN file_status = 'used'
                THEN nullif(min(file_path) OVER (PARTITION BY file_status, folder, file_text), file_path)
           END AS copy_of
    FROM (SELECT *, split_part(file_path, '/', 1) AS folder, depth = 1 AND is_csv AND has_date AS accepted,
                 CASE WHEN depth = 0 THEN 'root_level' WHEN depth > 1 THEN 'too_deep'
                      WHEN NOT is_csv THEN 'not_csv' WHEN NOT has_date THEN 'no_date_column'
                      WHEN len(body) = 0 THEN 'header_only' ELSE 'used' END AS file_status
          FROM ({_FILES}))"""

INVALID_CELLS = " UNION ".join(
    f"""SELECT series, file_name, line_no, '{cell}' AS cell_name, {cell} AS cell_text FROM quote_lines
        WHERE {cell} != '' AND {(number_of if cell in NUMERIC_CELLS else date_of)(cell)} IS NULL"""
    for cell in CELL_HEADERS
)

CONFLICTS = f"""
    SELECT series, quote_date, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
           min({finite_or_null("price")}) AS min_price, max({finite_or_null("price")}) AS max_price,
           min({finite_or_null("volume")}) AS min_volume, max({finite_or_null("volume")}) AS max_volume,
           min(file_name) AS kept_file, first(price ORDER BY file_name, line_no) AS kept_price
    FROM ({parse_export_lines("(SELECT DISTINCT * FROM quote_lines)")}) WHERE quote_date IS NOT NULL
    GROUP BY series, quote_date HAVING min_price != max_price OR max_volume - min_volume > 0.5"""

CHANGE_MISMATCHES = f"""
    SELECT series, quote_date, previous_date, change_pct AS reported_pct, 100 * (price / earlier - 1) AS computed_pct
    FROM (SELECT *, lag(quote_date) OVER ({BY_DAY}) AS previous_date, lag(price) OVER ({BY_DAY}) AS earlier
          FROM ({clean_export_lines()}) WHERE quote_date IS NOT NULL)
    WHERE isfinite(price) AND isfinite(earlier) AND isfinite(reported_pct) AND isfinite(computed_pct)
      AND abs(reported_pct - computed_pct) > 0.006"""

# The exact counts that ``approx_export_overlap`` estimates.
EXACT_OVERLAP = f"""
    SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS line_count,
           count(DISTINCT series) AS series_count, count(DISTINCT (series, day)) AS quote_count
    FROM {_DATED_LINES} WHERE day IS NOT NULL GROUP BY month_start"""
