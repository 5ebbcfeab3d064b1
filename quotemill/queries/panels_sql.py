"""DuckDB SQL equivalents of the queries in ``panels``."""

from quotemill.queries.panels import COMMODITIES
from quotemill.queries.shared_sql import (
    DECAYS,
    FIELD_LIST,
    WINDOWS,
    build_date_spine,
    unpivot_fields,
    clean_export_lines,
    build_default_features_query,
    comma_separated,
)
from quotemill.schema import FIELD_HEADERS

ALIGNED_PANEL = f"""
    WITH quotes AS ({clean_export_lines()})
    SELECT series, quote_date, {FIELD_LIST}
    FROM ({build_date_spine("quotes", "quotes")}) LEFT JOIN quotes USING (series, quote_date)"""

_LISTED_VALUES = f"({unpivot_fields('saved_panel', 'series, quote_date')}) JOIN series_catalog USING (series)"

MARKET_FILE_COLUMNS = f"""
    WITH cells AS (
        SELECT *, list_position({list(FIELD_HEADERS)}, field_name) AS place,
               count(DISTINCT quote_date) OVER (PARTITION BY market) AS day_count
        FROM {_LISTED_VALUES})
    SELECT market, (1 + row_number() OVER (PARTITION BY market ORDER BY series, place))::INT AS column_no,
           series || '_' || {list(FIELD_HEADERS.values())}[place] AS column_name, day_count,
           count(x) AS value_count, arg_max(x, quote_date) AS latest_value
    FROM cells GROUP BY market, series, place, day_count"""

_FEATURES = [
    "was_null",
    *(f"ma_{size}d" for size in WINDOWS),
    *(f"ewma_{decay}" for decay in DECAYS),
    "log_return",
    *(
        f"{prefix}rolling_std_{size}d"
        for size in WINDOWS
        for prefix in ("", "log_return_")
    ),
]
_SUFFIXES = ["", *(f"_{name}".replace("0_1", "0.1") for name in _FEATURES)]

MARKET_FEATURE_COLUMNS = f"""
    WITH listed AS (FROM {_LISTED_VALUES}),
         grid AS (
             SELECT market, series, field_name, quote_date, x
             FROM (SELECT DISTINCT market, series, field_name FROM listed)
                  JOIN (SELECT DISTINCT market, quote_date FROM listed) USING (market)
                  LEFT JOIN listed USING (market, series, field_name, quote_date)),
         cells AS (
             SELECT market, series, list_position({list(FIELD_HEADERS)}, field_name) AS place, quote_date,
                    unnest([field_value, {", ".join(_FEATURES)}]) AS x, unnest(range({len(_SUFFIXES)})) + 1 AS block
             FROM ({build_default_features_query("FROM grid")}))
    SELECT market, (1 + row_number() OVER (PARTITION BY market ORDER BY block, series, place))::INT AS column_no,
           series || '_' || {list(FIELD_HEADERS.values())}[place] || {_SUFFIXES}[block] AS column_name,
           count(*) AS day_count, count(x) AS value_count, avg(abs(x)) FILTER (isfinite(x)) AS mean_magnitude,
           arg_max(x, quote_date) AS latest_value
    FROM cells GROUP BY market, series, place, block"""

WIDE_MARKETS = f"""
    SELECT market, quote_date, field_name,
           {comma_separated(lambda name: f"max(x) FILTER (commodity = '{name}') AS {name}", COMMODITIES)}
    FROM {_LISTED_VALUES} GROUP BY market, quote_date, field_name"""

LONG_PANELS = " UNION ALL ".join(
    f"""SELECT panel_id, '{name}' AS commodity, quote_date, COLUMNS('^{name}_(.*)') AS "\\1" FROM wide_panels"""
    for name in ("cocoa", "copper", "wheat")
)

COMBINED_SOURCES = f"""
    WITH quotes AS (
        SELECT 'saved' AS source, * FROM saved_panel
        UNION ALL BY NAME SELECT 'exports' AS source, * FROM ({clean_export_lines()})
        UNION ALL BY NAME SELECT panel_id::VARCHAR AS source, commodity AS series, * FROM ({LONG_PANELS}))
    SELECT source, series, quote_date, {FIELD_LIST}, change_pct
    FROM (SELECT DISTINCT source, series FROM quotes) JOIN ({build_date_spine("quotes", "quotes")}) USING (series)
         LEFT JOIN quotes USING (source, series, quote_date)"""

COMPLETE_DAYS = "SELECT * FROM wide_panels WHERE COLUMNS(*) IS NOT NULL"
