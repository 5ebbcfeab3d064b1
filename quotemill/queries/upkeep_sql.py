"""DuckDB SQL equivalents of the queries in ``upkeep``, each written as a full rebuild."""

from quotemill.queries import shared_sql as sql
from quotemill.queries.gaps_sql import FORWARD_FILL
from quotemill.queries.shared_sql import FIELD_LIST, comma_separated
from quotemill.schema import FIELDS

MERGED_QUOTES = f"SELECT * EXCLUDE (change_pct) FROM ({sql.clean_export_lines()}) WHERE quote_date IS NOT NULL"

EXTENDED_PANEL = f"""
    WITH delivered AS (
        SELECT *, 'update' AS origin FROM quote_updates
        WHERE quote_date IS NOT NULL AND coalesce({FIELD_LIST}) IS NOT NULL),
    known AS (FROM saved_panel UNION ALL BY NAME FROM delivered),
    standing AS (
        FROM (SELECT *, 'saved' AS origin FROM saved_panel WHERE coalesce({FIELD_LIST}) IS NOT NULL
              UNION ALL BY NAME FROM delivered)
        QUALIFY row_number() OVER (PARTITION BY series, quote_date ORDER BY origin, received_at, update_id) = 1)
    SELECT series, quote_date, {FIELD_LIST}, coalesce(origin, 'gap') AS origin
    FROM ({sql.build_date_spine("known", "known")}) LEFT JOIN standing USING (series, quote_date)"""

REVISED_PANEL = f"""
    SELECT series, quote_date, {comma_separated(lambda f: f"if(update_id IS NULL, saved.{f}, latest.{f}) AS {f}")}, update_id,
           CASE WHEN update_id IS NULL THEN 'kept' WHEN is_saved THEN 'updated' ELSE 'inserted' END AS outcome
    FROM (SELECT *, true AS is_saved FROM saved_panel) AS saved
         FULL JOIN ({sql.LATEST_UPDATES}) AS latest USING (series, quote_date)"""

REFRESHED_FEATURES = f"""
    WITH revised AS ({REVISED_PANEL}),
         panel AS (FROM ({sql.build_date_spine("revised", "revised")}) LEFT JOIN revised USING (series, quote_date))
    {sql.build_default_features_query(sql.unpivot_fields("panel", "series, quote_date"))}"""

_BASE_COLUMNS = [*FIELDS, *(f"{field}_log_return" for field in FIELDS)]

EXTENDED_FEATURES = f"""
    SELECT * EXCLUDE (t), {comma_separated(lambda c: f"{sql.weighted_mean(c, '(2 / 3)')} AS {c}_ewma_span_5", _BASE_COLUMNS)}
    FROM (SELECT *, row_number() OVER ({sql.BY_DAY}) AS t, {comma_separated(lambda f: f"{sql.mean(f, 20)} AS {f}_ma_20d")},
                 {comma_separated(lambda f: f"{sql.log_return(f)} AS {f}_log_return")}
          FROM ({FORWARD_FILL}))"""
