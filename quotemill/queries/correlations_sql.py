"""DuckDB reference SQL for the queries in ``correlations``, using brute-force pairwise comparison."""

from quotemill.queries import shared_sql as sql
from quotemill.queries.correlations import TARGET_SERIES
from quotemill.queries.features_sql import DAILY_HIGH_FEATURES
from quotemill.queries.shared_sql import (
    DAILY_RETURNS,
    WINDOWS,
    comma_separated,
    pair_statistics,
)


def _build_matrix_query(values_query: str, group_key: str, prefix: str) -> str:
    """Build SQL for the statistics of ``x`` over all ordered ``name`` pairs in ``values_query``, per ``group_key``."""
    return f"""
        WITH cells AS ({values_query})
        SELECT {group_key}, a.name AS {prefix}_a, b.name AS {prefix}_b, {pair_statistics("a.x", "b.x", "shared_rows")}
        FROM cells a JOIN cells b USING ({group_key}, quote_date) GROUP BY {group_key}, a.name, b.name"""


_FEATURE_VALUES = f"""
    FROM (SELECT * EXCLUDE (high_price_was_null) FROM ({DAILY_HIGH_FEATURES}))
    UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS('^high_price')))"""

FEATURE_COVARIANCES = f"SELECT * EXCLUDE (correlation) FROM ({_build_matrix_query(_FEATURE_VALUES, 'series', 'feature')})"
FEATURE_CORRELATIONS = f"SELECT * EXCLUDE (covariance) FROM ({_build_matrix_query(_FEATURE_VALUES, 'series', 'feature')})"

_VOLATILITY_VALUES = f"""
    SELECT series, quote_date, unnest({list(WINDOWS)}) AS name,
           unnest([{comma_separated(lambda n: f"high_price_log_return_rolling_std_{n}d", WINDOWS)}]) AS x
    FROM ({DAILY_HIGH_FEATURES})"""

VOLATILITY_COMOVEMENT = _build_matrix_query(_VOLATILITY_VALUES, "series", "window")

WIDE_MATRICES = _build_matrix_query(
    sql.unpivot_fields("wide_panels", "panel_id, quote_date", sql.WIDE_COLUMNS, "name"),
    "panel_id",
    "column",
)

MARKET_CORRELATIONS = f"""
    WITH listed AS (FROM ({DAILY_RETURNS}) JOIN series_catalog USING (series)),
         members AS (SELECT DISTINCT market, series AS series_b FROM listed)
    SELECT a.market, a.series AS series_a, series_b, {pair_statistics("a.r", "b.r", "shared_days")}
    FROM listed a JOIN members ON members.market = a.market AND a.series <= series_b
         LEFT JOIN listed b ON b.series = series_b AND b.quote_date = a.quote_date
    GROUP BY a.market, a.series, series_b"""

_TARGET_RETURNS = f"SELECT quote_date AS target_date, r AS target FROM returns WHERE series = '{TARGET_SERIES}'"

ROLLING_TARGET_CORRELATION = f"""
    WITH returns AS ({DAILY_RETURNS}), frames AS (
        SELECT series, quote_date, count(y) OVER last_50 AS shared_days, corr(y, x) OVER last_50 AS correlation,
               covar_samp(y, x) OVER last_50 / var_samp(x) OVER last_50 AS beta,
               min(x) OVER last_50 < max(x) OVER last_50 AND min(y) OVER last_50 < max(y) OVER last_50 AS varies
        FROM (SELECT *, r + 0 * target AS y, target + 0 * r AS x
              FROM returns LEFT JOIN ({_TARGET_RETURNS}) ON target_date = quote_date)
        WINDOW last_50 AS ({sql.BY_DAY} ROWS 49 PRECEDING))
    SELECT series, quote_date, shared_days, if(varies AND shared_days >= 20, correlation, NULL) AS correlation,
           if(varies AND shared_days >= 20, beta, NULL) AS beta
    FROM frames"""

LEAD_LAG = f"""
    WITH returns AS ({DAILY_RETURNS})
    SELECT * EXCLUDE (covariance) FROM (
        SELECT series, lag_days, {pair_statistics("r", "target", "shared_days")}
        FROM (SELECT *, unnest(range(-5, 6))::INT AS lag_days FROM returns)
             LEFT JOIN ({_TARGET_RETURNS}) ON target_date = quote_date + lag_days
        GROUP BY series, lag_days)"""

ALL_CORRELATIONS = f"""
    WITH returns AS ({DAILY_RETURNS})
    SELECT a.series, b.series AS peer, {pair_statistics("a.r", "b.r", "shared_days")}
    FROM returns a JOIN returns b ON a.quote_date = b.quote_date AND a.series != b.series
    GROUP BY a.series, b.series HAVING shared_days >= 60 AND correlation IS NOT NULL"""

TOP_PEERS = f"""
    SELECT series, (row_number() OVER (PARTITION BY series ORDER BY round(correlation, 9) DESC, peer))::INT AS place,
           peer, shared_days, correlation
    FROM ({ALL_CORRELATIONS}) QUALIFY place <= 5"""

CORRELATION_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (SELECT series, peer FROM ({ALL_CORRELATIONS}) WHERE correlation >= 0.7),
    reach AS (
        SELECT DISTINCT series, series AS reached FROM saved_panel
        UNION
        SELECT reach.series, peer FROM reach JOIN links ON links.series = reached)
    SELECT series, min(reached) AS group_name, count(*) AS group_size,
           (SELECT count(*) FROM links WHERE links.series = reach.series) AS link_count
    FROM reach GROUP BY series"""
