"""DuckDB SQL equivalents of the queries in ``intraday``."""

from quotemill.queries import shared_sql as sql
from quotemill.queries.shared_sql import WINDOWS, comma_separated

_BY_TIME = "PARTITION BY series ORDER BY quoted_at, quote_id"
_QUOTES = f"(SELECT *, row_number() OVER ({_BY_TIME}) AS t FROM (SELECT DISTINCT * FROM intraday_quotes))"
_FIELD_VALUES = sql.unpivot_fields(
    _QUOTES, "quote_id, series, quoted_at", ["price", "volume"]
)
_DECAYS = sql.DECAYS | {"hl_10000": "pow(2, -1 / 10000)"}

FILLS = f"""
    SELECT quote_id, series, quoted_at, (price IS NULL)::TINYINT AS price_was_null,
           {sql.forward_fill_expr("price", _BY_TIME)} AS price_forward, {sql.backward_fill_expr("price", _BY_TIME)} AS price_backward,
           {sql.linear_fill_expr("price", _BY_TIME)} AS price_linear
    FROM {_QUOTES}"""

ROLLING_FEATURES = f"""
    SELECT *, {comma_separated(lambda n: f"{sql.mean('price', n, 1, _BY_TIME)} AS price_ma_{n}", WINDOWS)},
           {comma_separated(lambda n: f"{sql.stddev('price_log_return', n, 2, _BY_TIME)} AS return_std_{n}", WINDOWS)}
    FROM (SELECT *, {sql.log_return("price", _BY_TIME)} AS price_log_return
          FROM (SELECT quote_id, series, quoted_at, {sql.forward_fill_expr("price", _BY_TIME)} AS price FROM {_QUOTES}))"""

_INITIAL_SUMS = comma_separated(
    lambda k: f"0e0 AS total_{k}, 0e0 AS weight_{k}", _DECAYS
)
_NEXT_SUMS = comma_separated(
    lambda k: f"total_{k} * {_DECAYS[k]} + coalesce(price, 0), weight_{k} * {_DECAYS[k]} + (price IS NOT NULL)::INT",
    _DECAYS,
)

EWMAS = f"""
    WITH RECURSIVE quotes AS MATERIALIZED {_QUOTES}, walk AS (
        SELECT DISTINCT series, 0::BIGINT AS t, {_INITIAL_SUMS} FROM quotes
        UNION ALL
        SELECT series, quotes.t, {_NEXT_SUMS} FROM walk JOIN quotes USING (series) WHERE quotes.t = walk.t + 1)
    SELECT quote_id, series, quoted_at,
           {comma_separated(lambda k: f"if(price IS NULL, NULL, total_{k} / weight_{k}) AS price_ewma_{k}", _DECAYS)}
    FROM quotes JOIN walk USING (series, t)"""

DEFAULT_FEATURES = f"""
    WITH RECURSIVE features AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY series, field_name ORDER BY quoted_at, quote_id) AS t
        FROM ({sql.build_default_features_query(_FIELD_VALUES, time="quoted_at, quote_id")})),
    walk AS (
        SELECT DISTINCT series, field_name, 0::BIGINT AS t, {_INITIAL_SUMS} FROM features
        UNION ALL
        SELECT series, field_name, next.t, {_NEXT_SUMS}
        FROM walk JOIN (SELECT *, field_value AS price FROM features) AS next USING (series, field_name)
        WHERE next.t = walk.t + 1)
    SELECT features.* EXCLUDE (t)
           REPLACE ({comma_separated(lambda k: f"total_{k} / nullif(weight_{k}, 0) AS ewma_{k}", sql.DECAYS)})
    FROM features JOIN walk USING (series, field_name, t)"""

PRIOR_CLOSES = f"""
    SELECT quote_id, quotes.series, quoted_at, quote_date AS close_date, closes.price AS prior_close,
           quotes.price / closes.price - 1 AS percent_return
    FROM {_QUOTES} AS quotes ASOF LEFT JOIN (FROM saved_panel WHERE price IS NOT NULL) AS closes
         ON quotes.series = closes.series AND quoted_at::DATE > quote_date"""

EWMAS_BY_SETTING = sql.build_ewma_sweep_query(_QUOTES, "quote_id, series, quoted_at")
