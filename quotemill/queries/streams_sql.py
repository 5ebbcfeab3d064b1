"""DuckDB SQL for the final output tables of the queries in ``streams``."""

from quotemill.queries import shared_sql as sql
from quotemill.queries.exports_sql import FOLDER_LINES
from quotemill.queries.shared_sql import BY_DAY, DECAYS, comma_separated, finite_or_null

_QUOTES = "(SELECT DISTINCT * FROM intraday_quotes)"

STREAMED_QUOTES = f"""
    SELECT * EXCLUDE (change_pct, line_no) FROM ({sql.clean_export_lines(FOLDER_LINES)}) WHERE quote_date IS NOT NULL"""

LATEST_VERSIONS = f"""
    SELECT series, quote_date, update_id, received_at, {sql.FIELD_LIST}, version_count
    FROM ({sql.LATEST_UPDATES})
         JOIN (SELECT series, quote_date, count(DISTINCT update_id) AS version_count FROM quote_updates GROUP BY ALL)
         USING (series, quote_date)"""

LIVE_FEATURES = f"""
    WITH latest AS ({sql.LATEST_UPDATES}), days AS (
        SELECT series, unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY))::DATE AS quote_date
        FROM latest GROUP BY series),
    filled AS (
        SELECT series, quote_date, {sql.forward_fill_expr("price")} AS price, (price IS NULL)::TINYINT AS price_was_null,
               row_number() OVER ({BY_DAY}) AS t
        FROM days LEFT JOIN latest USING (series, quote_date))
    SELECT *, {sql.stddev("price_log_return", 20)} AS price_log_return_rolling_std_20d
    FROM (SELECT * EXCLUDE (t), {sql.mean("price", 20)} AS price_ma_20d,
                 {sql.weighted_mean("price", "0.9")} AS price_ewma_alpha_0_1,
                 {sql.log_return("price")} AS price_log_return
          FROM filled)"""


def _build_filled_panel_query(batch_filter: str) -> str:
    return f"""
        WITH winners AS (
            SELECT *, count(*) OVER (PARTITION BY series, quote_date) AS copies
            FROM quote_batches WHERE quote_date IS NOT NULL AND {batch_filter}
            QUALIFY row_number() OVER (
                PARTITION BY series, quote_date ORDER BY issued_at DESC, delivery_id DESC, batch_no) = 1),
        days AS (
            SELECT series, unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY))::DATE AS quote_date
            FROM winners GROUP BY series)
        SELECT series, quote_date, {comma_separated(lambda field: f"{sql.forward_fill_expr(field)} AS {field}")}, delivery_id, batch_no,
               coalesce(copies, 0) AS rows_read
        FROM days LEFT JOIN winners USING (series, quote_date)"""


BACKFILLED_PANEL = f"""
    SELECT at_end.*, at_stop.series IS NOT NULL AS stored_at_stop, at_stop.price AS price_at_stop
    FROM ({_build_filled_panel_query("true")}) at_end
         LEFT JOIN ({_build_filled_panel_query("batch_no <= 3")}) at_stop USING (series, quote_date)"""

DAILY_BARS = f"""
    SELECT series, quoted_at::DATE AS quote_date,
           last(p ORDER BY quoted_at, quote_id) FILTER (p IS NOT NULL) AS price,
           first(p ORDER BY quoted_at, quote_id) FILTER (p IS NOT NULL) AS open_price,
           max(p) AS high_price, min(p) AS low_price, sum({finite_or_null("volume")}) AS volume, count(*) AS quote_count
    FROM (SELECT *, {finite_or_null("price")} AS p FROM {_QUOTES}) GROUP BY series, quote_date"""

_LATEST_MEANS = comma_separated(
    lambda k: f"weighted_avg(price, pow({DECAYS[k]}, age)) AS price_ewma_{k}", DECAYS
)

LATEST_EWMAS = f"""
    SELECT series, count(*) AS quote_count, max(quoted_at) AS latest_at, arg_min(price, age) AS latest_price,
           {_LATEST_MEANS}
    FROM (SELECT *, row_number() OVER (PARTITION BY series ORDER BY quoted_at DESC, quote_id DESC) - 1 AS age
          FROM {_QUOTES} WHERE isfinite(price))
    GROUP BY series"""

FEED_GAPS = """
    SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
    FROM (SELECT series, lag(quoted_at) OVER (PARTITION BY series, quoted_at::DATE ORDER BY quoted_at) AS silent_from,
                 quoted_at AS silent_until
          FROM intraday_quotes WHERE price IS NOT NULL)
    WHERE silent_until > silent_from + INTERVAL 30 MINUTE"""

SCALER_STATISTICS = f"""
    SELECT series, field_name, count(v) AS value_count, avg(v) AS mean_value,
           if(min(v) = max(v), 0, stddev_pop(v)) AS std_value, min(v) AS min_value, max(v) AS max_value
    FROM (SELECT *, {finite_or_null("x")} AS v FROM ({sql.unpivot_fields(_QUOTES, "series", ["price", "volume"])}))
    GROUP BY series, field_name"""
