"""DuckDB SQL equivalents of the queries in ``features``."""

from quotemill.queries import shared_sql as sql
from quotemill.queries.exports_sql import (
    EXTRA_CELLS,
    FOLDER_LINES,
    FOLDER_QUOTES,
    FOLDER_SERIES,
)
from quotemill.queries.panels_sql import ALIGNED_PANEL
from quotemill.queries.shared_sql import (
    BY_DAY,
    DECAYS,
    WINDOWS,
    unpivot_fields,
    build_default_features_query,
    comma_separated,
)
from quotemill.schema import FIELDS

_NULL_FLAGS = comma_separated(lambda f: f"({f} IS NULL)::TINYINT AS {f}_was_null")
_PERCENT_RETURNS = [f"{field}_percent_return" for field in FIELDS]
_LOG_RETURNS = [f"{field}_log_return" for field in FIELDS]

SAVED_PANEL_FEATURES = build_default_features_query(
    unpivot_fields("saved_panel", "series, quote_date")
)

FOLDER_FEATURES = f"""
    WITH quotes AS ({FOLDER_QUOTES}),
         panel AS (FROM ({sql.build_date_spine(FOLDER_SERIES, "quotes")}) LEFT JOIN quotes USING (series, quote_date))
    {build_default_features_query(unpivot_fields("panel", "series, quote_date"))}"""

EXTRA_COLUMN_FEATURES = f"""
    WITH quotes AS ({sql.clean_export_lines(FOLDER_LINES)}), extras AS ({EXTRA_CELLS}),
         panel AS (
             SELECT series, quote_date, field_name, x
             FROM (SELECT DISTINCT series, field_name FROM extras)
                  JOIN ({sql.build_date_spine("extras", "quotes")}) USING (series)
                  LEFT JOIN quotes USING (series, quote_date)
                  LEFT JOIN extras USING (series, field_name, file_name, line_no))
    {build_default_features_query("FROM panel")}"""

POINT_IN_TIME_FEATURES = f"""
    WITH dated AS (FROM quote_updates WHERE quote_date IS NOT NULL),
         asked AS (SELECT DISTINCT series, received_at::DATE AS as_of_date FROM dated),
         known AS (
             FROM asked JOIN (FROM dated UNION ALL BY NAME FROM saved_panel) USING (series)
             WHERE greatest(quote_date, received_at::DATE) <= as_of_date
             QUALIFY row_number() OVER (
                 PARTITION BY series, as_of_date, quote_date ORDER BY received_at DESC, update_id DESC) = 1),
         days AS (
             SELECT series, as_of_date,
                    unnest(generate_series(least(min(quote_date), as_of_date), as_of_date, INTERVAL 1 DAY))::DATE
                    AS quote_date
             FROM asked LEFT JOIN known USING (series, as_of_date) GROUP BY series, as_of_date),
         histories AS (SELECT days.*, price AS x FROM days LEFT JOIN known USING (series, as_of_date, quote_date))
    SELECT * EXCLUDE (quote_date) FROM ({build_default_features_query("FROM histories", "series, as_of_date")})
    WHERE quote_date = as_of_date"""

WIDE_FEATURES = build_default_features_query(
    unpivot_fields(
        "wide_panels", "panel_id, quote_date", sql.WIDE_COLUMNS, "column_name"
    ),
    "panel_id, column_name",
)

COMPLETE_DAY_FEATURES = f"""
    WITH listed AS (FROM saved_panel JOIN series_catalog USING (series)),
         cells AS ({unpivot_fields("listed", "market, series, quote_date")}),
         used AS (SELECT DISTINCT market, series, field_name FROM cells WHERE x IS NOT NULL),
         holes AS (
             SELECT market, quote_date
             FROM used JOIN (SELECT DISTINCT market, quote_date FROM listed) USING (market)
                  LEFT JOIN cells USING (market, series, quote_date, field_name)
             WHERE x IS NULL)
    SELECT * EXCLUDE (was_null) FROM ({build_default_features_query("FROM cells ANTI JOIN holes USING (market, quote_date)")})"""

CUSTOM_FEATURES = f"""
    WITH RECURSIVE filled AS MATERIALIZED (
        SELECT series, quote_date, t, {comma_separated(lambda f: f"{sql.linear_fill_expr(f)} AS {f}")}, {_NULL_FLAGS}
        FROM (SELECT *, row_number() OVER ({BY_DAY}) AS t FROM ({ALIGNED_PANEL}))),
    smoothed AS (
        SELECT series, t, {comma_separated(lambda f: f"{f} AS m_{f}")} FROM filled WHERE t = 1
        UNION ALL
        SELECT series, filled.t, {comma_separated(lambda f: f"coalesce((11 * m_{f} + 2 * {f}) / 13, {f})")}
        FROM smoothed JOIN filled USING (series) WHERE filled.t = smoothed.t + 1),
    steps AS (
        SELECT filled.* EXCLUDE (t), {comma_separated(lambda f: f"{sql.mean(f, 7, 4)} AS {f}_ma_7d")},
               {comma_separated(lambda f: f"{sql.mean(f, 30, 15)} AS {f}_ma_30d")},
               {comma_separated(lambda f: f"m_{f} AS {f}_ewma_span_12")},
               {comma_separated(lambda f: f"{sql.percent_return(f)} AS {f}_percent_return")}
        FROM filled JOIN smoothed USING (series, t))
    SELECT *, {comma_separated(lambda c: f"{sql.stddev(c, 30)} AS {c}_rolling_std_30d", [*FIELDS, *_PERCENT_RETURNS])},
           {comma_separated(lambda c: f"{sql.variance(c, 30)} AS {c}_rolling_var_30d", [*FIELDS, *_PERCENT_RETURNS])}
    FROM steps"""

_UNFILLED_BASE_COLUMNS = [*FIELDS, *_PERCENT_RETURNS, *_LOG_RETURNS]

UNFILLED_FEATURES = f"""
    WITH percents AS (
        SELECT *, {_NULL_FLAGS}, {comma_separated(lambda f: f"{sql.percent_return(f)} AS {f}_percent_return")} FROM saved_panel),
    logs AS (
        SELECT *, {comma_separated(lambda c: f"{sql.log_return(c)} AS {c}_log_return", [*FIELDS, *_PERCENT_RETURNS])}
        FROM percents)
    SELECT *, {comma_separated(lambda c: f"{sql.stddev(c, 20)} AS {c}_rolling_std_20d", _UNFILLED_BASE_COLUMNS)} FROM logs"""

DAILY_HIGH_FEATURES = rf"""
    SELECT series, quote_date, field_value AS high_price, COLUMNS('^(was|ma|ewma|log|rolling)_.*') AS "high_price_\0"
    FROM ({build_default_features_query("SELECT series, quote_date, high_price AS x FROM saved_panel", "series")})"""

LATEST_FEATURES = f"SELECT * FROM ({DAILY_HIGH_FEATURES}) QUALIFY row_number() OVER ({BY_DAY} DESC) <= 5"

VOLATILITY_HISTORY = (
    f"SELECT series, quote_date, COLUMNS('std|var') FROM ({DAILY_HIGH_FEATURES})"
)

TRADING_DAY_FEATURES = f"""
    WITH steps AS (
        SELECT series, quote_date, price, {sql.percent_return("price")} AS price_percent_return,
               {sql.log_return("price")} AS r
        FROM ({sql.clean_export_lines()}) WHERE quote_date IS NOT NULL AND price IS NOT NULL)
    SELECT * RENAME (r AS price_log_return),
           {comma_separated(lambda n: f"{sql.mean('price', n)} AS price_ma_{n}d", WINDOWS[:3])},
           {comma_separated(lambda n: f"{sql.stddev('r', n)} AS price_log_return_rolling_std_{n}d", WINDOWS[:3])}
    FROM steps"""

MIN_SAMPLES_VARIANCES = f"""
    SELECT series, quote_date, {comma_separated(lambda f: f"{sql.stddev(f, 50, 30)} AS {f}_rolling_std_50d")},
           {comma_separated(lambda f: f"{sql.variance(f, 50, 30)} AS {f}_rolling_var_50d")}
    FROM saved_panel"""


def _join_stage_settings(stage: str) -> str:
    return f"(SELECT *, '{stage}' AS stage FROM {sql.NUMBERED_PANEL}) JOIN feature_settings USING (stage)"


_BY_SETTING = "PARTITION BY setting_id, series ORDER BY quote_date"

MOVING_AVERAGE_SWEEP = f"""
    SELECT setting_id, series, quote_date, {sql.mean("price", "window_size", "min_samples", _BY_SETTING)} AS price_ma
    FROM {_join_stage_settings("moving_average")} WHERE min_samples BETWEEN 1 AND window_size"""

ROLLING_STATS_SWEEP = f"""
    SELECT setting_id, stat_name, series, quote_date, if(stat_name = 'std', pow(spread, 0.5), spread) AS stat_value
    FROM (SELECT *, unnest(list_distinct(coalesce(stat_names, ['std', 'var']))) AS stat_name,
                 {sql.variance("price", "window_size", 2, _BY_SETTING)} AS spread
          FROM {_join_stage_settings("rolling")}
          WHERE window_size > 0
            AND coalesce(len([s FOR s IN stat_names IF s IN ('std', 'var')]) = len(stat_names), true))"""

EWMA_SWEEP = sql.build_ewma_sweep_query(sql.NUMBERED_PANEL, "series, quote_date")

_VOLATILITIES = comma_separated(lambda n: f"log_return_rolling_std_{n}d", WINDOWS)

NAN_VOLATILITY_COUNTS = f"""
    SELECT series, field_name, window_size, count(*) FILTER (NOT isfinite(log_return)) AS bad_returns,
           count(*) FILTER (isnan(volatility)) AS spoiled_rows,
           max(quote_date) FILTER (isnan(volatility)) AS last_spoiled_date
    FROM (SELECT *, unnest({list(WINDOWS)}) AS window_size, unnest([{_VOLATILITIES}]) AS volatility
          FROM ({SAVED_PANEL_FEATURES}))
    GROUP BY series, field_name, window_size"""

RETURN_OUTLIERS = f"""
    SELECT * EXCLUDE (t), stddev_samp(log_return) OVER ({BY_DAY} ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS prior_std
    FROM ({sql.QUOTE_RETURNS}) QUALIFY t > 20 AND prior_std > 0 AND abs(log_return) > 5 * prior_std"""

MOST_VOLATILE_SERIES = f"""
    SELECT quote_date,
           (row_number() OVER (PARTITION BY quote_date ORDER BY round(volatility, 9) DESC, series))::INT AS place,
           series, volatility
    FROM (SELECT *, {sql.stddev("r", 20, 20)} AS volatility FROM ({sql.DAILY_RETURNS}))
    WHERE volatility > 0 QUALIFY place <= 10"""

CROSSOVERS = f"""
    SELECT series, quote_date, if(fast > slow, 'up', 'down') AS direction, fast AS price_ma_50d, slow AS price_ma_200d
    FROM (SELECT *, {sql.mean("price", 50, 50)} AS fast, {sql.mean("price", 200, 200)} AS slow
          FROM (SELECT series, quote_date, {sql.finite_or_null(sql.forward_fill_expr("price"))} AS price FROM saved_panel))
    WHERE abs(fast - slow) > 1e-9 * abs(slow) QUALIFY direction != lag(direction) OVER ({BY_DAY})"""

_WEIGHTED_VOLATILITIES = comma_separated(
    lambda name: f"sqrt({sql.weighted_mean('pow(log_return, 2)', DECAYS[name])}) AS volatility_{name}",
    DECAYS,
)

EWMA_VOLATILITY = f"SELECT series, quote_date, log_return, {_WEIGHTED_VOLATILITIES} FROM ({sql.QUOTE_RETURNS})"
