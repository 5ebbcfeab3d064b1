"""DuckDB SQL equivalents of the queries in ``gaps``."""

from quotemill.queries.shared_sql import (
    BY_DAY,
    NUMBERED_PANEL,
    unpivot_fields,
    forward_fill_expr,
    comma_separated,
    linear_fill_expr,
    backward_fill_expr,
)

FORWARD_FILL = f"""
    SELECT series, quote_date, {comma_separated(lambda f: f"{forward_fill_expr(f)} AS {f}")},
           {comma_separated(lambda f: f"({f} IS NULL)::TINYINT AS {f}_was_null")}
    FROM saved_panel"""

BACKWARD_FILL = f"SELECT series, quote_date, {comma_separated(lambda f: f'{backward_fill_expr(f)} AS {f}')} FROM saved_panel"

LINEAR_FILL = f"SELECT series, quote_date, {comma_separated(lambda f: f'{linear_fill_expr(f)} AS {f}')} FROM {NUMBERED_PANEL}"

FILLS_BY_SETTING = f"""
    WITH fills AS (
        SELECT series, quote_date, 'fill' AS stage, price, {forward_fill_expr("price")} AS forward,
               {backward_fill_expr("price")} AS backward, {linear_fill_expr("price")} AS linear
        FROM {NUMBERED_PANEL})
    SELECT setting_id, series, quote_date,
           CASE fill_method WHEN 'ffill' THEN forward WHEN 'bfill' THEN backward WHEN 'linear' THEN linear
                ELSE price END AS price
    FROM fills JOIN feature_settings USING (stage)
    WHERE fill_method IN ('ffill', 'bfill', 'linear', 'None', 'cubic_spline', 'b_spline', 'Chebyshev',
                          'radial_basis_function')"""

_VALUES = unpivot_fields(NUMBERED_PANEL, "series, quote_date, t")

MISSING_PROFILE = f"""
    SELECT series, field_name, count(*) AS row_count,
           count(*) FILTER (first_date IS NULL OR quote_date < first_date) AS leading_nulls,
           count(*) FILTER (x IS NULL AND quote_date BETWEEN first_date AND last_date) AS inner_nulls,
           count(*) FILTER (quote_date > last_date) AS trailing_nulls,
           count(*) FILTER (NOT isfinite(x)) AS nonfinite_values, first_date, last_date
    FROM (SELECT *, min(quote_date) FILTER (x IS NOT NULL) OVER whole AS first_date,
                 max(quote_date) FILTER (x IS NOT NULL) OVER whole AS last_date
          FROM ({_VALUES}) WINDOW whole AS (PARTITION BY series, field_name))
    GROUP BY series, field_name, first_date, last_date"""

GAP_RUNS = f"""
    SELECT series, min(quote_date) AS gap_start, max(quote_date) AS gap_end, count(*) AS gap_rows,
           first(earlier ORDER BY t) AS price_before, last(later ORDER BY t) AS price_after
    FROM (SELECT *, t - row_number() OVER ({BY_DAY}) AS run
          FROM (SELECT *, lag(price) OVER ({BY_DAY}) AS earlier, lead(price) OVER ({BY_DAY}) AS later
                FROM {NUMBERED_PANEL})
          WHERE price IS NULL)
    GROUP BY series, run"""

FILL_ERRORS = f"""
    WITH cells AS ({_VALUES}), trials AS (
        SELECT *, lag(x) OVER along AS p, lag(t) OVER along AS i, lead(x) OVER along AS q, lead(t) OVER along AS j
        FROM cells WHERE isfinite(x) WINDOW along AS (PARTITION BY series, field_name ORDER BY t)
        QUALIFY i IS NOT NULL AND j IS NOT NULL)
    SELECT series, field_name, count(x) AS tested, avg(abs(p - x)) AS forward_error,
           avg(abs(q - x)) AS backward_error, avg(abs(p + (q - p) * (t - i) / (j - i) - x)) AS linear_error
    FROM (SELECT DISTINCT series, field_name FROM cells) LEFT JOIN trials USING (series, field_name)
    GROUP BY series, field_name"""
