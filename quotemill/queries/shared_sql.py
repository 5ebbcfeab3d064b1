"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from collections.abc import Callable, Iterable

from quotemill.schema import FIELDS

WINDOWS = (20, 50, 200, 365, 730)
DECAYS = {"alpha_0_1": "0.9", "span_20": "(19 / 21)", "hl_10": "pow(2, -1 / 10)"}

BY_DAY = "PARTITION BY series ORDER BY quote_date"
FIELD_LIST = ", ".join(FIELDS)


def comma_separated(build_expr: Callable[..., str], items: Iterable = FIELDS) -> str:
    """Apply ``build_expr`` to each item (by default, each quote field) and join the results with commas."""
    return ", ".join(map(build_expr, items))


def finite_or_null(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def forward_fill_expr(x: str, window: str = BY_DAY) -> str:
    """Return SQL for the last non-null value at or before the current row."""
    return f"last_value({x} IGNORE NULLS) OVER ({window} ROWS UNBOUNDED PRECEDING)"


def backward_fill_expr(x: str, window: str = BY_DAY) -> str:
    """Return SQL for the first non-null value at or after the current row."""
    return f"first_value({x} IGNORE NULLS) OVER ({window} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"


def linear_fill_expr(x: str, window: str = BY_DAY) -> str:
    """Return SQL that linearly interpolates nulls in ``x``. Requires a row number column ``t``."""
    index = f"(CASE WHEN {x} IS NOT NULL THEN t END)"
    x0 = forward_fill_expr(x, window)
    x1 = backward_fill_expr(x, window)
    t0 = forward_fill_expr(index, window)
    t1 = backward_fill_expr(index, window)
    return f"coalesce({x}, {x0} + ({x1} - {x0}) * (t - {t0}) / ({t1} - {t0}))"


def log_return(x: str, window: str = BY_DAY) -> str:
    ln = f"(CASE WHEN {x} = 0 THEN '-inf'::DOUBLE WHEN {x} < 0 THEN 'nan'::DOUBLE ELSE ln({x}) END)"
    return f"({ln} - lag({ln}) OVER ({window}))"


def percent_return(x: str) -> str:
    return f"({x} / lag({x}) OVER ({BY_DAY}) - 1)"


def window_frame(size: int | str, window: str = BY_DAY) -> str:
    return f"OVER ({window} ROWS ({size} - 1) PRECEDING)"


def mean(
    x: str, size: int | str, min_samples: int | str = 1, window: str = BY_DAY
) -> str:
    over = window_frame(size, window)
    return f"""(CASE WHEN count({x}) {over} < {min_samples} THEN NULL
        WHEN min({x}) {over} = max({x}) {over} THEN min({x}) {over} ELSE avg({x}) {over} END)"""


def variance(
    x: str, size: int | str, min_samples: int = 2, window: str = BY_DAY
) -> str:
    over = window_frame(size, window)
    return f"""(CASE WHEN count({x}) {over} < {min_samples} THEN NULL
        WHEN bool_or(NOT isfinite({x})) {over} THEN 'nan'::DOUBLE
        WHEN min({x}) {over} = max({x}) {over} THEN 0 ELSE var_samp({finite_or_null(x)}) {over} END)"""


def stddev(x: str, size: int | str, min_samples: int = 2, window: str = BY_DAY) -> str:
    return f"pow({variance(x, size, min_samples, window)}, 0.5)"


def weighted_mean(x: str, decay: str, window: str = BY_DAY) -> str:
    """Return SQL for the EWMA of ``x``. Requires a row number column ``t``.

    Weights grow exponentially with ``t``, so this is only suitable for a few years of daily data.
    """
    weight = f"pow({decay}, -t)"
    over = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    weight_sum = f"sum(CASE WHEN {x} IS NOT NULL THEN {weight} END) {over}"
    return f"(CASE WHEN {x} IS NOT NULL THEN sum({x} * {weight}) {over} / {weight_sum} END)"


def build_ewma_sweep_query(source: str, keys: str) -> str:
    """Build a recursive query for the price EWMA under each valid setting. Requires a row number column ``t``."""
    return f"""
        WITH RECURSIVE steps AS MATERIALIZED (
            SELECT setting_id, {keys}, t, price AS x, coalesce(adjust, true) AS adjusted,
                   coalesce(alpha, 2 / (span + 1), 1 - pow(2, -1 / half_life)) AS a, if(adjusted, 1, a) AS u,
                   if(x IS NULL AND coalesce(ignore_nulls, false), 1, 1 - a) AS fade, coalesce(min_samples, 1) AS needed
            FROM {source}, feature_settings
            WHERE stage = 'ewma' AND list_count([alpha, span, half_life]) = 1
              AND isfinite(coalesce(alpha, span, half_life))
              AND coalesce(alpha > 0 AND alpha <= 1, span >= 1, half_life > 0)),
        walk AS (
            SELECT DISTINCT setting_id, series, 0::BIGINT AS t, NULL::DOUBLE AS m, 0::DOUBLE AS w, 0 AS seen FROM steps
            UNION ALL
            SELECT setting_id, series, steps.t,
                   CASE WHEN x IS NULL THEN m WHEN m IS NULL THEN x ELSE (w * fade * m + u * x) / (w * fade + u) END,
                   CASE WHEN x IS NULL THEN w * fade WHEN adjusted THEN w * fade + 1 ELSE 1 END,
                   seen + (x IS NOT NULL)::INT
            FROM walk JOIN steps USING (setting_id, series) WHERE steps.t = walk.t + 1)
        SELECT setting_id, {keys}, if(x IS NOT NULL AND seen >= needed, m, NULL) AS price_ewma
        FROM steps JOIN walk USING (setting_id, series, t)"""


def unpivot_fields(
    table: str, keys: str, fields: Iterable[str] = FIELDS, name_col: str = "field_name"
) -> str:
    """Build a query that unpivots ``fields`` to one row per field, with the value in column ``x``."""
    return " UNION ALL ".join(
        f"SELECT {keys}, '{field}' AS {name_col}, {field} AS x FROM {table}"
        for field in fields
    )


def build_default_features_query(
    source: str, keys: str = "series, field_name", time: str = "quote_date"
) -> str:
    """Build a query that replaces column ``x`` with the 21 default feature columns."""
    window = f"PARTITION BY {keys} ORDER BY {time}"
    expanding_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    is_constant = (
        f"min(field_value) {expanding_window} = max(field_value) {expanding_window}"
    )
    moving_averages = comma_separated(
        lambda n: f"{mean('field_value', n, 1, window)} AS ma_{n}d", WINDOWS
    )
    ewmas = comma_separated(
        lambda name: f"if({is_constant}, field_value, {weighted_mean('field_value', DECAYS[name], window)}) AS ewma_{name}",
        DECAYS,
    )
    rolling_stds = comma_separated(
        lambda n: f"""{stddev("field_value", n, 2, window)} AS rolling_std_{n}d,
            {stddev("r", n, 2, window)} AS log_return_rolling_std_{n}d""",
        WINDOWS,
    )
    return f"""
        SELECT * EXCLUDE (t, r), {moving_averages}, {ewmas}, r AS log_return, {rolling_stds}
        FROM (SELECT *, {log_return("field_value", window)} AS r
              FROM (SELECT * EXCLUDE (x), {forward_fill_expr("x", window)} AS field_value,
                           (x IS NULL)::TINYINT AS was_null, row_number() OVER ({window}) AS t
                    FROM ({source})))"""


def date_of(text: str) -> str:
    return f"""(CASE WHEN regexp_full_match({text}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
        AND NOT ends_with({text}, '0000') THEN try_strptime({text}, '%m/%d/%Y')::DATE END)"""


def parse_decimal(text: str) -> str:
    pattern = "(?i)[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END)"


def number_of(text: str) -> str:
    stripped = f"regexp_replace({text}, '[,%]', '', 'g')"
    return f"""(CASE WHEN regexp_matches({stripped}, '[KMBT]$')
        THEN try_cast(regexp_extract({stripped}, '^-?[0-9]*[.]?[0-9]+') AS DOUBLE)
             * pow(1000, instr('KMBT', right({stripped}, 1)))
        ELSE {parse_decimal(stripped)} END)"""


def parse_export_lines(source: str) -> str:
    """Build a query that parses the raw text cells of export lines into typed columns."""
    return f"""
        SELECT series, {date_of("date_text")} AS quote_date, {number_of("price_text")} AS price,
               {number_of("open_text")} AS open_price, {number_of("high_text")} AS high_price,
               {number_of("low_text")} AS low_price, {number_of("volume_text")} AS volume,
               {number_of("change_text")} AS change_pct, file_name, line_no
        FROM {source}"""


def clean_export_lines(source: str = "quote_lines") -> str:
    """Build a query that parses export lines and deduplicates them, keeping the first per series and date."""
    return f"""FROM ({parse_export_lines(source)})
        QUALIFY row_number() OVER (PARTITION BY series, quote_date ORDER BY file_name, line_no) = 1"""


def build_date_spine(series_table: str, dates_table: str) -> str:
    """Build a daily date spine for each series in ``series_table`` over the date range of ``dates_table``."""
    return f"""
        SELECT series, unnest(generate_series((SELECT min(quote_date) FROM {dates_table}),
            (SELECT max(quote_date) FROM {dates_table}), INTERVAL 1 DAY))::DATE AS quote_date
        FROM (SELECT DISTINCT series FROM {series_table})"""


def pair_statistics(a: str, b: str, count_alias: str) -> str:
    """Return SQL aggregates for count, covariance and correlation over rows where both values are finite."""
    x = f"if(isfinite({b}), {finite_or_null(a)}, NULL)"
    y = f"if(isfinite({a}), {finite_or_null(b)}, NULL)"
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"""count({x}) AS {count_alias},
        CASE WHEN {has_variance} THEN covar_samp({x}, {y}) WHEN count({x}) > 1 THEN 0 END AS covariance,
        CASE WHEN {has_variance} THEN corr({x}, {y}) END AS correlation"""


WIDE_COLUMNS = tuple(
    f"{commodity}_{field}"
    for commodity in ("cocoa", "copper", "wheat")
    for field in FIELDS
)

NUMBERED_PANEL = f"(SELECT *, row_number() OVER ({BY_DAY}) AS t FROM saved_panel)"

DAILY_RETURNS = f"""
    SELECT series, quote_date, {finite_or_null(log_return("price"))} AS r
    FROM (SELECT series, quote_date, {forward_fill_expr("price")} AS price FROM saved_panel)"""

QUOTE_RETURNS = f"""
    SELECT series, quote_date, price, lag(price) OVER ({BY_DAY}) AS previous_price,
           {log_return("price")} AS log_return, row_number() OVER ({BY_DAY}) - 1 AS t
    FROM saved_panel WHERE isfinite(price) AND price > 0 QUALIFY t > 0"""

LATEST_UPDATES = """
    FROM quote_updates WHERE quote_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, quote_date ORDER BY received_at DESC, update_id DESC) = 1"""
