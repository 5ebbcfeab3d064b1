"""DuckDB SQL equivalents of the queries in ``scaling``."""

from quotemill.queries.shared_sql import comma_separated, finite_or_null


def _scaled(
    centre: str,
    spread: str,
    source: str = "saved_panel",
    keys: str = "series, quote_date",
) -> str:
    """Build a query that scales ``source`` using per-series statistics from ``saved_panel``.

    ``centre`` and ``spread`` are aggregate expressions with ``{x}`` as the placeholder for the field.
    """
    divisor = f"if(min({{x}}) = max({{x}}) OR {spread} = 0, 1, {spread})"
    agg_exprs = comma_separated(
        lambda f: f"{centre} AS {f}_centre, {divisor} AS {f}_spread".format(
            x=finite_or_null(f)
        )
    )
    return f"""
        SELECT {keys}, {comma_separated(lambda f: f"({finite_or_null(f)} - {f}_centre) / {f}_spread AS {f}_scaled")}
        FROM {source} LEFT JOIN (SELECT series, {agg_exprs} FROM saved_panel GROUP BY series) USING (series)"""


_MEAN = "min({x}) + greatest(0, least(max({x}), favg({x})) - min({x}))"

Z_SCORES = _scaled(_MEAN, "stddev_pop({x})")

MINMAX_SCORES = _scaled("min({x})", "max({x}) - min({x})")

ROBUST_SCORES = _scaled(
    "median({x})", "quantile_cont({x}, 0.75) - quantile_cont({x}, 0.25)"
)

NEW_QUOTE_Z_SCORES = _scaled(
    _MEAN,
    "stddev_pop({x})",
    "(SELECT DISTINCT * FROM quote_updates)",
    "update_id, series, quote_date",
)
