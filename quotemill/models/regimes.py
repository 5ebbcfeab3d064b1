"""Volatility regime detection (calm or turbulent) and regime-aware gap filling."""

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions import ieee
from quotemill.functions.names import flag_name
from quotemill.functions.sql import aggregate, assign
from quotemill.kernels.regimes import (
    MAX_MOVE,
    interpolate_along_path,
    estimate_turbulence,
)
from quotemill.operators.by_series import map_series
from quotemill.operators.gaps import flag_nulls
from quotemill.operators.joins import join_with_salting
from quotemill.operators.returns import compute_quote_returns
from quotemill.schema import FIELDS
from quotemill.sources.scratch import materialize
from quotemill.timeline import DAILY, CUMULATIVE_FRAME, UNBOUNDED_FRAME, Timeline

REGIME_SQL = "if(turbulence > 0.5, 'turbulent', 'calm')"

# A return spanning more than a long weekend does not count as a one-day return.
MAX_STEP_DAYS = 4

# Prior weight for each series' fit, as a number of typical returns uncorrelated with its peers.
PRIOR_MOVES = 5

UNGROUPED = -1


def add_turbulence(df: DataFrame, column: str, timeline: Timeline = DAILY) -> DataFrame:
    """Fit a two-regime model to each series' ``column`` and add ``turbulence``, the turbulent regime's probability."""

    def kernel(values: np.ndarray, present: np.ndarray):
        yield estimate_turbulence(values[0]), np.ones_like(present[0])

    return map_series(df, timeline, [column], ["turbulence"], kernel)


def label_regimes(panel: DataFrame, min_returns: int = 200) -> DataFrame:
    """Label each return ``calm`` or ``turbulent``. Labels depend on the full history, including future rows."""
    series_window = DAILY.over(UNBOUNDED_FRAME)
    is_eligible = f"count(*) {series_window} >= {min_returns} AND min(log_return) {series_window} < max(log_return) {series_window}"
    returns = assign(compute_quote_returns(panel), {"enough": is_eligible}).filter(
        "enough"
    )
    fitted_df = add_turbulence(
        returns.select(*DAILY.columns, "log_return"), "log_return"
    )
    return fitted_df.selectExpr(*DAILY.columns, "log_return", f"{REGIME_SQL} AS regime")


def fill_by_regime(panel: DataFrame, peer_groups: DataFrame) -> DataFrame:
    """Interpolate the interior gaps of every field along the path implied by peer returns.

    ``peer_groups`` has series and cluster_no columns. Regimes are estimated from each group's daily returns,
    so they are available even while a series is halted. For each series and regime, the model estimates a
    beta to the peer return and a residual variance. Gaps are filled with the peer-implied returns. The
    remaining difference to the next observed price is allocated in proportion to variance, so turbulent
    trading days receive most of it, and days on which no peer trades receive almost none.

    All price fields follow the path of the close. Volume ignores peer returns but uses the same variance weights.
    Gaps adjacent to a non-positive value are filled linearly. Like all interpolation, this uses future data.
    """
    fields = [field for field in FIELDS if field in panel.columns]
    clustered_df = _add_standardised_moves(panel, fields).join(
        peer_groups.select("series", "cluster_no"), "series", "left"
    )
    moves_df = materialize(clustered_df.fillna(UNGROUPED, "cluster_no"))
    joined_df = join_with_salting(
        moves_df,
        _aggregate_group_days(moves_df),
        ["cluster_no", "quote_date"],
        ["series"],
    )
    return _interpolate_gaps(_fit_regime_paths(DAILY.spread(joined_df)), fields)


def _add_standardised_moves(panel: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``move``, each quote's one-day log return in units of its series' ``typical_move``."""
    is_valid = f"price > 0 AND {ieee.is_finite('price')}"
    log_prices_df = DAILY.spread(panel).selectExpr(
        *DAILY.columns,
        *fields,
        f"if({is_valid}, ln(price), NULL) AS level",
        f"if({is_valid}, quote_date, NULL) AS day",
    )
    elapsed_days = f"datediff(day, lag(day) IGNORE NULLS {DAILY.over()})"
    log_return = f"if({elapsed_days} <= {MAX_STEP_DAYS}, level - lag(level) IGNORE NULLS {DAILY.over()}, NULL)"
    returns = assign(log_prices_df, {"step": log_return})
    # Use the geometric mean, which is robust to outliers such as a misplaced decimal point.
    with_scale_df = assign(
        returns,
        {"typical_move": f"exp(avg(ln(abs(step))) {DAILY.over(UNBOUNDED_FRAME)})"},
    )
    move_sql = f"sign(step) * least(coalesce(abs(step) / typical_move, 0), {2 * MAX_MOVE}) AS move"
    return with_scale_df.selectExpr(*DAILY.columns, *fields, "typical_move", move_sql)


def _aggregate_group_days(moves_df: DataFrame) -> DataFrame:
    """Compute the sum and count of moves, the member count and the turbulence probability per group and day."""
    daily_stats_df = aggregate(
        moves_df,
        ["cluster_no", "quote_date"],
        {
            "move_total": "coalesce(sum(move), 0)",
            "movers": "count(move)",
            "members": "count(*)",
            "move_size": "sqrt(avg(move * move))",
        },
    )
    return add_turbulence(daily_stats_df, "move_size", Timeline(keys=("cluster_no",)))


def _fit_regime_paths(df: DataFrame) -> DataFrame:
    """Fit each series per regime; add cumulative peer-implied log return (``followed``) and variance (``clock``)."""

    def sum_by_regime(expr: str) -> str:
        calm_sum, turbulent_sum = (
            f"sum(if(regime = '{regime}' AND move IS NOT NULL, {expr}, 0)) {DAILY.over(UNBOUNDED_FRAME)}"
            for regime in ("calm", "turbulent")
        )
        return f"if(regime = 'calm', {calm_sum}, {turbulent_sum})"

    peer_move = (
        "(move_total - coalesce(move, 0)) / (movers - int(move IS NOT NULL) + 1)"
    )
    beta = f"{sum_by_regime('move * peer_move')} / ({sum_by_regime('peer_move * peer_move')} + {PRIOR_MOVES})"
    squared_error = sum_by_regime("pow(move - beta * peer_move, 2)")
    df = assign(df, {"peer_move": peer_move, "regime": REGIME_SQL})
    df = assign(df, {"beta": beta})
    df = assign(
        df,
        {
            "own_variance": f"({squared_error} + {PRIOR_MOVES}) / ({sum_by_regime('1')} + {PRIOR_MOVES})"
        },
    )
    return assign(
        df,
        {
            "followed": f"sum(beta * peer_move * coalesce(typical_move, 0)) {DAILY.over(CUMULATIVE_FRAME)}",
            "clock": f"sum(own_variance * greatest(movers / members, 0.01)) {DAILY.over(CUMULATIVE_FRAME)}",
        },
    )


def _interpolate_gaps(df: DataFrame, fields: list[str]) -> DataFrame:
    """Interpolate each gap along the fitted path, adjusted to end at the next observed value."""

    def kernel(values: np.ndarray, present: np.ndarray):
        path, cum_variance = values[-2:]
        for field, field_values, is_present in zip(fields, values, present):
            yield interpolate_along_path(
                field_values,
                is_present,
                np.zeros_like(path) if field == "volume" else path,
                cum_variance,
            )

    inputs = [*fields, "followed", "clock"]
    flagged_df = flag_nulls(df.select(*DAILY.columns, *inputs, "regime"), fields)
    filled_df = map_series(flagged_df, DAILY, inputs, fields, kernel)
    return filled_df.select(*DAILY.columns, *fields, *map(flag_name, fields), "regime")
