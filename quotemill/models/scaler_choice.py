"""Scaler selection for each series and field, based on the distribution of its values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions import ieee
from quotemill.functions.sql import aggregate, assign, literal
from quotemill.models import scalers
from quotemill.operators.reshape import stack_fields
from quotemill.schema import FIELDS
from quotemill.sources.scratch import materialize
from quotemill.timeline import DAILY, Timeline

BY_FIELD = Timeline(keys=("series", "field_name"))

# The first matching rule selects the scaler. ``reach`` is the maximum distance from the median in
# interquartile ranges (IQR), and ``lean`` is the quartile (Bowley) skewness, which is robust to outliers.
SELECTION_RULES = (
    (
        "standard",
        "value_count < 20 OR is_constant",
    ),  # not enough data to assess the distribution
    ("quantile", "reach IS NULL"),  # half the values are equal, so the IQR is zero
    (
        "robust",
        "reach > 6 AND abs(lean) < 0.1",
    ),  # symmetric, with extreme outliers from bad prints
    ("quantile", "reach > 30"),  # skewed, with tails too heavy for a power transform
    ("power", "abs(skewness) > 1"),  # skewed, as is typical of volumes
    ("robust", "kurtosis > 3"),  # heavy tails on both sides
    ("minmax", "kurtosis < -1"),  # roughly uniform and bounded
    ("standard", "true"),
)


def _partition_by_series(panel: DataFrame, fields: Sequence[str]) -> DataFrame:
    return DAILY.spread(panel.select(*DAILY.columns, *fields))


def _join_scaler_choices(
    panel: DataFrame, choices_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Join the scaler choices to the panel, then unpivot its fields. Joining first shuffles a fifth as many rows."""
    struct_fields = ", ".join(
        name for name in choices_df.columns if name not in BY_FIELD.keys
    )
    pivot_exprs = {
        f"{field}_choice": f"any_value(struct({struct_fields})) FILTER (WHERE field_name = {literal(field)})"
        for field in fields
    }
    joined_df = _partition_by_series(panel, fields).join(
        aggregate(choices_df, ["series"], pivot_exprs), "series", "left"
    )
    return stack_fields(joined_df, DAILY.columns, fields).select(
        *DAILY.columns, "field_name", "field_value", "choice.*"
    )


def choose_scalers(panel: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return one row per series and field_name, with the chosen ``scaler`` and its fitted parameters."""
    values_df = stack_fields(_partition_by_series(panel, fields), ["series"], fields)
    x = ieee.finite_or_null("field_value")
    q1, median, q3 = (f"{scalers.quartiles(x)}[{index}]" for index in range(3))
    stats_df = aggregate(
        values_df,
        BY_FIELD.keys,
        {
            "value_count": f"count({x})",
            "is_constant": f"min({x}) = max({x})",
            "skewness": f"skewness({x})",
            "kurtosis": f"kurtosis({x})",
            "reach": f"try_divide(greatest(max({x}) - {median}, {median} - min({x})), {q3} - {q1})",
            "lean": f"try_divide({q3} + {q1} - 2 * {median}, {q3} - {q1})",
            "knots": scalers.quantile_knots(x),
        }
        | {
            name: "array({}, {})".format(*scalers.linear_parameters(name, x))
            for name in scalers.LINEAR_SCALERS
        },
    )
    selection_cases = " ".join(
        f"WHEN {condition} THEN '{scaler}'" for scaler, condition in SELECTION_RULES
    )
    linear_cases = " ".join(
        f"WHEN '{name}' THEN {name}" for name in scalers.LINEAR_SCALERS
    )
    choices_df = materialize(
        assign(stats_df, {"scaler": f"CASE {selection_cases} END"}).selectExpr(
            *BY_FIELD.keys,
            "scaler",
            f"CASE scaler {linear_cases} END AS centre_and_spread",
            "if(scaler = 'quantile', knots, NULL) AS field_value_knots",
        )
    )
    skewed_df = _join_scaler_choices(
        panel, choices_df.select(*BY_FIELD.keys, "scaler"), fields
    ).filter("scaler = 'power'")
    power_params_df = scalers.fit_power_transform(skewed_df, ["field_value"], BY_FIELD)
    return choices_df.join(power_params_df, list(BY_FIELD.keys), "left")


def apply_chosen_scalers(
    panel: DataFrame, choices_df: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return one row per panel row and field_name, with field_value, scaler and scaled_value."""
    joined_df = _join_scaler_choices(panel, choices_df, fields)
    linear_sql = f"({ieee.finite_or_null('field_value')} - centre_and_spread[0]) / centre_and_spread[1]"
    return scalers.add_quantile_ranks(joined_df, ["field_value"]).selectExpr(
        *DAILY.columns,
        "field_name",
        "field_value",
        "scaler",
        f"CASE scaler WHEN 'quantile' THEN field_value_scaled "
        f"WHEN 'power' THEN {scalers.power_scaled('field_value')} ELSE {linear_sql} END AS scaled_value",
    )
