"""Point-in-time features as of each delivery date, so that later corrections never leak into a backtest."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.sql import assign
from quotemill.kernels.trailing import compute_last_measure
from quotemill.operators.by_series import build_schema_with_doubles
from quotemill.operators.cleaning import DELIVERY_ORDER, keep_last
from quotemill.session import full_parallelism
from quotemill.settings import FeatureSettings
from quotemill.sources.scratch import materialize
from quotemill.timeline import DAILY, Timeline

# Sentinel epoch days that fall before and after any real date.
_ALWAYS, _NEVER = -(2**30), 2**30


def compute_features_as_of(
    panel: DataFrame, updates: DataFrame, field: str = "price"
) -> DataFrame:
    """Compute the default features of ``field`` as of each date on which a series received an update.

    Each snapshot is the panel, upserted with the latest update per quote date received by the as-of date. A task
    processes one series' as-of dates for one quarter, using only the versions valid during that quarter.
    """
    dated_df = updates.filter("quote_date IS NOT NULL").select(
        *DAILY.columns, *DELIVERY_ORDER, field
    )
    received_df = assign(dated_df, {"known_from": "unix_date(date(received_at))"})
    deduplicated_df = materialize(
        keep_last(received_df, [*DAILY.columns, "known_from"], DELIVERY_ORDER).drop(
            *DELIVERY_ORDER
        )
    )
    quarter_expr = (
        "unix_date(trunc(date_from_unix_date(known_from), 'quarter')) AS quarter"
    )
    as_of_df = deduplicated_df.selectExpr(
        "series", quarter_expr, "known_from AS as_of"
    ).distinct()

    versions_df = deduplicated_df.unionByName(
        panel.selectExpr(*DAILY.columns, field, f"{_ALWAYS} AS known_from")
    )
    version_window = Timeline(order=("quote_date", "known_from")).over()
    known_until_expr = f"if(lead(quote_date) {version_window} = quote_date, lead(known_from) {version_window}, {_NEVER}) AS known_until"
    day_expr = "unix_date(quote_date) AS day"
    intervals_df = DAILY.spread(versions_df).selectExpr(
        "series", day_expr, f"{field} AS value", "known_from", known_until_expr
    )
    valid_versions_df = intervals_df.join(
        as_of_df.select("series", "quarter").distinct(), "series"
    ).filter(
        "value IS NOT NULL AND known_until > quarter AND greatest(day, known_from) < quarter + 92"
    )

    combined_df = valid_versions_df.unionByName(as_of_df, allowMissingColumns=True)
    grouped = combined_df.repartition(
        full_parallelism(panel.sparkSession), "series", "quarter"
    ).groupBy("series", "quarter")
    feature_names = _compute_last_day_features(np.ones((1, 2)), np.ones((1, 2), bool))
    features_df = grouped.applyInArrow(
        _replay_history,
        build_schema_with_doubles(
            as_of_df.select("series", "as_of").schema, feature_names
        ),
    )
    typed_df = assign(
        features_df,
        {"as_of": "date_from_unix_date(as_of)", "was_null": "tinyint(was_null)"},
    )
    return typed_df.withColumnRenamed("as_of", "as_of_date")


def _replay_history(rows: pa.Table) -> pa.Table:
    """Compute features from a matrix with one snapshot per row, right-aligned on each snapshot's as-of date."""
    as_of_rows = rows.filter(rows["as_of"].is_valid())
    versions = rows.filter(rows["as_of"].is_null())
    as_of = as_of_rows["as_of"].to_numpy()[:, None]
    day, value, known_from, known_until = (
        versions[name].to_numpy()
        for name in ("day", "value", "known_from", "known_until")
    )
    snapshot_idx, version_idx = np.nonzero(
        (np.maximum(day, known_from) <= as_of) & (as_of < known_until)
    )
    lag_days = as_of[snapshot_idx, 0] - day[version_idx]
    values = np.full((len(as_of), lag_days.max(initial=0) + 2), np.nan)
    present = np.zeros(values.shape, bool)
    values[snapshot_idx, -1 - lag_days], present[snapshot_idx, -1 - lag_days] = (
        value[version_idx],
        True,
    )
    return pa.table(
        {"series": as_of_rows["series"], "as_of": as_of_rows["as_of"]}
        | _compute_last_day_features(values, present)
    )


def _compute_last_day_features(
    values: np.ndarray, present: np.ndarray
) -> dict[str, pa.Array]:
    with np.errstate(all="ignore"):
        features = _compute_default_features(values, present)
    return {
        name: pa.array(results, mask=~valid)
        for name, (results, valid) in features.items()
    }


def _compute_default_features(
    values: np.ndarray, present: np.ndarray
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return each feature's values and non-null mask for the last day."""
    settings = FeatureSettings()
    last_valid_idx = np.maximum.accumulate(
        present * np.arange(present.shape[1]), axis=1
    )
    filled, valid = (
        np.take_along_axis(array, last_valid_idx, axis=1) for array in (values, present)
    )
    returns = np.diff(np.log(filled)), valid[:, :-1]

    features = {
        "field_value": (filled[:, -1], valid[:, -1]),
        "was_null": (1.0 - present[:, -1], np.ones(len(present), bool)),
    }
    features |= {
        measure.suffix: compute_last_measure(filled, valid, measure)
        for measure in (*settings.moving_averages, *settings.ewmas)
    }
    features["log_return"] = tuple(array[:, -1] for array in returns)
    for measure in settings.rolling:
        features[measure.suffix] = compute_last_measure(filled, valid, measure)
        features[f"log_return_{measure.suffix}"] = compute_last_measure(
            *returns, measure
        )
    return features
