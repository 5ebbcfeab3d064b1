"""Select and rename columns by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from quotemill.functions.names import FLAG_SUFFIX, is_base_name
from quotemill.functions.sql import quote_all
from quotemill.timeline import DAILY, Timeline


def value_columns(df: DataFrame, timeline: Timeline = DAILY) -> list[str]:
    """Return the numeric columns that are neither keys nor null flags."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in timeline.columns
        and not field.name.endswith(FLAG_SUFFIX)
    ]


def base_columns(df: DataFrame, timeline: Timeline = DAILY) -> list[str]:
    """Return the default input columns for features: values and their plain returns."""
    return [name for name in value_columns(df, timeline) if is_base_name(name)]


def select_features(
    df: DataFrame,
    prefix: str = "",
    containing: Sequence[str] = (),
    without: Sequence[str] = (),
    timeline: Timeline = DAILY,
) -> DataFrame:
    """Select the keys, plus columns whose names start with ``prefix`` and include any substring in ``containing``."""
    selected = [
        name
        for name in df.columns
        if name not in (*timeline.columns, *without)
        and name.startswith(prefix)
        and (not containing or any(substring in name for substring in containing))
    ]
    return df.select(*quote_all([*timeline.columns, *selected]))


def prefix_columns(df: DataFrame, prefix: str, timeline: Timeline = DAILY) -> DataFrame:
    """Rename every non-key column to ``{prefix}_{column}``."""
    return df.toDF(
        *(
            name if name in timeline.columns else f"{prefix}_{name}"
            for name in df.columns
        )
    )
