"""Convert between long and wide formats.

Processing uses the long format, with one row per series and day, because it partitions across a cluster and
its query plan does not grow with the number of series. The wide format is for displaying a few selected series.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from quotemill.functions.sql import aggregate, assign, literal, quote, quote_all
from quotemill.schema import DATE_HEADER, FIELD_HEADERS, FIELDS


def stack(
    df: DataFrame,
    id_columns: Sequence[str],
    labels: Sequence[str],
    row_specs: Mapping[tuple, Mapping[str, str]],
) -> DataFrame:
    """Unpivot columns into rows. ``row_specs`` maps the values of ``labels`` to ``{output column: source column}``."""
    output_columns = list(next(iter(row_specs.values())))
    stack_args = [
        arg
        for label_values, sources in row_specs.items()
        for arg in (
            *map(literal, label_values),
            *(quote(sources[name]) for name in output_columns),
        )
    ]
    aliases = ", ".join(quote_all([*labels, *output_columns]))
    return df.selectExpr(
        *quote_all(id_columns),
        f"stack({len(row_specs)}, {', '.join(stack_args)}) AS ({aliases})",
    )


def stack_fields(
    df: DataFrame,
    id_columns: Sequence[str],
    fields: Sequence[str] = FIELDS,
    label: str = "field_name",
) -> DataFrame:
    """Unpivot to one row per field, with ``field_value`` and each shared ``{field}_{feature}`` column as ``feature``."""
    column_names = set(df.columns)
    features = [
        name.removeprefix(f"{fields[0]}_")
        for name in df.columns
        if name.startswith(f"{fields[0]}_")
    ]
    shared_features = [
        feature
        for feature in features
        if all(f"{field}_{feature}" in column_names for field in fields)
    ]
    row_specs = {
        (field,): {"field_value": field}
        | {feature: f"{field}_{feature}" for feature in shared_features}
        for field in fields
    }
    return stack(df, id_columns, [label], row_specs)


def pivot_to_wide(
    df: DataFrame,
    series_names: Sequence[str],
    name_column: str = "series",
    row_keys: Sequence[str] = ("quote_date",),
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Pivot the given series into ``{name}_{field}`` columns, assuming each has one row per ``row_keys``.

    Other series add no columns, but their keys still produce output rows.
    """
    if not series_names:
        raise ValueError("name at least one series")
    pivot_exprs = {
        f"{name}_{field}": f"max(if({quote(name_column)} = {literal(name)}, {quote(field)}, NULL))"
        for name in series_names
        for field in fields
    }
    return aggregate(df, row_keys, pivot_exprs)


def side_by_side(df: DataFrame, series_names: Sequence[str]) -> DataFrame:
    """Pivot selected series of a panel or feature table to wide format with export headers, sorted by ascending ``Date``.

    Columns are named like ``Gold_Vol._ma_20d`` and ordered by feature, then series, then field.
    """
    features: dict[str, dict[str, str]] = {}
    for column in df.columns:
        for field, header in FIELD_HEADERS.items():
            if f"{column}_".startswith(f"{field}_"):
                suffix = column.removeprefix(field)
                features.setdefault(suffix, {})[column] = header + suffix
    aliases = {
        column: alias
        for columns in features.values()
        for column, alias in columns.items()
    }
    renamed_df = df.filter(df["series"].isin(list(series_names))).withColumnsRenamed(
        aliases | {"quote_date": DATE_HEADER}
    )
    column_order = [
        f"{name}_{alias}"
        for columns in features.values()
        for name in series_names
        for alias in columns.values()
    ]
    wide_df = pivot_to_wide(
        renamed_df, series_names, "series", [DATE_HEADER], list(aliases.values())
    )
    return wide_df.select(DATE_HEADER, *quote_all(column_order)).orderBy(DATE_HEADER)


def unpivot_to_long(
    wide_df: DataFrame,
    name_column: str = "series",
    row_keys: Sequence[str] = ("quote_date",),
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Reverse ``pivot_to_wide``, inferring the series from the column names. Fields missing from a series are null.

    Accepts both field names and export headers, such as ``Date`` and ``Gold_Vol.``.
    """
    if "quote_date" in row_keys and "quote_date" not in wide_df.columns:
        wide_df = wide_df.withColumnRenamed(DATE_HEADER, "quote_date")
    field_by_suffix = {
        f"_{name}": field
        for field in fields
        for name in (FIELD_HEADERS.get(field, field), field)
    }
    columns_by_series: dict[str, dict[str, str]] = {}
    for column in (name for name in wide_df.columns if name not in row_keys):
        suffix = max(filter(column.endswith, field_by_suffix), key=len, default=None)
        if suffix is None:
            raise ValueError(
                f"the column {column!r} ends in none of the fields {list(fields)}"
            )
        columns_by_series.setdefault(column.removesuffix(suffix), {})[
            field_by_suffix[suffix]
        ] = column
    if not columns_by_series:
        raise ValueError("the table has no value columns")
    present_fields = [
        field
        for field in fields
        if any(field in sources for sources in columns_by_series.values())
    ]
    row_specs = {
        (name,): dict.fromkeys(present_fields, "_absent") | sources
        for name, sources in columns_by_series.items()
    }
    cast_exprs = {
        column: f"double({quote(column)})"
        for sources in columns_by_series.values()
        for column in sources.values()
    }
    return stack(
        assign(wide_df, cast_exprs | {"_absent": "double(NULL)"}),
        row_keys,
        [name_column],
        row_specs,
    )


def union_relaxed(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, widening types. Missing columns are null; mixed string and numeric columns become strings."""
    if not dfs:
        raise ValueError("give at least one table")
    string_columns = {
        name for df in dfs for name, dtype in df.dtypes if dtype == "string"
    }
    widened_dfs = [
        assign(
            df,
            {
                name: f"string({quote(name)})"
                for name in df.columns
                if name in string_columns
            },
        )
        for df in dfs
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), widened_dfs
    )


def union_series(
    series_dfs: Mapping[str, DataFrame], time_column: str = "quote_date"
) -> DataFrame:
    """Union separately loaded series, given as ``{name: DataFrame}``, into one long-format DataFrame."""
    for name, df in series_dfs.items():
        if not isinstance(df, DataFrame):
            raise TypeError(f"the series {name!r} is not a DataFrame")
        if time_column not in df.columns:
            raise ValueError(f"the series {name!r} has no {time_column} column")
    return union_relaxed(
        [
            df.selectExpr(f"{literal(name)} AS series", "*")
            for name, df in series_dfs.items()
        ]
    )
