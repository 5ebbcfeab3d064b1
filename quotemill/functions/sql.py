"""Helpers for building expressions as Spark SQL strings.

Feature tables have hundreds of columns. A SQL string needs one JVM call per column, whereas the
``Column`` API needs several per operator, so wide plans are built in milliseconds, not seconds.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    if "${" in name:
        raise ValueError(
            f"Spark would read part of the column name {name!r} as a variable"
        )
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(name) for name in names]


def literal(value: str | int | float) -> str:
    """Format a Python value as a SQL string, integer or double literal."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def assign(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, given as ``{name: SQL}``, in one projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(
    df: DataFrame, keys: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as ``{name: SQL}``."""
    columns = [F.expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]
    return df.groupBy(*quote_all(keys)).agg(*columns)
