"""Helpers for building test inputs and comparing tables, treating null, NaN and infinities as distinct."""

from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

NAN, INF = float("nan"), float("inf")
FIRST_DAY = date(2024, 1, 1)


class DataSet:
    """A folder of Parquet tables, each registered as a DuckDB view of the same name."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for table_path in folder.glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self._database.read_parquet(str(file_pattern)).create_view(table_path.stem)

    def sql(self, query: str) -> pa.Table:
        return self._database.sql(query).to_arrow_table()


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=int(offset))


def make_daily_df(spark, column="x", **series):
    """Build a long-format DataFrame with one value column and consecutive dates for each series."""
    rows = [
        (name, day(offset), None if value is None else float(value))
        for name, values in series.items()
        for offset, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows[::-1], f"series STRING, quote_date DATE, `{column}` DOUBLE"
    )


def make_returns_df(spark, returns_pdf):
    """Convert a pandas DataFrame with one column per series to the ``compute_daily_returns`` output format."""
    series = {
        name: [None if np.isnan(value) else value for value in returns_pdf[name]]
        for name in returns_pdf
    }
    return make_daily_df(spark, "log_return", **series)


def write_files(root: Path, files: dict[str, str]) -> Path:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return root


def collect_columns(df, order_by=("series", "quote_date")) -> dict[str, list]:
    return df.toArrow().sort_by([(name, "ascending") for name in order_by]).to_pydict()


def assert_close(actual, expected, rtol=1e-9, atol=1e-12, label=""):
    actual, expected = (pa.array(values, pa.float64()) for values in (actual, expected))
    np.testing.assert_array_equal(
        np.asarray(actual.is_null()), np.asarray(expected.is_null()), f"nulls {label}"
    )
    np.testing.assert_allclose(
        np.asarray(actual), np.asarray(expected), rtol, atol, err_msg=label
    )


def assert_same_table(actual: pa.Table, expected: pa.Table, rtol=1e-7, atol=1e-10):
    """Assert that schemas and rows match, ignoring row order. The non-double columns must identify each row."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    key_cols = [field.name for field in actual.schema if field.type != pa.float64()]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in key_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if name in key_cols:
            assert actual[name].equals(expected[name]), name
        else:
            assert_close(
                actual[name].combine_chunks(),
                expected[name].combine_chunks(),
                rtol,
                atol,
                name,
            )
