from datetime import date

import pytest

from quotemill.operators.cleaning import clean_quotes, parse_dates, parse_numbers
from quotemill.operators.export_checks import find_invalid_cells
from quotemill.operators.ordering import latest_rows, sort_series
from tests.support import INF, NAN, assert_close, collect_columns, make_daily_df

LINES_SCHEMA = "series STRING, file_name STRING, line_no BIGINT, date_text STRING, price_text STRING"

# Synthetic cell values, both valid and deliberately malformed, mapped to their expected parsed values.
NUMBER_CASES = {
    "1,234.50": 1234.5,
    "12.5K": 12_500,
    "1.5M": 1.5e6,
    "2B": 2e9,
    "0.5T": 5e11,
    "-1.5K": -1500,
    ".5K": 500,
    "5.K": 5000,
    "12abcK": 12_000,
    "2e3K": 2000,
    "-0.52%": -0.52,
    "+1.5": 1.5,
    "1E3": 1000,
    "5.": 5,
    ".5": 0.5,
    "nan": NAN,
    "-Inf": -INF,
    "INFINITY": INF,
    "+1.5K": None,
    "1.5k": None,
    "7d": None,
    "0x1p3": None,
    " 1": None,
    "1\n": None,
    "K": None,
    "-": None,
    ".": None,
    "%": None,
    "٣": None,
    "": None,
    None: None,
}
DATE_CASES = {
    "01/08/2024": date(2024, 1, 8),
    "2/29/2024": date(2024, 2, 29),
    "1/2/0999": date(999, 1, 2),
    "2/29/2023": None,
    "1/2/24": None,
    "001/2/2024": None,
    "1/2/2024 ": None,
    "0/1/2024": None,
    "2024-01-02": None,
    None: None,
}


def test_parses_numbers_and_reports_invalid_cells(spark):
    lines_df = spark.createDataFrame(
        [("s", "f", n, None, text) for n, text in enumerate(NUMBER_CASES)], LINES_SCHEMA
    )
    assert_close(
        collect_columns(parse_numbers(lines_df), ["line_no"])["price"],
        list(NUMBER_CASES.values()),
    )
    invalid_cells = [
        text for text, value in NUMBER_CASES.items() if text and value is None
    ]
    assert (
        collect_columns(find_invalid_cells(lines_df), ["line_no"])["cell_text"]
        == invalid_cells
    )


def test_parses_dates(spark):
    lines_df = spark.createDataFrame(
        [("s", "f", n, text, None) for n, text in enumerate(DATE_CASES)], LINES_SCHEMA
    )
    assert collect_columns(parse_dates(lines_df), ["line_no"])["quote_date"] == list(
        DATE_CASES.values()
    )


def test_deduplication_keeps_first_row_per_date_including_null_dates(spark):
    lines = [
        ("Gold", "a.csv", 10, "1/5/2024", "1"),
        ("Gold", "a.csv", 9, "01/05/2024", "-"),
        ("Gold", "a.csv", 1, "1/8/2024", "2"),
        ("Gold", "B.csv", 7, "1/8/2024", "3"),
        ("Gold", "B.csv", 7, "1/8/2024", "3"),
        ("Gold", "b.csv", 1, "bad", "4"),
        ("Gold", "b.csv", 2, None, "5"),
    ]
    quotes = collect_columns(
        sort_series(clean_quotes(spark.createDataFrame(lines, LINES_SCHEMA))),
        ["row_no"],
    )
    assert quotes["quote_date"] == [None, date(2024, 1, 5), date(2024, 1, 8)]
    assert quotes["price"] == [4, None, 3]
    assert "volume" not in quotes


def test_rejects_empty_input_or_missing_date_column(spark):
    with pytest.raises(ValueError, match="no export"):
        clean_quotes(spark.createDataFrame([], LINES_SCHEMA))
    with pytest.raises(ValueError, match="date_text"):
        clean_quotes(
            spark.createDataFrame([("s", "f", 1, "", "")], LINES_SCHEMA).drop(
                "date_text"
            )
        )


def test_latest_rows(spark):
    assert collect_columns(
        latest_rows(make_daily_df(spark, a=[1, 2, 3, None], b=[5]), 2)
    )["x"] == [3, None, 5]
