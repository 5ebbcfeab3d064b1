"""Tests for merging a backlog of export lines in yearly batches."""

from datetime import date, datetime

import pytest
from quotemill.sources.files import Location
from quotemill.sources.scratch import for_each_partition_value

SCHEMA = "series STRING, file_name STRING, line_no BIGINT, fetched_at TIMESTAMP_NTZ, date_text STRING, price_text STRING"

# Synthetic export lines, some deliberately malformed.
QUOTE_LINES = [
    ("Tin", "z.csv", 1, datetime(2020, 6, 1), "no date", "9"),
    ("Tin", "b.csv", 1, datetime(2021, 12, 31, 23, 59, 59), "1/4/2021", "1"),
    ("Tin", "b.csv", 2, datetime(2021, 12, 31, 23, 59, 59), "7/5/2021", "2K"),
    ("Tin", "b.csv", 2, datetime(2021, 12, 31, 23, 59, 59), "7/5/2021", "2K"),
    ("Tin", "a.csv", 1, datetime(2022, 1, 1), "01/04/2021", None),
    ("Tin", "a.csv", 2, datetime(2022, 1, 1), None, "4"),
    (None, "a.csv", 1, datetime(2022, 1, 1), "1/4/2021", "5"),
    ("Tin", "c.csv", 1, datetime(2024, 3, 1), "7/5/2021", "6"),
]
EXPECTED_MERGED_QUOTES = [
    ("Tin", date(2021, 1, 4), None, "a.csv"),
    ("Tin", date(2021, 7, 5), 2000, "b.csv"),
    (None, date(2021, 1, 4), 5, "a.csv"),
]


def collect_quotes(table):
    return sorted(
        map(
            tuple,
            table.read().select("series", "quote_date", "price", "file_name").collect(),
        ),
        key=repr,
    )


def test_for_each_partition_value_preserves_parallelism_and_cleans_up(spark):
    original_conf = spark.conf.getAll
    results = []
    temp_files = []

    def record_partition(partition_df):
        assert not any(file.exists() for file in temp_files)
        results.append(
            (
                sorted(row.id for row in partition_df.collect()),
                partition_df.rdd.getNumPartitions(),
            )
        )
        temp_files.extend(Location(spark, url) for url in partition_df.inputFiles())

    for_each_partition_value(
        spark.range(60, numPartitions=12).selectExpr("id", "9 + id % 2 AS part"),
        "part",
        record_partition,
    )
    assert results == [([*range(0, 60, 2)], 12), ([*range(1, 60, 2)], 12)]
    assert (
        not any(file.exists() for file in temp_files)
        and spark.conf.getAll == original_conf
    )
