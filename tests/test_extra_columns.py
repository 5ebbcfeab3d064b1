"""Tests for the feature pipeline with extra numeric columns retained. All exports are synthetic."""

import re

import pytest
from quotemill.plans.features import build_features_from_folder
from quotemill.schema import FIELDS
from quotemill.settings import FeatureSettings
from tests.support import write_files

NO_FILL_SETTINGS = FeatureSettings(fill="None")


def values_by_field(spark, root, settings=NO_FILL_SETTINGS):
    features_df = build_features_from_folder(
        spark, str(root), settings, keep_extra_columns=True
    ).table
    field_values = {}
    assert features_df.columns[:5] == [
        "series",
        "quote_date",
        "field_name",
        "is_extra",
        "field_value",
    ]
    for row in sorted(features_df.collect(), key=lambda row: row.quote_date):
        field_values.setdefault((row.series, row.field_name, row.is_extra), []).append(
            row.field_value
        )
    return field_values


def test_fields_stay_distinct_with_name_collisions_duplicate_dates_and_empty_series(
    spark, tmp_path
):
    exports = {
        "Tin/a.csv": "Date,Price,price,extra,,Note,Change %\n"
        "1/1/2024,7,70,,1,1,5\n1/3/2024,8,,3,1,1,5\nbad,9,9,9,1,x,5",
        "Tin/b.csv": "Date,Price,extra,Lost\n1/1/2024,1,1,1\n1/1/2024,1,1,1",
        "Bare/a.csv": "Date,Price,Open Int.\n",
        "Undated/a.csv": "Date,Open Int.\n,5",
        "Rejected/a.csv": "Price,Open Int.\n1,2",
    }
    all_nulls = [None] * 3
    expected = {
        (series, field, False): all_nulls
        for series in ("Tin", "Bare", "Undated")
        for field in FIELDS
    } | {
        ("Tin", "price", False): [7, None, 8],
        ("Tin", "price", True): [70, None, None],
        ("Tin", "extra", True): [None, None, 3],
        ("Tin", "Lost", True): all_nulls,
        ("Undated", "Open Int.", True): all_nulls,
    }
    assert values_by_field(spark, write_files(tmp_path, exports)) == expected


def test_drop_incomplete_removes_days_with_null_in_any_field(spark, tmp_path):
    write_files(
        tmp_path,
        {"Tin/a.csv": "Date,Price,Open Int.\n1/1/2024,7,\n1/2/2024,8,40\n1/3/2024,,50"},
    )
    actual = values_by_field(
        spark,
        tmp_path,
        FeatureSettings(fill="None", flag_nulls=False, drop_incomplete=True),
    )
    assert (actual["Tin", "price", False], actual["Tin", "Open Int.", True]) == (
        [8],
        [40],
    )


def test_folder_without_extra_columns_returns_standard_fields(spark, tmp_path):
    actual = values_by_field(
        spark, write_files(tmp_path, {"Tin/a.csv": "Date,Vol.\n1/1/2024,2K"})
    )
    assert actual == {
        ("Tin", field, False): [2000 if field == "volume" else None] for field in FIELDS
    }


def test_rejects_folder_without_dates(spark, tmp_path):
    with pytest.raises(ValueError, match="no calendar"):
        values_by_field(spark, write_files(tmp_path, {"Tin/a.csv": "Date,Open Int.\n"}))
