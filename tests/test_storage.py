"""Tests for saving and loading panels, building features from them, and resolving scratch paths."""

import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from quotemill.functions.sql import assign
from quotemill.plans.features import add_features, build_features_from_saved_panel
from quotemill.settings import Ewma, FeatureSettings, MovingAverage
from quotemill.sources.files import Location
from quotemill.sources.panels import normalize_panel, load_panel, save_table
from quotemill.sources.scratch import scratch_path
from quotemill.sources.tables import read_table
from quotemill.timeline import INTRADAY, Timeline
from tests.support import (
    INF,
    NAN,
    assert_same_table,
    collect_columns,
    make_daily_df,
    write_files,
)

MINIMAL_FEATURES = FeatureSettings(
    moving_averages=[MovingAverage(5)], ewmas=[Ewma(0.1)], rolling=[]
)


def test_save_overwrites_its_own_source_and_preserves_data_on_failure(spark, tmp_path):
    path = str(tmp_path / "a [b]")
    panel = make_daily_df(spark, "US Vol.", a=[1, None, NAN, INF], b=[2])
    save_table(panel, path)
    assert_same_table(load_panel(spark, path).toArrow(), panel.toArrow())
    save_table(load_panel(spark, path).filter("series = 'b'"), path)
    with pytest.raises(Exception, match="stopped"):
        save_table(panel.selectExpr("string(raise_error('stopped')) AS series"), path)
    assert collect_columns(load_panel(spark, path))["US Vol."] == [2]


def test_save_interrupted_between_renames_loses_no_data(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "panel")
    original_move_to = Location.move_to

    def fail_on_draft_move(source, target):
        if ".draft-" in source.url:
            raise OSError("stopped by the test")
        original_move_to(source, target)

    save_table(make_daily_df(spark, a=[1]), path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", fail_on_draft_move)
        save_table(make_daily_df(spark, a=[2]), path)
    save_table(assign(load_panel(spark, path), {"x": "x + 10"}), path)
    assert collect_columns(spark.read.parquet(path))["x"] == [11]


def test_time_of_day_is_preserved_for_intraday_and_rejected_for_daily_panels(
    spark, tmp_path
):
    rows = [
        ("a", datetime(2024, 1, 1, 9, minute), quote_id, 2.0**minute)
        for minute, quote_id in enumerate([3, 1, 2])
    ]
    quotes = spark.createDataFrame(rows, [*INTRADAY.columns, "price"])
    path = str(tmp_path / "quotes")
    save_table(quotes, path)
    features = build_features_from_saved_panel(
        spark, path, replace(MINIMAL_FEATURES, returns=["percent"]), INTRADAY
    )
    assert collect_columns(features, ["price"])["price_percent_return"] == [None, 1, 1]
    with pytest.raises(Exception, match="other than midnight"):
        normalize_panel(quotes.withColumnRenamed("quoted_at", "quote_date")).collect()


def test_wide_panel_features_avoid_single_partition(spark, tmp_path, capsys):
    rows = [(datetime(2024, 1, 1), 1.0, 10.0), (datetime(2024, 1, 2), 3.0, None)]
    save_table(
        spark.createDataFrame(
            rows, "Date TIMESTAMP_NTZ, Gold_Price DOUBLE, `Gold_Vol.` DOUBLE"
        ),
        str(tmp_path),
    )
    long_df = build_features_from_saved_panel(spark, str(tmp_path), MINIMAL_FEATURES)
    wide_df = build_features_from_saved_panel(
        spark, str(tmp_path), MINIMAL_FEATURES, Timeline(keys=(), order=("Date",))
    )
    assert (
        collect_columns(long_df)["price_ma_5d"]
        == collect_columns(wide_df, ["Date"])["Gold_Price_ma_5d"]
        == [1, 2]
    )
    assert (
        collect_columns(long_df)["volume"]
        == collect_columns(wide_df, ["Date"])["Gold_Vol."]
        == [10, 10]
    )
    long_df.explain(), wide_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_save_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"other.parquet": "kept"})
    with pytest.raises(ValueError, match="other than an earlier save"):
        save_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "other.parquet").read_text() == "kept"


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "work")
