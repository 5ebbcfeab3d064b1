"""Tests for the physical plan properties that determine performance at scale."""

import re
from pathlib import Path

import pytest

from quotemill.functions.sql import aggregate
from quotemill.operators import joins
from quotemill.queries import correlations, exports, features, gaps, intraday, scaling


@pytest.fixture
def plan_of(spark, odd_tables, capsys):
    def explain(query):
        query(spark, odd_tables.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles", "python_passes"),
    [
        (features.features_from_saved_panel, 1, 1),
        (features.build_wide_features, 1, 1),
        (features.build_custom_features, 2, 1),
        (features.latest_feature_rows, 1, 1),
        (features.build_complete_day_features, 1, 1),
        (scaling.scale_new_quotes, 1, 0),
        (features.ewma_sweep, 1, 1),
        (features.nonfinite_feature_report, 1, 0),
        (features.daily_volatility_leaders, 2, 0),
        (gaps.flag_and_fill_forward, 1, 0),
        (gaps.fill_linear, 1, 0),
        (gaps.price_gap_runs, 1, 0),
        (gaps.compare_fill_methods, 1, 0),
        (exports.clean_quote_exports, 2, 0),
        (correlations.feature_correlation_matrix, 2, 2),
    ],
)
def test_shuffles_and_python_passes(plan_of, query, shuffles, python_passes):
    nodes = parse_plan_nodes(plan_of(query))
    assert nodes.count("Exchange") == shuffles
    assert sum("Arrow" in node or "Python" in node for node in nodes) == python_passes


@pytest.mark.parametrize(
    "query",
    [
        exports.calendar_coverage,
        features.build_complete_day_features,
        intraday.long_series_default_features,
        intraday.prior_close_lookup,
        correlations.top_correlated_peers,
        correlations.target_lead_lag,
        scaling.quantile_scale,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_udf(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan_of(query)
    )


def test_complete_days_are_computed_once_and_joined_by_key(plan_of):
    plan = plan_of(features.build_complete_day_features)
    assert parse_plan_nodes(plan).count("Scan") == 3 and "array_contains" not in plan


@pytest.mark.parametrize(
    "query", [intraday.prior_close_lookup, scaling.scale_new_quotes]
)
def test_lookups_count_join_keys_before_any_shuffle(
    spark, odd_tables, monkeypatch, capsys, query
):
    monkeypatch.setattr(
        joins, "aggregate", lambda df, *args: df.explain() or aggregate(df, *args)
    )
    query(spark, odd_tables.folder)
    input_plan = capsys.readouterr().out
    assert "Scan" in input_plan and "Exchange" not in input_plan


def test_tile_pairing_does_not_shuffle_return_vectors(plan_of):
    for query in (
        correlations.top_correlated_peers,
        correlations.approx_correlated_pairs,
    ):
        assert "returns#" not in plan_of(query)


def test_scan_prunes_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<series:string,quote_date:date,high_price:double>"
        in plan_of(features.volatility_history)
    )


def test_partial_aggregation_and_limit_run_before_shuffle(plan_of):
    assert "partial_min_by" in plan_of(exports.clean_quote_exports)
    assert "row_number(), 10, Partial" in plan_of(features.daily_volatility_leaders)


@pytest.mark.parametrize(
    "query", [exports.clean_quote_exports, exports.check_reported_change]
)
def test_export_lines_are_shuffled_before_sorting(plan_of, query):
    nodes = parse_plan_nodes(plan_of(query).partition("quote_lines.parquet")[2])
    assert nodes.index("Exchange") < nodes.index("Sort")


def assert_sorts_scale_with_input(spark, data_dir, plan_of, configure, query):
    expected_rows = sorted(map(repr, query(spark, data_dir).collect()))
    shuffles = parse_plan_nodes(plan_of(query)).count("Exchange")
    table_path = Path(data_dir) / "quote_lines.parquet"
    size_bytes = sum(
        file.stat().st_size
        for file in [table_path, *table_path.glob("*.parquet")]
        if file.is_file()
    )
    # Inflate Spark's size estimate for the export lines to 40 MB, which needs more than one task per core.
    configure("spark.sql.sources.fileCompressionFactor", str(40e6 / size_bytes))
    partition_counts = [
        int(count)
        for count in re.findall(
            r"Arguments: hashpartitioning\(.*, (\d+)\)", plan_of(query)
        )
    ]
    assert (
        len(partition_counts) == shuffles
        and min(partition_counts) > spark.sparkContext.defaultParallelism
    )
    assert sorted(map(repr, query(spark, data_dir).collect())) == expected_rows


@pytest.mark.parametrize(
    "query", [exports.check_reported_change, features.build_custom_features]
)
def test_larger_input_adds_partitions_without_extra_shuffles(
    spark, odd_tables, plan_of, configure, query
):
    assert_sorts_scale_with_input(spark, odd_tables.folder, plan_of, configure, query)


def test_enable_skew_split_allows_skew_join_with_aggregate(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    skewed_df = spark.range(20_000).selectExpr("if(id % 20 = 0, id, 0) AS key", "id")
    joined_df = skewed_df.join(
        joins.enable_skew_split(aggregate(skewed_df, ["key"], {"least": "min(id)"})),
        "key",
    )
    assert len(joined_df.collect()) == 20_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
