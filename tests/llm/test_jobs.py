"""Tests for behavior shared across the corpus jobs."""

from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from quotemill.llm import queries, sharing
from quotemill.llm.__main__ import main
from tests.llm.support import read_text_rows


@pytest.mark.parametrize(
    "query", [queries.line_dedup, queries.sharding, queries.quality_rules]
)
def test_sql_operators_do_not_run_python_on_executors(
    spark, data_set, monkeypatch, query
):
    monkeypatch.setattr("pyspark.core.rdd._prepare_for_python_RDD", None)
    assert query(spark, data_set.folder).count() == len(read_text_rows(data_set))


@pytest.mark.parametrize("query", [queries.token_counts, queries.bpe_round_trip])
def test_encoding_prunes_columns_and_avoids_shuffle(spark, data_set, capsys, query):
    query(spark, data_set.folder).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_intermediate_tables_are_cleaned_up_on_job_failure(spark):
    with pytest.raises(OSError, match="stopped"), sharing.workspace(
        spark
    ) as checkpoint:
        intermediate_df = checkpoint(spark.range(3))
        files = intermediate_df.inputFiles()
        result_df = sharing.materialize(intermediate_df, "result")
        raise OSError("stopped by the test")
    assert result_df.count() == 3 and not any(
        Path(urlsplit(file).path).exists() for file in files
    )


def test_overlapping_writes_restore_session_config(spark, configure):
    configure(sharing._SHUFFLE_CLEANUP_CONF, "false")
    with ExitStack() as first_context:
        first_context.enter_context(sharing._shuffle_cleanup_enabled(spark))
        with sharing._shuffle_cleanup_enabled(spark):
            first_context.close()
            assert spark.conf.get(sharing._SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(sharing._SHUFFLE_CLEANUP_CONF) == "false"


def test_cli_writes_query_result(spark, data_set, tmp_path):
    main(["token_counts", data_set.folder, str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == len(
        read_text_rows(data_set)
    )
