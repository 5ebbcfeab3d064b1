"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.queries.exports import restore_download_folder
from quotemill.schema import FIELDS
from quotemill.sources.files import Location, escape_glob
from quotemill.sources.scratch import materialize, scratch_path
from quotemill.sources.stored_table import StoredTable
from quotemill.sources.tables import read_table, stream_table
from quotemill.streaming import daily, intraday
from quotemill.timeline import DAILY

LAST_BATCH_BEFORE_STOP = 3


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    source: str,
    job: Callable[[DataFrame, str], StreamingQuery],
) -> DataFrame:
    path = scratch_path(spark, job.__name__)
    job(stream_table(spark, data_dir, source), path).awaitTermination()
    return StoredTable(spark, path).read()


def stream_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream exports from the download folder into a table of cleaned quotes."""
    path = scratch_path(spark, "quotes")
    daily.watch_exports(
        spark, restore_download_folder(spark, data_dir), path
    ).awaitTermination()
    return StoredTable(spark, path).read().drop("line_no")


def stream_upsert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming updates, keeping the latest version of each daily quote."""
    return _run_stream_to_completion(
        spark, data_dir, "quote_updates", daily.upsert_deliveries
    )


def stream_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily price features, recomputing them when late or revised quotes arrive."""
    features = _run_stream_to_completion(
        spark, data_dir, "quote_updates", daily.maintain_price_features
    )
    return features.drop("price_rolling_std_20d")


def stream_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a forward-filled panel across a stream restart and join it to its pre-restart snapshot."""
    updates = read_table(spark, data_dir, "quote_batches")
    work_dir = Location(spark, scratch_path(spark, "backfill"))
    staging_dir = work_dir.child("waiting")
    input_dir = work_dir.child("arrived")
    path = work_dir.child("panel").url
    updates.selectExpr("*", "batch_no AS batch").write.partitionBy("batch").parquet(
        staging_dir.url
    )
    batch_ids = sorted(
        int(name.removeprefix("batch="))
        for name in staging_dir.names()
        if name.startswith("batch=")
    )
    input_dir.make_folder()

    def process_batches(pending_ids: list[int]) -> DataFrame:
        reader = spark.readStream.schema(updates.schema).option(
            "recursiveFileLookup", True
        )
        query = daily.maintain_filled_panel(
            reader.parquet(escape_glob(input_dir.url)), path, "100 milliseconds"
        )
        try:
            for batch_id in pending_ids:
                staging_dir.child(f"batch={batch_id}").move_to(
                    input_dir.child(f"batch{batch_id}")
                )
                while StoredTable(spark, path).mark <= batch_ids.index(batch_id):
                    query.processAllAvailable()
        finally:
            query.stop()
        table = StoredTable(spark, path)
        return table.read() if table.exists() else daily.to_panel_rows(updates.limit(0))

    initial_panel = process_batches(
        [batch_id for batch_id in batch_ids if batch_id <= LAST_BATCH_BEFORE_STOP]
    )
    snapshot = materialize(
        initial_panel.selectExpr(
            *DAILY.columns, "true AS was_stored", "price AS price_at_stop"
        )
    )
    final_panel = process_batches(
        [batch_id for batch_id in batch_ids if batch_id > LAST_BATCH_BEFORE_STOP]
    )
    lineage_cols = ("winner.delivery_id", "winner.batch_no", "rows_read")
    snapshot_cols = ("was_stored IS NOT NULL AS stored_at_stop", "price_at_stop")
    return final_panel.join(snapshot, DAILY.columns, "left").selectExpr(
        *DAILY.columns, *FIELDS, *lineage_cols, *snapshot_cols
    )


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the intraday stream into daily OHLCV bars with the same five fields as the exports."""
    return _run_stream_to_completion(
        spark, data_dir, "intraday_quotes", intraday.maintain_daily_bars
    ).drop("opened", "closed")


def stream_latest_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest price and three default EWMAs per series from the intraday stream."""
    return _run_stream_to_completion(
        spark, data_dir, "intraday_quotes", intraday.maintain_latest_ewmas
    )


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in the intraday stream longer than 30 minutes within a trading day."""
    return _run_stream_to_completion(
        spark, data_dir, "intraday_quotes", intraday.maintain_silences
    )


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain standard and min-max scaler statistics from the intraday stream."""
    return _run_stream_to_completion(
        spark, data_dir, "intraday_quotes", intraday.maintain_scaler_statistics
    )
