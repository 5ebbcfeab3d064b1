"""Streaming jobs for daily quotes. Each writes its output to a ``StoredTable`` at ``path``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.sql import aggregate, assign
from quotemill.operators.calendar import close_calendar_gaps
from quotemill.operators.cleaning import DELIVERY_ORDER, keep_last, latest_versions
from quotemill.operators.gaps import fill_gaps
from quotemill.plans.feature_store import (
    first_stale_days,
    read_tails,
    replace_tails,
    series_table,
    write_tails,
)
from quotemill.plans.quote_store import merge_exports
from quotemill.schema import FIELDS
from quotemill.settings import Ewma, FeatureSettings, MovingAverage, RollingStd
from quotemill.sources.exports import (
    FolderScan,
    read_lines,
    log_rejected_files,
    require_folder,
    select_series_files,
)
from quotemill.sources.scratch import materialize
from quotemill.sources.stored_table import UNPARTITIONED, StoredTable, by_period
from quotemill.sources.watched_folder import watch_folder
from quotemill.streaming.ledger import ChangeLog
from quotemill.streaming.runner import start, start_with_batch_number
from quotemill.timeline import DAILY

LIVE_FEATURES = FeatureSettings(
    moving_averages=[MovingAverage(20)],
    ewmas=[Ewma(alpha=0.1)],
    rolling=[RollingStd(20)],
)


def watch_exports(
    spark: SparkSession, root: str, path: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally ingest and clean quotes as CSV exports and new series directories arrive under ``root``.

    Files are selected as in batch ingestion and must be moved in atomically. Each is read once and recorded in the
    table at ``{path}/finished``. Rejected files are also logged and recorded at ``{path}/rejected``.
    """
    source_dir = require_folder(spark, root)

    def process_batch(listing: DataFrame) -> None:
        session = listing.sparkSession
        join_keys = ["series", "file_name"]
        finished, rejects = (
            StoredTable(session, f"{path}/{name}", UNPARTITIONED)
            for name in ("finished", "rejected")
        )
        files = select_series_files(listing, source_dir)
        files = materialize(
            files.join(finished.read(), join_keys, "left_anti")
            if finished.exists()
            else files
        )
        scan = FolderScan(materialize(read_lines(files).drop("file_path")))
        merge_exports(StoredTable(session, path), scan.lines)
        if log_rejected_files(scan.rejected):
            rejects.merge(scan.rejected, lambda df: df.distinct())
        finished.merge(files.select(join_keys), lambda df: df)

    return start(watch_folder(spark, source_dir.url), process_batch, path, interval)


def upsert_deliveries(
    updates: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest delivery for each series and day, counting distinct deliveries in version_count."""
    value_cols = ("update_id", "received_at", *FIELDS)

    def merge_versions(df: DataFrame) -> DataFrame:
        return keep_last(
            df,
            DAILY.columns,
            DELIVERY_ORDER,
            totals={"version_count": "sum(version_count)"},
        )

    def process_batch(batch: DataFrame) -> None:
        change_log = ChangeLog(
            batch.sparkSession, f"{path}/ledger", "update_id", by_period("quarter")
        )
        change_log.record(batch)
        table = StoredTable(batch.sparkSession, path)
        new_rows = change_log.recorded_since(table.mark).selectExpr(
            *DAILY.columns, *value_cols, "1L AS version_count"
        )
        table.merge(new_rows, merge_versions, mark=change_log.version)

    return start(
        updates.filter("quote_date IS NOT NULL"), process_batch, path, interval
    )


def maintain_price_features(
    updates: DataFrame,
    path: str,
    settings: FeatureSettings = LIVE_FEATURES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain price features on each series' own calendar, recomputing them for late or revised quotes."""
    settings.require_no_look_ahead()

    def process_batch(batch: DataFrame) -> None:
        prices = StoredTable(batch.sparkSession, f"{path}/prices")
        table = series_table(batch.sparkSession, path)
        prices.merge(batch, latest_versions)
        affected_prices = prices.read(prices.partitions_of(batch)).drop(*DELIVERY_ORDER)
        replace_tails(table, first_stale_days(table, batch), affected_prices, settings)

    price_updates = updates.filter("quote_date IS NOT NULL").select(
        *DAILY.columns, "price", *DELIVERY_ORDER
    )
    return start(price_updates, process_batch, path, interval)


def to_panel_rows(deliveries: DataFrame) -> DataFrame:
    """Project deliveries to unfilled ``maintain_filled_panel`` rows. The highest ``winner`` takes precedence."""
    sort_key = f"struct(issued_at, delivery_id, ~batch_no AS earliness, batch_no, {', '.join(FIELDS)}) AS winner"
    return deliveries.selectExpr(
        *DAILY.columns,
        sort_key,
        "1L AS rows_read",
        *(f"double(NULL) AS {f}" for f in FIELDS),
    )


def maintain_filled_panel(
    deliveries: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a forward-filled panel on each series' own calendar, recomputing filled days when backfills arrive.

    Each day is deduplicated by latest issued_at, then highest delivery_id, then lowest batch_no. The selected version
    is stored in ``winner`` alongside the filled fields. ``rows_read`` counts each of the day's input rows exactly once.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        table = series_table(batch.sparkSession, path)
        if table.mark >= batch_number:
            return
        cutoffs = first_stale_days(table, batch)
        agg_exprs = {"winner": "max(winner)", "rows_read": "sum(rows_read)"}
        rows = assign(to_panel_rows(batch), {"is_kept": "false"})
        if table.exists():
            # Include the last unchanged day to seed the forward fill.
            stored = assign(
                read_tails(table, cutoffs, 1), {"is_kept": "quote_date < stale_from"}
            ).drop("stale_from")
            rows = rows.unionByName(
                assign(
                    stored, {field: f"if(is_kept, {field}, NULL)" for field in FIELDS}
                )
            )
        daily_df = aggregate(
            rows,
            DAILY.columns,
            agg_exprs | {name: f"max({name})" for name in (*FIELDS, "is_kept")},
        )
        daily_df = assign(
            daily_df, {field: f"coalesce({field}, winner.{field})" for field in FIELDS}
        )
        filled = (
            fill_gaps(close_calendar_gaps(daily_df), "ffill", FIELDS)
            .filter("is_kept IS NOT TRUE")
            .drop("is_kept")
        )
        write_tails(table, cutoffs, filled.fillna(0, "rows_read"), mark=batch_number)

    return start_with_batch_number(
        deliveries.filter("quote_date IS NOT NULL"), process_batch, path, interval
    )
