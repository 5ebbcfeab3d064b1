"""Streaming jobs for the live feed. Each writes its output to a ``StoredTable`` at ``path``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions import ieee
from quotemill.functions.sql import assign
from quotemill.operators import feed
from quotemill.operators.cleaning import keep_last
from quotemill.operators.joins import join_with_salting
from quotemill.settings import DEFAULT_EWMAS, Ewma
from quotemill.sources.scratch import materialize
from quotemill.sources.stored_table import UNPARTITIONED, StoredTable, by_period
from quotemill.streaming.ledger import ChangeLog
from quotemill.streaming.runner import start
from quotemill.timeline import DAILY


def _append_to_change_log(batch: DataFrame, path: str) -> ChangeLog:
    change_log = ChangeLog(
        batch.sparkSession, f"{path}/ledger", "quote_id", by_period("day", "quoted_at")
    )
    change_log.record(batch)
    return change_log


def maintain_daily_bars(
    quotes: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one bar per series and day: open, high, low, last price, volume and quote_count."""

    def process_batch(batch: DataFrame) -> None:
        bars = StoredTable(batch.sparkSession, path, by_period("day"))
        change_log = _append_to_change_log(batch, path)
        bars.merge(
            feed.to_daily_bars(change_log.recorded_since(bars.mark)),
            feed.combine_bars,
            mark=change_log.version,
        )

    return start(quotes.drop("received_at"), process_batch, path, interval)


def maintain_scaler_statistics(
    quotes: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the count, mean, standard deviation and range of each series' prices and volumes."""

    def process_batch(batch: DataFrame) -> None:
        table = StoredTable(batch.sparkSession, path, UNPARTITIONED)
        change_log = _append_to_change_log(batch, path)
        new_stats = feed.compute_field_statistics(change_log.recorded_since(table.mark))
        table.merge(new_stats, feed.combine_statistics, mark=change_log.version)

    return start(quotes.drop("received_at"), process_batch, path, interval)


def maintain_silences(
    quotes: DataFrame, path: str, minutes: int = 30, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of intraday feed gaps longer than ``minutes``. A late quote can split an existing gap."""

    def process_batch(batch: DataFrame) -> None:
        slots = StoredTable(batch.sparkSession, f"{path}/slots", by_period("day"))
        slots.merge(batch, feed.combine_slots)
        affected_partitions = slots.partitions_of(batch)
        table = StoredTable(batch.sparkSession, path, by_period("day", "silent_from"))
        table.write(
            feed.find_feed_gaps(slots.read(affected_partitions), minutes),
            replacing=affected_partitions,
        )

    return start(feed.assign_time_slots(quotes, minutes), process_batch, path, interval)


def maintain_latest_ewmas(
    quotes: DataFrame,
    path: str,
    ewmas: Sequence[Ewma] = DEFAULT_EWMAS,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each series' latest finite price and its EWMAs after every micro-batch.

    A late quote changes the weight of every earlier quote, so partial sums are stored per day. Only days with
    new quotes are re-aggregated; earlier days' sums are decayed using the updated quote count.
    """
    if not all(ewma.adjust and ewma.min_samples == 1 for ewma in ewmas):
        raise ValueError(
            "live averages are weighted means of all quotes: keep adjust and min_samples as they are"
        )

    def process_batch(batch: DataFrame) -> None:
        change_log = _append_to_change_log(batch, path)
        date_exprs = {"quote_date": "date(quoted_at)"}
        affected_keys = assign(batch, date_exprs).select(*DAILY.columns).distinct()
        partition_quotes = assign(change_log.near(batch), date_exprs)
        affected_quotes = join_with_salting(
            partition_quotes, affected_keys, DAILY.columns, ["quote_id"], "left_semi"
        )

        # quote_count increases monotonically, so the version with the highest count is the latest.
        sums = StoredTable(batch.sparkSession, f"{path}/daily_sums", by_period("week"))
        updated_sums = materialize(feed.compute_daily_ewma_sums(affected_quotes, ewmas))
        sums.merge(
            updated_sums, lambda df: keep_last(df, DAILY.columns, ["quote_count"])
        )
        latest_ewmas = feed.compute_latest_ewmas(
            sums.read().join(updated_sums, "series", "left_semi"), ewmas
        )
        table = StoredTable(batch.sparkSession, path, UNPARTITIONED)
        table.merge(latest_ewmas, lambda df: keep_last(df, ["series"], ["quote_count"]))

    valid_quotes = quotes.filter(ieee.is_finite("price")).select(
        "quote_id", "series", "quoted_at", "price"
    )
    return start(valid_quotes, process_batch, path, interval)
