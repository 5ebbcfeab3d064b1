"""Start streaming jobs with a ``foreachBatch`` sink.

No job sets a watermark, because late rows must never be dropped. State is therefore kept in stored tables
rather than executor memory, and each micro-batch reads only the partitions it affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.sources.stored_table import clean_up_below


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame], None],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. It must be idempotent, since an in-flight batch may be replayed.

    The checkpoint is stored under ``path``, so a restart skips processed files. Without a trigger ``interval``
    such as ``"1 minute"``, the query stops after processing all available data. Superseded table files are
    deleted a few batches later, so storage does not grow with the number of batches.
    """
    return start_with_batch_number(
        stream, lambda batch, _: handler(batch), path, interval
    )


def start_with_batch_number(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Like ``start``, but also pass ``handler`` the one-based batch number so it can detect replays."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id + 1)
        finally:
            batch.unpersist()
        clean_up_below(batch.sparkSession, path)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{path}/progress"
    )
    return writer.trigger(**trigger).start()
