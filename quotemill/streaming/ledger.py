"""Deduplicate a stream so each row is counted exactly once, even if it arrives late or is redelivered."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import assign, quote
from quotemill.sources.stored_table import StoredTable

# Compact a partition's small files after this many batches without an append.
QUIET_BATCHES = 100


class ChangeLog:
    """A deduplicated log of all rows seen so far, each tagged with the ``version`` that recorded it.

    A downstream aggregate table stores that version as its high-water mark and reads the next increment with
    ``recorded_since``. A replayed batch adds no rows, so nothing is double-counted.

    ``partition_by`` must map all duplicates of a row to the same partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, id_column: str, partition_by: str
    ) -> None:
        self._table = StoredTable(spark, path, partition_by)
        self._id_column = id_column

    @property
    def version(self) -> int:
        return self._table.version

    def record(self, batch: DataFrame) -> None:
        """Append the rows whose ID is not already in the log.

        The anti join reads only the ID column. IDs roughly follow arrival order, so Parquet min/max statistics
        skip most files, even within the partitions affected by the batch.
        """
        rows = assign(
            batch.dropDuplicates(["series", self._id_column]),
            {"recorded_in": f"{self.version + 1}L"},
        )
        if not self._table.exists():
            self._table.write(rows)
            return
        id_col = quote(self._id_column)
        min_id, max_id = batch.selectExpr(f"min({id_col})", f"max({id_col})").first()
        if min_id is not None:
            existing_rows = self.near(batch).filter(
                f"{id_col} BETWEEN {min_id} AND {max_id}"
            )
            to_compact = self._table.fragmented(QUIET_BATCHES)
            new_rows = rows.join(existing_rows, self._id_column, "left_anti")
            self._table.write(
                new_rows.unionByName(self._table.read(to_compact)), replacing=to_compact
            )

    def recorded_since(self, version: int) -> DataFrame:
        """Return the rows first recorded after ``version``."""
        return (
            self._table.read(since=version)
            .filter(f"recorded_in > {version}")
            .drop("recorded_in")
        )

    def near(self, batch: DataFrame) -> DataFrame:
        """Return all rows in the partitions affected by ``batch``."""
        return self._table.read(self._table.partitions_of(batch)).drop("recorded_in")
