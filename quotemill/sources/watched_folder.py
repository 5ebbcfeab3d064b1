"""A streaming source that lists all CSV files under a directory, including the empty and hidden ones Spark skips."""

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from quotemill.sources.text_files import LISTING_SCHEMA, csv_files_at, list_entries

# Subdirectories are hashed into this many buckets. The stream offset holds a digest of each bucket's file paths.
NUM_BUCKETS = 64


def watch_folder(spark: SparkSession, url: str) -> DataFrame:
    """Return a stream of file_path and size.

    Each micro-batch lists every file in the buckets that changed, so consumers must skip already processed files.
    """
    spark.dataSource.register(_WatchedFolderDataSource)
    return (
        spark.readStream.format(_WatchedFolderDataSource.name())
        .option("url", url)
        .load()
    )


class _WatchedFolderDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "watched_csv_folder"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema) -> "_Watcher":
        return _Watcher(self.options["url"])


class _Watcher(DataSourceStreamReader):
    def __init__(self, url: str) -> None:
        self._url = url

    def initialOffset(self) -> dict:
        return {"prints": ["unseen"] * NUM_BUCKETS}

    def latestOffset(self) -> dict:
        hashers = [blake2b(digest_size=8) for _ in range(NUM_BUCKETS)]
        for entry in sorted(list_entries(self._url).to_pylist()):
            for path in sorted(csv_files_at(entry)["file_path"].to_pylist()):
                hashers[_hash_bucket(entry)].update(path.encode())
        return {"prints": [hasher.hexdigest() for hasher in hashers]}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        bucket_changed = [
            old != new for old, new in zip(start["prints"], end["prints"], strict=True)
        ]
        entries = [
            entry
            for entry in list_entries(self._url).to_pylist()
            if bucket_changed[_hash_bucket(entry)]
        ]
        num_partitions = len(entries) // 100 + 1
        return [
            InputPartition(entries[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return map(csv_files_at, partition.value)


def _hash_bucket(entry: str) -> int:
    return zlib.crc32(entry.encode()) % NUM_BUCKETS
