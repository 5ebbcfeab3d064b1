"""Restore a download folder from an archive table with one row per file."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.sources.files import Location, resolve_file_system, write_file_atomically


def write_archived_files(files: DataFrame, root: str) -> int:
    """Write each ``file_text`` to its ``file_path`` under ``root`` on the executors and return the file count."""
    target = Location(files.sparkSession, root)
    if target.names():
        raise ValueError(f"{root} is not empty")
    url = target.url

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = resolve_file_system(url)
        for batch in batches:
            for path, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
                if ".." in path.split("/"):
                    raise ValueError(f"{path!r} points outside the root folder")
                write_file_atomically(file_system, f"{folder}/{path}", text.as_buffer())
            yield pa.record_batch({"written": [batch.num_rows]})

    repartitioned = files.select("file_path", "file_text").repartition("file_path")
    counts = repartitioned.mapInArrow(write_files, "written BIGINT")
    return counts.selectExpr("coalesce(sum(written), 0)").first()[0]
