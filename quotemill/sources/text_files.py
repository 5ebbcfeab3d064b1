"""List and read text files on executors, driven by a DataFrame of paths.

Spark's built-in readers list a directory tree in one process, do not accept a DataFrame of paths, and silently
skip empty files and names starting with ``_`` or ``.``. However, an export named ``_old.csv`` still contains
quotes, and empty downloads must be reported.
"""

import io
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import assign
from quotemill.session import full_parallelism
from quotemill.sources.files import resolve_file_system
from quotemill.sources.scratch import materialize
from quotemill.timeline import PRECEDING_FRAME, Timeline

# Larger files are divided into splits of this size and read in parallel.
SPLIT_BYTES = 16 * 2**20

LISTING_SCHEMA = "file_path STRING, size BIGINT"


def list_csv_files(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Return the file_path and size of each ``.csv`` file at or under ``urls``, listing subdirectories in parallel."""

    def map_urls(func):
        return lambda batches: (
            func(url) for batch in batches for url in batch["url"].to_pylist()
        )

    urls_df = spark.createDataFrame(pa.table({"url": urls}))
    entries = urls_df.mapInArrow(
        map_urls(lambda url: pa.record_batch({"url": list_entries(url)})), "url STRING"
    )
    return entries.repartition(full_parallelism(spark), "url").mapInArrow(
        map_urls(csv_files_at), LISTING_SCHEMA
    )


def list_entries(url: str) -> pa.Array:
    """Return the URLs of a directory's direct children, or just ``url`` if it is a file."""
    file_system, path = resolve_file_system(url)
    if file_system.get_file_info(path).is_file:
        return pa.array([url])
    return pa.array(
        [
            f"{url}/{entry.base_name}"
            for entry in file_system.get_file_info(FileSelector(path))
        ],
        "string",
    )


def csv_files_at(url: str) -> pa.RecordBatch:
    """Recursively list the CSV files at one URL. This is the executor-side step of ``list_csv_files``."""
    file_system, path = resolve_file_system(url)
    entries = [file_system.get_file_info(path)]
    if entries[0].type == FileType.Directory:
        entries = file_system.get_file_info(
            FileSelector(path, allow_not_found=True, recursive=True)
        )
    files = [
        file for file in entries if file.is_file and file.path.lower().endswith(".csv")
    ]
    urls = [url + file.path.removeprefix(path) for file in files]
    sizes = [file.size for file in files]
    return pa.record_batch(
        {"file_path": pa.array(urls, "string"), "size": pa.array(sizes, "int64")}
    )


def with_file_sizes(files: DataFrame) -> DataFrame:
    """Add a ``size`` column in bytes, which is null if file_path is null or is not an existing file."""

    def get_file_size(url: str) -> int | None:
        file_system, path = resolve_file_system(url)
        entry = file_system.get_file_info(path)
        return entry.size if entry.is_file else None

    def append_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [
                url and get_file_size(url) for url in batch["file_path"].to_pylist()
            ]
            yield batch.append_column("size", pa.array(sizes, "int64"))

    return _repartition_evenly(files).mapInArrow(
        append_sizes, assign(files, {"size": "bigint(NULL)"}).schema
    )


def read_splits(files: DataFrame, split_size: int = SPLIT_BYTES) -> DataFrame:
    """Read files, given by file_path and size, into one row per line-aligned split. Other columns pass through.

    Each row has the zero-based split index ``piece``, the file's ``first_line``, the split's data lines as ``text``,
    and the number of preceding non-empty data lines as ``lines_before``. Only split metadata is shuffled, never text.
    """
    files = materialize(files)
    split_index_expr = (
        f"explode(sequence(0, greatest(size - 1, 0) DIV {split_size})) AS piece"
    )
    splits = _repartition_evenly(
        files.selectExpr("*", split_index_expr, "0L AS lines_before")
    )

    def count_split_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [_count_lines(row, split_size) for row in batch.to_pylist()]
            yield batch.drop_columns("lines_before").append_column(
                "lines_before", pa.array(counts, "int64")
            )

    def read_split_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bytes(batches, split_size):
            first_lines, texts = zip(
                *(_read_split(row, split_size) for row in batch.to_pylist()),
                strict=True,
            )
            yield batch.append_column(
                "first_line", pa.array(first_lines)
            ).append_column("text", pa.array(texts))

    if not files.filter(f"size > {split_size}").isEmpty():
        file_window = Timeline(tuple(files.columns), ("piece",)).over(PRECEDING_FRAME)
        counted = splits.mapInArrow(count_split_lines, splits.schema)
        splits = _repartition_evenly(
            assign(
                counted,
                {"lines_before": f"coalesce(sum(lines_before) {file_window}, 0)"},
            )
        )
    content_cols = ("first_line", "text")
    binary_df = splits.mapInArrow(
        read_split_text,
        assign(splits, dict.fromkeys(content_cols, "binary(NULL)")).schema,
    )
    return assign(binary_df, {name: f"string({name})" for name in content_cols}).drop(
        "size"
    )


def _repartition_evenly(df: DataFrame) -> DataFrame:
    return df.repartition(full_parallelism(df.sparkSession), *df.columns)


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], split_size: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches of splits to limit the bytes read per batch."""
    for batch in batches:
        start = total_bytes = 0
        for stop, size in enumerate(batch["size"].to_pylist(), 1):
            total_bytes += min(size, split_size)
            if total_bytes >= SPLIT_BYTES or stop == len(batch):
                yield batch[start:stop]
                start, total_bytes = stop, 0


def _read_split(row: dict, split_size: int) -> tuple[bytes, bytes]:
    """Return the file's first line and the lines that start in the byte range (split start, next split start]."""
    file_system, path = resolve_file_system(row["file_path"])
    with io.BufferedReader(file_system.open_input_file(path)) as file:
        first_line = file.readline()
        file.seek(row["piece"] * split_size)
        file.readline()
        remaining_bytes = (
            min((row["piece"] + 1) * split_size, row["size"]) - file.tell()
        )
        return first_line, (
            file.read(remaining_bytes) + file.readline()
            if remaining_bytes >= 0
            else b""
        )


def _count_lines(row: dict, split_size: int) -> int:
    """Count a split's non-empty lines. Return 0 for a file's last split, since no later line offset depends on it."""
    if (row["piece"] + 1) * split_size >= row["size"]:
        return 0
    return sum(
        line not in (b"", b"\r")
        for line in _read_split(row, split_size)[1].split(b"\n")
    )
