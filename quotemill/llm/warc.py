"""A Spark data source for WARC files, named ``warc``.

The reader packs files, and splits of large ones, into partitions by size. Filters on ``file`` prune those. Filters
on header columns are pushed down and evaluated against a record's header, so the blocks of non-matching records are
never decoded. No blocks are decoded if no column needs them.

Prefer ``read_warc`` to ``format("warc")``. Spark 4.1 reuses the filters last pushed into a loaded Python source for
all queries on it, so pushdown is opt-in for a directly loaded table, which is then safe for only one query.
"""

import io
import json
import operator
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, pairwise, starmap

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as sources
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.functions.sql import aggregate, quote, quote_all
from quotemill.llm.batches import BATCH_BYTES, balanced_ranges
from quotemill.llm.warc_format import (
    RecordReader,
    serialize_header,
    serialize_record,
    split_http,
)
from quotemill.session import full_parallelism
from quotemill.sources.files import Location, resolve_file_system

# Maps columns to header fields. Unknown columns are also read as header fields: warc_ip_address is WARC-IP-Address.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
BLOCK_COLUMNS = {
    "http_status": "INT",
    "http_headers": "MAP<STRING, STRING>",
    "payload": "BINARY",
}
LOCATION_COLUMNS = {"file": "STRING", "record_offset": "BIGINT"}
COLUMNS = (
    LOCATION_COLUMNS
    | dict.fromkeys(HEADER_FIELDS, "STRING")
    | {"content_length": "BIGINT"}
    | BLOCK_COLUMNS
)

PARTITION_BYTES = 128 << 20

# A column with this prefix is a copy that is excluded from filter pushdown.
_COPY_PREFIX = "copy_of_"

_OPEN_COST_BYTES = 64 << 10
_BATCH_RECORDS = 4096
_FILTER_OPERATORS = {
    sources.EqualTo: operator.eq,
    sources.GreaterThan: operator.gt,
    sources.GreaterThanOrEqual: operator.ge,
    sources.LessThan: operator.lt,
    sources.LessThanOrEqual: operator.le,
    sources.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    sources.StringStartsWith: str.startswith,
    sources.StringEndsWith: str.endswith,
    sources.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = COLUMNS,
    where: str = "true",
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read the records matching ``where`` from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    List only the ``columns`` you need, since Spark does not prune columns for Python sources. A missing header
    field is null. ``payload`` is the raw body for an HTTP message, and otherwise the whole block. A directory
    without archives yields no rows, and a corrupt file fails the read with an error that names it.

    Only ``where`` is pushed down. The result's columns are copies, so it is safe to reuse across queries.

    A file large enough for several tasks is split between them. A payload may look like a record, so split offsets
    are never guessed: a preliminary job finds them from the headers alone. Only a file that was gzipped as a whole,
    rather than per record, is not splittable; its ``record_offset`` is null after the first record.
    """
    register(spark)
    url = Location(spark, path).url
    parallelism = full_parallelism(spark)
    copy_columns = {_COPY_PREFIX + name: name for name in columns}
    known_columns = dict.fromkeys([*COLUMNS, *copy_columns.values()])
    filter_columns = [
        name
        for name in known_columns
        if re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", where)
    ]

    def load(
        names: Iterable[str], condition: str, split_offsets: dict[str, list[int]]
    ) -> DataFrame:
        fields = (
            f"{quote(name)} {COLUMNS.get(name.removeprefix(_COPY_PREFIX), 'STRING')}"
            for name in dict.fromkeys(names)
        )
        reader = spark.read.format("warc").schema(", ".join(fields))
        options = {
            "maxPartitionBytes": partition_bytes,
            "minPartitions": parallelism,
            "cuts": json.dumps(split_offsets),
        }
        return reader.load(url, pushFilters=True, **options).where(condition)

    split_offsets = {}
    if BLOCK_COLUMNS.keys() & {*copy_columns.values(), *filter_columns}:
        names, condition = (
            ([], "true")
            if BLOCK_COLUMNS.keys() & filter_columns
            else (filter_columns, where)
        )
        sizes = _archive_sizes(url)
        split_bytes = max(partition_bytes, sum(sizes.values()) // parallelism)
        if large_files := [
            file for file, size in sizes.items() if size > 2 * split_bytes
        ]:
            split_offsets = _find_split_offsets(
                load([*LOCATION_COLUMNS, *names], condition, {}),
                large_files,
                split_bytes,
            )
    return (
        load([*copy_columns, *filter_columns], where, split_offsets)
        .select(quote_all(copy_columns))
        .toDF(*copy_columns.values())
    )


def write_warc(
    records: DataFrame, path: str, level: int = 1, file_bytes: int = PARTITION_BYTES
) -> None:
    """Append files of about ``file_bytes`` to a directory, gzipped per record at ``level``, or uncompressed at level 0.

    ``records`` may have any of the reader's columns; others are ignored. A null type defaults to ``resource``, a null
    id or date is generated, and a null payload is empty. With an ``http_status`` the block is an HTTP response. Files
    become visible only once every task has succeeded, and task retries do not duplicate records.
    """
    register(records.sparkSession)
    types = {name: COLUMNS[name] for name in (*HEADER_FIELDS, *BLOCK_COLUMNS)}
    casts = (
        f"CAST({name if name in records.columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in types.items()
    )
    writer = (
        records.selectExpr(*casts)
        .write.format("warc")
        .options(level=level, fileBytes=file_bytes)
    )
    writer.mode("append").save(Location(records.sparkSession, path).url)


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` in a session and enable filter pushdown."""
    # Spark looks Python sources up in the calling thread's active session, which a new thread does not have.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcSource)


class WarcSource(sources.DataSource):
    """The ``warc`` data source. Write options are ``level`` and ``fileBytes``.

    Read options are ``pushFilters``, ``maxPartitionBytes``, ``minPartitions``, and ``cuts``: a JSON object mapping a
    ``file`` to the ascending values of ``record_offset`` at which it is split.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self._url(),
            to_arrow_schema(schema),
            partition_bytes=int(self.options.get("maxPartitionBytes", PARTITION_BYTES)),
            min_partitions=int(self.options.get("minPartitions", 1)),
            cuts=json.loads(self.options.get("cuts", "{}")),
            takes_filters=self.options.get("pushFilters", "false").lower() == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to; write to a new folder")
        level = int(self.options.get("level", 1))
        file_bytes = int(self.options.get("fileBytes", PARTITION_BYTES))
        return WarcWriter(self._url(), level, file_bytes)

    def _url(self) -> str:
        path = self.options["path"]
        return f"file:{path}" if path.startswith("/") else path


@dataclass
class WarcReader(sources.DataSourceReader):
    url: str
    schema: pa.Schema
    partition_bytes: int
    min_partitions: int
    cuts: dict[str, list[int]]
    takes_filters: bool
    pushed: Sequence[sources.Filter] = ()

    def pushFilters(self, filters: list[sources.Filter]) -> Iterable[sources.Filter]:
        if not self.takes_filters:
            return filters
        self.pushed = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[sources.InputPartition]:
        file_filters = [
            predicate
            for predicate in self.pushed
            if _unwrap_negations(predicate).attribute == ("file",)
        ]
        splits = [
            (path, start, stop)
            for path, size in _archive_sizes(self.url).items()
            if all(
                _evaluate_filter(predicate, {"file": path})
                for predicate in file_filters
            )
            for start, stop in pairwise([0, *self.cuts.get(path, []), size])
        ]
        sizes = [stop - start + _OPEN_COST_BYTES for _, start, stop in splits]
        ranges = balanced_ranges(
            sizes, min(self.partition_bytes, sum(sizes) // self.min_partitions + 1)
        )
        return [sources.InputPartition(splits[first:last]) for first, last in ranges]

    def read(
        self, partition: sources.InputPartition | None
    ) -> Iterator[pa.RecordBatch]:
        rows, payload_bytes = [], 0
        for row in chain.from_iterable(
            starmap(self._rows, partition.value if partition else [])
        ):
            rows.append(row)
            payload_bytes += len(row.get("payload", b""))
            if payload_bytes >= BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                yield self._batch(rows)
                rows, payload_bytes = [], 0
        if rows:
            yield self._batch(rows)

    @property
    def _columns(self) -> list[str]:
        return [name.removeprefix(_COPY_PREFIX) for name in self.schema.names]

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        return pa.record_batch(
            [[row[name] for row in rows] for name in self._columns], schema=self.schema
        )

    def _rows(self, path: str, start: int, stop: int) -> Iterator[dict]:
        header_names = {
            name: HEADER_FIELDS.get(name, name.replace("_", "-")).lower()
            for name in self._columns
        }
        needs_block = [
            header_names.pop(name) for name in BLOCK_COLUMNS if name in header_names
        ]
        try:
            with io.BufferedReader(
                resolve_file_system(self.url)[0].open_input_file(path), 1 << 16
            ) as file:
                for fields in (reader := RecordReader(file, start, stop)):
                    row = {
                        name: fields.get(field) for name, field in header_names.items()
                    }
                    row.update(
                        file=path,
                        record_offset=reader.offset,
                        content_length=int(fields["content-length"]),
                    )
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.pushed
                    ):
                        yield (
                            row | _decode_block(fields, reader.block())
                            if needs_block
                            else row
                        )
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{path}: {error}") from error


@dataclass
class _StagedFiles(sources.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(sources.DataSourceArrowWriter):
    url: str
    level: int
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        file_system, output_dir = resolve_file_system(self.url)
        file_system.create_dir(output_dir)
        rows = (
            row
            for batch in iterator
            for start in range(0, len(batch), 256)
            for row in batch[start:][:256].to_pylist()
        )
        now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        records = (_encode_record(row, now, self.level) for row in rows)
        staged = _StagedFiles([])
        for first_record in records:
            staged.paths.append(
                f"{output_dir}/{uuid.uuid4().hex}.warc{'.gz' if self.level else ''}.draft"
            )
            with file_system.open_output_stream(
                staged.paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return staged

    def commit(self, messages: list[_StagedFiles]) -> None:
        """Publish the staged files of each task's committed attempt. Readers ignore those of other attempts."""
        file_system, output_dir = resolve_file_system(self.url)
        file_system.create_dir(output_dir)
        for staged_path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            file_system.move(staged_path, staged_path.removesuffix(".draft"))


def _archive_sizes(url: str) -> dict[str, int]:
    """Return the size of a file, or of each archive under a directory, keyed and sorted by path."""
    file_system, root = resolve_file_system(url)
    files = [file_system.get_file_info(root)]
    if not files[0].is_file:
        entries = file_system.get_file_info(arrow_fs.FileSelector(root, recursive=True))
        files = [
            entry
            for entry in entries
            if entry.is_file and re.search(r"(?i)\.warc(\.gz)?$", entry.path)
        ]
    return dict(sorted((entry.path, entry.size) for entry in files))


def _find_split_offsets(
    headers: DataFrame, files: list[str], split_bytes: int
) -> dict[str, list[int]]:
    """Find the first record offset in every ``split_bytes`` of each file. Only one offset per read task is collected."""
    offsets = headers.where(headers["file"].isin(files)).where(
        f"record_offset >= {split_bytes}"
    )
    offsets = offsets.selectExpr(
        *LOCATION_COLUMNS, f"record_offset div {split_bytes} AS piece"
    )
    split_offsets = aggregate(offsets, ["file", "piece"], {"cut": "min(record_offset)"})
    return dict(
        aggregate(
            split_offsets, ["file"], {"cuts": "sort_array(collect_list(cut))"}
        ).collect()
    )


def _unwrap_negations(predicate: sources.Filter) -> sources.Filter:
    """Return the filter inside any ``Not`` wrappers."""
    return (
        _unwrap_negations(predicate.child)
        if isinstance(predicate, sources.Not)
        else predicate
    )


def _is_header_filter(predicate: sources.Filter) -> bool:
    leaf = _unwrap_negations(predicate)
    supported_types = (*_FILTER_OPERATORS, sources.IsNull, sources.IsNotNull)
    column = leaf.attribute[0]
    return (
        type(leaf) in supported_types
        and column not in BLOCK_COLUMNS
        and not column.startswith(_COPY_PREFIX)
    )


def _evaluate_filter(predicate: sources.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null is neither true nor false."""
    if isinstance(predicate, sources.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if type(predicate) not in _FILTER_OPERATORS:
        return (value is None) == isinstance(predicate, sources.IsNull)
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )


def _decode_block(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return dict(
        zip(
            BLOCK_COLUMNS,
            split_http(block) if is_http else (None, None, block),
            strict=True,
        )
    )


def _encode_record(row: dict, now: str, level: int) -> bytes:
    block = row.get("payload") or b""
    defaults = {
        "record_type": "resource",
        "date": now,
        "content_type": "application/octet-stream",
    }
    if not row.get("record_id"):
        defaults["record_id"] = f"<{uuid.uuid4().urn}>"
    if row.get("http_status") is not None:
        block = (
            serialize_header(
                f"HTTP/1.1 {row['http_status']} ", dict(row.get("http_headers") or [])
            )
            + block
        )
        defaults["content_type"] = "application/http; msgtype=response"
    fields = {
        field: row.get(name) or defaults.get(name)
        for name, field in HEADER_FIELDS.items()
    }
    return serialize_record(fields, block, level)
