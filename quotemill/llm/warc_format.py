"""WARC record format (ISO 28500): serialize records, and read headers without loading content blocks."""

import io
import math
import re
import struct
import zlib
from collections.abc import Iterator, Mapping

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HEADER = re.compile(rb"\r?\n\r?\n")
_END_OF_RECORD = b"\r\n\r\n"

# A gzip header whose extra field "sl" (skip lengths) is followed by the member's compressed and uncompressed sizes.
_SIZED_MEMBER_PREFIX = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_SIZED_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + 8

_HEADER_READ_BYTES = 512
_BLOCK_READ_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20


def serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting null fields and percent-encoding control characters."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    escaped = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return "\r\n".join(escaped).encode() + _END_OF_RECORD


def parse_header(content: bytes) -> tuple[str, dict[str, str]]:
    """Parse a header into its first line and its fields, keyed by lowercase name. Supports folded lines."""
    first_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", content.decode(errors="replace").strip()
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return first_line.strip(), {
        name.strip().lower(): value.strip(" \t\r") for name, _, value in fields
    }


def split_http(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Split an HTTP message into status code, header fields and body. The status is None for requests."""
    header, *body = _END_OF_HEADER.split(block, maxsplit=1)
    first_line, fields = parse_header(header)
    status_match = re.match(r"HTTP/\S+ +([0-9]{3})", first_line)
    return status_match and int(status_match[1]), fields, b"".join(body)


def serialize_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record. Unless ``level`` is 0, wrap it in a gzip member that stores its size for skipping."""
    record = (
        serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _END_OF_RECORD
    )
    if not level:
        return record
    compressed = zlib.compress(record, level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _SIZED_MEMBER_PREFIX
        + struct.pack("<II", _SIZED_HEADER_BYTES + len(compressed), len(record))
        + compressed
    )


class RecordReader:
    """Iterate over the record headers of a plain or gzipped file; call ``block`` to read the current content.

    Unread blocks are skipped with a seek. In gzip members that do not store their size, they must instead be
    decompressed and discarded in bounded chunks. A malformed or truncated file raises ``ValueError``.

    ``offset`` is the byte offset of the current record, or None if it begins inside a gzip member. These
    offsets can be used as another reader's ``start`` (inclusive) and ``stop`` (exclusive).
    """

    def __init__(
        self, file: io.BufferedReader, start: int = 0, stop: float = math.inf
    ) -> None:
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self._stop = stop
        file.seek(0)
        self._is_gzip = file.peek(2).startswith(_GZIP_MAGIC)
        self.offset: int | None = file.seek(start)
        self._buffer, self._unread = bytearray(), 0
        self._inflater = None
        self._member_end = 0
        self._member_left = -1

    def __iter__(self) -> Iterator[dict[str, str]]:
        while (header := self._next_header()) and (
            self.offset is None or self.offset < self._stop
        ):
            version, fields = parse_header(header)
            if (
                not version.startswith("WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError(f"no WARC record before byte {self._file.tell()}")
            self._unread = int(fields["content-length"])
            yield fields
            self._skip_block()

    def block(self) -> bytes:
        while len(self._buffer) < self._unread:
            self._need(
                min(
                    self._unread - len(self._buffer) + len(_END_OF_RECORD),
                    _BLOCK_READ_BYTES,
                )
            )
        block = bytes(self._buffer[: self._unread])
        self._skip_block()
        return block

    def _next_header(self) -> bytes:
        self.offset = None
        while True:
            self._buffer = self._buffer.lstrip(b"\r\n")
            if not self._is_gzip or not self._buffer and self._inflater is None:
                self.offset = self._file.tell() - len(self._buffer)
            if terminator := _END_OF_HEADER.search(self._buffer):
                header, self._buffer = (
                    bytes(self._buffer[: terminator.start()]),
                    self._buffer[terminator.end() :],
                )
                return header
            if len(self._buffer) > _MAX_HEADER_BYTES:
                raise ValueError("a WARC header does not end")
            if self.offset == self._size:
                return b""
            self._need(max(_HEADER_READ_BYTES, len(self._buffer)))

    def _skip_block(self) -> None:
        while (remaining := self._unread - len(self._buffer)) > 0:
            self._buffer.clear()
            self._unread = 0
            if not self._is_gzip:
                self._seek(self._file.tell() + remaining)
            elif self._inflater and self._member_left == remaining + len(
                _END_OF_RECORD
            ):
                self._seek(self._member_end)
                self._inflater = None
            else:
                self._unread = remaining
                self._need(min(remaining, _BLOCK_READ_BYTES))
        del self._buffer[: self._unread]
        self._unread = 0

    def _seek(self, offset: int) -> None:
        if offset > self._size:
            raise ValueError("the file ends inside a record")
        self._file.seek(offset)

    def _need(self, size: int) -> None:
        """Read the next chunk into the buffer, decompressing at most ``size`` bytes for gzip input."""
        start = self._file.tell()
        chunk = self._file.read(max(size, _HEADER_READ_BYTES))
        if not chunk:
            raise ValueError("the file ends inside a record")
        if self._is_gzip:
            if self._inflater is None:
                compressed_size, self._member_left = _parse_member_sizes(chunk)
                self._inflater, self._member_end = (
                    zlib.decompressobj(wbits=31),
                    start + compressed_size,
                )
            inflater = self._inflater
            chunk = inflater.decompress(chunk, size)
            self._member_left -= len(chunk)
            self._file.seek(
                -len(
                    inflater.unused_data if inflater.eof else inflater.unconsumed_tail
                ),
                io.SEEK_CUR,
            )
            self._inflater = None if inflater.eof else inflater
        self._buffer += chunk


def _parse_member_sizes(member: bytes) -> tuple[int, int]:
    """Return the compressed and uncompressed sizes from a gzip member's header, or (-1, -1) if absent."""
    has_size_field = (
        member[3:4] == _SIZED_MEMBER_PREFIX[3:4]
        and member[10:16] == _SIZED_MEMBER_PREFIX[10:]
    )
    if not has_size_field or len(member) < _SIZED_HEADER_BYTES:
        return -1, -1
    return struct.unpack_from("<II", member, len(_SIZED_MEMBER_PREFIX))
