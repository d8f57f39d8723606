"""Serialization and parsing of WARC records (ISO 28500), either uncompressed or one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_FASTEST_COMPRESSION = 1
_STEP_BYTES = 4096

# Matches header fields and their continuation lines. The last line may be truncated.
_FIELD_LINES = re.compile(rb"(?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n)*+[^\n]*+")


def serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting ``fields`` whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a complete WARC record, optionally as a gzip member."""
    record = (
        serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return (
        zlib.compress(record, _FASTEST_COMPRESSION, _GZIP_FORMAT)
        if compress
        else record
    )


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional encoding in WARC archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class ArchiveSplit:
    """Reader for the records that start in a byte range of an archive. Bytes past the range are fetched on demand."""

    def __init__(
        self, stream: pa.NativeFile, start: int, length: int, compressed: bool
    ):
        self._stream = stream
        self._start = start
        self._compressed = compressed
        self._magic = _GZIP_MAGIC if compressed else _PLAIN_MAGIC
        self._size, self._held = stream.size(), b""
        self._held = self._read(start, length + len(self._magic) - 1)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each well-formed record. Some may be embedded in payloads."""
        find_end = (
            self._end_of_member if self._compressed else self._end_of_plain_record
        )
        for match in re.finditer(re.escape(self._magic), self._held):
            if successor := find_end(self._start + match.start()):
                yield self._start + match.start(), successor

    def record(self, offset: int, successor: int) -> tuple[dict[str, str], bytes]:
        """Read the header fields and content block of one of the ``candidates``."""
        raw_record = self._read(offset, successor - offset)
        fields, body = parse_message(
            zlib.decompress(raw_record, _GZIP_FORMAT)
            if self._compressed
            else raw_record
        )
        return fields, body[: -len(_BLANK_LINE)]

    def _end_of_plain_record(self, offset: int) -> int | None:
        prefix = self._read(offset, _STEP_BYTES)
        while _is_incomplete_header(prefix) and offset + len(prefix) < self._size:
            prefix = self._read(offset, 2 * len(prefix))
        length = _record_length(prefix)
        is_terminated = (
            length
            and self._read(offset + length - len(_BLANK_LINE), len(_BLANK_LINE))
            == _BLANK_LINE
        )
        return offset + length if is_terminated else None

    def _end_of_member(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        prefix = b""
        length = 0
        while not decompressor.eof and (raw_chunk := self._read(offset, _STEP_BYTES)):
            try:
                chunk = decompressor.decompress(raw_chunk)
            except zlib.error:
                return None
            if len(prefix) < _STEP_BYTES or _is_incomplete_header(prefix):
                prefix += chunk
            offset = offset + len(raw_chunk)
            length = length + len(chunk)
        return (
            offset - len(decompressor.unused_data)
            if decompressor.eof and _record_length(prefix) == length
            else None
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        buffer_pos = offset - self._start
        if length <= 0:
            return b""
        is_buffered = buffer_pos + length <= len(self._held)
        return (
            self._held[buffer_pos : buffer_pos + length]
            if is_buffered
            else self._stream.read_at(length, offset)
        )


def _is_incomplete_header(prefix: bytes) -> bool:
    version = _VERSION_LINE.match(prefix)
    return bool(
        version
        and _BLANK_LINE not in prefix
        and _FIELD_LINES.fullmatch(prefix, version.end())
    )


def _record_length(prefix: bytes) -> int | None:
    """Return the total record length implied by the header in ``prefix``, or None if there is no valid header."""
    header_end = prefix.find(_BLANK_LINE)
    if header_end < 0 or not _VERSION_LINE.match(prefix):
        return None
    length_match = re.search(
        rb"(?i)\r\ncontent-length:[ \t]*([0-9]{1,19})[ \t]*\r\n",
        prefix[: header_end + 2],
    )
    return length_match and header_end + int(length_match[1]) + 2 * len(_BLANK_LINE)
