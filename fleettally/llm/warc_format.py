"""Serialize and parse WARC 1.1 records, either uncompressed or one per gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

VERSION_LINE = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20

_PLAIN_MAGIC = b"WARC/1."
_HEAD_LINES = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[\w.-]+:|[ \t])[^\r\n]*\r\n)*+")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 12


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset do not form one complete record."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_head(first_line: bytes, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return b"\r\n".join([first_line, *lines]) + BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record from its header fields and content block."""
    header = format_head(VERSION_LINE, {**fields, "Content-Length": len(block)})
    record = header + block + BLANK_LINE
    return zlib.compress(record, level=1, wbits=_GZIP_WBITS) if compress else record


class ArchiveRange:
    """A buffered byte range of an archive. Records that extend past it are read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._held = file.read_at(end - start + _CHUNK_BYTES, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate record that starts in the range.

        Some may be false positives inside payloads; only following the record chain from the start
        of the file can rule them out.
        """
        magic = re.escape(_GZIP_MAGIC if self._compressed else _PLAIN_MAGIC)
        for match in re.finditer(magic, self._held):
            if (offset := self._start + match.start()) < self._end:
                try:
                    yield offset, self._successor(offset)
                except CorruptRecordError:
                    continue

    def record(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Return a record's header fields (keyed by lowercase name), content and end offset."""
        if not self._compressed:
            fields, start, end = self._plain_frame(offset)
            return fields, self._read(start, end - start), end + len(BLANK_LINE)
        decompressed, next_offset = self._inflate(offset, whole=True)
        fields, start, end = _parse_head(decompressed)
        if decompressed[end:] != BLANK_LINE:
            raise CorruptRecordError("a gzip member must hold exactly one record")
        return fields, decompressed[start:end], next_offset

    def _successor(self, offset: int) -> int:
        if self._compressed:
            return self._inflate(offset, whole=False)[1]
        return self._plain_frame(offset)[2] + len(BLANK_LINE)

    def _plain_frame(self, offset: int) -> tuple[dict[str, str], int, int]:
        header = self._read(offset, _CHUNK_BYTES)
        if (header_match := _HEAD_LINES.match(header)) and b"\r\n" not in header[
            header_match.end() :
        ]:
            header = self._read(offset, MAX_HEADER_BYTES)
        fields, start, end = _parse_head(header)
        if self._read(offset + end, len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptRecordError("the record does not end where its length says")
        return fields, offset + start, offset + end

    def _inflate(self, offset: int, whole: bool) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (chunk := self._read(offset, _CHUNK_BYTES)):
                raise CorruptRecordError("the gzip member is cut off")
            try:
                part = decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptRecordError(str(error)) from error
            offset += len(chunk) - len(decompressor.unused_data)
            if whole:
                parts.append(part)
        return b"".join(parts), offset

    def _read(self, offset: int, size: int) -> bytes:
        buffer_offset = offset - self._start
        size = min(size, self._size - offset)
        if size <= 0:
            return b""
        if buffer_offset + size <= len(self._held):
            return self._held[buffer_offset : buffer_offset + size]
        return self._file.read_at(size, offset)


def _parse_head(data: bytes) -> tuple[dict[str, str], int, int]:
    """Parse the leading record header, returning its fields and content start and end offsets."""
    header_match = _HEAD_LINES.match(data)
    if not header_match or not data.startswith(b"\r\n", header_match.end()):
        raise CorruptRecordError("no record header")
    lines = re.sub(r"\r\n[ \t]+", " ", header_match[0].decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines[1:-1])
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptRecordError("no valid Content-Length")
    start = header_match.end() + len(b"\r\n")
    return fields, start, start + int(fields["content-length"])
