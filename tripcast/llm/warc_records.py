"""Parse and serialize WARC records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD_LINE = re.compile(r"(?:([\w.!#$%&'*+^`|~-]+):|[ \t])(.*)\r\n")
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_INPUT_BYTES = 2**12
_BLOCK_BYTES = 2**20


class WarcRecord(NamedTuple):
    """A record's header fields (keyed by lowercase name), content block and exclusive end offset."""

    fields: dict[str, str]
    block: bytes
    end: int

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting ``None`` fields. Field values must not contain line breaks."""
    headers = {**fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"".join([_VERSION_LINES[-1], lines.encode(), b"\r\n", block, BLANK_LINE])
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FORMAT)
    )


def parse_record(
    stream: BinaryIO, offset: int, file_size: int, include_block: bool
) -> WarcRecord | None:
    """Parse the record at ``offset``, or return ``None`` if it is malformed or incomplete."""
    stream.seek(offset)
    is_gzip = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    stream.seek(offset)
    source = io.BufferedReader(_GzipMemberReader(stream)) if is_gzip else stream
    try:
        fields = _parse_header(source)
        length = int(fields["content-length"])
        if length < 0 or (not is_gzip and stream.tell() + length > file_size):
            return None
        block = _read_block(source, length, include_block)
        is_complete = source.read(len(BLANK_LINE)) == BLANK_LINE and not (
            is_gzip and source.read(1)
        )
    except (EOFError, KeyError, ValueError, zlib.error):
        return None
    return WarcRecord(fields, block, stream.tell()) if is_complete else None


class _GzipMemberReader(io.RawIOBase):
    """Decompress the gzip member at the current position, leaving the stream just after it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _INPUT_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._stream.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise EOFError("the file ends inside a gzip member")
        buffer[: len(data)] = data
        return len(data)


def _parse_header(source: BinaryIO) -> dict[str, str]:
    if source.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise ValueError("no version line")
    fields, name = {}, None
    while (line := source.readline()) != b"\r\n":
        match = _FIELD_LINE.fullmatch(line.decode(errors="replace"))
        if not match:
            raise ValueError("not a header field")
        if match[1]:
            name = match[1].lower()
            fields[name] = match[2].strip()
        else:
            fields[name] += " " + match[2].strip()
    return fields


def _read_block(source: BinaryIO, length: int, include_block: bool) -> bytes:
    """Read or skip a block in bounded chunks, because a spurious header can declare any length."""
    if source.seekable() and not include_block:
        source.seek(length, io.SEEK_CUR)
        return b""
    chunks = []
    while length and (chunk := source.read(min(length, _BLOCK_BYTES))):
        length -= len(chunk)
        if include_block:
            chunks.append(chunk)
    return b"".join(chunks)
