"""Parse and encode WARC records (ISO 28500), either uncompressed or with one gzip member per record."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import BinaryIO

# Limit the size of a header section so that a non-WARC file cannot exhaust memory.
MAX_HEADER_BYTES = 1 << 24

# Header prefix of a gzip member (RFC 1952) whose extra field "ML" stores the member length in the next eight bytes.
# This lets a reader skip a record without decompressing it. Other gzip readers ignore the field.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00ML\x08\x00"
_MEMBER_LENGTH = struct.Struct("<Q")
_MEMBER_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + _MEMBER_LENGTH.size


class Record:
    """A record with parsed headers and a lazily read content block. Read the block before advancing to the next one."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        self.headers = headers
        self.unread = int(headers.get("content-length", -1))
        if self.unread < 0:
            raise ValueError("A record has no valid Content-Length")
        self._stream = stream

    @cached_property
    def http(self) -> tuple[int | None, dict[str, str] | None]:
        """The status and headers of the HTTP message in the content block, if any."""
        if not self.unread or not self.headers.get("content-type", "").startswith(
            "application/http"
        ):
            return None, None
        status_match = re.match(rb"HTTP/\S+ (\d{3})\b", self.readline(MAX_HEADER_BYTES))
        return status_match and int(status_match[1]), _read_fields(self)

    @cached_property
    def payload(self) -> bytes:
        """The raw bytes of the content block after any HTTP headers."""
        _ = self.http
        content = self._stream.read(self.unread)
        if len(content) < self.unread:
            raise ValueError("A record is cut off")
        self.unread = 0
        return content

    def readline(self, limit: int) -> bytes:
        """Read the next line of the content block."""
        line = self._stream.readline(min(limit, self.unread))
        self.unread -= len(line)
        return line


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a buffered, seekable file. Header names are lowercased."""
    offset = 0
    while (member_header := file.read(_MEMBER_HEADER_BYTES)).startswith(
        _GZIP_HEADER_PREFIX
    ):
        (length,) = _MEMBER_LENGTH.unpack_from(member_header, len(_GZIP_HEADER_PREFIX))
        file.seek(offset)
        member = io.BufferedReader(_GzipMember(file, length), buffer_size=512)
        yield (record := _read_record(member))
        # Reading to the end of a member verifies its checksum.
        if not record.unread and member.read(8) != b"\r\n\r\n":
            raise ValueError("A record is longer than its Content-Length")
        offset += length
        file.seek(offset - 1)
        if not file.read(1):
            raise ValueError("A record is cut off")
    file.seek(offset)
    stream = (
        gzip.GzipFile(fileobj=file)
        if member_header.startswith(_GZIP_HEADER_PREFIX[:2])
        else file
    )
    while record := _read_record(stream):
        yield record
        stream.seek(record.unread, io.SEEK_CUR)
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise ValueError("A record is cut off, or longer than its Content-Length")


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record. Control characters in headers are percent-encoded to prevent header injection."""
    fields = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    lines = [
        re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", field)
        for field in fields
    ]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    if not compress:
        return record
    body = zlib.compress(record, 4, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record) % (1 << 32)
    )
    return (
        _GZIP_HEADER_PREFIX
        + _MEMBER_LENGTH.pack(_MEMBER_HEADER_BYTES + len(body))
        + body
    )


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, length: int):
        self._file, self._unread = file, length
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            if not (compressed := self._inflater.unconsumed_tail):
                compressed = self._file.read(min(self._unread, len(buffer)))
                self._unread -= len(compressed)
            if content := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(content)] = content
                return len(content)
            if not compressed:
                raise ValueError("A record is cut off")
        return 0


def _read_record(stream: BinaryIO) -> Record | None:
    while (version := stream.readline(16)).isspace():
        pass
    if version and not version.startswith(b"WARC/"):
        raise ValueError(f"Expected a record, found {version!r}")
    return Record(_read_fields(stream), stream) if version else None


def _read_fields(stream: BinaryIO | Record) -> dict[str, str]:
    """Parse header fields up to an empty line, unfolding continuation lines and joining repeated fields with commas."""
    fields = {}
    name = ""
    remaining_bytes = MAX_HEADER_BYTES
    while line := stream.readline(remaining_bytes).rstrip(b"\r\n"):
        if (remaining_bytes := remaining_bytes - len(line)) <= 0:
            raise ValueError("A record's headers do not end")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = (part.strip() for part in text.partition(":"))
            name = name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
