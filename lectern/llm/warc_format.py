"""Encode and parse WARC records (ISO 28500): header fields, a blank line and a content block."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 26

# Gzip header with an "sl" (skip lengths) extra field, followed by the member's compressed and
# uncompressed sizes. Standard gzip readers ignore the field; this one uses it to skip records.
_SKIPPABLE_GZIP_HEADER = (
    b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_SIZE_PAIR = struct.Struct("<II")
_OVERHEAD = len(_SKIPPABLE_GZIP_HEADER) + 2 * _SIZE_PAIR.size
_MEMBER_START = re.compile(re.escape(_SKIPPABLE_GZIP_HEADER[:3]))
# Deflate stored blocks are limited to 64 KB, so an archive nested in a record's payload cannot
# produce a run of valid gzip members this long.
_VALIDATION_BYTES = 1 << 17
_UNSAFE_IN_VALUE = re.compile(r"[\x00-\x1f\x7f]|^ | $")
_NAME = re.compile(r"[!-9;-~]+")


class Record(NamedTuple):
    """A record with lowercase field names. ``read_block`` is valid until the iterator advances."""

    fields: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(fields: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as a standalone gzip member, or uncompressed if ``level`` is 0.

    Null fields are omitted. Control characters and leading or trailing spaces in values are
    percent-encoded to prevent header injection.
    """
    lines = [VERSION]
    for name, value in {**fields, "Content-Length": str(len(block))}.items():
        if not _NAME.fullmatch(name):
            raise ValueError(f"{name!r} cannot name a WARC field")
        if value is not None:
            escaped = _UNSAFE_IN_VALUE.sub(lambda match: f"%{ord(match[0]):02X}", value)
            lines.append(f"{name}: {escaped}")
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    if not level:
        return record
    compressed = zlib.compress(record, level, wbits=-15)
    sizes = _SIZE_PAIR.pack(len(compressed) + _OVERHEAD, len(record))
    return b"".join(
        [
            _SKIPPABLE_GZIP_HEADER,
            sizes,
            compressed,
            _SIZE_PAIR.pack(zlib.crc32(record), len(record)),
        ]
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed or gzipped archive. Raise if it is corrupt or truncated.

    Unread blocks are skipped. Only gzip members without skip lengths must be decompressed to find
    their end, which is done in small chunks.
    """
    while prefix := file.read(len(_SKIPPABLE_GZIP_HEADER) + _SIZE_PAIR.size):
        start = file.tell() - len(prefix)
        if not prefix.startswith(_SKIPPABLE_GZIP_HEADER):
            file.seek(start)
            is_gzipped = prefix.startswith(_SKIPPABLE_GZIP_HEADER[:2])
            yield from _stream_records(
                gzip.GzipFile(fileobj=file, mode="rb") if is_gzipped else file
            )
            return
        end = start + _SIZE_PAIR.unpack_from(prefix, len(_SKIPPABLE_GZIP_HEADER))[0]
        yield _read_member_record(file, end)
        _skip_to(file, end)


def read_range(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records whose gzip members begin in the byte range ``[start, end)``.

    Each range reads up to the first member of the next, so adjacent ranges yield every record
    exactly once. An uncompressed or single-stream gzip archive is not splittable and is read
    entirely by the range that starts at 0.
    """
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    if _MEMBER_START.match(file.read(3)):
        first_offset = _find_next_member(file, start, end, file_size) if start else 0
        if first_offset < end:
            yield from read_records(
                _FileSlice(
                    file,
                    first_offset,
                    _find_next_member(file, end, file_size, file_size),
                )
            )
    elif not start:
        yield from read_records(_FileSlice(file, 0, file_size))


class _FileSlice:
    """A file view that starts reading at ``start`` and reports EOF at ``end``."""

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file, self._end = file, end
        self.seek, self.tell = file.seek, file.tell
        file.seek(start)

    def read(self, size: int) -> bytes:
        return self._file.read(self._within(size))

    def readline(self, size: int) -> bytes:
        return self._file.readline(self._within(size))

    def _within(self, size: int) -> int:
        return max(min(size, self._end - self.tell()), 0)


def _find_next_member(file: BinaryIO, start: int, end: int, file_size: int) -> int:
    """Return the offset of the first gzipped record in ``[start, end)``, or ``end`` if none."""
    for chunk_start in range(start, end, _VALIDATION_BYTES):
        file.seek(chunk_start)
        for match in _MEMBER_START.finditer(
            file.read(min(_VALIDATION_BYTES, end - chunk_start) + 2)
        ):
            candidate_offset = file.seek(chunk_start + match.start())
            while _try_skip_member(file):
                if file.tell() >= min(candidate_offset + _VALIDATION_BYTES, file_size):
                    return candidate_offset
    return end


def _try_skip_member(file: BinaryIO) -> bool:
    """Skip a gzip member and return whether it is valid and starts with a WARC record."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    while (
        not decompressor.eof
        and b"WARC/".startswith(prefix)
        and (compressed := file.read(4096))
    ):
        try:
            prefix = (prefix + decompressor.decompress(compressed))[:5]
        except zlib.error:
            return False
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return decompressor.eof and prefix == b"WARC/"


def _stream_records(stream: BinaryIO) -> Iterator[Record]:
    header = bytearray()
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.strip(b"\r\n"):
            header += line
            _validate_header(header)
        elif header:
            fields, size = _parse_header(bytes(header))
            end = stream.tell() + size
            yield Record(fields, lambda size=size: stream.read(size))
            _skip_to(stream, end)
            header.clear()
    if header:
        raise ValueError("the archive ends inside a record's header")


def _read_member_record(file: BinaryIO, end: int) -> Record:
    """Read the record header from a gzip member, leaving the block to be decompressed lazily."""
    decompressor, buffer = zlib.decompressobj(wbits=-15), b""

    def decompress(compressed: bytes) -> bytes:
        try:
            return decompressor.decompress(compressed)
        except zlib.error as error:
            raise ValueError("a record is damaged and cannot be inflated") from error

    while BLANK_LINE not in buffer:
        compressed = file.read(
            min(512 + len(buffer), end - _SIZE_PAIR.size - file.tell())
        )
        if not compressed:
            raise ValueError("the archive ends inside a record's header")
        buffer += decompress(compressed)
    header = buffer[: buffer.index(BLANK_LINE)]
    _validate_header(header)
    fields, size = _parse_header(header)

    def read_block() -> bytes:
        remaining = file.read(end - file.tell())
        record = buffer + decompress(remaining)
        if remaining[-_SIZE_PAIR.size :] != _SIZE_PAIR.pack(
            zlib.crc32(record), len(record)
        ):
            raise ValueError("a record is damaged and does not match its checksum")
        return record[len(header) + len(BLANK_LINE) :][:size]

    return Record(fields, read_block)


def _validate_header(header: bytes | bytearray) -> None:
    if not header.startswith(b"WARC/") or len(header) > MAX_HEADER_BYTES:
        raise ValueError("expected the header of a WARC record")


def _parse_header(header: bytes) -> tuple[dict[str, str], int]:
    """Return the header fields and block size, unfolding lines and comma-joining repeated fields."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\n"
    )[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a WARC record lacks its Content-Length")
    return fields, int(fields["content-length"])


def _skip_to(stream: BinaryIO, end: int) -> None:
    if stream.tell() < end:
        stream.seek(end - 1)
        if not stream.read(1):
            raise ValueError("the archive ends inside a record")
