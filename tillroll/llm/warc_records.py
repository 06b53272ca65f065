"""Encoding and header-first parsing of WARC records (ISO 28500)."""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# Header of a gzip member with the extra field "sl", which stores the member's compressed and
# uncompressed lengths so that a reader can skip it without decompressing it.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
_LENGTHS_TAG = b"\x0c\x00sl\x08\x00"
_TWO_NUMBERS, _TWO_NUMBERS_BYTES = "<II", 8
_GZIP_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + len(_LENGTHS_TAG) + _TWO_NUMBERS_BYTES

_RECORD_END = b"\r\n\r\n"
_READ_BYTES = 16 * 1024
# Decompress headers in small steps to avoid decompressing much of the block that follows.
_HEADER_STEP = 512

Fields = dict[str, str]


class WarcError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items()]
    if any("\r" in line or "\n" in line for line in lines):
        raise WarcError("a header field holds a line break")
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header.encode(), block, _RECORD_END])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member that any gzip reader can open."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = compressor.compress(record) + compressor.flush()
    trailer = struct.pack(_TWO_NUMBERS, zlib.crc32(record), len(record))
    lengths = struct.pack(
        _TWO_NUMBERS, _GZIP_HEADER_BYTES + len(body) + len(trailer), len(record)
    )
    return b"".join([_GZIP_HEADER_PREFIX, _LENGTHS_TAG, lengths, body, trailer])


def scan_records(
    file: BinaryIO,
    predicate: Callable[[Fields], bool],
    with_blocks: bool,
    end: int | None = None,
) -> Iterator[tuple[Fields, bytes | None]]:
    """Yield ``(fields, block)`` for each matching record of an uncompressed or gzipped archive.

    Field names are lowercased. Reads from the current position to ``end``, which must be one of the
    file's ``record_offsets``, or to EOF. Skipped blocks are never held in memory. If the archive is
    uncompressed, or its gzip members store their lengths, they are not read at all.
    """
    for _, stream in _iter_entries(file, end):
        for fields in stream.headers():
            size = _block_size(fields)
            is_match = predicate(fields)
            if is_match and with_blocks:
                yield fields, _require_size(stream.read(size), size)
                continue
            stream.skip(size)
            if is_match:
                yield fields, None


def record_offsets(file: BinaryIO, spacing: int) -> list[int]:
    """Return seekable record offsets at least ``spacing`` bytes apart, parsing only headers."""
    offsets = [0]
    for offset, stream in _iter_entries(file, None):
        if offset - offsets[-1] >= spacing:
            offsets.append(offset)
        for fields in stream.headers():
            stream.skip(_block_size(fields))
    return offsets


class _PlainRecord:
    """Reader for one uncompressed record."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self.read = file.read
        self.readline = file.readline

    def headers(self) -> Iterator[Fields]:
        yield _read_fields(self)

    def skip(self, size: int) -> None:
        _seek_checked(self._file, self._file.tell() + size)


class _GzipMember:
    """Lazily decompresses one gzip member. Once it is consumed, the file is positioned after it."""

    def __init__(self, file: BinaryIO, start: bytes) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._ready = b""
        self._inflated = 0
        self._is_open = True
        self._end = self._plain_size = None
        has_lengths = (
            start[:4] == _GZIP_HEADER_PREFIX[:4] and start[10:-8] == _LENGTHS_TAG
        )
        if has_lengths:
            compressed_size, self._plain_size = struct.unpack(_TWO_NUMBERS, start[-8:])
            self._end = file.tell() + compressed_size

    def headers(self) -> Iterator[Fields]:
        """Iterate over record headers. Each block must be read or skipped before advancing."""
        return iter(lambda: _read_fields(self), None)

    def readline(self) -> bytes:
        while b"\n" not in self._ready and self._is_open:
            self._ready += self._inflate(max(_HEADER_STEP, len(self._ready)))
        line, line_end, self._ready = self._ready.partition(b"\n")
        return line + line_end

    def read(self, size: int) -> bytes:
        chunks, self._ready = [self._ready[:size]], self._ready[size:]
        while (size := size - len(chunks[-1])) and self._is_open:
            chunks.append(self._inflate(size))
        return b"".join(chunks)

    def skip(self, size: int) -> None:
        record_end = self._inflated - len(self._ready) + size + len(_RECORD_END)
        if record_end == self._plain_size:
            _seek_checked(self._file, self._end)
            self._ready, self._is_open = b"", False
            return
        for skipped_bytes in range(0, size, _READ_BYTES):
            chunk_size = min(_READ_BYTES, size - skipped_bytes)
            _require_size(self.read(chunk_size), chunk_size)

    def _inflate(self, max_length: int) -> bytes:
        compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
        decompressed = self._inflater.decompress(compressed, max_length)
        self._inflated += len(decompressed)
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            self._is_open = False
        elif not compressed and not decompressed:
            raise WarcError("the archive ends within a gzip member")
        return decompressed


def _iter_entries(
    file: BinaryIO, end: int | None
) -> Iterator[tuple[int, _PlainRecord | _GzipMember]]:
    """Yield ``(offset, reader)`` per plain record or gzip member. Consume each before advancing."""
    while (offset := file.tell()) != end and (prefix := file.read(_GZIP_HEADER_BYTES)):
        if end is not None and offset > end:
            break
        whitespace_bytes = len(prefix) - len(prefix.lstrip())
        file.seek(offset + whitespace_bytes)
        if not whitespace_bytes:
            is_gzip = prefix[:2] == _GZIP_HEADER_PREFIX[:2]
            yield offset, _GzipMember(file, prefix) if is_gzip else _PlainRecord(file)
    if end not in (None, offset):
        raise WarcError(
            f"no record ends at byte {end}; the archive or its index has changed"
        )


def _read_fields(stream: _PlainRecord | _GzipMember) -> Fields | None:
    """Parse the next record header, or return None at EOF. Repeated fields are comma-joined."""
    while (line := stream.readline()) and not line.strip():
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"a record starts with {line[:40]!r}")
    fields, name = {}, None
    while text := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip(" \t")
            continue
        name, _, value = text.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _block_size(fields: Fields) -> int:
    size = fields.get("content-length", "")
    if not size.isdecimal():
        raise WarcError("a record has no valid Content-Length")
    return int(size)


def _require_size(data: bytes, size: int) -> bytes:
    if len(data) < size:
        raise WarcError("the archive ends within a record")
    return data


def _seek_checked(file: BinaryIO, position: int) -> None:
    """Seek to ``position``, raising ``WarcError`` if it is past the end of the file."""
    file.seek(position - 1)
    _require_size(file.read(1), 1)
