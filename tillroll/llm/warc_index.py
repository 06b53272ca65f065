"""Record offset indexes that let multiple tasks read one WARC archive in parallel.

A payload may contain bytes that look like a record header, so record boundaries cannot be found by
searching. Offsets are collected at write time, or in one scan of the headers, and stored in a small
index file: next to the archive, or in a separate index folder if that location is read-only.
"""

import io
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from itertools import pairwise
from typing import BinaryIO, NamedTuple

from pyarrow import fs

from tillroll.llm.storage import locate, write_atomic
from tillroll.llm.warc_records import WarcError, record_offsets

# Approximate number of bytes between indexed offsets.
INDEX_SPACING = 1024 * 1024
INDEX_SUFFIX = ".offsets"
FILE_BUFFER_BYTES = 256 * 1024


class ByteRange(NamedTuple):
    """A byte range of an archive, aligned to record boundaries."""

    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


def list_archives(uri: str) -> list[ByteRange]:
    """Return a full-file range for the given file, or for each completed archive under a folder."""
    filesystem, path = locate(uri)
    file_infos = [filesystem.get_file_info(path)]
    if not file_infos[0].is_file:
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        file_infos = [
            f for f in entries if f.is_file and f.path.endswith((".warc", ".warc.gz"))
        ]
    return [ByteRange(info.path, 0, info.size) for info in file_infos]


@contextmanager
def opened(uri: str, path: str) -> Iterator[BinaryIO]:
    """Open an archive on the filesystem of ``uri``, re-raising read errors with its path."""
    try:
        with io.BufferedReader(
            locate(uri)[0].open_input_file(path), FILE_BUFFER_BYTES
        ) as file:
            yield file
    except (WarcError, zlib.error, OSError) as error:
        raise WarcError(f"{path}: {error}") from error


def encode_index(offsets: list[int], size: int) -> bytes:
    return json.dumps({"bytes": size, "offsets": offsets}).encode()


class IndexStore(NamedTuple):
    """Indexes for the archives under ``uri``, stored as sidecar files or in ``folder``."""

    uri: str
    folder: str | None

    def offsets(self, archive: ByteRange) -> list[int] | None:
        """Return the indexed offsets, or None if no index matches the archive's file size."""
        locations = [(locate(self.uri)[0], archive.path + INDEX_SUFFIX)]
        if self.folder:
            locations.append(locate(self._in_folder(archive)))
        for filesystem, path in locations:
            if filesystem.get_file_info(path).is_file:
                with filesystem.open_input_stream(path) as file:
                    index = json.load(file)
                if index["bytes"] == archive.end:
                    return index["offsets"]
        return None

    def build(self, archive: ByteRange, spacing: int) -> None:
        """Scan an archive's headers and write its index to ``folder``."""
        with opened(self.uri, archive.path) as file:
            index = encode_index(record_offsets(file, spacing), archive.end)
        write_atomic(self._in_folder(archive), [index])

    def split(self, archive: ByteRange, range_bytes: int) -> list[ByteRange]:
        """Split an archive into ranges of ``range_bytes`` or slightly more, as its index allows."""
        starts = [0]
        for offset in (archive.size > range_bytes and self.offsets(archive)) or ():
            if offset - starts[-1] >= range_bytes:
                starts.append(offset)
        return [
            ByteRange(archive.path, *bounds)
            for bounds in pairwise([*starts, archive.end])
        ]

    def _in_folder(self, archive: ByteRange) -> str:
        return (
            f"{self.folder}/{sha256(archive.path.encode()).hexdigest()}{INDEX_SUFFIX}"
        )
