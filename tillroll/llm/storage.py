"""File I/O for Python tasks on storage shared across the cluster."""

import json
import os
import re
import uuid
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", uri))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_atomic(uri: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, so partial output is never visible even if a task runs twice."""
    filesystem, path = locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as out:
        out.writelines(chunks)
    filesystem.move(temp_path, path)


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write one-dimensional arrays to a single file, each aligned to eight bytes."""
    header = json.dumps(
        [(name, a.dtype.str, len(a)) for name, a in arrays.items()]
    ).encode()
    chunks = [
        len(header).to_bytes(8, "little"),
        header,
        *(a.tobytes() for a in arrays.values()),
    ]
    write_atomic(uri, (chunk + bytes(-len(chunk) % 8) for chunk in chunks))


def mmap_arrays(uri: str, names: Container[str] | None = None) -> dict[str, np.ndarray]:
    """Load the named arrays (all by default) from a ``write_arrays`` file.

    Arrays are memory-mapped on a mounted filesystem and read into memory otherwise.
    """
    filesystem, path = locate(uri)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    arrays = {}
    with opener(path) as file:
        header = file.read(int.from_bytes(file.read(8), "little"))
        offset = file.tell()
        for name, dtype, count in json.loads(header):
            offset, n_bytes = offset + -offset % 8, count * np.dtype(dtype).itemsize
            if names is None or name in names:
                file.seek(offset)
                arrays[name] = np.frombuffer(file.read_buffer(n_bytes), dtype)
            offset += n_bytes
    return arrays


def read_arrays(
    spark: SparkSession,
    get_file_uri: Callable[[int], str],
    n_files: int,
    names: list[str],
) -> DataFrame:
    """Read the named int64 arrays from ``n_files`` numbered files as columns of one DataFrame."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield pa.record_batch(mmap_arrays(get_file_uri(file_index), names)).select(
                names
            )

    return spark.range(n_files).mapInArrow(
        read_files, ", ".join(f"{name} long" for name in names)
    )
