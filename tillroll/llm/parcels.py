"""Batch serialization that packs many records into one row, for word-level shuffles.

A Spark row costs several times the size of a per-word record, so records are shuffled in serialized
blobs instead. Columns are integers, which deserialize as int64, or byte strings. Integers are split
into byte planes before compression, so small values take little space. If the first column is
sorted in ascending order, it is delta-encoded.
"""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tillroll.llm.arrays import lengths_to_offsets


def serialize_batch(records: pa.RecordBatch) -> bytes:
    return serialize_segments(records, np.array([0, len(records)]))[0]


def serialize_segments(records: pa.RecordBatch, bounds: np.ndarray) -> list[bytes]:
    """Serialize the records between each pair of consecutive bounds into one blob."""
    string_columns, int_columns = {}, {}
    for name, column in zip(records.column_names, records.columns, strict=True):
        if pa.types.is_binary(column.type):
            string_columns[name] = get_string_buffers(column)
            int_columns[name] = np.diff(string_columns[name][0]).astype("<i8")
        else:
            int_columns[name] = column.to_numpy(zero_copy_only=False).astype(
                "<i8", copy=False
            )

    first_column = int_columns[records.column_names[0]]
    bases = [None] * (len(bounds) - 1)
    if len(first_column) and (first_column[1:] >= first_column[:-1]).all():
        bases = first_column.take(bounds[:-1], mode="clip").tolist()
        int_columns[records.column_names[0]] = deltas = np.diff(
            first_column, prepend=first_column[0]
        )
        deltas[bounds[bounds < len(deltas)]] = 0
    planes = {name: _to_byte_planes(values) for name, values in int_columns.items()}
    layout = [(name, len(planes[name]), name in string_columns) for name in int_columns]

    blobs = []
    compressor = zstandard.ZstdCompressor(level=1)
    for (start, end), base in zip(pairwise(bounds.tolist()), bases, strict=True):
        parts = [plane for column in planes.values() for plane in column[:, start:end]]
        parts += [
            data[offsets[start] : offsets[end]]
            for offsets, data in string_columns.values()
        ]
        frame = compressor.compressobj(sum(map(len, parts)))
        blocks = [
            frame.compress(p) + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for p in parts
        ]
        header = json.dumps([end - start, base, layout], separators=(",", ":")).encode()
        blobs.append(b"".join([header, b"\n", *blocks, frame.flush()]))
    return blobs


def deserialize_segments(
    blobs: pa.Array | pa.ChunkedArray,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the records of one or more same-schema blobs, in order, and each blob's row bounds."""
    split_blobs = [blob.split(b"\n", 1) for blob in blobs.to_pylist()]
    headers = [json.loads(header) for header, _ in split_blobs]
    bounds = lengths_to_offsets([count for count, _, _ in headers])
    columns = headers[0][2]
    int_columns = {name: np.zeros(bounds[-1], "<i8") for name, _, _ in columns}
    string_parts = {name: [] for name, _, is_string in columns if is_string}

    decompressor = zstandard.ZstdDecompressor()
    for (count, base, layout), (_, frame), start in zip(
        headers, split_blobs, bounds, strict=False
    ):
        body = np.frombuffer(decompressor.decompress(frame), np.uint8)
        segment = {
            name: values[start : start + count] for name, values in int_columns.items()
        }
        for name, width, _ in layout:
            for byte in range(width):
                segment[name].view(np.uint8)[byte::8], body = body[:count], body[count:]
        if base is not None:
            segment[layout[0][0]][:] = base + np.cumsum(segment[layout[0][0]])
        for name, parts in string_parts.items():
            data, body = np.split(body, [segment[name].sum()])
            parts.append(data)
    string_columns = {
        n: strings_from_buffers(lengths_to_offsets(int_columns[n]), np.hstack(data))
        for n, data in string_parts.items()
    }
    return pa.record_batch(int_columns | string_columns), bounds


def deserialize_batches(blobs: pa.Array | pa.ChunkedArray) -> pa.RecordBatch:
    return deserialize_segments(blobs)[0]


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a binary array as NumPy arrays."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return offsets, np.frombuffer(data or b"", np.uint8)


def strings_from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Return one row per byte position that any value needs, least significant first."""
    width = -(-int(values.view("<u8").max(initial=0)).bit_length() // 8)
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
