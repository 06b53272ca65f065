"""A Spark data source for folders of WARC files, built on the Python data source API.

Read options: ``payloads`` (``false`` reads headers only), ``partition_bytes`` and
``index_path`` (see ``warc_index``). Write options: ``gzip_level`` (0 disables compression),
``file_bytes`` and ``index_spacing``.

Prefer ``web_archive.read_warc``. A DataFrame loaded directly must be used for only one query,
because Spark 4.1 reuses one query's pushed filters for the next.
"""

import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import chain, starmap

import pyarrow as pa
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.storage import locate
from tillroll.llm.warc_index import (
    FILE_BUFFER_BYTES,
    INDEX_SPACING,
    INDEX_SUFFIX,
    IndexStore,
    encode_index,
    list_archives,
    opened,
)
from tillroll.llm.warc_records import Fields, encode_record, gzip_member, scan_records
from tillroll.llm.words import batch_by_size

# Header fields exposed as top-level columns. Filters on these are evaluated on the header alone.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

# ``headers`` holds the remaining fields. HTTP blocks are split into ``http_head`` and ``payload``.
SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)

DEFAULT_PARTITION_BYTES = 16 * 1024 * 1024

_FIELD_BY_COLUMN = {column: field.lower() for column, field in HEADER_COLUMNS.items()}
_HTTP_HEAD_END = re.compile(rb"\n\r?\n|\Z")
_BATCH_BYTES = 4 * 1024 * 1024
# Conventional suffix for an archive that is still being written.
_IN_PROGRESS_SUFFIX = ".open"

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or choose a new folder"
            )
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self._uri = options["path"]
        self._with_payloads = options.get("payloads", "true").lower() == "true"
        self._partition_bytes = int(
            options.get("partition_bytes", DEFAULT_PARTITION_BYTES)
        )
        self._indexes = IndexStore(self._uri, options.get("index_path"))
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push down filters on header columns and return the rest for Spark to evaluate."""
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        """Plan byte ranges, largest first, splitting large files by index and packing small ones."""
        split_archive = partial(self._indexes.split, range_bytes=self._partition_bytes)
        with ThreadPoolExecutor() as pool:
            splits = list(
                chain.from_iterable(pool.map(split_archive, list_archives(self._uri)))
            )
        splits.sort(key=lambda split: (-split.size, split))
        groups = list(
            batch_by_size(splits, lambda split: split.size, self._partition_bytes)
        ) or [[]]
        return [
            ds.InputPartition([tuple(split) for split in group]) for group in groups
        ]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(starmap(self._rows, partition.value))
        for batch in batch_by_size(
            rows, lambda row: 1024 + len(row.get("payload", b"")), _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(batch, SCHEMA)

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict]:
        def matches_filters(fields: Fields) -> bool:
            return all(
                _evaluate_filter(condition, fields) for condition in self._filters
            )

        with opened(self._uri, path) as file:
            file.seek(start)
            for fields, block in scan_records(
                file, matches_filters, self._with_payloads, end
            ):
                yield _record_to_row(fields, block) | {"file": path}


@dataclass
class _StagedFiles(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes staged files per task. Only files from successful attempts are renamed on commit."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._uri = options["path"]
        self._gzip_level = int(options.get("gzip_level", 1))
        self._file_bytes = int(options.get("file_bytes", 128 * 1024 * 1024))
        self._index_spacing = int(options.get("index_spacing", INDEX_SPACING))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        filesystem, folder = locate(self._uri)
        filesystem.create_dir(folder)
        suffix = ".warc.gz" if self._gzip_level else ".warc"
        records = map(self._encode, _iter_rows(iterator))
        staged_paths = []
        for first_record in records:
            path = f"{folder}/part-{uuid.uuid4().hex}{suffix}"
            offsets = [0]
            archive = path + _IN_PROGRESS_SUFFIX
            index = path + INDEX_SUFFIX + _IN_PROGRESS_SUFFIX
            staged_paths += [archive, index]
            with filesystem.open_output_stream(archive, None, FILE_BUFFER_BYTES) as out:
                for record in chain([first_record], records):
                    if out.tell() - offsets[-1] >= self._index_spacing:
                        offsets.append(out.tell())
                    out.write(record)
                    if (size := out.tell()) >= self._file_bytes:
                        break
            with filesystem.open_output_stream(index, None) as out:
                out.write(encode_index(offsets, size))
        return _StagedFiles(staged_paths)

    def commit(self, messages: list[_StagedFiles | None]) -> None:
        filesystem, folder = locate(self._uri)
        filesystem.create_dir(folder)
        _for_each_staged_file(
            messages,
            lambda path: filesystem.move(path, path.removesuffix(_IN_PROGRESS_SUFFIX)),
        )

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        filesystem, _ = locate(self._uri)
        _for_each_staged_file(messages, filesystem.delete_file)

    def _encode(self, row: dict) -> bytes:
        column_fields = {
            field: row.get(column) for column, field in HEADER_COLUMNS.items()
        }
        fields = (
            column_fields | dict(row.get("headers") or ()) | {"Content-Length": None}
        )
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        record = encode_record(
            {k: v for k, v in fields.items() if v is not None}, block
        )
        return gzip_member(record, self._gzip_level) if self._gzip_level else record


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _for_each_staged_file(
    messages: list[_StagedFiles | None], action: Callable[[str], None]
) -> None:
    staged_paths = [path for message in messages if message for path in message.paths]
    with ThreadPoolExecutor() as pool:
        list(pool.map(action, staged_paths))


def _value(fields: Fields, column: str) -> str | int | None:
    raw_value = fields.get(_FIELD_BY_COLUMN[column])
    return int(raw_value) if column == "content_length" else raw_value


def _record_to_row(fields: Fields, block: bytes | None) -> dict:
    row = {column: _value(fields, column) for column in HEADER_COLUMNS}
    row["headers"] = [
        item for item in fields.items() if item[0] not in _FIELD_BY_COLUMN.values()
    ]
    if block is None:
        return row
    if not (row["content_type"] or "").lower().startswith("application/http"):
        return row | {"payload": block}
    head_size = _HTTP_HEAD_END.search(block).end()
    return row | {"http_head": block[:head_size], "payload": block[head_size:]}


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    supported_types = (*_COMPARISONS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, ds.In)
    return (
        isinstance(condition, supported_types)
        and condition.attribute[0] in HEADER_COLUMNS
    )


def _evaluate_filter(condition: ds.Filter, fields: Fields) -> bool | None:
    """Evaluate a filter using SQL three-valued logic: a comparison with null returns None."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, fields)
        return None if child_result is None else not child_result
    value = _value(fields, condition.attribute[0])
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, ds.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
