"""Tests for reading and writing WARC, using synthetic archives, some deliberately corrupted."""

import gzip
import io
import random
from itertools import pairwise

import pytest
from pyspark.sql import datasource as ds

from tests.llm import plain
from tests.llm.corpus import read_rows
from tests.support import assert_rows_equal, frame, physical_plan, tuples
from tillroll.llm.warc_index import (
    INDEX_SUFFIX,
    IndexStore,
    encode_index,
    list_archives,
)
from tillroll.llm.warc_records import (
    WarcError,
    encode_record,
    gzip_member,
    record_offsets,
    scan_records,
)
from tillroll.llm.warc_source import WarcDataSource, WarcReader
from tillroll.llm.web_archive import archive_pages, read_warc, restore_pages, write_warc

BLOCKS = {
    "warcinfo": b"",
    "request": b"WARC/1.1\r\n\r\n" * 9000,
    "response": random.Random(0).randbytes(70_000),
}
RECORDS = [
    encode_record({"WARC-Type": warc_type}, block)
    for warc_type, block in BLOCKS.items()
] * 2
ARCHIVES = {
    "plain": b"".join(RECORDS),
    "one member": gzip.compress(b"".join(RECORDS)),
    "a member each": b"".join(map(gzip.compress, RECORDS)),
    "stated lengths": b"".join(gzip_member(record, 1) for record in RECORDS),
}


def scan_archive(
    archive: bytes, *warc_types: str, with_blocks: bool = True
) -> list[tuple]:
    records = scan_records(
        io.BytesIO(archive), lambda h: h["warc-type"] in warc_types, with_blocks
    )
    return [(headers["warc-type"], block) for headers, block in records]


@pytest.mark.parametrize("form", ARCHIVES)
def test_scan_filters_by_record_type_in_every_format(form):
    for warc_types in (["warcinfo"], ["request"], ["response"], [*BLOCKS]):
        assert (
            scan_archive(ARCHIVES[form], *warc_types)
            == [(t, BLOCKS[t]) for t in warc_types] * 2
        )
    assert (
        scan_archive(ARCHIVES[form], *BLOCKS, with_blocks=False)
        == [(t, None) for t in BLOCKS] * 2
    )


@pytest.mark.parametrize("form", ARCHIVES)
@pytest.mark.parametrize("kind", ["warcinfo", "response"])
def test_truncated_archive_raises(form, kind):
    with pytest.raises(WarcError, match="ends within"):
        scan_archive(ARCHIVES[form][:-100], kind)


def test_gzip_members_are_standard_gzip():
    assert gzip.decompress(ARCHIVES["stated lengths"]) == ARCHIVES["plain"]


def test_filtered_out_block_is_not_decompressed():
    member = gzip_member(RECORDS[2], 1)
    corrupted = member[:30_000] + bytes(len(member) - 30_000)
    assert scan_archive(corrupted + gzip_member(RECORDS[0], 1), "warcinfo") == [
        ("warcinfo", b"")
    ]


def test_parses_folded_and_repeated_headers_case_insensitively():
    record = b"WARC/1.0\nwarc-TYPE:a\nNote: one\n\ttwo\nNOTE: three\nContent-Length: 2\n\nhi\n\n"
    ((headers, block),) = scan_records(io.BytesIO(record), lambda _: True, True)
    assert (headers["warc-type"], headers["note"], block) == (
        "a",
        "one two, three",
        b"hi",
    )


def test_partitions_pack_completed_files_and_filters_follow_sql_semantics(tmp_path):
    for n, uri in enumerate(
        [{"WARC-Target-URI": "http://a"}, {"WARC-Target-URI": "ftp://b"}, {}]
    ):
        (tmp_path / f"{n}.warc").write_bytes(encode_record(uri, b"x" * n))
    (tmp_path / "unfinished.warc.open").write_bytes(b"WARC")

    def read_content_lengths(*filters: ds.Filter) -> list[int]:
        reader = WarcReader({"path": str(tmp_path), "partition_bytes": "100"})
        payload_filter = ds.IsNull(("payload",))
        assert reader.pushFilters([*filters, payload_filter]) == [payload_filter]
        assert [len(partition.value) for partition in reader.partitions()] == [2, 1]
        batches = [
            batch
            for partition in reader.partitions()
            for batch in reader.read(partition)
        ]
        return sorted(
            n for batch in batches for n in batch["content_length"].to_pylist()
        )

    uri = ("target_uri",)
    assert read_content_lengths() == [0, 1, 2]
    assert read_content_lengths(ds.Not(ds.StringStartsWith(uri, "http"))) == [1]
    assert read_content_lengths(ds.Not(ds.EqualNullSafe(uri, "ftp://b"))) == [0, 2]
    assert read_content_lengths(ds.Not(ds.In(uri, ("ftp://b", None)))) == []
    assert read_content_lengths(
        ds.IsNotNull(uri), ds.GreaterThan(("content_length",), 0)
    ) == [1]


def test_writer_rejects_overwrite_mode():
    with pytest.raises(ValueError, match="never overwritten"):
        WarcDataSource({"path": "unused"}).writer(None, overwrite=True)


def test_pages_round_trip_and_filters_are_pushed_down(spark, tmp_path):
    pages = [
        (n, f"http://made-up.example/{n}", "é" * 60 + "ab"[n % 2]) for n in range(5)
    ]
    archive_pages(
        frame(spark, pages, "page_id BIGINT, url STRING, html STRING"), str(tmp_path)
    )
    assert_rows_equal(
        restore_pages(spark, str(tmp_path)).select("page_id", "url", "html"), pages
    )

    revisits = read_warc(spark, str(tmp_path), "record_type = 'revisit'")
    assert "= revisit" not in physical_plan(
        revisits
    ), "Spark should have no such filter left"
    payloads = revisits.select("payload")
    assert tuples(payloads.filter("target_uri LIKE '%/2'")) == [(b"",)]
    assert tuples(payloads) == [(b"",)] * 3


@pytest.mark.parametrize("form", ARCHIVES)
def test_offset_ranges_cover_each_record_exactly_once(form):
    file, blocks = io.BytesIO(ARCHIVES[form]), []
    offsets = record_offsets(file, spacing=1)
    assert len(offsets) == (1 if form == "one member" else len(RECORDS))
    for start, end in pairwise([*offsets, len(ARCHIVES[form])]):
        file.seek(start)
        blocks += [block for _, block in scan_records(file, lambda _: True, True, end)]
    assert blocks == [*BLOCKS.values()] * 2


def test_mismatched_index_is_ignored_or_raises_on_read(tmp_path):
    (tmp_path / "a.warc").write_bytes(ARCHIVES["plain"])
    (archive,), index_path = (
        list_archives(str(tmp_path)),
        tmp_path / f"a.warc{INDEX_SUFFIX}",
    )
    mid_payload_offset = ARCHIVES["plain"].index(b"WARC/1.1", 5000)
    index_path.write_bytes(encode_index([0, mid_payload_offset], archive.size + 1))
    assert IndexStore(str(tmp_path), None).split(archive, 100) == [archive]

    index_path.write_bytes(encode_index([0, mid_payload_offset], archive.size))
    reader = WarcReader({"path": str(tmp_path), "partition_bytes": "100"})
    with pytest.raises(WarcError, match="no record ends at"):
        list(reader.read(reader.partitions()[-1]))


@pytest.mark.parametrize("writer", ["ours", "foreign"])
def test_single_archive_is_split_across_partitions(spark, tmp_path, writer):
    payloads = [
        encode_record({"WARC-Type": "forged"}, b"%d" % n) * 9 for n in range(100)
    ]
    if writer == "ours":
        records = frame(spark, zip(payloads), "payload BINARY").coalesce(1)
        write_warc(records, str(tmp_path), gzip_level=0, index_spacing=1000)
    else:
        (tmp_path / "a.warc").write_bytes(
            b"".join(encode_record({}, p) for p in payloads)
        )
    files_before = set(tmp_path.iterdir())
    actual = read_warc(spark, str(tmp_path), partition_bytes=10_000)
    actual = tuples(actual.selectExpr("payload", "file", "spark_partition_id()"))
    assert sorted(row[0] for row in actual) == sorted(payloads)
    assert len({row[1] for row in actual}) == 1 and len({row[2] for row in actual}) >= 5
    assert set(tmp_path.iterdir()) == files_before


def test_written_archives_are_readable_by_reference_parser(spark, odd_corpus, tmp_path):
    archive_pages(spark.read.parquet(f"{odd_corpus}/pages.parquet"), str(tmp_path))
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    records = plain.parse_warc_records(data)
    actual = []
    by_id = {headers["WARC-Record-ID"]: (headers, block) for headers, block in records}

    def get_page_id(headers: dict) -> int | None:
        return int(headers["Page-ID"]) if "Page-ID" in headers else None

    for headers, block in records:
        original_headers, stored_block = by_id.get(
            headers.get("WARC-Refers-To"), ({}, block)
        )
        payload = stored_block.partition(b"\r\n\r\n")[2]
        digest = plain.sha256(payload.decode())
        assert headers["WARC-Payload-Digest"] == f"sha256:{digest}"
        assert not original_headers or len(block) == len(stored_block) - len(payload)
        dedup_fields = headers["WARC-Type"], get_page_id(original_headers)
        actual.append((get_page_id(headers), len(payload), digest, *dedup_fields))
    assert_rows_equal(
        actual,
        plain.build_archive_rows(read_rows(odd_corpus, "pages", "page_id", "html")),
    )
