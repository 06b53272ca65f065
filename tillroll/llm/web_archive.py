"""Archive web pages to WARC with payload deduplication, and restore them."""

import threading
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.files import Folder
from tillroll.llm.frames import text_or_empty
from tillroll.llm.warc_index import INDEX_SPACING, IndexStore, list_archives
from tillroll.llm.warc_source import DEFAULT_PARTITION_BYTES, WarcDataSource
from tillroll.scale.joins import broadcast_or_salted_join
from tillroll.scale.scratch import new_scratch_path, staged
from tillroll.scale.settings import enable_setting, switched_on

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Spark rejects a Python data source that implements filter pushdown unless this is enabled.
_FILTER_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"

# If two threads race to register a data source for the first time, Spark fails one of them.
_REGISTRATION_LOCK = threading.Lock()


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    partition_bytes: int = DEFAULT_PARTITION_BYTES,
    index_path: str | None = None,
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file or all WARC files under a folder.

    Predicates on header columns are pushed down and evaluated before a record's block is read; see
    ``warc_source.SCHEMA`` for the columns. A corrupt archive raises an error that includes its path.

    Each task reads about ``partition_bytes``. Third-party archives have no index to split on. One is
    built eagerly for any archive larger than one core's share of the input, in ``index_path`` for
    reuse or otherwise in a scratch folder. A file with a single gzip member is not splittable.

    Spark plans the read lazily and needs filter pushdown for Python data sources at that point, so
    that session setting is left enabled.
    """
    enable_setting(spark, _FILTER_PUSHDOWN)
    return _load_records(spark, path, where, payloads, partition_bytes, index_path)


def write_warc(records: DataFrame, path: str, **options: int) -> None:
    """Append rows with columns from ``warc_source.SCHEMA`` to a folder as new WARC files."""
    _register_data_source(records.sparkSession)
    records.write.save(
        Folder(records.sparkSession, path).uri, "warc", "append", **options
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write one record per ``(page_id, url, html)`` row, with the UTF-8 html as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a
    ``response`` and the rest are ``revisit`` records without a payload. Smaller ones are responses.

    Null html becomes empty, a null url becomes ``about:blank``, and line breaks in urls are escaped.
    Null ids sort last. Rows that tie for the smallest id are all responses, so no page revisits
    its own id. Rows identical in all three columns each write a copy of the same record. Other
    columns are ignored, and an empty DataFrame produces a folder with no archives.
    """
    uri = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for character, escape in (("\r", "%0D"), ("\n", "%0A")):
        uri = F.replace(uri, F.lit(character), F.lit(escape))
    hashed_pages = (
        pages.select(
            F.col("page_id").cast("long").alias("page_id"),
            uri.alias("target_uri"),
            text_or_empty("html").cast("binary").alias("payload"),
        )
        .withColumn(
            "payload_digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))
        )
        .withColumn("record_id", _record_id("page_id", "target_uri", "payload_digest"))
    )
    sort_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "record_id")
    originals = staged(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )

    is_revisit = F.expr(
        "original IS NOT NULL AND page_id IS DISTINCT FROM original.page_id"
    )
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    records = broadcast_or_salted_join(
        hashed_pages, originals, ["payload_digest"], "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        "target_uri",
        "payload_digest",
        F.when(is_revisit, F.col("original.record_id")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.create_map(
            *(F.lit(PAGE_ID_FIELD), F.col("page_id").cast("string")),
            *(F.lit("WARC-Profile"), F.when(is_revisit, REVISIT_PROFILE)),
        ).alias("headers"),
        F.format_string(_HTTP_HEAD, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def _decode_html(payload: Column) -> dict[str, Column]:
    return {"html": payload.cast("string")}


def restore_pages(
    spark: SparkSession,
    path: str,
    extractor: Callable[[Column], Mapping[str, Column]] = _decode_html,
) -> DataFrame:
    """Return one row per ``archive_pages`` record, resolving revisits to their response's content.

    The columns are ``page_id``, ``url``, those that ``extractor`` derives from the payload,
    ``record_type`` and ``refers_to`` (for a revisit, the page id of its response). The archives are
    read once, and only the extracted content, not the raw payload, is staged and joined.
    """
    page_id = F.try_element_at("headers", F.lit(PAGE_ID_FIELD.lower())).cast("long")
    content_columns = (
        value.alias(name) for name, value in extractor(F.col("payload")).items()
    )
    with switched_on(spark, _FILTER_PUSHDOWN):
        records = staged(
            _load_records(spark, path, "record_type IN ('response', 'revisit')").select(
                page_id.alias("page_id"),
                F.col("target_uri").alias("url"),
                F.struct(*content_columns).alias("content"),
                "record_type",
                F.coalesce("refers_to", "record_id").alias("record_id"),
            )
        )
    responses, revisits = (
        records.filter(f"record_type = '{t}'") for t in ("response", "revisit")
    )
    revisited_ids = staged(revisits.select("record_id").distinct())
    originals = staged(
        broadcast_or_salted_join(responses, revisited_ids, ["record_id"], "semi")
        .selectExpr("record_id", "content", "page_id AS refers_to")
        .dropDuplicates(["record_id"])
    )
    resolved = broadcast_or_salted_join(
        revisits.drop("content"), originals, ["record_id"], "left"
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", "url", "content.*", "record_type", "refers_to")


def _load_records(
    spark: SparkSession,
    path: str,
    where: Column | str,
    payloads: bool = True,
    partition_bytes: int = DEFAULT_PARTITION_BYTES,
    index_path: str | None = None,
) -> DataFrame:
    _register_data_source(spark)
    indexes = IndexStore(
        *(Folder(spark, p).uri for p in (path, index_path or new_scratch_path(spark)))
    )
    _index_large_archives(spark, indexes, partition_bytes)
    options = {"payloads": payloads, "partition_bytes": partition_bytes}
    records = spark.read.load(indexes.uri, "warc", index_path=indexes.folder, **options)
    # Spark 4.1 reuses the last filters pushed into a Python source for every later query on the same
    # DataFrame. This always-true condition is a barrier that blocks pushdown of later filters.
    return records.filter(where).filter(F.spark_partition_id() >= 0)


def _index_large_archives(
    spark: SparkSession, indexes: IndexStore, partition_bytes: int
) -> None:
    """Index archives that would cause stragglers, one task each (always fewer tasks than cores)."""
    archives = list_archives(indexes.uri)
    bytes_per_core = (
        sum(archive.size for archive in archives)
        // spark.sparkContext.defaultParallelism
    )
    large = (
        archive
        for archive in archives
        if archive.size > max(partition_bytes, bytes_per_core)
    )
    unindexed = [archive for archive in large if not indexes.offsets(archive)]

    def build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_id in batch["id"].to_pylist():
                indexes.build(
                    unindexed[archive_id], min(partition_bytes, INDEX_SPACING)
                )
            yield batch

    if unindexed:
        spark.range(len(unindexed), numPartitions=len(unindexed)).mapInArrow(
            build_indexes, "id long"
        ).collect()


def _record_id(*columns: str) -> Column:
    """Derive a deterministic UUID from ``columns``, so that task retries produce the same id."""
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _register_data_source(spark: SparkSession) -> None:
    # Writes resolve the data source from the thread's active session, which is unset in new threads.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    with _REGISTRATION_LOCK:
        spark.dataSource.register(WarcDataSource)
