"""Small test corpora. All words, URLs and low-quality text are synthetic."""

import random
from collections.abc import Iterable, Sequence
from math import inf, nan
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.llm.plain import Doc
from tests.support import frame, tuples

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "source", "lang"], pa.string()),
    },
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Names of the operators' output and intermediate columns, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    kept n_words measures content digest salt rank text_hash fingerprint row_key size copies shares
    pattern plan draw copy slot shard_id score length offset payload others a.b
    block row training node count phrase n_shingles component_id code error components words serial
""".split()

# Two synthetic words that collide under additive hashes over 8-byte blocks.
COLLIDING_WORDS = ("yz$hecup![xa000a", "yz$gdbto![xb111b")

_SYLLABLES = "ta ri mo ne su ka lé vi do pa".split()
_VOCABULARY = [*_SYLLABLES, *(a + b for a in _SYLLABLES for b in _SYLLABLES)]


def prose(seed: int, n_words: int) -> str:
    weights = [1 / rank for rank in range(5, len(_VOCABULARY) + 5)]
    return " ".join(random.Random(seed).choices(_VOCABULARY, weights, k=n_words))


def junk(seed: int, n_words: int) -> str:
    return " ".join(
        word + "#$%"[len(word) % 3] * 3 for word in prose(seed, n_words).split()
    )


def make_edge_case_documents() -> list[tuple]:
    """Build documents that cover edge cases.

    Includes nulls, empty and long texts, duplicate rows and ids, exact and near-duplicate texts,
    and shared passages.
    """
    passage, original = prose(1, 70), prose(2, 600)
    docs = [
        (0, None),
        (1, ""),
        (2, " \t\r\n\v\f "),
        (3, "One"),
        (4, "oNE"),
        (5, "É\u00a0é\u2003x\x1cy\x85z \x00 😀 <|endoftext|> it's  \n\n 12,5"),
        (6, original),
        (-7, original.replace(" ", " \n\t", 40)),
        (8, original + " coda"),
        (9, f"{prose(3, 33)} {passage} {prose(4, 5)}"),
        (10, f"{passage}\n{prose(5, 400)}\n{passage}\n \n \n"),
        (11, prose(6, 30_000)),
        (12, "x" * 70_000),
        (13, "echo " * 500),
        (14, prose(7, 60)),
        (14, prose(7, 60)),
        (15, prose(8, 60)),
        (15, f"{prose(9, 60)} {passage}"),
        (None, prose(10, 80)),
        (None, original),
        (None, None),
        (2**62, junk(11, 90)),
        *((100 + n, prose(100 + n, 25 + 9 * n)) for n in range(40)),
        *((200 + n, junk(200 + n, 40 + 9 * n)) for n in range(15)),
    ]
    sources = ["hot", "hot", "É", "Z", None, "hot", ""]
    langs = ["en", None, "en", "und", "é"]
    return [
        (*doc, sources[i % len(sources)], langs[i % len(langs)])
        for i, doc in enumerate(docs)
    ]


def make_edge_case_embeddings() -> list[tuple]:
    """Build coarse embeddings with many ties, duplicate rows and ids, and invalid vectors."""
    rng = random.Random(0)
    rows = [
        (n, rng.choices([-0.3, 0, 0.3], k=16), [1, 1, None, 2][n % 4])
        for n in range(120)
    ]
    invalid_vectors = [
        None,
        [],
        [0.5] * 8,
        *([0.5] * 15 + [x] for x in (None, nan, inf, -inf)),
    ]
    return [
        *rows,
        *(rows[0], rows[50], (1, [-1e-9] * 16, 3), (None, [900.0] * 16, 1)),
        *((-n, vector, 4) for n, vector in enumerate(invalid_vectors, 1)),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    large_html = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>" * 4
    return {
        "documents": make_edge_case_documents(),
        "embeddings": make_edge_case_embeddings(),
        "labels": [
            *((100 + n, 1) for n in range(30)),
            *((200 + n, 0) for n in range(12)),
            *[(11, 1), (100, 1), (101, None), (None, 1), (999, 0)],
        ],
        "pages": [
            (3, "http://a.example/3", large_html),
            (1, "http://a.example/é\r\nWARC-Type: forged", large_html),
            (2, None, large_html),
            (2, None, large_html),
            (None, "http://a.example/none", large_html),
            *((10 + n, "", "é" * 49 + "x") for n in range(2)),
            *((20 + n, "http://b.example/", "é" * 50) for n in (0, 0, 1)),
            (20, "http://b.example/same-id", "é" * 50),
            (30, "http://c.example/", None),
            (31, "http://c.example/", ""),
            (32, "http://c.example/long", prose(12, 100_000)),
        ],
    }


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each table, plus the conflicting columns, as three Parquet files. Return the directory."""
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(rows, pa.schema(fields))
        for col_name in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                col_name, pa.array([col_name] * len(rows), pa.string())
            )
        (data_dir / f"{name}.parquet").mkdir()
        for partition_id in range(3):
            partition = table.take(
                pa.array(range(partition_id, len(rows), 3), pa.int64())
            )
            pq.write_table(
                partition, data_dir / f"{name}.parquet" / f"{partition_id}.parquet"
            )
    return str(data_dir)


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return frame(spark, docs, "doc_id BIGINT, text STRING")


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name, fields in SCHEMAS.items():
            conn.register(
                name, pq.read_table(f"{data_dir}/{name}.parquet", columns=[*fields])
            )
        return tuples(conn.sql(sql).to_arrow_table())
