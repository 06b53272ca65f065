"""Near-duplicate detection with MinHash LSH, verified by the Jaccard similarity of shingle sets.

Identical texts collapse into one *node*. Nodes that share an LSH band, directly or transitively,
form a candidate *group*. Candidate pairs are never materialized: a task receives the texts of a
whole group and returns a spanning forest of the edges verified on the full shingle sets.

A group too large for one task is split into chunks. This usually has one of two causes:

- Boilerplate connects dissimilar texts. Regrouping by their rarest shingles separates them.
- Very many texts are near duplicates. Comparing adjacent chunks connects most of them. Only the
  texts left outside the largest component are then compared with every chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import column_exprs, aliased_columns
from tillroll.llm.arrays import lexical_argsort, mix, concat_ranges
from tillroll.llm.components import find_connected_components
from tillroll.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    Records,
    answered,
    map_blocks,
    store_blocks,
    map_blocks_with_responses,
)
from tillroll.llm.frames import (
    end_of_phase,
    select_id_and_text,
    select_rows_by_key,
    text_hash,
)
from tillroll.llm.shingle_sets import (
    band_keys,
    find_component_roots,
    shingle_hashes,
    sketch_texts,
)
from tillroll.llm.words import batch_by_size, row_slices
from tillroll.scale.joins import broadcast_or_salted_join
from tillroll.scale.scratch import ScratchSlot, staged

# Texts are weighted by shingle count. This minimum bounds the number of texts per chunk.
_MIN_WEIGHT = 256
# Comparing adjacent chunks in a ring covers all pairs for up to this many chunks.
_RING_COVERS = 3
# Nodes in a skewed bucket connect to its minimum node via one intermediate per id range this wide.
_NODES_PER_LANE = 4096

_SHINGLE_SET_TYPE = pa.struct(
    {"node": pa.int64(), "n_shingles": pa.int64(), "keys": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match if their Jaccard similarity is at least ``percent``/100.

    Two sets of similarity ``s`` share no band with a probability of about ``(1 - s ** band_rows) **
    bands``. With the defaults that is 8 in a million at 0.8, and 2 in a billion at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    band_rows: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "the sizes must be positive, and percent between 1 and 100"
            )


DEFAULT_SIMILARITY = SimilarityConfig()


def similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    chunk_shingles: int = 500_000,
) -> DataFrame:
    """Cluster documents with similar shingle sets into connected components.

    Returns one row per input row with ``doc_id``, ``n_shingles`` (the size of its shingle set),
    ``component_id`` (the smallest id in its component), ``kept`` (whether that is its own id) and
    ``text_hash``. Words are compared after ASCII lowercasing. A task verifies about twice
    ``chunk_shingles`` shingles at a time; this setting does not affect the result.

    A text shorter than a shingle counts as one shingle, and long texts are processed in pieces. A
    null text or one without words has an empty set and matches nothing. Duplicate rows get
    identical results. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input returns no rows.
    """
    digest = F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b""))
    texts = select_id_and_text(docs).withColumns(
        {"digest": digest, "text_hash": text_hash()}
    )
    sketches = staged(_compute_sketches(texts, similarity))

    def compute_component_ids() -> DataFrame:
        node_aggs = aliased_columns(
            doc_id="min(doc_id)", copies="count(*)", bands="first(bands)"
        )
        nodes = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(*node_aggs)
        )
        nodes = end_of_phase(nodes.withColumn("node", F.monotonically_increasing_id()))
        groups = _group_by_shared_keys(
            nodes.selectExpr("node", "explode(bands) AS key")
        )
        members = staged(nodes.drop("bands").join(groups, "node"))
        member_texts = broadcast_or_salted_join(
            texts["digest", "text"], members["digest", "node"], ["digest"]
        )
        candidates = end_of_phase(member_texts.drop("digest").dropDuplicates(["node"]))

        roots = _CandidateVerifier(candidates, similarity, chunk_shingles).roots(
            members
        )
        duplicates = nodes.join(roots, "node", "left").filter(
            "root IS NOT NULL OR copies > 1"
        )
        duplicates = staged(
            duplicates.selectExpr("digest", "doc_id", "coalesce(root, node) AS root")
        )
        component_ids = staged(
            duplicates.groupBy("root").agg(*aliased_columns(component_id="min(doc_id)"))
        )
        return broadcast_or_salted_join(duplicates, component_ids, ["root"]).select(
            "digest", "component_id"
        )

    labels = ScratchSlot().replace(compute_component_ids)
    return (
        broadcast_or_salted_join(sketches.drop("bands"), labels, ["digest"], "left")
        .withColumns(column_exprs(component_id="coalesce(component_id, doc_id)"))
        .withColumns(column_exprs(kept="doc_id <=> component_id"))
        .select("doc_id", "n_shingles", "component_id", "kept", "text_hash")
    )


def drop_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the full rows that ``similar_documents`` keeps, deduplicated by id and text."""
    return select_rows_by_key(docs, similar_documents(docs, similarity).filter("kept"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_size = similarity.bands * similarity.band_rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, batch_texts in row_slices(batches, row_bytes=2 * sketch_size):
            n_shingles, sketches = sketch_texts(
                batch_texts, similarity.shingle_words, sketch_size
            )
            keys = band_keys(sketches, similarity.bands).reshape(-1)
            bands = pa.ListArray.from_arrays(
                np.arange(0, len(keys) + 1, similarity.bands), keys
            )
            column_names = [*rows.column_names, "n_shingles", "bands"]
            yield pa.record_batch([*rows.columns, n_shingles, bands], column_names)

    schema = (
        "doc_id long, digest binary, text_hash long, n_shingles long, bands array<long>"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _group_by_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Group ``(node, key)`` rows by shared keys into ``(node, group)``, omitting isolated nodes."""
    buckets = node_keys.groupBy("key").agg(
        *aliased_columns(least="min(node)", size="count(*)")
    )
    shared_buckets = end_of_phase(buckets.filter("size > 1").drop("size"))
    node_range_window = Window.partitionBy(
        "least", F.expr(f"node DIV {_NODES_PER_LANE}")
    )
    edges = (
        broadcast_or_salted_join(node_keys, shared_buckets, ["key"])
        .select("node", "least")
        .distinct()
        .withColumn("via", F.min("node").over(node_range_window))
        .selectExpr("node AS a", "IF(node = via, least, via) AS b")
    )
    return find_connected_components(edges).toDF("node", "group")


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidates on full shingle sets. ``texts`` maps each ``node`` to its ``text``."""

    texts: DataFrame
    similarity: SimilarityConfig
    chunk_shingles: int

    def roots(self, members: DataFrame) -> DataFrame:
        """Return ``(node, root)`` for ``(node, group, n_shingles)`` rows with a verified match."""
        members = self._with_chunks(members)
        is_oversized = F.col("chunks") > _RING_COVERS
        if not (oversized := members.filter(is_oversized)).isEmpty():
            regrouped = oversized.drop("group").join(
                _group_by_shared_keys(self._prefixes(oversized)), "node"
            )
            members = members.filter(~is_oversized).unionByName(
                self._with_chunks(regrouped)
            )

        ring_tiles_expr = "explode(array_distinct(transform(array(0, 1), n -> (chunk + n) % chunks))) AS tile"
        chunked = members.withColumns(
            column_exprs(chunk="pmod(xxhash64(node), chunks)")
        )
        ring_edges = self._links(chunked.selectExpr("*", ring_tiles_expr))
        roots = find_connected_components(ring_edges)
        if (oversized := members.filter(is_oversized)).isEmpty():
            return roots
        remaining_edges = self._links(
            self._remaining_tiles(oversized.join(roots, "node", "left"))
        )
        return find_connected_components(remaining_edges.union(ring_edges))

    def _with_chunks(self, members: DataFrame) -> DataFrame:
        """Add ``chunks``, the group's chunk count. Two chunks fit in one task and are merged."""
        members = members.select("node", "group", "n_shingles")
        chunk_counts = members.groupBy("group").agg(
            *aliased_columns(chunks=self._chunks_of("true"))
        )
        chunk_counts = chunk_counts.withColumns(
            column_exprs(chunks="IF(chunks = 2, 1, chunks)")
        )
        return staged(
            broadcast_or_salted_join(members, staged(chunk_counts), ["group"])
        )

    def _chunks_of(self, condition: str) -> str:
        """Build SQL for the chunk count of texts matching ``condition``, at most one per text."""
        weight_expr = (
            f"least(greatest(n_shingles, {_MIN_WEIGHT}), {self.chunk_shingles})"
        )
        return f"ceil(sum(IF({condition}, {weight_expr}, 0)) / {self.chunk_shingles})"

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return spanning forest edges ``(a, b)`` for the matches within each ``(group, tile)``."""
        shingle_words = self.similarity.shingle_words
        percent = self.similarity.percent
        shingles_per_pass = 3 * self.chunk_shingles

        def verify_tile(tile: pa.Table) -> pa.Table:
            nodes = tile["node"].to_numpy()
            texts = tile["text"].combine_chunks()
            n_passes = int(tile["n_shingles"].to_numpy().sum()) // shingles_per_pass + 1
            roots = (
                nodes[find_component_roots(texts, shingle_words, percent, n_passes)]
                if len(nodes) > 1
                else nodes
            )
            return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

        tile_texts = tiles.select("node", "group", "tile", "n_shingles").join(
            self.texts, "node"
        )
        return end_of_phase(
            tile_texts.groupBy("group", "tile").applyInArrow(
                verify_tile, "a long, b long"
            )
        )

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Pair each chunk outside a group's largest component with the group's other chunks."""
        members = staged(members.withColumns(column_exprs(root="coalesce(root, node)")))
        component_sizes = members.groupBy("group", "root").count()
        largest_components = staged(
            component_sizes.groupBy("group").agg(
                *aliased_columns(core="max_by(root, count)")
            )
        )
        members = broadcast_or_salted_join(members, largest_components, ["group"])
        chunk_aggs = aliased_columns(
            outer=self._chunks_of("root != core"), inner=self._chunks_of("root = core")
        )
        chunk_counts = staged(
            members.groupBy("group").agg(*chunk_aggs).filter("outer > 0")
        )
        chunk_expr = "IF(root = core, outer + pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))"
        partners_expr = (
            "explode(sequence(0, outer - 1 + IF(root = core, 0, inner))) AS partner"
        )
        tile_expr = (
            "shiftleft(least(chunk, partner), 32) + greatest(chunk, partner) AS tile"
        )
        return (
            broadcast_or_salted_join(members, chunk_counts, ["group"])
            .selectExpr("*", f"{chunk_expr} AS chunk", partners_expr)
            .filter("chunk != partner")
            .selectExpr("*", tile_expr)
        )

    def _prefixes(self, members: DataFrame) -> DataFrame:
        """Return ``(node, key)`` for each node's rarest shingles in its group, if they are shared.

        This is prefix filtering. A set of ``n`` shingles shares at least ``percent`` of them with
        any similar set. Under a common ordering, their first shared shingle is therefore among the
        first ``n * (100 - percent) / 100 + 1`` of each. Hash collisions only lengthen that prefix.
        """
        similarity = self.similarity
        block_shingles = self.chunk_shingles

        def iter_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for rows, texts in row_slices(batches):
                for row, text in zip(rows.to_pylist(), texts, strict=True):
                    hashes = shingle_hashes(text, similarity.shingle_words) ^ row.pop(
                        "group"
                    )
                    yield row | {"keys": (mix(hashes) >> 1).view(np.int64)}

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in batch_by_size(
                iter_shingle_sets(batches), lambda row: len(row["keys"]), block_shingles
            ):
                yield pa.record_batch(
                    {"sets": pa.array([block], pa.list_(_SHINGLE_SET_TYPE))}
                )

        def get_block_keys(block: pa.Table) -> np.ndarray:
            return block["sets"][0].values.field("keys").flatten().to_numpy()

        def build_requests(block: pa.Table) -> Records:
            keys, counts = np.unique(get_block_keys(block), return_counts=True)
            return exchange.ask(block, pa.record_batch({"key": keys, "count": counts}))

        def select_prefix_keys(block: pa.Table, key_counts: Records) -> Records:
            nodes, set_sizes, key_lists = block["sets"][0].values.flatten()
            keys, key_indices = np.unique(get_block_keys(block), return_inverse=True)
            lengths = key_lists.value_lengths().to_numpy()
            counts = key_counts["count"].to_numpy()[key_indices]
            node_indices = np.repeat(np.arange(len(nodes)), lengths)
            max_unmatched = set_sizes.to_numpy() * (100 - similarity.percent) // 100
            selected = lexical_argsort([node_indices, counts, key_indices])[
                concat_ranges(0, lengths) <= max_unmatched[node_indices]
            ]
            selected = selected[counts[selected] > 1]
            return pa.record_batch(
                {
                    "node": nodes.take(node_indices[selected]),
                    "key": keys[key_indices[selected]],
                }
            )

        n_shards = members.groupBy().sum("n_shingles").first()[0] // block_shingles + 1
        exchange = Exchange(n_shards, 2**63, {"count": np.add})
        texts = members.select("node", "n_shingles", "group").join(self.texts, "node")
        schema = "sets array<struct<node: long, n_shingles: long, keys: array<long>>>"
        blocks = store_blocks(texts.mapInArrow(build_blocks, schema))
        key_counts = answered(
            exchange, map_blocks(blocks, build_requests, MESSAGE_SCHEMA)
        )
        return staged(
            map_blocks_with_responses(
                blocks, key_counts, select_prefix_keys, "node long, key long"
            )
        )
