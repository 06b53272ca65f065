"""A Parquet table with atomic batch updates, for clusters without a table format.

Rows are hash-partitioned into shards. Each load writes only the affected shards to a new folder,
then publishes a small commit file listing every shard's current parts and the loads applied so
far. Readers use the latest commit, so an interrupted write leaves the table consistent, and
replayed loads are detected. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from statistics import mode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.files import Folder, Journal
from tillroll.functions.columns import column_exprs
from tillroll.scale.scratch import checkpointed

SHARD_COUNT = 4096

# IDs are assigned sequentially, so the orders in a recent load fall into a few blocks of this size.
IDS_PER_BLOCK = 1_000_000

# Number of same-generation parts that triggers compaction into one part of the next generation.
PARTS_PER_GENERATION = 8

# Computes the new contents of the affected shards from their existing rows and the incoming rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def id_block_expr(column: str) -> str:
    """Return a shard expression that co-locates consecutive order or check IDs."""
    return f"{column} DIV {IDS_PER_BLOCK}"


@dataclass(frozen=True)
class _Commit:
    """Commit metadata. ``parts[shard]`` maps each data folder to its compaction generation."""

    version: int = 0
    parts: dict[str, dict[str, int]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    def holds(self, feed: str | None, sequence: int) -> bool:
        return self.applied.get(feed, -1) >= sequence


@dataclass(frozen=True)
class MergeTable:
    """A sharded table at ``path``. ``shard_by`` is a SQL expression over immutable key columns.

    Writes that specify a ``feed`` are idempotent: they are skipped if a load from that feed with
    the same or a higher ``sequence`` has already been committed.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    shard_by: str

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to the shards of the rows in ``near``."""
        commit = self._latest_commit()
        return self._read_parts(
            commit.parts if near is None else self._parts_near(commit, near)
        )

    def holds(self, feed: str, sequence: int) -> bool:
        return self._latest_commit().holds(feed, sequence)

    def merge(
        self,
        df: DataFrame,
        merge_fn: MergeFunction,
        feed: str | None = None,
        sequence: int = 0,
    ) -> None:
        """Merge ``df`` by rewriting affected shards (copy-on-write). Suits large, rare loads."""
        commit = self._latest_commit()
        if commit.holds(feed, sequence):
            return
        df = checkpointed(df) if commit.parts else df
        affected = self._parts_near(commit, df)
        self._write(
            commit, merge_fn(self._read_parts(affected), df), affected, feed, sequence
        )

    def append(
        self,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame],
        feed: str,
        sequence: int,
    ) -> None:
        """Append ``df`` as new parts, at a cost independent of the existing table size.

        Readers combine the parts (merge-on-read). ``compact_fn`` periodically compacts parts of the
        same generation, so each row is rewritten O(log n) times over n loads.
        """
        commit = self._latest_commit()
        if not commit.holds(feed, sequence):
            commit = self._write(commit, df, {}, feed, sequence)
        while to_compact := {
            shard: selected
            for shard, parts in commit.parts.items()
            if (selected := _select_parts_to_compact(parts))
        }:
            commit = self._write(
                commit, compact_fn(self._read_parts(to_compact)), to_compact
            )

    def superseded_folders(self) -> list[str]:
        """List data folders of earlier loads that are no longer referenced. Deletes nothing."""
        commit = self._latest_commit()
        folders = (
            f"data/{name}" for name in Folder(self.spark, f"{self.path}/data").names()
        )
        candidates = {
            folder for folder in folders if folder < f"data/{commit.version + 1:010d}"
        }
        referenced = {folder for parts in commit.parts.values() for folder in parts}
        return sorted(f"{self.path}/{folder}" for folder in candidates - referenced)

    def _write(
        self,
        commit: _Commit,
        df: DataFrame,
        replaced: Mapping[str, Mapping[str, int]],
        feed: str | None = None,
        sequence: int = 0,
    ) -> _Commit:
        """Write ``df`` in place of the ``replaced`` parts and publish the next commit."""
        folder = f"data/{commit.version + 1:010d}-{uuid.uuid4().hex}"
        (
            df.to(self._read_parts({}).schema.toNullable())
            .withColumns(column_exprs(shard=self._shard))
            .hint("rebalance", "shard")
            .write.partitionBy("shard")
            .parquet(f"{self.path}/{folder}")
        )
        parts = {
            shard: {
                part: gen
                for part, gen in folders.items()
                if part not in replaced.get(shard, ())
            }
            for shard, folders in commit.parts.items()
        }
        for shard in Folder(self.spark, f"{self.path}/{folder}").names():
            generation = max(replaced.get(shard, {}).values(), default=-1) + 1
            parts.setdefault(shard, {})[folder] = generation
        applied = commit.applied if feed is None else commit.applied | {feed: sequence}
        commit = _Commit(commit.version + 1, parts, applied)
        self._commits().write(commit.version, asdict(commit))
        return commit

    @property
    def _shard(self) -> str:
        return f"pmod(xxhash64({self.shard_by}), {SHARD_COUNT})"

    def _commits(self) -> Journal:
        return Journal(self.spark, f"{self.path}/commits")

    def _latest_commit(self) -> _Commit:
        commit_log = self._commits()
        version = commit_log.last_number()
        return _Commit(**commit_log.read(version)) if version else _Commit()

    def _parts_near(self, commit: _Commit, df: DataFrame) -> dict[str, dict[str, int]]:
        if not commit.parts:
            return {}
        affected_shards = {
            f"shard={n}" for (n,) in df.selectExpr(self._shard).distinct().collect()
        }
        return {
            shard: parts
            for shard, parts in commit.parts.items()
            if shard in affected_shards
        }

    def _read_parts(self, parts: Mapping[str, Iterable[str]]) -> DataFrame:
        paths = [
            f"{self.path}/{folder}/{shard}"
            for shard in parts
            for folder in parts[shard]
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).filter("false")
        return self.spark.read.schema(self.schema).parquet(*paths)


def _select_parts_to_compact(parts: Mapping[str, int]) -> dict[str, int]:
    """Return the parts in a shard's most common generation, if there are enough to compact."""
    target_generation = mode(parts.values()) if parts else None
    candidates = {
        folder: gen for folder, gen in parts.items() if gen == target_generation
    }
    return candidates if len(candidates) >= PARTS_PER_GENERATION else {}
