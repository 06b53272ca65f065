"""Product quantization in exact integer arithmetic, compressing each subvector to one byte.

Each subspace has a codebook, trained on all vectors with Lloyd's algorithm. Between iterations,
vectors are stored with their ``distance_bounds``, so the next iteration can skip most distance
computations. Each iteration scans the vectors once. Only the codebooks and their aggregates, whose
size is fixed by the parameters, are held on the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tillroll.functions.columns import aliased_columns
from tillroll.llm.distance_bounds import (
    DistanceBounds,
    adapt_bound_count,
    reassign,
    resize_bounds,
    search,
    squared_distances,
)
from tillroll.llm.frames import column
from tillroll.llm.parcels import strings_from_buffers, get_string_buffers
from tillroll.scale.scratch import ScratchSlot

# Number of vector components a task processes per batch.
_COMPONENTS_AT_ONCE = 500_000


@dataclass(frozen=True)
class Codebooks:
    """Trained codebooks. ``entries[subspace, index]`` is a centroid, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].reshape(-1) / self.scale


def compress_vectors(
    vectors: DataFrame,
    vector_col: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on all rows and replace ``vector_col`` with ``code`` and ``error`` columns.

    Each component ``x`` is quantized to ``floor(scale * x)``. Codebooks are initialized from the rows
    with the smallest ``vec_id``. Each iteration assigns every subvector to its nearest centroid
    (lowest index on ties) and updates each non-empty cluster's centroid to the floor of its mean.
    ``code`` holds one byte per subvector from a final assignment, and ``error`` is the sum of squared
    distances to those centroids. Both overwrite input columns of the same name; other columns are kept.

    A row is dropped if its vector is null or empty, contains a null or non-finite component, or does
    not have the most common dimension (the smaller on ties). Duplicate rows are counted separately.
    Null ids sort last, and equal ids are ordered by vector. With fewer rows than ``entries`` the
    codebooks are smaller, and with no rows they are empty. Raises ``ValueError`` if the dimension is
    not divisible by ``parts``, or if components are so large that the error could overflow 64 bits.
    """
    if not 1 <= entries <= 256 or parts < 1 or rounds < 0:
        raise ValueError(
            "there must be 1 to 256 entries, a part or more, and no negative rounds"
        )
    slot = ScratchSlot()
    points = slot.replace(lambda: _quantize_vectors(vectors, vector_col, scale))
    dim, component_type = _infer_dimension_and_dtype(points, parts)
    points = points.filter(F.size("components") == dim)
    seed_df = points.orderBy(F.asc_nulls_last("row.vec_id"), "components").limit(
        entries
    )
    seeds = np.array(
        [row.components for row in seed_df.select("components").collect()], np.int64
    )
    codebooks = seeds.reshape(len(seeds), parts, dim // parts).swapaxes(0, 1)

    step = _Assignment(None, codebooks, [len(seeds) // 4] * parts, component_type)
    for _ in range(rounds if len(seeds) else 0):
        points = slot.replace(partial(step.with_bounds, points))
        step = step.following(points)
    return Codebooks(step.books, scale), slot.replace(partial(step.with_codes, points))


@dataclass(frozen=True)
class _Assignment:
    """One assignment step over the points. Stored bounds refer to the ``earlier`` codebooks, if any.

    ``tracked`` is the number of next-nearest centroids to track in each subspace.
    """

    earlier: np.ndarray | None
    books: np.ndarray
    tracked: list[int]
    component_type: np.dtype

    def with_bounds(self, points: DataFrame) -> DataFrame:
        """Update each point's bounds. The last row of a partition holds its aggregates in ``tallies``."""

        def assign_centroids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            stats = np.zeros(self._tally_shape, np.int64)
            for (batch, subvectors), next_slice in pairwise(
                chain(self._slices(batches), [None])
            ):
                bounds = list(self._bounds(batch, subvectors))
                for subspace_stats, values, subspace_bounds in zip(
                    stats, subvectors, bounds, strict=True
                ):
                    np.add.at(
                        subspace_stats[:, :-2], subspace_bounds.entries[:, 0], values
                    )
                    np.add.at(subspace_stats[:, -2], subspace_bounds.entries[:, 0], 1)
                    np.add.at(subspace_stats[:, -1], subspace_bounds.settled_by, 1)
                flat_stats = stats.ravel()[: 0 if next_slice else None]
                stats_array = pa.ListArray.from_arrays(
                    [0] * len(batch) + [len(flat_stats)], flat_stats
                )
                components = _to_binary_array(
                    subvectors.swapaxes(0, 1).astype(self.component_type)
                )
                columns = [
                    batch["row"],
                    components,
                    *map(_serialize_bounds, bounds),
                    stats_array,
                ]
                yield pa.record_batch(columns, ["row", *binary_cols, "tallies"])

        binary_cols = ["components", *self._names]
        fields = [
            points.schema["row"],
            *(StructField(name, BinaryType()) for name in binary_cols),
        ]
        schema = StructType(fields).add("tallies", ArrayType(LongType()))
        return points.drop("tallies").mapInArrow(assign_centroids, schema)

    def with_codes(self, points: DataFrame) -> DataFrame:
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, subvectors in self._slices(batches):
                centroid_ids = np.array(
                    [bounds.entries[:, 0] for bounds in self._bounds(batch, subvectors)]
                )
                centroids = np.take_along_axis(
                    self.books, centroid_ids[:, :, None], axis=1
                )
                yield pa.record_batch(
                    {
                        "row": batch["row"],
                        "code": _to_binary_array(centroid_ids.T.astype(np.uint8)),
                        "error": squared_distances(subvectors, centroids).sum(axis=0),
                    }
                )

        schema = points.schema[:1].add("code", "binary").add("error", "long")
        return (
            points.drop("tallies")
            .mapInArrow(encode, schema)
            .select("row.*", "code", "error")
        )

    def following(self, points: DataFrame) -> "_Assignment":
        """Recompute the centroids from this step's ``with_bounds`` output and return the next step."""
        grouped = points.selectExpr("posexplode(tallies) AS (cell, value)").groupBy(
            "cell"
        )
        totals = (
            grouped.agg(F.sum(F.col("value").cast("decimal(38, 0)")))
            .toArrow()
            .sort_by("cell")
        )
        stats = np.array([*map(int, totals[1].to_pylist())], object).reshape(
            self._tally_shape
        )
        sums = stats[:, :-1, :-2]
        counts = stats[:, :-1, -2, None]
        codebooks = np.where(
            counts > 0, sums // np.maximum(counts, 1), self.books
        ).astype(np.int64)
        pruning_stats = zip(stats[:, :, -1].astype(np.int64), self.tracked, strict=True)
        tracked = [
            adapt_bound_count(hits[: n_tracked + 2], codebooks.shape[1])
            for hits, n_tracked in pruning_stats
        ]
        return _Assignment(self.books, codebooks, tracked, self.component_type)

    @property
    def _tally_shape(self) -> tuple[int, int, int]:
        """Shape of the aggregates: component sums, point count and pruning count per subspace and centroid."""
        n_subspaces, n_centroids, subspace_dim = self.books.shape
        return n_subspaces, n_centroids + 1, subspace_dim + 2

    @property
    def _names(self) -> list[str]:
        return [f"bounds_{subspace}" for subspace in range(len(self.books))]

    def _slices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batch slices with their components indexed as ``[subspace, row, position]``."""
        n_subspaces, _, subspace_dim = self.books.shape
        for batch in batches:
            slice_size = _COMPONENTS_AT_ONCE // (n_subspaces * subspace_dim) + 1
            for rows in (
                batch[start : start + slice_size]
                for start in range(0, len(batch), slice_size)
            ):
                if pa.types.is_list(rows["components"].type):
                    values = rows["components"].flatten().to_numpy()
                else:
                    values = _flatten_binary_array(rows["components"]).view(
                        self.component_type
                    )
                yield rows, values.astype(np.int64).reshape(
                    -1, n_subspaces, subspace_dim
                ).swapaxes(0, 1)

    def _bounds(
        self, batch: pa.RecordBatch, parts: np.ndarray
    ) -> Iterator[DistanceBounds]:
        for subspace, (name, n_tracked) in enumerate(
            zip(self._names, self.tracked, strict=True)
        ):
            if self.earlier is None:
                yield search(parts[subspace], self.books[subspace], n_tracked)
            else:
                previous_bounds = resize_bounds(
                    _deserialize_bounds(batch[name]), n_tracked
                )
                yield reassign(
                    parts[subspace],
                    self.earlier[subspace],
                    self.books[subspace],
                    previous_bounds,
                )


def _quantize_vectors(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    values = column(vector_col).cast("array<double>")
    replaced_cols = (vector_col.lower(), "code", "error")
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_valid = (F.size(values) > 0) & F.forall(
        values, lambda x: F.abs(x) < float("inf")
    )
    passthrough_cols = [
        column(name) for name in vectors.columns if name.lower() not in replaced_cols
    ]
    components = F.transform(values, lambda x: F.floor(x * scale))
    return (
        vectors.filter(is_valid)
        .select(F.struct(*passthrough_cols), components)
        .toDF("row", "components")
    )


def _infer_dimension_and_dtype(points: DataFrame, parts: int) -> tuple[int, np.dtype]:
    """Return the most common vector dimension and the narrowest dtype for those vectors' components."""
    dim_stats = points.groupBy(*aliased_columns(length="size(components)")).agg(
        *aliased_columns(
            n="count(*)",
            low="min(array_min(components))",
            high="max(array_max(components))",
        )
    )
    dim, _, low, high = dim_stats.orderBy(F.desc("n"), "length").first() or (
        parts,
        0,
        0,
        0,
    )
    if dim % parts:
        raise ValueError(
            f"vectors of length {dim} cannot be cut into {parts} equal parts"
        )
    if dim * (max(high, 0) - min(low, 0)) ** 2 >= 2**63:
        raise ValueError(
            "the components are too large for 64-bit errors; choose a smaller scale"
        )
    return dim, np.min_scalar_type(min(low, -high - 1, -1))


def _bounds_dtype(n_tracked: int) -> np.dtype:
    formats = ("u1", (n_tracked + 1,)), "<u4", ("<u4", (n_tracked + 1,)), "u1"
    return np.dtype({"names": DistanceBounds._fields, "formats": formats})


def _serialize_bounds(bounds: DistanceBounds) -> pa.Array:
    return _to_binary_array(
        np.rec.fromarrays(bounds, _bounds_dtype(bounds.entries.shape[1] - 1))
    )


def _deserialize_bounds(serialized: pa.Array) -> DistanceBounds:
    data = _flatten_binary_array(serialized)
    base_size = _bounds_dtype(0).itemsize
    bound_size = _bounds_dtype(1).itemsize - _bounds_dtype(0).itemsize
    records = data.view(
        _bounds_dtype((len(data) // len(serialized) - base_size) // bound_size)
    )
    return DistanceBounds(
        *(records[name].astype(np.int64) for name in DistanceBounds._fields)
    )


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Parquet writes much faster than a numeric list."""
    data = np.frombuffer(rows.tobytes(), np.uint8)
    return strings_from_buffers(
        np.arange(0, len(data) + 1, len(data) // len(rows)), data
    )


def _flatten_binary_array(binary_array: pa.Array) -> np.ndarray:
    offsets, data = get_string_buffers(binary_array)
    return data[offsets[0] : offsets[-1]]
