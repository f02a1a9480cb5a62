"""Exact k-means clustering with zone map pruning.

Vectors are sorted once along a Hilbert curve and split into spatially compact blocks. Each block
stores its bounding box and vector sum. Every iteration uses box-to-centroid distances to prune
centroids that cannot be nearest to any vector in the block. Vectors are compared only with the
remaining candidates, and a block with a single candidate just contributes its precomputed sum.

The sort order affects pruning efficiency but never the result. The sort is the only shuffle, and it
distributes even a very large group of duplicate vectors across many tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorloom.llm.arrays import binary_column, flat_bytes, lengths_to_offsets
from creatorloom.llm.hilbert import hilbert_keys
from creatorloom.llm.integer_vectors import (
    TOTALS_SCHEMA,
    quantize_vectors,
    is_quantizable,
    update_centroids,
    as_double_vector,
    sum_by_centroid,
)
from creatorloom.operators.staging import IterationStager, staged

_KEY_BITS = 256
# Fraction of vectors allowed outside the grid on each side. Extending the grid to cover a few
# outliers would put all other vectors in one cell and leave them unsorted.
_GRID_OUTLIER_FRACTION = 0.02
# Approximate number of (block, centroid) pairs per batch when computing distance bounds.
_PAIR_BATCH_SIZE = 1024


class Grid(NamedTuple):
    """The Hilbert curve's hypercube, ``low`` to ``high``, and a dtype that fits any component."""

    dimensions: int
    low: int
    high: int
    stored_type: np.dtype

    def keys(self, points: np.ndarray) -> pa.Array:
        """Return the Hilbert index of the grid cell nearest to each point."""
        span = self.high - self.low + 1
        bits = max(1, min(span.bit_length(), _KEY_BITS // self.dimensions, 16))
        clipped = points.clip(self.low, self.high) - self.low
        return _rows_to_binary(hilbert_keys((clipped << bits) // span, bits))

    def unpacked(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        points = flat_bytes(column)[0].view(self.stored_type)
        return points.astype(np.int64).reshape(-1, self.dimensions)


class Centroids(NamedTuple):
    """Centroid coordinates, with one row of ``points`` per cluster in units of ``1 / scale``."""

    points: np.ndarray
    scale: int

    def suit(self, dimensions: int, scale: int) -> bool:
        return len(self.points) > 0 and (self.points.shape[1], self.scale) == (
            dimensions,
            scale,
        )


class ClusteringResult(NamedTuple):
    """Cluster ``assignments`` (one row per vector) and the final ``centroids`` in scaled units."""

    assignments: DataFrame
    centroids: np.ndarray
    scale: int

    @property
    def model(self) -> Centroids:
        return Centroids(self.centroids, self.scale)


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    block_rows: int = 128,
    start: Centroids | None = None,
) -> ClusteringResult:
    """Run k-means with ``clusters`` centroids on vectors quantized as ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``. Each
    iteration updates every centroid to the floor of its cluster's mean; empty clusters keep their
    centroid. Vectors are assigned to the nearest centroid, with ties broken by lowest index. The
    assignments contain ``vec_id``, ``cluster``, the squared ``distance`` and the number of
    ``candidates`` compared.

    To warm-start, pass a previous result's ``model`` as ``start``. All of its centroids are used,
    regardless of ``clusters``. With ``rounds=0``, vectors are assigned without updating the
    centroids. Iteration stops early once no centroid changes.

    Vectors are dropped if they are null, have the wrong length, contain a null or non-finite
    component, or are too large for exact distances. Duplicate rows are counted and returned
    separately. During initialization, equal IDs are ordered by vector and null IDs sort last.
    Having fewer vectors than ``clusters`` yields fewer centroids, and empty input yields no rows.
    Other columns are ignored.
    """
    if min(dimensions, clusters, block_rows) < 1:
        raise ValueError("Dimensions, clusters and rows per block must be positive.")
    if start and not start.suit(dimensions, scale):
        raise ValueError(
            f"The start needs centroids of {dimensions} dimensions at scale {scale}."
        )
    df = vectors.select(
        F.col(id_column).alias("id"), as_double_vector(vector_column).alias("vector")
    )
    df = df.filter(is_quantizable(F.col("vector"), dimensions, scale))
    id_type = df.schema["id"].dataType.simpleString()
    grid = _fit_grid(df, dimensions, scale)
    if start:
        centroids = start.points
    else:
        centroids = quantize_vectors(
            _select_initial_centroids(df, clusters, seed), dimensions, scale
        )

    blocks_df = _build_zone_map(df, grid, scale, block_rows, id_type)
    for _ in range(rounds if len(centroids) else 0):
        totals_df = blocks_df.drop("ids").mapInArrow(
            partial(_sum_by_centroid, grid, centroids), TOTALS_SCHEMA
        )
        previous = centroids
        centroids = update_centroids(centroids, totals_df)
        if np.array_equal(centroids, previous):
            break
    schema = f"vec_id {id_type}, cluster int, distance long, candidates int"
    assignments_df = blocks_df.drop("sum").mapInArrow(
        partial(_assign_clusters, grid, centroids), schema
    )
    return ClusteringResult(staged(assignments_df), centroids, scale)


def cluster_inertias(clustering: ClusteringResult) -> list[int]:
    """Return the within-cluster sum of squared distances for each cluster."""
    exact_sum = F.sum(F.col("distance").cast("decimal(28)"))
    sums = dict(clustering.assignments.groupBy("cluster").agg(exact_sum).collect())
    return [int(sums.get(cluster, 0)) for cluster in range(len(clustering.centroids))]


def find_candidate_centroids(
    low: np.ndarray, high: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return a (box, centroid) mask of the centroids that may be nearest to a point in each box.

    Each box's reference centroid minimizes the distance to the farthest corner. Another centroid
    is pruned if its squared distance exceeds the reference's throughout the box. The difference is
    linear in the point, so its minimum lies at a corner and can be computed per axis. This prunes
    every centroid whose minimum distance exceeds the reference's maximum, and often more.
    """
    to_low, to_high = ((bound[:, None] - centroids) ** 2 for bound in (low, high))
    reference = np.maximum(to_low, to_high).sum(axis=2).argmin(axis=1)[:, None]
    for sq_distances in (to_low, to_high):
        sq_distances -= sq_distances[np.arange(len(low))[:, None], reference]
    min_margin = np.minimum(to_low, to_high).sum(axis=2)
    return (min_margin < 0) | (min_margin == 0) & (
        np.arange(len(centroids)) <= reference
    )


def _fit_grid(df: DataFrame, dimensions: int, scale: int) -> Grid:
    min_component = F.array_min("vector")
    max_component = F.array_max("vector")
    stats = df.agg(
        F.percentile_approx(min_component, _GRID_OUTLIER_FRACTION, accuracy=200),
        F.percentile_approx(max_component, 1 - _GRID_OUTLIER_FRACTION, accuracy=200),
        F.min(min_component),
        F.max(max_component),
    ).first()
    low, high, *extremes = (math.floor(scale * (value or 0)) for value in stats)
    return Grid(dimensions, low, high, np.min_scalar_type(-max(map(abs, extremes)) - 1))


def _select_initial_centroids(df: DataFrame, count: int, seed: int) -> pa.Array:
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sample_df = df.orderBy(id_hash.asc_nulls_last(), "vector").limit(count)
    return sample_df.toArrow()["vector"].combine_chunks()


def _build_zone_map(
    df: DataFrame, grid: Grid, scale: int, block_rows: int, id_type: str
) -> DataFrame:
    """Build one row per block: ``size``, bounding box, ``sum``, ``ids`` and packed ``points``."""

    def add_hilbert_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = quantize_vectors(batch["vector"], grid.dimensions, scale)
            packed = _rows_to_binary(points.astype(grid.stored_type))
            yield pa.record_batch(
                {"id": batch["id"], "key": grid.keys(points), "point": packed}
            )

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = grid.unpacked(batch["point"])
            starts = np.arange(0, len(batch), block_rows)
            stored = points.astype(grid.stored_type)
            offsets = np.append(starts, len(batch))
            columns = {
                "size": np.diff(offsets),
                "low": _rows_to_binary(np.minimum.reduceat(stored, starts)),
                "high": _rows_to_binary(np.maximum.reduceat(stored, starts)),
                "sum": _rows_to_binary(np.add.reduceat(points, starts)),
                "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), batch["id"]),
                "points": binary_column(stored.ravel(), offsets * grid.dimensions),
            }
            yield pa.record_batch(columns)

    # Stage the input because the sort reads it twice, once to sample range boundaries.
    # The blocks then replace it on disk.
    stager = IterationStager()
    keyed_df = df.mapInArrow(
        add_hilbert_keys, f"id {id_type}, key binary, point binary"
    )
    keyed_df = stager.staged(
        keyed_df.withColumn("number", F.monotonically_increasing_id())
    )
    sorted_df = keyed_df.repartitionByRange("key", "number").sortWithinPartitions("key")
    schema = f"size long, low binary, high binary, sum binary, ids array<{id_type}>, points binary"
    return stager.staged(
        sorted_df.select("id", "point").mapInArrow(split_into_blocks, schema)
    )


def _iter_block_candidates(
    grid: Grid, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    step = max(1, _PAIR_BATCH_SIZE // max(len(centroids), 1))
    for batch in batches:
        for start in range(0, len(batch), step):
            blocks = batch[start : start + step]
            low = grid.unpacked(blocks["low"])
            high = grid.unpacked(blocks["high"])
            yield blocks, find_candidate_centroids(low, high, centroids)


def _find_nearest_centroids(
    points: np.ndarray, sizes: np.ndarray, candidates: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid among its block's candidates, and the squared distance.

    The nearest centroid c to x minimizes ``dot(c, c) - 2 * dot(x, c)``, which takes one matrix
    product per block. Floating-point products are much faster, so they are used whenever all sums
    stay within the exact integer range of float64.
    """
    max_abs = max(int(np.abs(matrix).max(initial=0)) for matrix in (points, centroids))
    dtype = np.float64 if 3 * points.shape[1] * max_abs**2 <= 2**53 else np.int64
    doubled = (2 * centroids).astype(dtype)
    sq_norms = (centroids**2).sum(axis=1).astype(dtype)
    nearest = np.zeros(len(points), np.int32)
    for (start, stop), is_candidate in zip(
        pairwise(lengths_to_offsets(sizes)), candidates
    ):
        candidate_ids = np.flatnonzero(is_candidate)
        scores = (
            sq_norms[candidate_ids]
            - points[start:stop].astype(dtype) @ doubled[candidate_ids].T
        )
        nearest[start:stop] = candidate_ids[scores.argmin(axis=1)]
    differences = points - centroids[nearest]
    return nearest, np.einsum("ij,ij->i", differences, differences)


def _sum_by_centroid(
    grid: Grid, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(centroids), grid.dimensions + 1), np.int64)
    for blocks, candidates in _iter_block_candidates(grid, centroids, batches):
        sizes = blocks["size"].to_numpy()
        is_ambiguous = candidates.sum(axis=1) > 1
        sums = flat_bytes(blocks["sum"])[0].view(np.int64).reshape(len(blocks), -1)
        resolved_totals = np.column_stack([sums, sizes])[~is_ambiguous]
        np.add.at(totals, candidates[~is_ambiguous].argmax(axis=1), resolved_totals)
        points = grid.unpacked(blocks["points"].filter(is_ambiguous))
        nearest, _ = _find_nearest_centroids(
            points, sizes[is_ambiguous], candidates[is_ambiguous], centroids
        )
        totals += sum_by_centroid(points, nearest, len(centroids))
    yield pa.record_batch({"totals": [totals.ravel()]})


def _assign_clusters(
    grid: Grid, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for blocks, candidates in _iter_block_candidates(grid, centroids, batches):
        sizes = blocks["size"].to_numpy()
        nearest, distances = _find_nearest_centroids(
            grid.unpacked(blocks["points"]), sizes, candidates, centroids
        )
        candidate_counts = np.repeat(candidates.sum(axis=1, dtype=np.int32), sizes)
        columns = [blocks["ids"].flatten(), nearest, distances, candidate_counts]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance", "candidates"])


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return binary_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
