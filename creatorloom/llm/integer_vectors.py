"""Quantize vectors to integers so that distances and means are exact in any summation order."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-task partial aggregates, flattened: each centroid's vector sum followed by its count.
TOTALS_SCHEMA = "totals array<long>"


def as_double_vector(column: str) -> Column:
    return F.col(column).cast("array<double>")


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    # array_contains returns null rather than false if there is no match and a component is null.
    return F.array_contains(vector, math.nan).eqNullSafe(False) & (
        _max_abs_component(vector) < math.inf
    )


def is_quantizable(vector: Column, dimensions: int, scale: int) -> Column:
    """Check that a vector is finite, has length ``dimensions`` and its squared distances fit in int64.

    With 64 dimensions, this allows scaled components of up to 189 million.
    """
    limit = math.isqrt((2**63 - 1) // max(dimensions, 1)) // 2 - 1
    return (
        is_finite(vector)
        & (F.size(vector) == dimensions)
        & (_max_abs_component(vector) * scale <= limit)
    )


def quantize_vectors(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """Convert quantizable vectors to matrix rows, mapping each component to ``floor(scale * x)``."""
    components = vectors.flatten().to_numpy().astype(np.float64)
    return (
        np.floor(components * scale).astype(np.int64).reshape(len(vectors), dimensions)
    )


def sum_by_centroid(
    points: np.ndarray, assignments: np.ndarray, n_centroids: int
) -> np.ndarray:
    """Return one row per centroid: the sum of its assigned ``points``, followed by their count."""
    counts = np.bincount(assignments, minlength=n_centroids)
    totals = np.zeros((n_centroids, points.shape[1] + 1), np.int64)
    non_empty = np.flatnonzero(counts)
    if len(non_empty):
        sorted_points = points.take(np.argsort(assignments, kind="stable"), axis=0)
        totals[non_empty, :-1] = np.add.reduceat(
            sorted_points, (np.cumsum(counts) - counts)[non_empty]
        )
        totals[:, -1] = counts
    return totals


def update_centroids(centroids: np.ndarray, partial_totals: DataFrame) -> np.ndarray:
    """Recompute each centroid as ``floor(sum / count)``, leaving those of empty clusters unchanged.

    Spark sums the per-task ``TOTALS_SCHEMA`` rows, so the driver gets one value per centroid component.
    """
    exploded = partial_totals.select(F.posexplode("totals")).filter("col != 0")
    totals = np.zeros((*centroids.shape[:-1], centroids.shape[-1] + 1), object)
    for index, total in (
        exploded.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(28)"))).collect()
    ):
        totals.flat[index] = int(total)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _max_abs_component(vector: Column) -> Column:
    return F.greatest(F.array_max(vector), -F.array_min(vector), F.lit(0.0))
