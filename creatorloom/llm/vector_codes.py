"""Product quantisation of vectors to one byte per subvector (Jégou et al., 2011).

Once scaled to integers, each dimension has low cardinality. A block of vectors is therefore
dictionary-encoded per dimension, and the squared difference between each value and each centroid is
precomputed in a lookup table. The distances from a subvector to all centroids are then the sum of a
few table rows, gathered by dictionary index, with no per-vector multiplication.

Vectors are only scanned, never shuffled. Each iteration emits one row of partial sums per task.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorloom.llm.arrays import binary_column
from creatorloom.llm.frames import unique_column_name
from creatorloom.llm.integer_vectors import (
    TOTALS_SCHEMA,
    quantize_vectors,
    is_quantizable,
    is_finite,
    update_centroids,
    as_double_vector,
    sum_by_centroid,
)
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.staging import staged

# Caps the dictionary size, so the lookup tables stay small regardless of the range of the data.
_BLOCK_ROWS = 2048


class Codebooks(NamedTuple):
    """Centroids (``entries``) by subvector, centroid and dimension, in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def can_encode(self, vector: Column) -> Column:
        return is_quantizable(vector, self.dimensions, self.scale) & F.lit(
            self.entries.size > 0
        )


def fit_codebooks(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Fit a codebook of ``entries`` centroids (at most 256) for each of ``parts`` subvectors.

    Runs k-means on all vectors, seeded from those with the smallest ids. Ties are broken by vector,
    null ids sort last, and rows are not deduplicated. Each iteration moves every centroid to the
    floor of the mean of its assigned subvectors; a centroid with none is unchanged. Training stops
    early once no centroid moves.

    The dimensionality is the most common vector length divisible by ``parts``, the shorter one in a
    tie. Vectors that ``encode_vectors`` can't encode are ignored. If none remain, the codebooks are
    empty.
    """
    if not 1 <= entries <= 256 or parts < 1:
        raise ValueError(
            "A code needs at least one part, and from 1 to 256 entries for each."
        )
    vector, length = F.col("vector"), F.size("vector")
    df = vectors.select(
        F.col(id_column).alias("id"), as_double_vector(vector_column).alias("vector")
    )
    candidates = df.filter(is_finite(vector) & (length > 0) & (length % parts == 0))
    dimensions = candidates.agg(F.mode(length, deterministic=True)).first()[0] or parts
    df = df.filter(is_quantizable(vector, dimensions, scale))

    seed_vectors = (
        df.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toArrow()["vector"]
    )
    seeds = quantize_vectors(seed_vectors.combine_chunks(), dimensions, scale)
    initial_centroids = seeds.reshape(len(seeds), parts, dimensions // parts).transpose(
        1, 0, 2
    )
    codebooks = Codebooks(initial_centroids, scale)
    for _ in range(rounds if len(seeds) else 0):
        totals = df.select("vector").mapInArrow(
            partial(_sum_by_centroid, codebooks), TOTALS_SCHEMA
        )
        new_centroids = update_centroids(codebooks.entries, totals)
        if np.array_equal(new_centroids, codebooks.entries):
            break
        codebooks = Codebooks(new_centroids, scale)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, vector_column: str = "embedding"
) -> DataFrame:
    """Add ``code`` and ``error``, replacing any existing columns with those names.

    The code has one byte per subvector: the index of its nearest centroid, the lower one in a tie.
    The error is the squared distance between the scaled vector and its reconstruction.

    Rows whose vector is null, or has a null or non-finite component, are dropped. A vector of the
    wrong length, or too large for exact distances, keeps its row and gets nulls. Duplicate rows
    get identical codes, and empty input returns no rows.
    """

    def encode(batch: pa.Array) -> pa.Array:
        points = quantize_vectors(
            batch.drop_null(), codebooks.dimensions, codebooks.scale
        )
        nearest, errors = find_nearest_centroids(points, codebooks.entries)
        codes = binary_column(
            nearest.ravel(), np.arange(len(points) + 1) * nearest.shape[1]
        )
        results = pa.StructArray.from_arrays(
            [codes, pa.array(errors)], ["code", "error"]
        )
        is_null = batch.is_null().to_numpy(zero_copy_only=False)
        return results.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

    vector = as_double_vector(vector_column)
    result_column = unique_column_name(vectors, "_result")
    encode_udf = F.arrow_udf(encode, "code binary, error long").asNondeterministic()
    return (
        vectors.filter(is_finite(vector))
        .withColumn(
            result_column, encode_udf(F.when(codebooks.can_encode(vector), vector))
        )
        .withColumns({name: F.col(result_column)[name] for name in ("code", "error")})
        .drop(result_column)
    )


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code using quantisation bin midpoints, preserving nulls."""

    def decode(codes: pa.Array) -> pa.Array:
        parts = len(codebooks.entries)
        valid_codes = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, parts)
        components = (
            codebooks.entries[np.arange(parts), valid_codes].ravel() + 0.5
        ) / codebooks.scale
        ends = pc.cumulative_sum(codes.is_valid().cast(pa.int32())).to_numpy()
        offsets = np.append(0, ends).astype(np.int32) * codebooks.dimensions
        return pa.ListArray.from_arrays(offsets, components, mask=codes.is_null())

    return F.arrow_udf(decode, "array<double>")(code)


def with_group_errors(
    encoded: DataFrame, group_column: str, total_column: str
) -> DataFrame:
    """Add the total ``error`` per group, or null on 64-bit overflow. Null keys form one group.

    ``encoded`` is read twice, so it should be staged.
    """
    group_key = unique_column_name(encoded, "_group")
    keyed = encoded.withColumn(group_key, F.struct(group_column)).drop(total_column)
    totals = staged(
        keyed.groupBy(group_key).agg(F.try_sum("error").alias(total_column))
    )
    return skew_safe_join(keyed, totals, [group_key]).drop(group_key)


def find_nearest_centroids(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid per subvector and its total squared distance."""
    parts, _, subvector_dim = entries.shape
    nearest = np.zeros((len(points), parts), np.uint8)
    errors = np.zeros(len(points), np.int64)
    for start in range(0, len(points), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        columns = np.ascontiguousarray(points[block].T).reshape(
            parts, subvector_dim, -1
        )
        for part in range(parts):
            distances = _compute_subvector_distances(columns[part], entries[part])
            nearest[block, part] = best = distances.argmin(axis=1)
            errors[block] += distances[np.arange(len(best)), best]
    return nearest, errors


def _compute_subvector_distances(
    columns: np.ndarray, codebook: np.ndarray
) -> np.ndarray:
    """Compute squared subvector-to-centroid distances using per-dimension lookup tables.

    The gathers and additions use the smallest dtype that can hold the maximum possible sum.
    """
    max_diffs = np.maximum(
        columns.max(axis=1) - codebook, codebook - columns.min(axis=1)
    )
    dtype = np.min_scalar_type(-int((max_diffs**2).sum(axis=1).max()) - 1)
    distances = np.zeros((columns.shape[1], len(codebook)), dtype)
    for column, centroid_values in zip(columns, codebook.T):
        encoded = pa.array(column).dictionary_encode()
        lookup_table = (
            np.subtract.outer(encoded.dictionary.to_numpy(), centroid_values) ** 2
        )
        distances += lookup_table.astype(dtype).take(encoded.indices.to_numpy(), axis=0)
    return distances


def _sum_by_centroid(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts, entries, subvector_dim = codebooks.entries.shape
    totals = np.zeros((parts, entries, subvector_dim + 1), np.int64)
    for batch in batches:
        points = quantize_vectors(
            batch["vector"], codebooks.dimensions, codebooks.scale
        )
        nearest, _ = find_nearest_centroids(points, codebooks.entries)
        for part, subvectors in enumerate(np.hsplit(points, parts)):
            totals[part] += sum_by_centroid(subvectors, nearest[:, part], entries)
    yield pa.record_batch({"totals": [totals.ravel()]})
