"""Detect near-duplicate vectors with random-hyperplane LSH (Charikar, 2002).

A vector's *sketch* holds its sign bits for 512 random hyperplanes, and each hash table buckets it
by a few of those bits. Only sketches are shuffled for every table, in batches of a few tables, so
scratch space doesn't grow with the table count. Full vectors are joined only to buckets where their
sketch has a close candidate, and are verified there by exact cosine similarity. The resulting edges
are merged into connected components. Identical vectors are deduplicated before the search, and
pairs stay local to the task that finds them: it emits one count and one edge per vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorloom.llm.arrays import (
    binary_column,
    flat_bytes,
    duplicate_run_mask,
    run_starts_and_lengths,
)
from creatorloom.llm.linking import (
    UnionFind,
    find_skewed_buckets,
    partition_into_cells,
    iter_cell_aligned_batches,
    with_component_ids,
)
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import freeing_shuffles, staged, staged_with

_IS_FINITE_NONZERO = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
_CANDIDATE_SCHEMA = "node long, bucket long"
_SKETCH_BITS = 512
_ROW_BATCH_SIZE = 128
_MIN_BITS = 8
# A batch has one table per _COMPONENTS_PER_TABLE dimensions and shuffles about twice the vector bytes.
_COMPONENTS_PER_TABLE, _LEAST_WAVE_TABLES = 10, 6
_MIN_TILE_ROWS = 64


def group_by_embedding(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.999,
    bucket_rows: int = 1024,
    tile_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of direct neighbours) and
    ``component_id`` (minimum id in the connected component). No pair below the threshold is linked.
    Each hash table uses enough bits for about ``bucket_rows`` vectors per bucket, and there are
    enough tables to find a pair exactly at the threshold with probability ``recall``, regardless of
    input size. Recall is higher for more similar pairs.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked; nor
    are vectors of different lengths. Duplicate rows link to each other. A null id is never chosen
    as a component id. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    digest_expr = f"IF({_IS_FINITE_NONZERO}, struct(xxhash64(vector) AS a, xxhash64(1, vector) AS b), NULL)"
    hashed = vectors.select(
        F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector")
    ).withColumn("digest", F.expr(digest_expr))
    valid_vectors = hashed.filter("digest IS NOT NULL")
    deduplicated = valid_vectors.groupBy("digest").agg(
        F.first("vector").alias("vector"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    node_columns = {
        "node": F.monotonically_increasing_id(),
        "sketch": _compute_sketch("vector", seed),
    }
    with freeing_shuffles(vectors.sparkSession):
        nodes, metrics = staged_with(
            deduplicated.withColumns(node_columns),
            count=F.count("*"),
            width=F.mean(F.size("vector")),
        )
        search = _Search.planned(
            metrics["count"] / bucket_rows, threshold, recall, seed
        )
        tables_per_batch = max(
            int(metrics["width"] or 0) // _COMPONENTS_PER_TABLE, _LEAST_WAVE_TABLES
        )
        edges = staged(_find_neighbours(nodes, search, tile_rows, tables_per_batch))

    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    components = (
        with_component_ids(nodes.drop("vector"), edges)
        .join(degrees, "node", "left")
        .selectExpr(
            "digest", "coalesce(partners, 0) + copies - 1 AS n_links", "component_id"
        )
    )
    linked = skew_safe_join(valid_vectors.drop("vector"), components, ["digest"]).drop(
        "digest"
    )
    invalid_vectors = hashed.filter("digest IS NULL")
    return linked.unionByName(
        invalid_vectors.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")
    )


@dataclass(frozen=True)
class _Search:
    """LSH search plan: each table's sketch bit indices, plus candidate selection and verification."""

    tables: np.ndarray
    max_differing_signs: int
    threshold: float

    @classmethod
    def planned(
        cls, n_buckets: float, threshold: float, recall: float, seed: int
    ) -> "_Search":
        """Choose LSH parameters, reserving 10% of the false-negative budget for the sketch filter."""
        bits = max(_MIN_BITS, math.ceil(math.log2(max(n_buckets, 1))))
        flip_prob = math.acos(threshold) / math.pi
        distances = np.arange(_SKETCH_BITS + 1)
        binomial_coeffs = np.array(
            [math.comb(_SKETCH_BITS, distance) for distance in distances], np.float64
        )
        distance_pmf = (
            binomial_coeffs
            * flip_prob**distances
            * (1 - flip_prob) ** (_SKETCH_BITS - distances)
        )
        max_hamming = int(
            np.searchsorted(np.cumsum(distance_pmf), 1 - 0.1 * (1 - recall))
        )
        miss_probs = distance_pmf[: max_hamming + 1]
        n_tables = 0
        while not n_tables or miss_probs.sum() > 0.9 * (1 - recall):
            miss_probs = miss_probs * (
                1 - (1 - distances[: max_hamming + 1] / _SKETCH_BITS) ** bits
            )
            n_tables = n_tables + 1
        bit_indices = np.random.default_rng([seed, 1]).integers(
            _SKETCH_BITS, size=(n_tables, bits)
        )
        return cls(bit_indices, max_hamming, threshold)

    def entries(self, nodes: DataFrame, table_ids: range) -> DataFrame:
        """Assign each sketch a ``bucket`` per table. A bucket modulo the table count is its table id."""

        @F.arrow_udf("array<long>")
        def compute_buckets(sketches: pa.Array) -> pa.Array:
            bucket_ids = (
                self._signatures(_unpack_sign_bits(sketches), table_ids).T
                * len(self.tables)
                + table_ids
            )
            offsets = np.arange(len(sketches) + 1, dtype=np.int32) * len(table_ids)
            return pa.ListArray.from_arrays(offsets, bucket_ids.ravel())

        hashed = nodes.withColumn(
            "buckets", compute_buckets.asNondeterministic()("sketch")
        )
        return hashed.select("node", "sketch", F.explode("buckets").alias("bucket"))

    def shortlist(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidates whose sketch is within the Hamming distance limit of another in the cell."""
        min_dot_product = _SKETCH_BITS - 2 * self.max_differing_signs
        for rows, is_cell_start in iter_cell_aligned_batches(batches):
            rows = rows.filter(duplicate_run_mask(is_cell_start))
            is_cell_start = is_cell_start[duplicate_run_mask(is_cell_start)]
            is_candidate = np.zeros(len(rows), bool)
            for start, size in zip(*run_starts_and_lengths(is_cell_start)):
                cell = rows[start : start + size]
                points = _unpack_sign_bits(cell["sketch"]).astype(np.float32) * 2 - 1
                for left, right in self._new_pairs(cell, points, min_dot_product):
                    is_candidate[start + left] = is_candidate[start + right] = True
            yield from rows.select(["node", "bucket"]).filter(is_candidate).to_batches()

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidates per cell, yielding each matched vector's degree and union-find root."""
        for rows, is_cell_start in iter_cell_aligned_batches(batches):
            nodes = rows["node"].to_numpy()
            copies = rows["copies"].to_numpy()
            union_find = UnionFind(len(rows))
            degrees = np.zeros(len(rows), np.int64)
            for start, size in zip(*run_starts_and_lengths(is_cell_start)):
                cell = rows[start : start + size]
                for indices, points in _iter_unit_vectors(
                    cell["vector"].combine_chunks()
                ):
                    for left, right in self._new_pairs(
                        cell.take(indices), points, self.threshold
                    ):
                        left = start + indices[left]
                        right = start + indices[right]
                        np.add.at(degrees, left, copies[right])
                        np.add.at(degrees, right, copies[left])
                        union_find.link(left, right)
            edges = {
                "source": nodes,
                "target": nodes[union_find.roots],
                "partners": degrees,
            }
            yield pa.record_batch(edges).filter(degrees > 0)

    def _new_pairs(
        self, cell: pa.Table, points: np.ndarray, min_dot_product: float
    ) -> Iterator[tuple]:
        """Yield pairs that reach ``min_dot_product`` and did not collide in an earlier table."""
        sides = cell["side"].to_numpy()
        earlier_signatures = None
        for start in range(0, len(points) - 1, _ROW_BATCH_SIZE):
            dot_products = points[start : start + _ROW_BATCH_SIZE] @ points[start:].T
            left, right = np.add(np.nonzero(dot_products >= min_dot_product), start)
            belongs_to_cell = (left < right) & (sides[left] == -sides[right])
            if not belongs_to_cell.any():
                continue
            if earlier_signatures is None:
                table_id = cell["bucket"][0].as_py() % len(self.tables)
                earlier_signatures = self._signatures(
                    _unpack_sign_bits(cell["sketch"]), range(table_id)
                )
            left = left[belongs_to_cell]
            right = right[belongs_to_cell]
            for signature in earlier_signatures:
                is_new = signature[left] != signature[right]
                left, right = left[is_new], right[is_new]
            yield left, right

    def _signatures(self, sign_bits: np.ndarray, table_ids: range) -> np.ndarray:
        """Pack the bits that each given table selects into one integer signature per sketch."""
        bit_weights = 1 << np.arange(self.tables.shape[1])
        return np.array(
            [
                sign_bits[:, bit_indices] @ bit_weights
                for bit_indices in self.tables[table_ids]
            ]
        )


def _compute_sketch(vector_column: str, seed: int) -> Column:
    @F.arrow_udf("binary")
    def sketch_batch(vectors: pa.Array) -> pa.Array:
        packed = np.zeros((len(vectors), _SKETCH_BITS // 8), np.uint8)
        for indices, unit_vectors in _iter_unit_vectors(vectors):
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (unit_vectors.shape[1], _SKETCH_BITS)
            )
            packed[indices] = np.packbits(unit_vectors @ hyperplanes > 0, axis=1)
        return binary_column(
            packed.ravel(), np.arange(len(vectors) + 1) * packed.shape[1]
        )

    return sketch_batch(vector_column)


def _find_neighbours(
    nodes: DataFrame, search: _Search, tile_rows: int, tables_per_batch: int
) -> DataFrame:
    sketches = nodes.select("node", "sketch")
    table_ids = range(len(search.tables))
    skewed_buckets = find_skewed_buckets(search.entries(sketches, table_ids), tile_rows)
    candidate_batches, n_candidates = [], 0
    for start in table_ids[::tables_per_batch]:
        entries = search.entries(sketches, table_ids[start : start + tables_per_batch])
        sketch_matches = partition_into_cells(entries, skewed_buckets).mapInArrow(
            search.shortlist, _CANDIDATE_SCHEMA
        )
        candidates, metrics = staged_with(sketch_matches, count=F.count("*"))
        candidate_batches = [*candidate_batches, candidates]
        n_candidates = n_candidates + metrics["count"]

    # A cell's cost is quadratic in its row count, so cap it at the average rows per partition.
    rows_per_partition = n_candidates // int(
        nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    candidates = staged(union_all(candidate_batches).distinct())
    skewed_buckets = find_skewed_buckets(
        candidates, min(max(rows_per_partition, _MIN_TILE_ROWS), tile_rows)
    )
    cells = partition_into_cells(
        nodes.drop("digest", "first_id").join(candidates, "node"), skewed_buckets
    )
    return cells.mapInArrow(search.verify, "source long, target long, partners long")


def _unpack_sign_bits(sketches: pa.Array) -> np.ndarray:
    return np.unpackbits(flat_bytes(sketches)[0]).reshape(-1, _SKETCH_BITS)


def _iter_unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized matrix."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        # Scale first so that squaring extreme values doesn't overflow or underflow.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
