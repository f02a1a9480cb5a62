"""Helpers for both near-duplicate searches: skewed bucket splitting and connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorloom.llm.arrays import run_start_mask
from creatorloom.operators.graph import connected_components
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.staging import staged


def find_skewed_buckets(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Return each ``bucket`` with over ``tile_rows`` entries and how many ``tiles`` it needs."""
    tile_count = F.ceil(F.count("*") / tile_rows).alias("tiles")
    return staged(entries.groupBy("bucket").agg(tile_count).filter("tiles > 1"))


def partition_into_cells(entries: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Repartition entries so that every pair in a ``bucket`` shares a ``cell`` of bounded size.

    A normal bucket is a single cell. A skewed bucket is split into tiles by hashing ``node``, and
    each pair of tiles becomes a cell, so no pair of entries is lost and no task gets the whole
    bucket. ``side`` distinguishes the two tiles of a cell; it is 0 for a single-tile cell.
    """
    return (
        skew_safe_join(entries, skewed_buckets, ["bucket"], "left")
        .fillna(1, "tiles")
        .withColumn("own", F.expr("pmod(xxhash64(node), tiles)"))
        .withColumn("other", F.expr("explode(sequence(0L, tiles - 1))"))
        .selectExpr(
            *entries.columns,
            "least(own, other) * tiles + greatest(own, other) AS cell",
            "tinyint(sign(own - other)) AS side",
        )
        .repartition("bucket", "cell")
        .sortWithinPartitions("bucket", "cell")
    )


def iter_cell_aligned_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches realigned to cell boundaries, with a mask of each cell's first row."""
    buffer, is_cell_start = None, None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        is_cell_start = run_start_mask(
            buffer["bucket"].to_numpy(), buffer["cell"].to_numpy()
        )
        if last_start := np.flatnonzero(is_cell_start).max(initial=0):
            yield buffer[:last_start], is_cell_start[:last_start]
            buffer = buffer[last_start:]
            is_cell_start = is_cell_start[last_start:]
    if buffer:
        yield buffer, is_cell_start


class UnionFind:
    """Union-find over the rows of a batch. Stores one root per row, regardless of edge count."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``component`` and ``component_id``, the component's minimum ``first_id``."""
    assignments = skew_safe_join(nodes, connected_components(edges), ["node"], "left")
    connected_nodes = assignments.filter("component IS NOT NULL")
    min_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    roots = nodes.selectExpr("node AS component", "first_id AS root_id")
    component_ids = min_ids.join(roots, "component").selectExpr(
        "component", "least(component_id, root_id) AS component_id"
    )
    assignments = assignments.withColumn("component", F.coalesce("component", "node"))
    return skew_safe_join(assignments, component_ids, ["component"], "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
