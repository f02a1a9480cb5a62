"""Near-duplicate detection using SimHash and a Gray-ordered hierarchical index.

Two fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` blocks, so each
distinct fingerprint is shuffled once per block and the index is built locally after the shuffle.
Fingerprints are sorted by Gray rank so that neighbours share many bits. Each internal node stores
the bits common to all its descendants, and the search prunes a pair of subtrees as soon as those
bits differ in more than ``d`` positions (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015). The search is exact.

A block has a limited number of values, so its buckets grow with the corpus. Within a skewed bucket,
two matching fingerprints also agree on one of ``d + 1`` blocks of the remaining bits, so the bucket
is split on those. Buckets that are still skewed, such as a huge cluster of near-duplicates, are
split into tiles.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorloom.llm.frames import unique_column_name, text_bytes, with_text_results
from creatorloom.llm.linking import (
    UnionFind,
    find_skewed_buckets,
    partition_into_cells,
    iter_cell_aligned_batches,
    with_component_ids,
)
from creatorloom.operators.bloom import split_by_bloom_filter
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.staging import staged, staged_with

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**16


def group_by_simhash(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 100_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row, including duplicates, with ``doc_id``, ``text_hash``, the 64-bit
    ``fingerprint``, ``component`` (the group's minimum fingerprint) and ``component_id`` (its
    minimum id). Other columns are ignored. Null and blank texts have fingerprint 0 and are matched
    normally. Rows with a null id are grouped too, but ``component_id`` is null only if every id in
    the group is null. Long texts are not truncated, and empty input returns no rows.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")

    def compute_fingerprints(chunks: Iterator[pa.Array]) -> Iterator[list]:
        for texts in chunks:
            yield [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    texts = documents.select(
        F.col(id_column).alias("doc_id"), text_bytes(text_column).alias("text")
    )
    hashed = with_text_results(
        texts, F.col("text"), "node long", compute_fingerprints, 2**20
    )
    members = staged(
        hashed.select("doc_id", F.xxhash64("text").alias("text_hash"), "node")
    )
    nodes = members.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    cells = _partition_fingerprints(nodes, max(max_distance + 1, 2), tile_rows)
    edges = cells.mapInArrow(partial(_links, max_distance), "source long, target long")
    return skew_safe_join(
        members, with_component_ids(nodes, edges), ["node"]
    ).selectExpr(
        "doc_id", "text_hash", "node AS fingerprint", "component", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **simhash_options,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_by_simhash`` group.

    The row with the smallest id is kept (nulls last), and identical rows are deduplicated. Rows in
    singleton groups aren't shuffled, except for a few Bloom filter false positives.
    """
    groups = staged(
        group_by_simhash(documents, id_column, text_column, **simhash_options)
    )
    key_column = unique_column_name(documents, "_key")
    rank_column = unique_column_name(documents, "_place")
    min_key_sql = "min(struct(doc_id IS NULL, struct(doc_id, text_hash) AS row)).row"
    representatives = staged(
        groups.groupBy("component").agg(
            F.expr(min_key_sql).alias(key_column), F.count("*").alias("members")
        )
    )
    duplicate_ids, metrics = staged_with(
        skew_safe_join(
            groups, representatives.filter("members > 1"), ["component"]
        ).select("doc_id"),
        count=F.count("*"),
    )
    candidates, singletons = split_by_bloom_filter(
        documents, F.col(id_column), duplicate_ids, metrics["count"]
    )
    join_key = F.struct(
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text_bytes(text_column)).alias("text_hash"),
    )
    # Use the exact same key type on both sides so the window and the join share one shuffle.
    return singletons.union(
        candidates.withColumn(
            key_column, join_key.cast(representatives.schema[key_column].dataType)
        )
        .withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
        )
        .filter(F.col(rank_column) == 1)
        .join(representatives.select(key_column), key_column)
        .drop(key_column, rank_column)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words produces a single shorter shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class _IndexLevel(NamedTuple):
    """One level of the index. Node ``i`` has children ``2i`` and ``2i + 1`` in the level below."""

    mask: np.ndarray
    pattern: np.ndarray
    first_cell: np.ndarray
    last_cell: np.ndarray


def _partition_fingerprints(
    nodes: DataFrame, num_blocks: int, tile_rows: int
) -> DataFrame:
    """Partition fingerprints so that pairs fewer than ``num_blocks`` bits apart share a cell."""
    entries = _explode_block_buckets(nodes, num_blocks)
    skewed_buckets = find_skewed_buckets(entries, tile_rows)
    # Splitting replicates an entry once per block, whereas tiling replicates it once per tile.
    buckets_to_split = skewed_buckets.filter(F.col("tiles") > num_blocks)
    if not buckets_to_split.isEmpty():
        buckets = F.when(F.isnull("tiles"), F.array("bucket")).otherwise(
            _refine_buckets(num_blocks)
        )
        entries_with_tiles = skew_safe_join(
            entries, buckets_to_split, ["bucket"], "left"
        )
        entries = staged(
            entries_with_tiles.select("node", F.explode(buckets).alias("bucket"))
        )
        skewed_buckets = find_skewed_buckets(entries, tile_rows)
    return partition_into_cells(entries, skewed_buckets)


def _split_into_blocks(bits: Sequence[int], num_blocks: int) -> list[Sequence[int]]:
    boundaries = (len(bits) * block // num_blocks for block in range(num_blocks + 1))
    return [bits[start:stop] for start, stop in pairwise(boundaries)]


def _explode_block_buckets(nodes: DataFrame, num_blocks: int) -> DataFrame:
    """Return one row per fingerprint and block; ``bucket`` encodes the block's index and bits."""
    buckets = [
        F.shiftrightunsigned("node", bits[0]).bitwiseAND(2 ** len(bits) - 1)
        * num_blocks
        + block
        for block, bits in enumerate(_split_into_blocks(range(64), num_blocks))
    ]
    return nodes.select("node", F.explode(F.array(*buckets)).alias("bucket"))


def _refine_buckets(num_blocks: int) -> Column:
    """Hash an entry's bucket with each block of its remaining bits. Collisions only add work."""
    masks = []
    for block_bits in _split_into_blocks(range(64), num_blocks):
        sub_blocks = _split_into_blocks(
            [bit for bit in range(64) if bit not in block_bits], num_blocks
        )
        masks.append([sum(1 << bit for bit in bits) for bits in sub_blocks])
    masks_by_block = F.lit(np.array(masks, np.uint64).view(np.int64).tolist())
    return F.transform(
        masks_by_block[(F.col("bucket") % num_blocks).cast("int")],
        lambda mask: F.xxhash64("bucket", mask, mask.bitwiseAND(F.col("node"))),
    )


def _links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest of the near-duplicate pairs in each cell."""
    for rows, is_cell_start in iter_cell_aligned_batches(batches):
        cells = np.cumsum(is_cell_start)
        nodes = rows["node"].to_numpy()
        nodes = nodes[np.lexsort((gray_rank(nodes.view(np.uint64)), cells))]
        forest = UnionFind(len(nodes))
        for left, right in _iter_close_pairs(
            _index(nodes.view(np.uint64), cells), max_distance
        ):
            forest.link(left, right)
        roots = nodes[forest.roots]
        yield pa.record_batch({"source": nodes, "target": roots}).filter(nodes != roots)


def _index(codes: np.ndarray, cells: np.ndarray) -> list[_IndexLevel]:
    """Build the index levels bottom-up, from the leaf fingerprints to the root."""
    levels = [_IndexLevel(~np.zeros_like(codes), codes, cells, cells)]
    while (size := len(levels[-1].mask)) > 1:
        mask, pattern, first_cell, last_cell = levels[-1]
        left = np.arange(0, size, 2)
        right = np.minimum(left + 1, size - 1)
        shared_mask = mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
        levels.append(
            _IndexLevel(
                shared_mask,
                pattern[left] & shared_mask,
                first_cell[left],
                last_cell[right],
            )
        )
    return levels


def _iter_close_pairs(levels: list[_IndexLevel], max_distance: int) -> Iterator[tuple]:
    """Yield leaf pairs within ``max_distance``, searching depth-first in bounded batches.

    Each node pair tracks the bits compared so far and the Hamming distance over those bits.
    """
    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root, root.astype(np.uint64), root)]
    while stack:
        height, left, right, compared_mask, distances = stack.pop()
        if height == 0:
            yield left, right
            continue
        mask, pattern, first_cell, last_cell = levels[height - 1]
        left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
        right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
        valid_indices = np.flatnonzero((left <= right) & (right < len(mask)))
        left = left[valid_indices]
        right = right[valid_indices]
        parent = valid_indices // 4
        shared_mask = mask[left] & mask[right]
        added_distances = np.bitwise_count(
            (pattern[left] ^ pattern[right]) & shared_mask & ~compared_mask[parent]
        )
        distances = distances[parent] + added_distances
        cells_overlap = last_cell[left] >= first_cell[right]
        candidates = np.flatnonzero((distances <= max_distance) & cells_overlap)
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            batch = candidates[start : start + _PAIR_BATCH_SIZE]
            stack.append(
                (
                    height - 1,
                    left[batch],
                    right[batch],
                    shared_mask[batch],
                    distances[batch],
                )
            )
