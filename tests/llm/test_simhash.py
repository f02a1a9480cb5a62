"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from creatorloom.llm import simhash
from tests.llm.prose import (
    sort_rows,
    make_documents_df,
    make_near_duplicate,
    connected_component_ids,
    edge_case_rows,
    prose,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [prose(rng, 300) for _ in range(20)]
    for _ in range(60):
        texts.append(make_near_duplicate(rng, texts[-1]))
    texts += (
        [make_near_duplicate(rng, texts[0]) for _ in range(100)]
        + [texts[1]] * 50
        + [texts[2].upper()]
    )
    rng.shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows()


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    component_ids = connected_component_ids(
        len(rows),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
        ids,
    )
    return list(zip(ids, fingerprints, component_ids))


@pytest.mark.parametrize("tile_rows", [100_000, 4])
def test_groups_match_brute_force(spread_spark, rows, expected, tile_rows):
    groups = simhash.group_by_simhash(
        make_documents_df(spread_spark, rows), tile_rows=tile_rows
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sort_rows(actual) == sort_rows(expected)


def test_deduplication_keeps_one_full_row_per_group(spark, rows, expected):
    df = make_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    # The duplicate ID has two different texts, so it is the component ID of two groups.
    expected_ids = [*{component_id for _, _, component_id in expected}, 9050]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        expected_ids
    )


@pytest.mark.parametrize("max_distance", [0, 3, 9])
def test_index_finds_exact_pairs_within_max_distance_per_cell(max_distance):
    rng = np.random.default_rng(max_distance)
    flip_masks = np.packbits(rng.random((777, 64)) < 0.03).view(np.uint64)
    fingerprints = rng.choice(rng.integers(0, 2**64, 5, np.uint64), 777) ^ flip_masks
    cells = np.sort(rng.integers(0, 3, 777))
    fingerprints = fingerprints[np.lexsort((simhash.gray_rank(fingerprints), cells))]
    batches = simhash._iter_close_pairs(
        simhash._index(fingerprints, cells), max_distance
    )
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    is_close = (distances <= max_distance) & (cells[:, None] == cells)
    assert {pair for batch in batches for pair in zip(*batch)} == set(
        zip(*np.nonzero(np.triu(is_close)))
    )


@pytest.mark.parametrize("blocks", [2, 4, 7])
def test_skewed_bucket_split_limits_replication_and_colocates_close_pairs(
    spark, blocks
):
    rng = random.Random(blocks)
    # All fingerprints share the first block. Each has a neighbor that differs in all other blocks.
    first_block, *other_blocks = simhash._split_into_blocks(range(64), blocks)
    fingerprints = [
        rng.getrandbits(64) >> len(first_block) << len(first_block) for _ in range(500)
    ]
    fingerprints += [
        fp ^ sum(1 << rng.choice(bits) for bits in other_blocks) for fp in fingerprints
    ]
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(pa.table({"node": nodes}))
    entries = simhash._partition_fingerprints(df, blocks, tile_rows=20).collect()
    cells = defaultdict(set)
    for entry in entries:
        cells[entry.node].add((entry.bucket, entry.cell))
    assert all(
        cells[node] & cells[neighbor]
        for node, neighbor in zip(nodes[:500], nodes[500:])
    )
    assert len(entries) == len(nodes) * (2 * blocks - 1)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert (simhash.gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).count() == 0
