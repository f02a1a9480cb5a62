"""Test integer packing, and check distributed count aggregation against local counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creatorloom.llm.arrays import distinct, sum_counts_by_value
from creatorloom.llm.integer_packs import pack, unpack
from creatorloom.llm.tallies import Chunks, Route, aggregate_and_lookup

UINT64_LISTS = st.lists(st.integers(0, 3) | st.integers(0, 2**64 - 1))


@given(st.lists(UINT64_LISTS, max_size=4))
def test_pack_unpack_round_trip(arrays):
    unpacked = unpack(pack(*(np.array(values, np.uint64) for values in arrays)))
    assert [values.tolist() for values in unpacked] == arrays


@given(UINT64_LISTS)
def test_distinct_returns_sorted_values_and_inverse_indices(values):
    unique, inverse = distinct(np.array(values, np.uint64))
    assert unique.tolist() == sorted(set(values)) and unique[inverse].tolist() == values
    value_counts = sum_counts_by_value(
        np.array(values, np.uint64), np.ones(len(values), np.int32)
    )
    assert list(zip(*value_counts)) == sorted(Counter(values).items())


@pytest.mark.parametrize("shards", [1, 256, 257, 10**5, 25_000_000])
def test_fan_out_is_bounded_regardless_of_shard_count(shards):
    route = Route.to(shards, key_bits=63, max_fan=256)
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 20_000, np.uint64))
    assert shards <= route.shards < 1.2 * shards + 1
    assert len(route.send(1, 0, 0, keys, np.ones_like(keys))) == route.fan <= 256


@pytest.mark.parametrize("max_fan", [3, 256])
def test_each_chunk_receives_global_counts_for_its_keys(spread_spark, max_fan):
    rng = np.random.default_rng(1)
    chunk_keys = [
        sorted({0, 2**20 - 1, *(rng.integers(0, 999, 50) * 1000).tolist()})
        for _ in range(40)
    ]
    df = spread_spark.createDataFrame(
        list(enumerate(chunk_keys)), "chunk long, keys array<long>"
    )

    def count_keys(chunk):
        keys = chunk["keys"][0].values.to_numpy().astype(np.uint64)
        return keys, np.ones_like(keys)

    result_df = aggregate_and_lookup(
        Chunks.stage(df, 4, F.count("*")),
        Route.to(9, 20, max_fan),
        count_keys,
        lambda shard, keys, totals: [totals],
        lambda chunk, results: pa.table(
            {"chunk": chunk["chunk"], "totals": [results[0].tolist()]}
        ),
        StructType.fromDDL("chunk long, totals array<long>"),
    )
    totals = Counter(key for keys in chunk_keys for key in keys)
    assert sorted(result_df.collect()) == [
        (i, [totals[k] for k in keys]) for i, keys in enumerate(chunk_keys)
    ]
