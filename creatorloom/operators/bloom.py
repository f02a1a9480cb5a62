"""Bloom filters that drop rows ahead of expensive operations, without shuffling them.

The keys to keep are broadcast as a blocked Bloom filter (Putze et al., 2007): each key hashes to
one block of eight words and sets one bit in each. The filter is a DataFrame with one row per
block, so it is built by an aggregation and probed by a join, both in generated code.
"""

import logging
import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import staged

log = logging.getLogger(__name__)

# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 12
# Size limit for a broadcast filter, enough for 44 million keys.
MAX_FILTER_BYTES = 64 * 2**20

_HASH = "_bloom_hash"
_BLOCK = "_bloom_block"
_WORDS = [f"_bloom_word{lane}" for lane in range(8)]
_BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftright({_HASH}, {6 * lane}) & 63))"
    for lane in range(len(_WORDS))
]


def get_filter_capacity() -> int:
    """Return the maximum number of keys that one filter can hold."""
    return 8 * MAX_FILTER_BYTES // BITS_PER_KEY


def apply_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, count: int
) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column ``keys_df``, plus false positives.

    The filter is sized for ``count`` keys, which must have the same type as ``key``. If ``count``
    exceeds ``get_filter_capacity()``, nothing is broadcast and all rows pass.
    """
    return split_by_bloom_filter(df, key, keys_df, count)[0]


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see ``apply_bloom_filter``) and definite non-matches."""
    if count > get_filter_capacity():
        log.warning(
            "%d keys are too many for a broadcast filter; going on without one", count
        )
        return df, df.limit(0)
    block_sql = f"pmod(xxhash64({_HASH}), {math.ceil(count * BITS_PER_KEY / 64 / len(_WORDS)) or 1})"
    word_aggs = (
        F.expr(f"bit_or({mask}) AS {word}")
        for word, mask in zip(_WORDS, _BIT_MASK_EXPRS)
    )
    key_hashes_df = keys_df.select(F.xxhash64(*keys_df.columns).alias(_HASH))
    blocks_df = F.broadcast(
        key_hashes_df.groupBy(F.expr(f"{block_sql} AS {_BLOCK}")).agg(*word_aggs)
    )
    bit_checks = (
        f"({word} & {mask}) != 0" for word, mask in zip(_WORDS, _BIT_MASK_EXPRS)
    )
    join_condition = F.expr(" AND ".join([f"{block_sql} = {_BLOCK}", *bit_checks]))
    # A semi join would be pushed below the projection and rehash the key for every bit check.
    hashed_df = df.withColumn(_HASH, F.xxhash64(key))
    candidates_df, unmatched_df = (
        hashed_df.join(blocks_df, join_condition, how) for how in ("inner", "left_anti")
    )
    return candidates_df.drop(_HASH, _BLOCK, *_WORDS), unmatched_df.drop(_HASH)


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, count: int) -> DataFrame:
    """Perform an exact anti join on the columns of ``keys_df``, which has at most ``count`` rows.

    ``df`` is read twice, and only rows that pass the Bloom filter take part in the join.
    """
    key = F.struct(*keys_df.columns)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, key, keys_df.select(key.alias("key")), count
    )
    # An anti join would be pushed below the Bloom filter and end up shuffling all rows.
    flagged_df = candidates_df.join(
        keys_df.withColumn("_is_listed", F.lit(True)), keys_df.columns, "left"
    )
    return unmatched_df.unionByName(
        flagged_df.filter("_is_listed IS NULL").drop("_is_listed")
    )


def reduce_selected_rows(
    df: DataFrame,
    selected_ids_df: DataFrame,
    count: int,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``reduce_fn`` to the rows of a wide ``df`` with a selected ID, plus false positives.

    ``selected_ids_df`` holds ``count`` numeric IDs in a single column, named as in ``df``. If they
    exceed one filter's capacity, they are processed in batches, one ID range at a time. When files
    are clustered by ID, each batch reads only the files in its range.
    """
    (id_name,), num_batches = selected_ids_df.columns, math.ceil(
        count / get_filter_capacity()
    )
    id_col = F.col(id_name)
    if num_batches <= 1:
        return reduce_fn(apply_bloom_filter(df, id_col, selected_ids_df, count))
    percentiles = [batch / num_batches for batch in range(1, num_batches)]
    boundaries = (
        selected_ids_df.agg(F.percentile_approx(id_name, percentiles)).first()[0] or []
    )
    results = []
    for start, stop in pairwise(sorted({-(2**63), *boundaries, 2**63})):
        batch_df, batch_ids_df = (
            frame.filter(id_col.between(start, stop - 1))
            for frame in (df, selected_ids_df)
        )
        results.append(
            staged(
                reduce_fn(
                    apply_bloom_filter(
                        batch_df, id_col, batch_ids_df, math.ceil(count / num_batches)
                    )
                )
            )
        )
    return union_all(results)
