"""Joins that tolerate skewed keys.

Nothing here forces a broadcast: Spark broadcasts a side only if its size is below the session's
threshold, and shuffles otherwise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` so that adaptive execution can split skewed keys in ``facts``.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Aggregating by the same key before or
    after the join violates one of these conditions, silently leaving the hot key in one task. Adding
    the key's hash to the join keys gives the join its own shuffles, so both conditions always hold.
    """
    key_hash = F.xxhash64(*on)
    return (
        facts.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *on], how)
        .drop("_key_hash")
    )


def tiled_cross_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Cross join ``left_df`` and ``right_df``, for results that need the full Cartesian product.

    The product is split into tiles, about one per core, and each row is replicated only to the tiles
    of its hash bucket. Neither side has to be small, and the work is proportional to the output. The
    partition count is fixed because Spark would size the join by its inputs and use a single task.
    """
    num_buckets = math.isqrt(left_df.sparkSession.sparkContext.defaultParallelism) + 1
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    tile_keys = ["_left_band", "_right_band"]

    def replicate_to_tiles(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        bucket = F.pmod(F.hash(*df.columns), num_buckets)
        replicated_df = df.select(
            "*", bucket.alias(bucket_col), all_buckets.alias(other_bucket_col)
        )
        return replicated_df.repartition(num_buckets * num_buckets, *tile_keys)

    return (
        replicate_to_tiles(left_df, *tile_keys)
        .join(replicate_to_tiles(right_df, *reversed(tile_keys)), tile_keys)
        .drop(*tile_keys)
    )
