"""Hashtag analytics on stored post captions: trends, heavy hitters and creator similarity."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text, times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import top_per_key
from creatorloom.operators.staging import staged
from creatorloom.sources.inputs import STORED_POSTS


def hashtag_uses(posts: DataFrame) -> DataFrame:
    """Return one row for each distinct hashtag in each post's caption."""
    hashtag = F.explode(text.hashtags("post_caption")).alias("hashtag")
    return posts.select("user_id", "posted_at", hashtag)


def compute_monthly_trends(posts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's top hashtags by creator count, with the previous month's count."""
    monthly_usage = staged(
        hashtag_uses(posts.filter("posted_at IS NOT NULL"))
        .groupBy(times.utc_month("posted_at").alias("month_start"), "hashtag")
        .agg(F.count_distinct("user_id").alias("creators"), F.count("*").alias("posts"))
    )
    rank_order = [F.desc("creators"), F.desc("posts"), "hashtag"]
    top_hashtags = top_per_key(
        monthly_usage, ["month_start"], rank_order, top_n, "trend_rank"
    )
    previous_month_usage = monthly_usage.selectExpr(
        "add_months(month_start, 1) AS month_start",
        "hashtag",
        "creators AS previous_creators",
    )
    return top_hashtags.join(
        previous_month_usage, ["month_start", "hashtag"], "left"
    ).selectExpr(
        "month_start",
        "hashtag",
        "trend_rank",
        "creators",
        "posts",
        "zeroifnull(previous_creators) AS previous_creators",
    )


def hashtag_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags for each month."""
    return compute_monthly_trends(STORED_POSTS.read(spark, data_dir))


def find_frequent_hashtags(
    posts: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find hashtags with at least ``min_share`` of all uses, without shuffling the long tail.

    Counts come from frequent-items sketches and are accurate to ``max_error`` times the total
    uses, so hashtags with a share as low as ``min_share - 2 * max_error`` may also be returned.
    """
    # A sketch of k items miscounts by up to 3.5 / k of its input, and omits items below 1 / k.
    sketch_size = math.ceil(4.5 / max_error)
    num_shards = posts.sparkSession.sparkContext.defaultParallelism
    sketches = staged(
        hashtag_uses(posts)
        .withColumn("shard", F.spark_partition_id() % num_shards)
        .groupBy("shard")
        .agg(
            F.expr(f"approx_top_k(hashtag, {sketch_size}, {sketch_size}) AS top"),
            F.count("*").alias("uses"),
        )
    )
    return (
        sketches.selectExpr("inline(top) AS (hashtag, estimate)")
        .groupBy("hashtag")
        .agg(F.sum("estimate").alias("approx_uses"))
        .withColumn("total_uses", sketches.agg(F.sum("uses")).scalar())
        .filter(F.col("approx_uses") >= F.col("total_uses") * (min_share - max_error))
    )


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtags that account for at least 0.5% of all uses, with estimated counts."""
    return find_frequent_hashtags(STORED_POSTS.read(spark, data_dir))


def find_similar_accounts(
    posts: DataFrame, niche_users: int = 100, min_shared_tags: int = 2, top_n: int = 5
) -> DataFrame:
    """Find each account's nearest neighbours by Jaccard similarity of their niche hashtags.

    A hashtag is niche if at most ``niche_users`` accounts use it. This also bounds the self-join
    fan-out: each row matches fewer than ``niche_users`` other rows, regardless of input size.
    """
    user_tags = staged(hashtag_uses(posts).select("hashtag", "user_id").distinct())
    niche_tags = (
        user_tags.groupBy("hashtag")
        .count()
        .filter(f"count <= {niche_users}")
        .drop("count")
    )
    niche_user_tags = staged(skew_safe_join(user_tags, niche_tags, ["hashtag"]))
    tag_counts = niche_user_tags.groupBy("user_id").agg(F.count("*").alias("tags"))
    left_tags = skew_safe_join(
        niche_user_tags, tag_counts.filter(f"tags >= {min_shared_tags}"), ["user_id"]
    )
    right_tags = left_tags.selectExpr(
        "hashtag", "user_id AS other_id", "tags AS other_tags"
    )
    pairs = (
        left_tags.join(right_tags, "hashtag")
        .filter("user_id < other_id")
        .groupBy("user_id", "other_id")
        .agg(
            F.count("*").alias("shared_tags"),
            F.expr("max(tags + other_tags) AS both_sizes"),
        )
        .filter(f"shared_tags >= {min_shared_tags}")
        .selectExpr(
            "stack(2, user_id, other_id, other_id, user_id) AS (user_id, similar_user_id)",
            "shared_tags",
            "shared_tags / (both_sizes - shared_tags) AS similarity",
        )
    )
    rank_order = [F.desc("similarity"), "similar_user_id"]
    return top_per_key(pairs, ["user_id"], rank_order, top_n, "similarity_rank").select(
        "user_id", "similar_user_id", "similarity_rank", "shared_tags", "similarity"
    )


def similar_creators_by_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five similar creators for each account."""
    return find_similar_accounts(STORED_POSTS.read(spark, data_dir))
