"""Engagement and posting activity metrics from the stored Instagram user and post tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorloom.functions import times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.ordered import (
    OrderedGroups,
    clamp_near_median,
    compute_exact_medians,
    with_rank,
)
from creatorloom.operators.rows import top_per_key
from creatorloom.operators.staging import staged
from creatorloom.settings import MIN_FOLLOWERS, POSTS_PER_RESPONSE, RECENT_DAYS
from creatorloom.sources.inputs import STORED_POSTS, STORED_USERS

INTERACTIONS = "zeroifnull(like_count) + zeroifnull(comments_count)"
AUDIENCE_TIER = """CASE
    WHEN follower_count < 50000 THEN 'under_50k'
    WHEN follower_count < 500000 THEN '50k_500k'
    ELSE '500k_plus'
END"""

_POST_ORDER = ("posted_at", "post_id")


def get_latest_posts(posts: DataFrame, count: int) -> DataFrame:
    """Return each account's latest ``count`` timestamped posts, numbered by ``recency_rank``."""
    recency_order = [F.desc(column) for column in _POST_ORDER]
    timestamped_posts = posts.filter("posted_at IS NOT NULL")
    return top_per_key(
        timestamped_posts, ["user_id"], recency_order, count, "recency_rank"
    )


def latest_posts_per_user(
    spark: SparkSession,
    data_dir: str,
    count: int = POSTS_PER_RESPONSE,
    recent_days: int = RECENT_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each account's latest posts that are at most ``recent_days`` old at ``as_of``.

    ``as_of`` defaults to the latest post timestamp across all accounts.
    """
    posts = STORED_POSTS.read(spark, data_dir)
    if as_of is None:
        cutoff = posts.agg(
            times.add_duration(F.max("posted_at"), -recent_days * times.DAY)
        ).scalar()
    else:
        cutoff = times.add_duration(F.lit(as_of), -recent_days * times.DAY)
    return get_latest_posts(posts.filter(F.col("posted_at") >= cutoff), count).select(
        "post_id",
        "user_id",
        "recency_rank",
        "posted_at",
        "like_count",
        "comments_count",
    )


def rank_by_engagement(
    users: DataFrame,
    posts: DataFrame,
    min_followers: int = MIN_FOLLOWERS,
    posts_per_user: int = 10,
) -> DataFrame:
    """Rank creators by interactions per post per follower; ties share a rank."""
    activity = (
        get_latest_posts(posts, posts_per_user)
        .groupBy("user_id")
        .agg(
            F.expr("int(count(*)) AS posts"),
            F.expr(f"sum({INTERACTIONS}) AS interactions"),
        )
    )
    creators = users.filter(F.col("follower_count") >= max(min_followers, 1))
    rates = creators.join(activity, "user_id").selectExpr(
        "user_id",
        "username",
        "follower_count",
        "posts",
        "interactions",
        "interactions / (posts * double(follower_count)) AS engagement_rate",
    )
    return with_rank(rates, "engagement_rate", "engagement_rank")


def engagement_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank creators who meet the follower threshold by engagement on their ten latest posts."""
    users = STORED_USERS.read(spark, data_dir)
    posts = STORED_POSTS.read(spark, data_dir)
    return rank_by_engagement(users, posts)


def compute_tier_benchmarks(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate posts, creators, interactions and the exact median rate by audience tier and month.

    A tier or month of 'all' marks a subtotal, which is computed from the underlying posts.
    """
    audiences = users.filter("follower_count > 0").select("user_id", "follower_count")
    post_engagement = staged(
        skew_safe_join(
            posts.filter("posted_at IS NOT NULL"), audiences, ["user_id"]
        ).select(
            "user_id",
            F.expr(f"{AUDIENCE_TIER} AS own_tier"),
            times.utc_month("posted_at").alias("own_month"),
            F.expr(f"{INTERACTIONS} AS interactions"),
            F.expr(f"({INTERACTIONS}) / follower_count AS rate"),
        )
    )
    group_keys = ["tier", "post_month"]
    monthly_user_totals = post_engagement.groupBy(
        "user_id", "own_tier", "own_month"
    ).agg(F.count("*").alias("posts"), F.sum("interactions").alias("interactions"))
    totals = (
        _expand_grouping_sets(monthly_user_totals)
        .groupBy(*group_keys)
        .agg(
            F.sum("posts").alias("posts"),
            F.count_distinct("user_id").alias("creators"),
            F.sum("interactions").alias("interactions"),
        )
    )
    clamped_rates = clamp_near_median(
        _expand_grouping_sets(post_engagement), group_keys, "rate"
    )
    return totals.join(
        compute_exact_medians(clamped_rates, group_keys, "rate", "median_rate"),
        group_keys,
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row for the four grouping sets of ``CUBE(tier, post_month)``."""
    return df.selectExpr(
        "*", "substring_index(string(own_month), '-', 2) AS month"
    ).selectExpr(
        "*",
        "stack(4, own_tier, month, own_tier, 'all', 'all', month, 'all', 'all') (tier, post_month)",
    )


def follower_tier_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark post engagement by audience size and month, with subtotals."""
    return compute_tier_benchmarks(
        STORED_USERS.read(spark, data_dir), STORED_POSTS.read(spark, data_dir)
    )


def compute_posting_cadence(posts: DataFrame) -> DataFrame:
    """Compute each account's post count, gaps between posts, active weeks and longest streak.

    Posts without a timestamp are ignored.
    """
    timestamped_posts = posts.filter("posted_at IS NOT NULL").select(
        "user_id", *_POST_ORDER
    )
    groups = OrderedGroups.of(timestamped_posts, ["user_id"], _POST_ORDER)
    intervals = groups.with_previous("previous_at", "posted_at").rows
    gaps = intervals.withColumn(
        "gap", times.elapsed("previous_at", "posted_at", times.HOUR)
    )
    gap_stats = compute_exact_medians(
        gaps, ["user_id"], "gap", "median_gap_hours", maximum="max_gap_hours"
    )

    # An account has at most one row per calendar week here, so a plain window is safe from skew.
    weekly_counts = timestamped_posts.groupBy(
        "user_id", times.utc_week("posted_at").alias("week")
    ).count()
    week_number = F.row_number().over(Window.partitionBy("user_id").orderBy("week"))
    activity = (
        weekly_counts.withColumn("streak", F.date_sub("week", week_number * 7))
        .groupBy("user_id", "streak")
        .agg(F.sum("count").alias("posts"), F.count("*").alias("weeks"))
        .groupBy("user_id")
        .agg(
            F.sum("posts").alias("posts"),
            F.expr("int(sum(weeks)) AS active_weeks"),
            F.expr("int(max(weeks)) AS longest_streak_weeks"),
        )
    )
    return activity.join(gap_stats, "user_id", "left").select(
        "user_id",
        "posts",
        "median_gap_hours",
        "max_gap_hours",
        "active_weeks",
        "longest_streak_weeks",
    )


def posting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting cadence metrics for each account."""
    return compute_posting_cadence(STORED_POSTS.read(spark, data_dir))


def compute_lift_by_time_slot(posts: DataFrame) -> DataFrame:
    """Compute lift over an account's mean likes by UTC weekday and hour.

    Accounts are weighted equally within each time slot.
    """
    valid_posts = posts.dropna(subset=["posted_at", "like_count"])
    baselines = valid_posts.groupBy("user_id").agg(
        F.avg("like_count").alias("baseline")
    )
    slot_stats = valid_posts.groupBy(
        "user_id",
        (F.weekday(times.utc_day("posted_at")) + 1).alias("day_of_week"),
        times.utc_hour_of_day("posted_at").alias("hour_of_day"),
    ).agg(F.count("*").alias("posts"), F.avg("like_count").alias("likes"))
    return (
        skew_safe_join(slot_stats, baselines.filter("baseline > 0"), ["user_id"])
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            F.sum("posts").alias("posts"),
            F.count("*").alias("creators"),
            F.expr("avg(likes / baseline) AS mean_lift"),
        )
    )


def posting_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean lift in likes by UTC weekday (1 is Monday) and hour."""
    return compute_lift_by_time_slot(STORED_POSTS.read(spark, data_dir))


def find_breakout_posts(
    posts: DataFrame,
    min_lift: float = 5,
    lookback_posts: int = 10,
    min_history: int = 3,
) -> DataFrame:
    """Find posts with at least ``min_lift`` times the rolling median likes of preceding posts."""
    valid_posts = posts.select("post_id", "user_id", "posted_at", "like_count").dropna()
    groups = OrderedGroups.of(valid_posts, ["user_id"], _POST_ORDER)
    posts_with_history = groups.with_history(
        "earlier", "like_count", lookback_posts
    ).rows
    sorted_likes = posts_with_history.selectExpr(
        *valid_posts.columns, "sort_array(earlier) AS likes"
    )
    middle_sum_expr = "double(get(likes, int((size(likes) - 1) / 2))) + get(likes, int(size(likes) / 2))"
    posts_with_baseline = sorted_likes.selectExpr(
        *valid_posts.columns,
        "size(likes) AS history_posts",
        f"({middle_sum_expr}) / 2 AS baseline_likes",
    )
    return (
        posts_with_baseline.filter(
            f"history_posts >= {min_history} AND baseline_likes > 0"
        )
        .filter(F.col("like_count") >= F.col("baseline_likes") * min_lift)
        .selectExpr("*", "like_count / baseline_likes AS lift")
    )


def breakout_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with at least five times their account's rolling median likes."""
    return find_breakout_posts(STORED_POSTS.read(spark, data_dir))


def compute_monthly_like_quantiles(
    posts: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99), accuracy: int = 1_000
) -> DataFrame:
    """Estimate monthly like count percentiles, with a relative rank error of ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_quantiles = (
        posts.dropna(subset=["posted_at", "like_count"])
        .groupBy(times.utc_month("posted_at").alias("month_start"))
        .agg(
            F.count("*").alias("posts"),
            F.percentile_approx("like_count", probabilities, accuracy).alias(
                "approx_likes"
            ),
        )
    )
    percentile_pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"), "approx_likes"
    )
    return monthly_quantiles.select(
        "month_start", "posts", F.inline(percentile_pairs)
    ).select("month_start", "pct", "posts", "approx_likes")


def approx_like_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentiles of post likes."""
    return compute_monthly_like_quantiles(STORED_POSTS.read(spark, data_dir))
