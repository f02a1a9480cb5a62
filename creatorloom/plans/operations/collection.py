"""Discovery and collection diagnostics for tuning the collector and the roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text, times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import latest_per_key
from creatorloom.plans.discovery import roster, search
from creatorloom.plans.platforms import instagram, youtube
from creatorloom.settings import HOSTS, MIN_FOLLOWERS, Hosts
from creatorloom.sources import inputs
from creatorloom.sources.inputs import ENTRY_ORDER, FETCH_ORDER

# HTTP statuses for which a retry may succeed.
TRANSIENT_HTTP_STATUSES = (429, 500, 502, 503, 504)


def summarise_failure_causes(responses: DataFrame) -> DataFrame:
    """Aggregate failed Instagram fetches by HTTP status and response body error.

    The load treats every non-200 status as a network failure, although the body often reports a
    rate limit or an unknown account. ``advice`` is the recommended action: 'back_off', 'retry' or
    'give_up'.
    """
    advice_expr = f"""CASE
        WHEN body_status = 'RATE_LIMIT' OR http_status = 429 THEN 'back_off'
        WHEN http_status IS NULL OR http_status IN {TRANSIENT_HTTP_STATUSES} THEN 'retry'
        WHEN {inputs.IS_HTTP_OK} AND body_status = 'NETWORK_FAIL' THEN 'retry'
        ELSE 'give_up'
    END AS advice"""
    cause_columns = ["http_status", "body_status", "error_code"]
    return (
        instagram.parse(responses)
        .filter(f"status IN {instagram.FAILED_STATUSES}")
        .select(*cause_columns, *FETCH_ORDER, "handle")
        .distinct()
        .groupBy(*cause_columns)
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct("handle").alias("handles"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .selectExpr("*", advice_expr)
    )


def instagram_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why Instagram fetches fail and whether they are retryable."""
    return summarise_failure_causes(inputs.INSTAGRAM_RESPONSES.read(spark, data_dir))


def find_renamed_accounts(roster_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find Instagram roster handles that differ from their profile's latest non-null username."""
    usernames = profiles.filter("username IS NOT NULL").select(
        "handle",
        "user_id",
        text.normalised("username").alias("new_handle"),
        *FETCH_ORDER,
    )
    renamed = latest_per_key(usernames, ["handle"], FETCH_ORDER).filter(
        "new_handle != handle"
    )
    roster_handles = roster.get_distinct_handles(roster_df, "instagram")
    lookup = roster_handles.selectExpr("handle AS new_handle", "true AS is_listed")
    return skew_safe_join(
        renamed.join(roster_handles, "handle"), lookup, ["new_handle"], "left"
    ).selectExpr(
        "handle",
        "new_handle",
        "user_id",
        "fetched_at",
        "is_listed IS TRUE AS new_handle_on_roster",
    )


def renamed_roster_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report roster entries that need updating because the account's username has changed."""
    profiles = instagram.profiles(instagram.read_usable(spark, data_dir))
    return find_renamed_accounts(inputs.ROSTER.read(spark, data_dir), profiles)


def compute_upload_discovery_lag(playlist_videos: DataFrame) -> DataFrame:
    """Compute each video's first and last seen times, and its lag from publication to discovery.

    The publication time is the first parseable value in fetch order, or null if there is none.
    """
    order_if_dated = F.when(F.isnotnull("video_published_at"), F.struct(*ENTRY_ORDER))
    lag_hours = times.elapsed("video_published_at", "first_seen_at", times.HOUR)
    return (
        playlist_videos.groupBy("video_id")
        .agg(
            F.min_by("video_published_at", order_if_dated).alias("video_published_at"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .withColumn("pickup_hours", lag_hours)
    )


def youtube_upload_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each listed video was first seen, which the video table loses on update."""
    playlists = inputs.YOUTUBE_PLAYLIST_RESPONSES.read(spark, data_dir)
    return compute_upload_discovery_lag(youtube.parse_playlist_videos(playlists))


def find_threshold_misclassifications(
    profile_blocks: DataFrame, profiles: DataFrame, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """Find accounts where the highest search label and the API disagree on ``min_followers``.

    ``error`` is 'missed' if discovery skipped a qualifying creator (false negative), and 'admitted'
    if it accepted an account below the threshold (false positive).
    """
    label_counts = profile_blocks.groupBy(
        text.normalised("handle").alias("handle")
    ).agg(F.expr("zeroifnull(max(followers)) AS label_followers"))
    api_counts = (
        profiles.filter("follower_count > 0")
        .groupBy("handle")
        .agg(F.max_by("follower_count", F.struct(*FETCH_ORDER)).alias("api_followers"))
    )
    return (
        label_counts.join(api_counts, "handle")
        .filter(
            f"(label_followers >= {min_followers}) != (api_followers >= {min_followers})"
        )
        .selectExpr(
            "*", f"IF(api_followers >= {min_followers}, 'missed', 'admitted') AS error"
        )
    )


def follower_floor_errors(
    spark: SparkSession,
    data_dir: str,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Report accounts that discovery misclassified because of follower labels in search results."""
    blocks = search.extract_profile_blocks(
        inputs.SERP_PAGES.read(spark, data_dir), hosts
    )
    profiles = instagram.profiles(instagram.read_usable(spark, data_dir))
    return find_threshold_misclassifications(blocks, profiles, min_followers)
