"""Feeds of loaded posts for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.operators.rows import conform_to_schema, union_all
from creatorloom.plans.operations.refresh import load_platforms
from creatorloom.plans.platforms import instagram_load
from creatorloom.plans.platforms.loading import DEFAULTS, LoadOptions
from creatorloom.sources.inputs import ROSTER, STORED_POSTS
from creatorloom.sources.tables import (
    INSTAGRAM_POSTS,
    TIKTOK_POSTS,
    X_TWEETS,
    YOUTUBE_VIDEOS,
)
from creatorloom.sources.warehouse import Snapshot, Warehouse

FEED_COLUMNS = {
    "platform": "string",
    "post_id": "string",
    "account_id": "string",
    "published_at": "timestamp",
    "text": "string",
    "views": "bigint",
    "likes": "bigint",
    "comments": "bigint",
}

# Each post table, with its mapping from source column names to feed column names.
FEED_SOURCES = (
    (
        INSTAGRAM_POSTS,
        {
            "user_id": "account_id",
            "posted_at": "published_at",
            "post_caption": "text",
            "like_count": "likes",
            "comments_count": "comments",
        },
    ),
    (
        YOUTUBE_VIDEOS,
        {
            "video_id": "post_id",
            "channel_id": "account_id",
            "video_published_at": "published_at",
            "video_title": "text",
            "video_views": "views",
            "video_likes": "likes",
            "video_comments": "comments",
        },
    ),
    (
        TIKTOK_POSTS,
        {"video_id": "post_id", "username": "account_id", "video_views": "views"},
    ),
    (
        X_TWEETS,
        {"tweet_id": "post_id", "user_id": "account_id", "comments_count": "comments"},
    ),
)


def read_all_posts(warehouse: Warehouse) -> DataFrame:
    """Read all platforms' stored posts into one schema. Measures a platform lacks are null."""
    platform_posts = (
        warehouse.read(table)
        .withColumnsRenamed(column_map)
        .withColumn("platform", F.lit(table.area))
        for table, column_map in FEED_SOURCES
    )
    return union_all(conform_to_schema(posts, FEED_COLUMNS) for posts in platform_posts)


def unified_post_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run all platform loads, then replace the post feed, partitioned by platform."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_platforms(warehouse, data_dir, ROSTER.read(spark, data_dir), options=options)
    return warehouse.publish(
        "post_feed", read_all_posts(warehouse), partition_by="platform"
    )


def diff_posts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return posts inserted or updated from ``before`` to ``after``, with the changed columns."""
    old = before.selectExpr("post_id", "struct(*) AS old")
    new = after.selectExpr("post_id", "struct(*) AS new")
    changed_columns_sql = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in sorted(after.columns)
    )
    return (
        new.join(old, "post_id", "left")
        .filter("NOT old <=> new")
        .selectExpr(
            "post_id",
            "new.user_id",
            "IF(old IS NULL, 'insert', 'update') AS change_kind",
            f"IF(old IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
            "old.like_count AS old_like_count",
            "new.like_count AS new_like_count",
        )
    )


def diff_post_snapshots(
    previous: Snapshot, current: Snapshot, seed_posts: DataFrame
) -> DataFrame:
    """Apply ``diff_posts`` to two snapshots, comparing only the posts written between them.

    ``seed_posts`` holds the table's initial rows, the baseline if it didn't exist in ``previous``.
    """
    written_keys = current.keys_fetched_since(INSTAGRAM_POSTS, previous).distinct()

    def filter_to_written(posts: DataFrame) -> DataFrame:
        return posts.join(written_keys, "post_id", "left_semi")

    table_existed = previous.exists(INSTAGRAM_POSTS)
    before = (
        previous.read(INSTAGRAM_POSTS, filter_to_written)
        if table_existed
        else filter_to_written(seed_posts)
    )
    return diff_posts(before, current.read(INSTAGRAM_POSTS, filter_to_written))


def post_upsert_change_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run the Instagram load, then write the net changes to posts since the last feed.

    The feed checkpoints the last commit it covers, so no change is lost if a run is interrupted
    between the load and the feed, or if other loads ran in between.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    instagram_load.load(warehouse, data_dir, ROSTER.read(spark, data_dir), options)
    current = warehouse.snapshot(INSTAGRAM_POSTS.area)
    last_published_commit = warehouse.snapshot("post_changes").marks.get(
        "up_to_commit", 0
    )
    changes = diff_post_snapshots(
        warehouse.snapshot(current.area, last_published_commit),
        current,
        STORED_POSTS.read_optional(spark, data_dir),
    )
    return warehouse.publish(
        "post_changes", changes, marks={"up_to_commit": current.number}
    )
