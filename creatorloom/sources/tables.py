"""The warehouse's keyed tables and their constraints.

A single definition drives the load jobs' quarantine rules, the warehouse storage layout and the
relational database DDL.
"""

from dataclasses import dataclass, field

from creatorloom.sources.inputs import (
    ENTRY_ORDER,
    FETCH_ORDER,
    STORED_POSTS,
    STORED_USERS,
)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Tables in the same ``area`` are committed together. A table with ``versioned_by`` tracks which
    fetch supplied each row, so an earlier fetch never overwrites it. The ``required`` and
    ``counts`` columns must not be null, and ``parent`` is a foreign key: a column and the table it
    references. Files are either sorted by ``sort_by``, enabling data skipping in range scans, or
    bucketed by the ``bucket_by`` key columns, enabling key lookups. ``written_by`` is the job name
    that identifies the table in quarantine records and reports.
    """

    area: str
    name: str
    schema: str
    key: tuple[str, ...] = ()
    versioned_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    counts: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    parent: tuple[str, "Table"] | None = None
    partition_by: str | None = None
    sort_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    written_by: str = ""

    @property
    def columns(self) -> dict[str, str]:
        """Column names and their Spark types, in order."""
        return dict(column.split() for column in self.schema.split(","))


def quarantine_table(area: str) -> Table:
    """Return the table definition for an area's rejected rows, keyed by their lineage."""
    return Table(
        area,
        "rejects",
        "target string, seq bigint, pos int, rule string, row_key string, row_json string",
        key=("target", "seq", "pos"),
    )


HANDLE_MAP = Table(
    "discovery",
    "handle_map",
    "instagram_username string, youtube_username string, tiktok_username string, "
    "x_username string, match_kind string, created_at timestamp",
    key=("instagram_username",),
    required=("instagram_username",),
    max_length={
        "instagram_username": 150,
        "youtube_username": 150,
        "tiktok_username": 150,
        "x_username": 150,
    },
    written_by="discover_and_match_handles",
)

INSTAGRAM_USERS = Table(
    "instagram",
    "instagram_users",
    STORED_USERS.schema,
    key=("user_id",),
    bucket_by=("user_id",),
    versioned_by=FETCH_ORDER,
    required=("user_id", "username"),
    max_length={"username": 100, "name": 100},
    written_by="instagram_load_users",
)
INSTAGRAM_POSTS = Table(
    "instagram",
    "instagram_posts",
    STORED_POSTS.schema,
    key=("post_id",),
    bucket_by=("post_id",),
    versioned_by=ENTRY_ORDER,
    required=("post_id", "user_id"),
    parent=("user_id", INSTAGRAM_USERS),
    written_by="instagram_load_posts",
)

TIKTOK_USERS = Table(
    "tiktok",
    "tiktok_users",
    "username string, profile_url string, followers bigint, total_likes bigint, bio string",
    key=("username",),
    bucket_by=("username",),
    versioned_by=FETCH_ORDER,
    required=("username",),
    counts=("followers", "total_likes"),
    max_length={"username": 100},
    written_by="tiktok_load_users",
)
TIKTOK_POSTS = Table(
    "tiktok",
    "tiktok_posts",
    "username string, video_id string, video_url string, video_views int",
    key=("video_id",),
    bucket_by=("video_id",),
    versioned_by=ENTRY_ORDER,
    required=("username", "video_id"),
    counts=("video_views",),
    max_length={"video_id": 100},
    parent=("username", TIKTOK_USERS),
    written_by="tiktok_load_posts",
)

YOUTUBE_CHANNELS = Table(
    "youtube",
    "youtube_channels",
    "channel_id string, username string, channel_title string, channel_description string, "
    "subscriber_count bigint, total_view_count bigint, total_video_count bigint, "
    "uploads_playlist_id string, channel_created_at timestamp, profile_url string, "
    "thumbnail_url string",
    key=("channel_id",),
    bucket_by=("channel_id",),
    versioned_by=FETCH_ORDER,
    required=("channel_id", "username"),
    max_length={"channel_id": 100, "username": 100, "uploads_playlist_id": 100},
    written_by="youtube_load_channels",
)
YOUTUBE_VIDEOS = Table(
    "youtube",
    "youtube_videos",
    "video_id string, channel_id string, video_title string, video_description string, "
    "video_published_at timestamp, video_url string, video_views bigint, video_likes bigint, "
    "video_comments bigint, created_at timestamp, updated_at timestamp",
    key=("video_id",),
    bucket_by=("video_id",),
    versioned_by=ENTRY_ORDER,
    required=("video_id",),
    max_length={"video_id": 100},
    parent=("channel_id", YOUTUBE_CHANNELS),
    written_by="youtube_load_videos",
)

X_ACCOUNTS = Table(
    "x",
    "x_accounts",
    "created_at timestamp, username string, id string, bio string, location string, "
    "profile_image_url string, followers int, is_verified boolean, published_at timestamp, "
    "text string, likes int, retweets int, comments_count int",
    key=("id",),
    bucket_by=("id",),
    versioned_by=ENTRY_ORDER,
    required=("id",),
    counts=("likes", "retweets", "comments_count"),
    max_length={"id": 50},
    written_by="x_load_accounts",
)
X_TWEETS = Table(
    "x",
    "x_tweets",
    "tweet_id string, user_id string, published_at timestamp, text string, likes int, "
    "retweets int, comments_count int",
    key=("tweet_id",),
    bucket_by=("tweet_id",),
    versioned_by=ENTRY_ORDER,
    required=("tweet_id", "user_id"),
    parent=("user_id", X_ACCOUNTS),
    written_by="x_load_tweets",
)

ACCOUNT_TABLES = (INSTAGRAM_USERS, YOUTUBE_CHANNELS, TIKTOK_USERS, X_ACCOUNTS)

# In dependency order: parent tables come before their children.
CORE_TABLES = (
    HANDLE_MAP,
    INSTAGRAM_USERS,
    INSTAGRAM_POSTS,
    TIKTOK_USERS,
    TIKTOK_POSTS,
    YOUTUBE_CHANNELS,
    YOUTUBE_VIDEOS,
    X_ACCOUNTS,
    X_TWEETS,
)
