"""Parse YouTube channel, playlist and statistics responses into the channel and video tables."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import counts, links, text, times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import explode_entries, latest_per_key, union_all
from creatorloom.plans.discovery.roster import filter_to_roster
from creatorloom.plans.platforms.loading import (
    DEFAULTS,
    LoadOptions,
    PlatformLoad,
    loading,
    parse_valid_responses,
)
from creatorloom.sources import inputs
from creatorloom.sources.buckets import Keys
from creatorloom.sources.tables import YOUTUBE_CHANNELS, YOUTUBE_VIDEOS, Table
from creatorloom.sources.warehouse import Snapshot, Warehouse

# Characters replaced with spaces in channel descriptions, and in video titles and descriptions.
CHANNEL_CHARS_TO_BLANK = "#|@/"
VIDEO_CHARS_TO_BLANK = "#|@/&"

# The API sends counts as quoted strings.
_CHANNEL_FIELDS = """items: array<struct<
    id: string,
    snippet: struct<title: string, description: string, publishedAt: string,
        thumbnails: struct<high: struct<url: string>>>,
    statistics: struct<subscriberCount: string, videoCount: string, viewCount: string>,
    contentDetails: struct<relatedPlaylists: struct<uploads: string>>>>"""
_PLAYLIST_FIELDS = """items: array<struct<
    snippet: struct<title: string, description: string>,
    contentDetails: struct<videoId: string, videoPublishedAt: string>>>"""
_STATISTICS_FIELDS = """items: array<struct<
    id: string,
    statistics: struct<viewCount: string, likeCount: string, commentCount: string>>>"""

VIDEO_COUNT_COLUMNS = ("video_views", "video_likes", "video_comments")

# Channels, playlists and video statistics are fetched separately, so a scheduled run may get one
# without the others. These state tables keep the latest of each for later runs, bucketed by lookup
# key: playlist ID for channels and videos, and video ID for playlist entries and statistics.
_FETCH_SCHEMA = "fetched_at timestamp, seq bigint"
_PLAYLIST_ID_COLUMN = "uploads_playlist_id"
SEEN_CHANNELS = Table(
    YOUTUBE_CHANNELS.area,
    "seen_channels",
    f"{YOUTUBE_CHANNELS.schema}, {_FETCH_SCHEMA}, is_waiting boolean",
    key=(_PLAYLIST_ID_COLUMN, "channel_id", "username"),
    bucket_by=(_PLAYLIST_ID_COLUMN,),
    versioned_by=inputs.FETCH_ORDER,
)
PLAYLIST_VIDEOS = Table(
    YOUTUBE_CHANNELS.area,
    "playlist_videos",
    f"{_PLAYLIST_ID_COLUMN} string, video_id string",
    key=(_PLAYLIST_ID_COLUMN, "video_id"),
    bucket_by=(_PLAYLIST_ID_COLUMN,),
)
LISTED_UPLOADS = Table(
    YOUTUBE_CHANNELS.area,
    "listed_uploads",
    f"video_id string, {_PLAYLIST_ID_COLUMN} string, video_title string, video_description string, "
    f"video_published_at timestamp, video_url string, {_FETCH_SCHEMA}, pos int",
    key=("video_id", _PLAYLIST_ID_COLUMN),
    bucket_by=("video_id",),
    versioned_by=inputs.ENTRY_ORDER,
)
VIDEO_STATS = Table(
    YOUTUBE_CHANNELS.area,
    "video_stats",
    "video_id string, video_views bigint, video_likes bigint, video_comments bigint, "
    f"{_FETCH_SCHEMA}, pos int",
    key=("video_id",),
    bucket_by=("video_id",),
    versioned_by=inputs.ENTRY_ORDER,
)


class YouTubeBatch(NamedTuple):
    """Parsed channel, playlist and statistics rows, plus channels that are no longer pending."""

    profiles: DataFrame
    uploads: DataFrame
    stats: DataFrame
    loaded: tuple[DataFrame, ...] = ()


def parse_channels(responses: DataFrame) -> DataFrame:
    """Return the first channel of each response if it has all required keys and valid counts."""
    first_items = parse_valid_responses(responses, _CHANNEL_FIELDS).selectExpr(
        "seq", "requested_handle", "fetched_at", "inline(slice(reply.items, 1, 1))"
    )
    channels = first_items.filter("statistics IS NOT NULL").select(
        "seq",
        text.normalised("requested_handle").alias("username"),
        "fetched_at",
        F.expr("id AS channel_id"),
        text.to_single_line("snippet.title").alias("channel_title"),
        _clean_text("snippet.description", CHANNEL_CHARS_TO_BLANK).alias(
            "channel_description"
        ),
        counts.quoted_count("statistics.subscriberCount").alias("subscriber_count"),
        counts.quoted_count("statistics.viewCount").alias("total_view_count"),
        counts.quoted_count("statistics.videoCount").alias("total_video_count"),
        F.expr("contentDetails.relatedPlaylists.uploads AS uploads_playlist_id"),
        times.iso_instant("snippet.publishedAt").alias("channel_created_at"),
        F.expr("snippet.thumbnails.high.url AS thumbnail_url"),
    )
    required_keys = ["channel_id", "uploads_playlist_id", "thumbnail_url"]
    required_counts = ["subscriber_count", "total_view_count", "total_video_count"]
    return channels.dropna(subset=required_keys + required_counts)


def parse_recent_uploads(
    responses: DataFrame, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Clean the first ``posts_per_response`` uploads of each response and keep the recent ones."""
    items = explode_entries(
        parse_valid_responses(responses, _PLAYLIST_FIELDS),
        F.slice("reply.items", 1, options.posts_per_response),
        ["seq", "uploads_playlist_id", "fetched_at"],
    )
    video_id = "entry.contentDetails.videoId"
    uploads = items.filter(
        f"{video_id} IS NOT NULL AND entry.snippet.title IS NOT NULL"
    ).select(
        "seq",
        "pos",
        "uploads_playlist_id",
        "fetched_at",
        F.col(video_id).alias("video_id"),
        _clean_text("entry.snippet.title", VIDEO_CHARS_TO_BLANK).alias("video_title"),
        _clean_text("entry.snippet.description", VIDEO_CHARS_TO_BLANK).alias(
            "video_description"
        ),
        times.zulu_instant("entry.contentDetails.videoPublishedAt").alias(
            "video_published_at"
        ),
        links.format_url(
            f"https://www.{options.hosts.youtube}/watch?v={{}}", video_id
        ).alias("video_url"),
    )
    return uploads.filter(
        times.is_recent("video_published_at", "fetched_at", options.recent_days)
    )


def parse_playlist_videos(responses: DataFrame) -> DataFrame:
    """Return all videos in each response regardless of age. Unparseable timestamps become null."""
    parsed = parse_valid_responses(responses, _PLAYLIST_FIELDS)
    items = explode_entries(parsed, "reply.items.contentDetails", inputs.FETCH_ORDER)
    return items.filter("entry.videoId IS NOT NULL").select(
        *inputs.ENTRY_ORDER,
        F.expr("entry.videoId AS video_id"),
        times.iso_instant("entry.videoPublishedAt").alias("video_published_at"),
    )


def parse_video_stats(responses: DataFrame) -> DataFrame:
    """Return the counts for each video in each response, dropping rows with unparseable counts."""
    parsed = parse_valid_responses(responses, _STATISTICS_FIELDS)
    items = explode_entries(parsed, "reply.items", ["seq", "fetched_at"])
    stats = items.filter(
        "entry.id IS NOT NULL AND entry.statistics IS NOT NULL"
    ).select(
        "seq",
        "pos",
        "fetched_at",
        F.expr("entry.id AS video_id"),
        counts.quoted_count("entry.statistics.viewCount").alias("video_views"),
        counts.quoted_count("entry.statistics.likeCount").alias("video_likes"),
        counts.quoted_count("entry.statistics.commentCount").alias("video_comments"),
    )
    return stats.dropna(subset=list(VIDEO_COUNT_COLUMNS))


def get_latest_stats(stats: DataFrame) -> DataFrame:
    """Return the most recently fetched counts for each video."""
    return latest_per_key(stats, ["video_id"], inputs.ENTRY_ORDER).drop(
        *inputs.ENTRY_ORDER
    )


def build_videos(
    uploads: DataFrame, loaded_channels: DataFrame, stats: DataFrame
) -> DataFrame:
    """Join uploads to loaded channels and ``get_latest_stats`` output, defaulting counts to 0."""
    owner_id = F.min("channel_id").alias("channel_id")
    playlist_owners = loaded_channels.groupBy("uploads_playlist_id").agg(owner_id)
    with_channel = skew_safe_join(uploads, playlist_owners, ["uploads_playlist_id"])
    with_stats = skew_safe_join(with_channel, stats, ["video_id"], "left")
    audit_columns = dict.fromkeys(("created_at", "updated_at"), F.col("fetched_at"))
    return with_stats.withColumns(
        {name: F.zeroifnull(name) for name in VIDEO_COUNT_COLUMNS} | audit_columns
    )


def load(
    warehouse: Warehouse,
    data_dir: str,
    roster: DataFrame,
    options: LoadOptions = DEFAULTS,
) -> dict[str, int]:
    """Upsert channels and videos in one commit and return upserted row counts per table.

    New responses are merged with state from earlier runs. As long as channels keep the same
    playlists, incremental loads in any order produce the same tables as a single full load. A
    channel without a recent upload stays pending until one arrives.
    """
    snapshot = warehouse.snapshot(YOUTUBE_CHANNELS.area)
    if snapshot.exists(YOUTUBE_VIDEOS) and not snapshot.exists(PLAYLIST_VIDEOS):
        # Force a full reload: without state tables, a partial run would lose stored video counts.
        options = replace(options, fetched_since=None, from_start=True)
    with loading(warehouse, snapshot.area, data_dir, options) as loader:
        batch = _stage_new_batch(loader, roster, options)
        loader.remember(LISTED_UPLOADS, batch.uploads)
        loader.remember(
            PLAYLIST_VIDEOS, batch.uploads.select(*PLAYLIST_VIDEOS.key).distinct()
        )
        loader.remember(VIDEO_STATS, batch.stats)
        if snapshot.exists(PLAYLIST_VIDEOS):
            batch = _with_stored_state(loader, snapshot, batch)

        active_playlists = _union_column(
            _PLAYLIST_ID_COLUMN, batch.uploads, *batch.loaded
        ).distinct()
        active_playlists = active_playlists.withColumn("is_active", F.lit(True))
        flagged_channels = skew_safe_join(
            batch.profiles, active_playlists, [_PLAYLIST_ID_COLUMN], "left"
        )
        is_waiting = F.isnull("is_active") & (not options.keep_profiles_without_posts)
        loader.upsert(
            YOUTUBE_CHANNELS, flagged_channels.filter(~is_waiting).drop("is_active")
        )
        loader.remember(
            SEEN_CHANNELS, flagged_channels.withColumn("is_waiting", is_waiting)
        )

        channel_keys = Keys(_union_column("channel_id", batch.profiles, *batch.loaded))
        loaded_channels = loader.transaction.lookup(YOUTUBE_CHANNELS, channel_keys)
        loader.upsert(
            YOUTUBE_VIDEOS,
            build_videos(batch.uploads, loaded_channels, get_latest_stats(batch.stats)),
        )
    return loader.transaction.rows_written


def youtube_channel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated and cleaned channel from each channel response."""
    return parse_channels(
        inputs.YOUTUBE_CHANNEL_RESPONSES.read(spark, data_dir)
    ).distinct()


def youtube_recent_uploads(
    spark: SparkSession, data_dir: str, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Return the cleaned recent uploads from each playlist response."""
    playlists = inputs.YOUTUBE_PLAYLIST_RESPONSES.read(spark, data_dir)
    return parse_recent_uploads(playlists, options).distinct()


def youtube_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, like and comment counts per video and statistics response."""
    return parse_video_stats(
        inputs.YOUTUBE_STATS_RESPONSES.read(spark, data_dir)
    ).distinct()


def youtube_load_channels(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run the YouTube load for roster accounts and return the channel table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load(warehouse, data_dir, inputs.ROSTER.read(spark, data_dir), options)
    return warehouse.read(YOUTUBE_CHANNELS)


def youtube_load_videos(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run the YouTube load for roster accounts and return the video table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load(warehouse, data_dir, inputs.ROSTER.read(spark, data_dir), options)
    return warehouse.read(YOUTUBE_VIDEOS)


def _stage_new_batch(
    loader: PlatformLoad, roster: DataFrame, options: LoadOptions
) -> YouTubeBatch:
    """Parse and stage this run's roster channels, recent uploads and video statistics."""

    def read_profiles() -> DataFrame:
        channels = parse_channels(
            loader.landed(inputs.YOUTUBE_CHANNEL_RESPONSES, roster)
        )
        url = links.format_url(f"https://www.{options.hosts.youtube}/@{{}}", "username")
        return filter_to_roster(channels, roster, "youtube", "username").withColumn(
            "profile_url", url
        )

    def read_uploads() -> DataFrame:
        return parse_recent_uploads(
            loader.landed(inputs.YOUTUBE_PLAYLIST_RESPONSES), options
        )

    def read_stats() -> DataFrame:
        return parse_video_stats(
            loader.landed(inputs.YOUTUBE_STATS_RESPONSES, is_optional=True)
        )

    return YouTubeBatch(
        *loader.pool.map(
            lambda read: loader.stage(read()), (read_profiles, read_uploads, read_stats)
        )
    )


def _with_stored_state(
    loader: PlatformLoad, snapshot: Snapshot, batch: YouTubeBatch
) -> YouTubeBatch:
    """Extend the batch with related rows from stored state, using one lookup per table.

    Refetching a channel that is already loaded does not pull in its old videos.
    """

    def lookup_state(
        table: Table, keys: Keys, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        matches = snapshot.lookup(table, keys).select(*columns)
        return loader.stage(matches) if keys.count else matches

    join_keys = ["channel_id", _PLAYLIST_ID_COLUMN]
    stored_channels = lookup_state(
        YOUTUBE_CHANNELS, Keys(batch.profiles.select("channel_id")), join_keys
    )
    new_channel_playlists = (
        batch.profiles.select(join_keys)
        .distinct()
        .join(stored_channels, join_keys, "left_anti")
    )
    playlist_videos = snapshot.lookup(
        PLAYLIST_VIDEOS, Keys(new_channel_playlists.select(_PLAYLIST_ID_COLUMN))
    )

    affected_video_keys = Keys(
        _union_column("video_id", batch.uploads, batch.stats, playlist_videos)
    )
    uploads = batch.uploads.unionByName(
        lookup_state(LISTED_UPLOADS, affected_video_keys)
    )
    stats_future = loader.pool.submit(lookup_state, VIDEO_STATS, affected_video_keys)
    seen_channels = lookup_state(
        SEEN_CHANNELS, Keys(uploads.select(_PLAYLIST_ID_COLUMN))
    )
    profiles = batch.profiles.unionByName(
        seen_channels.filter("is_waiting").drop("is_waiting")
    )
    loaded_channels = stored_channels, seen_channels.filter("NOT is_waiting")
    return YouTubeBatch(
        profiles,
        uploads,
        batch.stats.unionByName(stats_future.result()),
        loaded_channels,
    )


def _union_column(column: str, *dfs: DataFrame) -> DataFrame:
    return union_all(df.select(column) for df in dfs)


def _clean_text(column: str, chars_to_blank: str) -> Column:
    without_emoji = text.delete(text.to_single_line(column), text.EMOJI)
    return text.replace_with_space(without_emoji, text.any_char_pattern(chars_to_blank))
