"""Streaming join of YouTube uploads to their video statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.ordered import as_of_join
from creatorloom.operators.rows import latest_per_key, union_all
from creatorloom.plans.platforms import youtube
from creatorloom.plans.platforms.loading import DEFAULTS, LoadOptions
from creatorloom.sources.inputs import (
    FETCH_ORDER,
    YOUTUBE_PLAYLIST_RESPONSES,
    YOUTUBE_STATS_RESPONSES,
)
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Transaction, Warehouse
from creatorloom.streaming.runner import (
    DEFAULT_BATCHES,
    StreamJob,
    read_batch_time_range,
)

_ENTRY_COLUMNS = ("seq", "pos", "video_id", "fetched_at")
_ENTRY_SCHEMA = "seq bigint, pos int, video_id string, fetched_at timestamp"
_COUNTS_SCHEMA = "video_views bigint, video_likes bigint, video_comments bigint"

PAIRED_UPLOADS = Table(
    "upload_stats",
    "paired_uploads",
    f"{_ENTRY_SCHEMA}, stats_seq bigint, {_COUNTS_SCHEMA}",
    key=("seq", "pos"),
    sort_by="fetched_at",
)
SEEN_STATS = Table(
    "upload_stats",
    "seen_stats",
    f"{_ENTRY_SCHEMA}, {_COUNTS_SCHEMA}",
    key=("seq", "video_id"),
    sort_by="fetched_at",
)


def join_uploads_to_stats(
    uploads: DataFrame, stats: DataFrame, within: timedelta
) -> DataFrame:
    """Forward as-of join each upload to its video's first stats fetched at most ``within`` later.

    Unmatched uploads get zero counts.
    """
    joined = as_of_join(
        uploads, stats, "video_id", "fetched_at", FETCH_ORDER, forward=True
    )
    in_window = F.col("observation.fetched_at") <= times.add_duration(
        "fetched_at", within
    )
    return joined.withColumn(
        "partner", F.when(in_window, F.col("observation"))
    ).selectExpr(
        *uploads.columns,
        "partner.seq AS stats_seq",
        *(
            f"zeroifnull(partner.{name}) AS {name}"
            for name in youtube.VIDEO_COUNT_COLUMNS
        ),
    )


def upload_pairing(
    within: timedelta = timedelta(minutes=10), options: LoadOptions = DEFAULTS
) -> StreamJob:
    """Build a job that writes each upload immediately and updates it if a better match arrives.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, both
    sides are stored in tables, and each batch rejoins only uploads in its video IDs and time range.
    """

    def parse_and_union(
        playlist_responses: DataFrame, stats_responses: DataFrame
    ) -> DataFrame:
        uploads = youtube.parse_recent_uploads(playlist_responses, options)
        stats = youtube.parse_video_stats(stats_responses).selectExpr(
            "*", "false AS is_upload"
        )
        return union_all(
            [uploads.selectExpr(*_ENTRY_COLUMNS, "true AS is_upload"), stats]
        )

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        def union_with_stored(
            incoming: DataFrame, table: Table, margin: timedelta
        ) -> DataFrame:
            stored = read_batch_time_range(transaction, table, batch_df, margin).select(
                *incoming.columns
            )
            affected = skew_safe_join(
                stored, batch_df.select("video_id").distinct(), ["video_id"]
            )
            return incoming.unionByName(affected)

        new_uploads = batch_df.filter("is_upload").select(*_ENTRY_COLUMNS)
        new_stats = batch_df.filter("NOT is_upload").drop("is_upload")
        uploads = union_with_stored(new_uploads, PAIRED_UPLOADS, within).distinct()
        stats = _deduplicate_stats(union_with_stored(new_stats, SEEN_STATS, 2 * within))
        transaction.upsert(SEEN_STATS, _deduplicate_stats(new_stats))
        transaction.upsert(
            PAIRED_UPLOADS, join_uploads_to_stats(uploads, stats, within)
        )

    sources = [YOUTUBE_PLAYLIST_RESPONSES, YOUTUBE_STATS_RESPONSES]
    return StreamJob(PAIRED_UPLOADS.area, sources, parse_and_union, upsert_batch)


def stream_youtube_stats_join(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Stream playlist and statistics responses and return each upload with its first stats."""
    warehouse = Warehouse(spark, warehouse_dir)
    upload_pairing(options=options).catch_up(warehouse, data_dir, batches)
    return warehouse.read(PAIRED_UPLOADS)


def _deduplicate_stats(stats: DataFrame) -> DataFrame:
    """Keep the last entry for each video within a response."""
    return latest_per_key(stats, SEEN_STATS.key, ["pos"])
