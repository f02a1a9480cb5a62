"""The input tables and their declared schemas.

A landing table has one row per delivery of a fetch. Rows with the same ``seq`` are duplicates, and
``seq`` reflects arrival order, not fetch time. Jobs deduplicate after parsing, and only where
duplicates would be counted, so raw payloads are never shuffled by key.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from creatorloom.files import HadoopPath
from creatorloom.operators.rows import create_empty_df

log = logging.getLogger(__name__)

# SQL predicate for a successful fetch.
IS_HTTP_OK = "http_status = 200"

# Sort keys that order fetches, and the entries within them, from earliest to latest.
FETCH_ORDER = ("fetched_at", "seq")
ENTRY_ORDER = ("fetched_at", "seq", "pos")


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory named ``<name>.parquet`` inside a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self._scan(spark, spark.read, data_dir)

    def read_optional(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist."""
        if HadoopPath(spark, self.path(data_dir)).exists():
            return self.read(spark, data_dir)
        log.warning("%s does not exist; going on without it", self.path(data_dir))
        return create_empty_df(spark, self.schema)

    def stream(
        self, spark: SparkSession, data_dir: str, bytes_per_batch: int
    ) -> DataFrame:
        """Stream the table's directory recursively; a micro-batch has at least one whole file."""
        # By default Spark skips files a week older than the newest, such as a restored backlog.
        reader = spark.readStream.options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge="999999d"
        )
        return self._scan(spark, reader, data_dir)

    def _scan(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        data_dir: str,
    ) -> DataFrame:
        """Read with partition discovery for ``column=value`` directories, otherwise recursively."""
        path = self.path(data_dir)
        is_partitioned = HadoopPath(spark, path).last_child("*=*") is not None
        df = reader.schema(self.schema).parquet(
            path, recursiveFileLookup=not is_partitioned
        )
        return (
            df.select(StructType.fromDDL(self.schema).names) if is_partitioned else df
        )


def _landed(request_ddl: str, payload_col: str) -> str:
    return f"seq bigint, {request_ddl}, fetched_at timestamp, http_status int, {payload_col} string"


_HANDLE_FIELD = "requested_handle string"

SERP_PAGES = InputTable(
    "serp_pages", _landed("keyword string, place string, page_offset int", "html")
)
LOOKUP_PAGES = InputTable(
    "lookup_pages", _landed(f"kind string, {_HANDLE_FIELD}", "html")
)
TIKTOK_PAGES = InputTable("tt_profile_pages", _landed(_HANDLE_FIELD, "html"))
INSTAGRAM_RESPONSES = InputTable("ig_responses", _landed(_HANDLE_FIELD, "body"))
INSTAGRAM_ACCOUNT_RESPONSES = InputTable(
    "ig_account_responses", _landed("page_id string", "body")
)
YOUTUBE_CHANNEL_RESPONSES = InputTable(
    "yt_channel_responses", _landed(_HANDLE_FIELD, "body")
)
YOUTUBE_PLAYLIST_RESPONSES = InputTable(
    "yt_playlist_responses",
    _landed(f"{_HANDLE_FIELD}, uploads_playlist_id string", "body"),
)
YOUTUBE_STATS_RESPONSES = InputTable(
    "yt_stats_responses", _landed(_HANDLE_FIELD, "body")
)
X_RESPONSES = InputTable("x_responses", _landed(_HANDLE_FIELD, "body"))

LANDED_TABLES = (
    SERP_PAGES,
    LOOKUP_PAGES,
    TIKTOK_PAGES,
    INSTAGRAM_RESPONSES,
    INSTAGRAM_ACCOUNT_RESPONSES,
    YOUTUBE_CHANNEL_RESPONSES,
    YOUTUBE_PLAYLIST_RESPONSES,
    YOUTUBE_STATS_RESPONSES,
    X_RESPONSES,
)

# The landing table for each platform's profiles.
PROFILE_SOURCES = {
    "instagram": INSTAGRAM_RESPONSES,
    "youtube": YOUTUBE_CHANNEL_RESPONSES,
    "tiktok": TIKTOK_PAGES,
    "x": X_RESPONSES,
}

ROSTER = InputTable(
    "handle_roster",
    "id bigint, instagram_username string, youtube_username string, tiktok_username string, "
    "x_username string, created_at timestamp, youtube_confirmed boolean",
)
STORED_USERS = InputTable(
    "ig_stored_users",
    "user_id string, username string, name string, profile_url string, follower_count bigint, "
    "bio string, media_count int, profile_picture_url string",
)
STORED_POSTS = InputTable(
    "ig_stored_posts",
    "post_id string, post_caption string, like_count bigint, comments_count bigint, "
    "posted_at timestamp, post_media_url string, post_permalink string, user_id string",
)
AUDIENCE_AUDITS = InputTable(
    "ig_audience_audits",
    "audit_id bigint, user_id string, audited_at timestamp, inflated boolean",
)
