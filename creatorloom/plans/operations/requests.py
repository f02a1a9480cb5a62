"""Build request queues for the collector. These jobs generate requests but never send them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import links, text, times
from creatorloom.operators.joins import tiled_cross_join, skew_safe_join
from creatorloom.operators.rows import latest_per_key, union_all
from creatorloom.operators.staging import staged
from creatorloom.plans.discovery import matching, roster, search
from creatorloom.plans.platforms import youtube
from creatorloom.plans.platforms.loading import DEFAULTS, LoadOptions
from creatorloom.settings import HOSTS, MIN_FOLLOWERS, SEARCH_OFFSETS, Hosts
from creatorloom.sources import inputs
from creatorloom.sources.inputs import IS_HTTP_OK, FETCH_ORDER
from creatorloom.sources.warehouse import Warehouse

PROFILE_FETCHES = {
    "instagram": inputs.INSTAGRAM_RESPONSES,
    "youtube": inputs.YOUTUBE_CHANNEL_RESPONSES,
    "tiktok": inputs.TIKTOK_PAGES,
    "x": inputs.X_RESPONSES,
}

SEARCH_REQUEST_KEY = ["keyword", "place", "page_offset"]

_LAST_ANSWERED_AT_SQL = f"max(fetched_at) FILTER (WHERE {IS_HTTP_OK})"


def create_indexed_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with ``values`` in ``column`` and a zero-based ``<column>_no`` index."""
    entries = F.posexplode(F.lit(list(values)).cast("array<string>")).alias(
        "number", column
    )
    indexed = spark.sql("SELECT 1").select(entries)
    return indexed.selectExpr(column, f"bigint(number) AS {column}_no")


def build_search_requests(
    keywords: DataFrame,
    places: DataFrame,
    pages: DataFrame,
    offsets: Sequence[int] = SEARCH_OFFSETS,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Build one request per ``keywords`` row, ``places`` row and offset, with its fetch status."""
    requests = tiled_cross_join(keywords, places)
    requests = requests.withColumn("page_offset", F.explode(F.lit(list(offsets))))
    fetch_stats = pages.groupBy(SEARCH_REQUEST_KEY).agg(
        F.count_distinct("seq").alias("attempts"),
        F.expr(f"{_LAST_ANSWERED_AT_SQL} AS last_ok_at"),
    )
    template = (
        f"https://{hosts.search}/search?q=site:{hosts.instagram}+{{}}+{{}}&start={{}}"
    )
    return requests.join(fetch_stats, SEARCH_REQUEST_KEY, "left").select(
        *requests.columns,
        links.format_url(template, *SEARCH_REQUEST_KEY).alias("url"),
        F.zeroifnull("attempts").alias("attempts"),
        "last_ok_at",
        F.isnull("last_ok_at").alias("pending"),
    )


def search_request_frontier(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    hosts: Hosts = HOSTS,
    keywords: Sequence[str] | None = None,
    places: Sequence[str] | None = None,
) -> DataFrame:
    """Write search requests for all previously seen keywords and places, plus any passed in."""
    pages = inputs.SERP_PAGES.read_optional(spark, data_dir)
    search_terms = (
        pages.select(column)
        .union(create_indexed_df(spark, column, seeds or ()).select(column))
        .distinct()
        for column, seeds in (("keyword", keywords), ("place", places))
    )
    requests = build_search_requests(*search_terms, pages, hosts=hosts)
    return Warehouse(spark, warehouse_dir).publish("search_requests", requests)


def build_lookup_requests(
    handles: DataFrame, pages: DataFrame, hosts: Hosts = HOSTS
) -> DataFrame:
    """Build the lookup requests for each distinct ``handle``.

    A request is pending until ``pages`` contains a successful response for it. YouTube's own search
    is a fallback, requested only after a web search was attempted and returned no match.
    """
    templates = {
        matching.YOUTUBE_SEARCH: f"https://{hosts.search}/search?q=site:{hosts.youtube}/@{{}}",
        matching.TIKTOK_SEARCH: f"https://{hosts.search}/search?q=site:{hosts.tiktok}/@{{}}",
        matching.X_PROFILE: f"https://{hosts.x}/{{}}",
        matching.YOUTUBE_FALLBACK: f"https://www.{hosts.youtube}/results?search_query={{}}",
    }
    lookup_status = (
        pages.filter(F.col("kind").isin(*templates))
        .groupBy(text.normalised("requested_handle").alias("handle"))
        .agg(
            F.collect_set("kind").alias("tried"),
            F.expr(f"collect_set(kind) FILTER (WHERE {IS_HTTP_OK}) AS answered"),
        )
        .join(
            matching.extract_lookup_names(pages, [matching.YOUTUBE_SEARCH], hosts),
            "handle",
            "left",
        )
        .withColumnRenamed("handle", "looked_up")
    )
    keyed_handles = (
        handles.select("handle")
        .distinct()
        .withColumn("looked_up", text.normalised("handle"))
    )
    requests = F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"),
                links.format_url(template, "handle").alias("url"),
            )
            for kind, template in templates.items()
        )
    )
    web_search = matching.YOUTUBE_SEARCH
    search_failed = f"array_contains(tried, '{web_search}') AND {web_search} IS NULL"
    pending = "array_contains(answered, kind) IS NOT TRUE AS pending"
    return (
        skew_safe_join(keyed_handles, lookup_status, ["looked_up"], "left")
        .select("*", F.inline(requests))
        .filter(f"kind != '{matching.YOUTUBE_FALLBACK}' OR ({search_failed})")
        .selectExpr("handle", "kind", "url", pending)
    )


def lookup_request_frontier(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Write the cross-platform lookup requests for every discovered handle."""
    profile_hits = search.extract_profile_hits(
        inputs.SERP_PAGES.read(spark, data_dir), min_followers, hosts
    )
    requests = build_lookup_requests(
        profile_hits, inputs.LOOKUP_PAGES.read(spark, data_dir), hosts
    )
    return Warehouse(spark, warehouse_dir).publish("lookup_requests", requests)


def build_stats_requests(uploads: DataFrame) -> DataFrame:
    """Batch the video IDs from each playlist's latest response that contains recent uploads."""
    # collect_set deduplicates the entries of a response that was delivered more than once.
    responses = uploads.groupBy("uploads_playlist_id", *FETCH_ORDER).agg(
        F.expr("sort_array(collect_set(struct(pos, video_id))).video_id AS ids")
    )
    return latest_per_key(responses, ["uploads_playlist_id"], FETCH_ORDER).selectExpr(
        "uploads_playlist_id",
        "seq",
        "array_join(ids, ',') AS video_ids",
        "size(ids) AS videos",
    )


def video_stats_request_batches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Write one statistics request per YouTube playlist."""
    playlists = inputs.YOUTUBE_PLAYLIST_RESPONSES.read(spark, data_dir)
    uploads = youtube.parse_recent_uploads(playlists, options)
    return Warehouse(spark, warehouse_dir).publish(
        "stats_requests", build_stats_requests(uploads)
    )


def read_profile_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile fetch records for all platforms, excluding payloads."""
    return union_all(
        table.read(spark, data_dir).selectExpr(
            f"'{platform}' AS platform", "requested_handle", "http_status", *FETCH_ORDER
        )
        for platform, table in PROFILE_FETCHES.items()
    ).withColumn("handle", text.normalised("requested_handle"))


def build_refresh_queue(
    roster_df: DataFrame, fetches: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Return the roster accounts with no successful fetch in the last ``max_age_days``.

    Age is measured from the latest timestamp in ``fetches``.
    """
    account_key = ["platform", "handle"]
    # Aggregate in one pass to one row per failed fetch, plus one per account for all its successes.
    outcomes = staged(
        fetches.groupBy(
            *account_key, F.expr(f"IF({IS_HTTP_OK}, NULL, seq) AS failed_seq")
        ).agg(F.max("fetched_at").alias("fetched_at"))
    )
    last_success = outcomes.filter("failed_seq IS NULL").selectExpr(
        *account_key, "fetched_at AS last_answered_at"
    )
    as_of = outcomes.agg(F.max("fetched_at")).scalar()
    is_fresh = times.is_recent("last_answered_at", as_of, max_age_days)
    due_accounts = (
        roster.unpivot_accounts(roster_df)
        .distinct()
        .join(last_success, account_key, "left")
    )
    due_accounts = due_accounts.filter(F.isnull("last_answered_at") | ~is_fresh)
    failures = (
        skew_safe_join(
            outcomes.filter("failed_seq IS NOT NULL"), last_success, account_key, "left"
        )
        .filter("last_answered_at IS NULL OR fetched_at > last_answered_at")
        .groupBy(*account_key)
        .agg(F.count("*").alias("failures"))
    )
    reason = """CASE
        WHEN last_answered_at IS NOT NULL THEN 'stale'
        WHEN failures > 0 THEN 'never_answered'
        ELSE 'never_fetched'
    END AS reason"""
    return due_accounts.join(failures, account_key, "left").selectExpr(
        *account_key,
        reason,
        "last_answered_at",
        "zeroifnull(failures) AS failures_since",
    )


def roster_refresh_queue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the accounts to fetch next: never attempted, never fetched successfully or stale."""
    queue = build_refresh_queue(
        inputs.ROSTER.read(spark, data_dir), read_profile_fetches(spark, data_dir)
    )
    return Warehouse(spark, warehouse_dir).publish("refresh_queue", queue)
