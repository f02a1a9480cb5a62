"""Parse Instagram API responses into statuses, profiles and posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import links, text, times
from creatorloom.functions.expressions import evaluate_once
from creatorloom.functions.payloads import parse_json_object
from creatorloom.plans.platforms.loading import DEFAULTS, LoadOptions
from creatorloom.settings import HOSTS, Hosts
from creatorloom.sources.inputs import (
    IS_HTTP_OK,
    FETCH_ORDER,
    INSTAGRAM_ACCOUNT_RESPONSES,
    INSTAGRAM_RESPONSES,
)
from creatorloom.sources.tables import INSTAGRAM_POSTS, INSTAGRAM_USERS

# API error codes and message fragments that indicate rate limiting.
RATE_LIMIT_CODES = (4, 17, 613)
RATE_LIMIT_PHRASES = ("rate limit", "too many")

# Characters replaced with spaces in bios.
BIO_CHARS_TO_BLANK = "|#&"

FAILED_STATUSES = ("RATE_LIMIT", "API_ERROR", "NETWORK_FAIL")
STATUSES = ("OK", "NOT_BUSINESS", *FAILED_STATUSES)

_ACCOUNT_FIELDS = {
    "id": "string",
    "username": "string",
    "name": "string",
    "biography": "string",
    "profile_picture_url": "string",
    "followers_count": "bigint",
    "media_count": "bigint",
}
_POST_FIELDS = {
    "id": "string",
    "caption": "string",
    "like_count": "bigint",
    "comments_count": "bigint",
    "timestamp": "string",
    "media_url": "string",
    "permalink": "string",
}
ALL_POST_FIELDS = tuple(_POST_FIELDS)

# Column path of the posts array in a parsed response.
LISTED_POSTS = "account.media.data"

_FETCH_COLUMNS = ("seq", "handle", "fetched_at")
_IS_USABLE = "status = 'OK'"


def parse(responses: DataFrame, post_fields: Sequence[str] = ()) -> DataFrame:
    """Parse each input row into seq, handle, fetched_at, status, error_code and raw ``account``.

    ``body_status`` is derived from the body alone, regardless of ``http_status``. Posts make up
    most of the payload, so only the requested ``post_fields`` are parsed.
    """
    account_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in _ACCOUNT_FIELDS.items()
    )
    if post_fields:
        post_schema = ", ".join(f"{name}: {_POST_FIELDS[name]}" for name in post_fields)
        account_schema += f", media: struct<data: array<struct<{post_schema}>>>"
    schema = f"error: struct<code: bigint, message: string>, business_discovery: struct<{account_schema}>"
    body_status = f"""CASE
        WHEN reply IS NULL THEN 'NETWORK_FAIL'
        WHEN reply.error.code IN {RATE_LIMIT_CODES}
            OR lower(reply.error.message) RLIKE '{"|".join(RATE_LIMIT_PHRASES)}' THEN 'RATE_LIMIT'
        WHEN reply.error IS NOT NULL THEN 'API_ERROR'
        WHEN reply.business_discovery IS NULL THEN 'NOT_BUSINESS'
        ELSE 'OK'
    END"""
    return responses.select(
        "*", evaluate_once(parse_json_object("body", schema)).alias("reply")
    ).select(
        "seq",
        text.normalised("requested_handle").alias("handle"),
        "fetched_at",
        F.expr(f"IF({IS_HTTP_OK}, {body_status}, 'NETWORK_FAIL') AS status"),
        "http_status",
        F.expr(f"{body_status} AS body_status"),
        F.expr("reply.error.code AS error_code"),
        F.expr("reply.business_discovery AS account"),
    )


def filter_usable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(_IS_USABLE)


def read_usable(
    spark: SparkSession, data_dir: str, post_fields: Sequence[str] = ()
) -> DataFrame:
    """Read and parse the landed responses, keeping only usable ones (status ``OK``)."""
    return filter_usable(
        parse(INSTAGRAM_RESPONSES.read(spark, data_dir).filter(IS_HTTP_OK), post_fields)
    )


def profiles(parsed: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Extract the cleaned profile from each usable response, without deduplicating."""
    return filter_usable(parsed).select(*_FETCH_COLUMNS, *_profile_columns(hosts))


def offered_profiles(
    responses: DataFrame, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Return the profiles eligible for loading, avoiding the cost of fully parsing their posts."""
    parsed = parse(responses.filter(IS_HTTP_OK), ["timestamp"])
    if not options.keep_profiles_without_posts:
        parsed = parsed.filter(recent_post_count(options) > 0)
    return profiles(parsed, options.hosts)


def recent_entries(options: LoadOptions = DEFAULTS) -> Column:
    """Return an array of a parsed response's recent raw posts with ``pos`` and ``posted_at``.

    The ``posts_per_response`` limit is applied before the recency filter, so an old pinned post
    counts towards the limit.
    """
    entries = F.transform(
        F.slice(LISTED_POSTS, 1, options.posts_per_response),
        lambda post, index: F.struct(
            (index + 1).alias("pos"),
            times.iso_instant(post["timestamp"]).alias("posted_at"),
            post.alias("post"),
        ),
    )
    return F.filter(
        entries,
        lambda entry: times.is_recent(
            entry["posted_at"], "fetched_at", options.recent_days
        ),
    )


def flatten(parsed: DataFrame, options: LoadOptions = DEFAULTS) -> DataFrame:
    """Explode responses into one row per cleaned recent post, with the status and cleaned profile.

    A response that is unusable or has no recent posts produces a single row with a null ``pos``.
    ``is_first_row`` is true for exactly one output row per input row.
    """
    responses = parsed.select(
        *_FETCH_COLUMNS,
        "status",
        *_profile_columns(options.hosts),
        F.when(F.expr(_IS_USABLE), recent_entries(options)).alias("recent"),
    )
    caption = text.delete(
        text.delete("entry.post.caption", text.MENTION), text.URL, text.EMOJI
    )
    exploded = responses.selectExpr("*", "posexplode_outer(recent) AS (index, entry)")
    return exploded.withColumns(
        {
            "is_first_row": F.expr("zeroifnull(index) = 0"),
            "pos": F.col("entry.pos"),
            "post_id": F.col("entry.post.id"),
            "post_caption": caption,
            "like_count": F.zeroifnull("entry.post.like_count"),
            "comments_count": F.zeroifnull("entry.post.comments_count"),
            "posted_at": F.col("entry.posted_at"),
            "post_media_url": text.without_trailing_slashes("entry.post.media_url"),
            "post_permalink": F.col("entry.post.permalink"),
        }
    ).drop("recent", "index", "entry")


def post_rows(flattened: DataFrame) -> DataFrame:
    """Select the posts from flattened responses."""
    post_columns = [name for name in INSTAGRAM_POSTS.columns if name != "user_id"]
    posts = flattened.filter("pos IS NOT NULL")
    return posts.selectExpr(
        "seq", "pos", "handle", "fetched_at", "user_id", *post_columns
    )


def select_users(flattened: DataFrame, options: LoadOptions = DEFAULTS) -> DataFrame:
    """Select the profiles from flattened responses, by default only those with a recent post."""
    is_eligible = (
        _IS_USABLE if options.keep_profiles_without_posts else "pos IS NOT NULL"
    )
    users = flattened.filter(f"is_first_row AND {is_eligible}")
    return users.selectExpr(*_FETCH_COLUMNS, *INSTAGRAM_USERS.columns)


def recent_post_count(options: LoadOptions = DEFAULTS) -> Column:
    return F.zeroifnull(F.array_size(recent_entries(options)))


def listed_post_count() -> Column:
    return F.zeroifnull(F.array_size(LISTED_POSTS))


def extract_follower_observations(parsed: DataFrame) -> DataFrame:
    """Extract each usable response's follower count, skipping zeros, which mean it is missing."""
    return (
        filter_usable(parsed)
        .filter("account.id IS NOT NULL AND account.followers_count > 0")
        .selectExpr(
            "seq",
            "account.id AS user_id",
            "fetched_at",
            "account.followers_count AS followers",
        )
    )


def extract_business_accounts(account_responses: DataFrame) -> DataFrame:
    """Map each of the collector's pages to the business account in its latest usable response."""
    schema = (
        "error: struct<code: bigint>, instagram_business_account: struct<id: string>"
    )
    parsed = account_responses.withColumn(
        "reply", evaluate_once(parse_json_object("body", schema))
    )
    is_usable = F.expr(f"{IS_HTTP_OK} AND reply IS NOT NULL AND reply.error IS NULL")
    business_id = text.null_if_empty("reply.instagram_business_account.id")
    pages = parsed.groupBy("page_id").agg(
        F.max_by(business_id, F.when(is_usable, F.struct(*FETCH_ORDER))).alias(
            "business_id"
        ),
        F.max(F.when(is_usable, F.col("fetched_at"))).alias("checked_at"),
    )
    link_state = """CASE
        WHEN checked_at IS NULL THEN 'unanswered'
        WHEN business_id IS NULL THEN 'unlinked'
        ELSE 'linked'
    END AS link_state"""
    return pages.selectExpr("page_id", "business_id", link_state, "checked_at")


def instagram_response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every response as usable, rate-limited, failed or not a business account."""
    parsed = parse(INSTAGRAM_RESPONSES.read(spark, data_dir))
    return parsed.select(*_FETCH_COLUMNS, "status", "error_code").distinct()


def instagram_business_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the collector's pages to their linked business accounts."""
    return extract_business_accounts(INSTAGRAM_ACCOUNT_RESPONSES.read(spark, data_dir))


def instagram_profile_rows(
    spark: SparkSession, data_dir: str, hosts: Hosts = HOSTS
) -> DataFrame:
    """Return the cleaned profile from every usable response."""
    return profiles(read_usable(spark, data_dir), hosts).distinct()


def instagram_recent_posts(
    spark: SparkSession, data_dir: str, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Return the cleaned recent posts from every usable response."""
    return post_rows(
        flatten(read_usable(spark, data_dir, ALL_POST_FIELDS), options)
    ).distinct()


def instagram_profile_posts(
    spark: SparkSession, data_dir: str, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Return one denormalised row per recent post, with the profile from the same response."""
    flattened = flatten(read_usable(spark, data_dir, ALL_POST_FIELDS), options)
    columns = INSTAGRAM_USERS.columns | INSTAGRAM_POSTS.columns
    return (
        flattened.filter("pos IS NOT NULL")
        .selectExpr("seq", "pos", *columns)
        .distinct()
    )


def _profile_columns(hosts: Hosts) -> list[Column]:
    # Order matters: removing slashes first joins the parts of a mention, and emojis are removed
    # last because they terminate a mention.
    bio = text.delete("account.biography", "/")
    bio = text.replace_with_space(
        bio, text.MENTION, text.any_char_pattern(BIO_CHARS_TO_BLANK)
    )
    return [
        F.expr("account.id AS user_id"),
        F.col("account.username"),
        text.delete(text.empty_if_null("account.name"), text.EMOJI).alias("name"),
        links.format_url(
            f"https://www.{hosts.instagram}/{{}}/", "account.username"
        ).alias("profile_url"),
        F.zeroifnull("account.followers_count").alias("follower_count"),
        text.delete(bio, text.EMOJI).alias("bio"),
        F.zeroifnull("account.media_count").alias("media_count"),
        text.without_trailing_slashes("account.profile_picture_url").alias(
            "profile_picture_url"
        ),
    ]
