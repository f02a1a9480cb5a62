"""Parse TikTok profile pages and load their profiles and videos into the user and post tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import counts, html, links, text
from creatorloom.functions.expressions import evaluate_once
from creatorloom.operators.rows import explode_entries
from creatorloom.plans.discovery.roster import filter_to_roster
from creatorloom.plans.platforms.loading import DEFAULTS, LoadOptions, loading
from creatorloom.settings import HOSTS, POSTS_PER_RESPONSE, Hosts
from creatorloom.sources.inputs import IS_HTTP_OK, ROSTER, TIKTOK_PAGES
from creatorloom.sources.tables import TIKTOK_POSTS, TIKTOK_USERS
from creatorloom.sources.warehouse import Warehouse

# HTML selectors for the elements of a profile page.
FOLLOWERS = html.Selector("strong", attributes={"data-e2e": "followers-count"})
LIKES = html.Selector("strong", attributes={"data-e2e": "likes-count"})
BIO = html.Selector("h2", attributes={"data-e2e": "user-bio"})
POST_BLOCK = html.Selector("div", attributes={"data-e2e": "user-post-item"})
VIDEO_VIEWS = html.Selector("strong", attributes={"data-e2e": "video-views"})

_PAGE_COLUMNS = ("seq", "username", "fetched_at")


def parse(pages: DataFrame, posts_per_page: int = POSTS_PER_RESPONSE) -> DataFrame:
    """Return one row per successful response with its raw profile text and first post blocks."""
    fragments = pages.filter(IS_HTTP_OK).select(
        "seq",
        text.normalised("requested_handle").alias("username"),
        "fetched_at",
        evaluate_once(html.to_fragment("html")).alias("page"),
    )
    blocks = F.transform(
        html.select("page", POST_BLOCK, limit=posts_per_page),
        lambda block: F.struct(
            html.first_link(block).alias("url"),
            _extract_text(block, VIDEO_VIEWS).alias("views"),
        ),
    )
    return fragments.select(
        *_PAGE_COLUMNS,
        _extract_text("page", FOLLOWERS).alias("followers_text"),
        _extract_text("page", LIKES).alias("likes_text"),
        _extract_text("page", BIO).alias("bio_text"),
        blocks.alias("blocks"),
    )


def profiles(parsed: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Return one profile per response. Missing counts become 0 and unparseable counts null."""
    return parsed.select(
        *_PAGE_COLUMNS,
        links.format_url(f"https://www.{hosts.tiktok}/@{{}}", "username").alias(
            "profile_url"
        ),
        counts.counter_count("followers_text").alias("followers"),
        counts.counter_count("likes_text").alias("total_likes"),
        text.delete(text.trimmed(text.empty_if_null("bio_text")), text.EMOJI).alias(
            "bio"
        ),
    )


def filter_own_videos(parsed: DataFrame) -> DataFrame:
    """Return one row per post block that links to a video owned by the page's account."""
    blocks = explode_entries(parsed, "blocks", _PAGE_COLUMNS)
    return blocks.filter(_is_own_video(F.col("entry"))).select(
        "seq",
        "pos",
        "username",
        "fetched_at",
        links.tiktok_video_id("entry.url").alias("video_id"),
        F.expr("entry.url AS video_url"),
        counts.counter_count("entry.views").alias("video_views"),
    )


def select_profiles_to_upsert(
    parsed: DataFrame, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Return the profiles to upsert.

    By default, pages with none of the account's own videos, such as login walls, are skipped so
    that they never overwrite the stored user.
    """
    should_upsert = (
        F.exists("blocks", _is_own_video) | options.keep_profiles_without_posts
    )
    return profiles(parsed.filter(should_upsert), options.hosts)


def load(
    warehouse: Warehouse,
    data_dir: str,
    roster: DataFrame,
    options: LoadOptions = DEFAULTS,
) -> dict[str, int]:
    """Upsert users and posts in one commit and return upserted row counts per table."""
    with loading(warehouse, TIKTOK_USERS.area, data_dir, options) as loader:
        pages = parse(loader.landed(TIKTOK_PAGES, roster), options.posts_per_response)
        pages = filter_to_roster(pages, roster, "tiktok", "username")
        pages = loader.stage(pages, entries=options.posts_per_response)
        loader.upsert_with_parents(
            TIKTOK_POSTS,
            filter_own_videos(pages),
            select_profiles_to_upsert(pages, options),
        )
    return loader.transaction.rows_written


def tiktok_profile_rows(
    spark: SparkSession, data_dir: str, hosts: Hosts = HOSTS
) -> DataFrame:
    """Return followers, total likes and the cleaned bio for each successfully fetched page."""
    return profiles(parse(TIKTOK_PAGES.read(spark, data_dir)), hosts).distinct()


def tiktok_post_blocks(
    spark: SparkSession, data_dir: str, posts_per_page: int = POSTS_PER_RESPONSE
) -> DataFrame:
    """Return the account's own videos and their view counts from the first posts of each page."""
    return filter_own_videos(
        parse(TIKTOK_PAGES.read(spark, data_dir), posts_per_page)
    ).distinct()


def tiktok_load_users(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run the TikTok load for roster accounts and return the user table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load(warehouse, data_dir, ROSTER.read(spark, data_dir), options)
    return warehouse.read(TIKTOK_USERS)


def tiktok_load_posts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run the TikTok load for roster accounts and return the post table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load(warehouse, data_dir, ROSTER.read(spark, data_dir), options)
    return warehouse.read(TIKTOK_POSTS)


def _extract_text(fragment: Column | str, selector: html.Selector) -> Column:
    return html.inner_text(html.select_first(fragment, selector))


def _is_own_video(block: Column) -> Column:
    return F.contains(block["url"], links.format_url("/@{}/video", "username"))
