"""Discover creators from raw web search result pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import counts, html, links
from creatorloom.operators.rows import explode_entries, top_per_key
from creatorloom.settings import HOSTS, MIN_FOLLOWERS, Hosts
from creatorloom.sources.inputs import IS_HTTP_OK, ENTRY_ORDER, SERP_PAGES

# Selectors for a single search result and its follower label.
RESULT_BLOCK = html.Selector("div", css_class="MjjYud")
FOLLOWER_LABEL = html.Selector("div", css_class="byrV5b")

_PAGE_COLUMNS = ("seq", "keyword", "place", "page_offset", "fetched_at")


def extract_result_blocks(
    pages: DataFrame,
    block_selector: html.Selector = RESULT_BLOCK,
    label_selector: html.Selector = FOLLOWER_LABEL,
) -> DataFrame:
    """Return one row per response and result, with its first link and label ('0' if missing)."""
    results = F.transform(
        html.select(html.to_fragment("html"), block_selector),
        lambda block: F.struct(
            html.first_link(block).alias("href"),
            html.inner_text(
                html.select_first(block, label_selector), trim_pieces=True
            ).alias("label"),
        ),
    )
    return explode_entries(pages.filter(IS_HTTP_OK), results, _PAGE_COLUMNS).selectExpr(
        *_PAGE_COLUMNS, "pos", "entry.href", "coalesce(entry.label, '0') AS label"
    )


def extract_profile_blocks(pages: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Return profile results with their ``handle`` and ``followers`` (null if unparseable)."""
    return (
        extract_result_blocks(pages)
        .withColumn("handle", links.instagram_handle("href", hosts.instagram))
        .filter("handle IS NOT NULL")
        .withColumn("followers", counts.label_count("label"))
    )


def extract_profile_hits(
    pages: DataFrame, min_followers: int = MIN_FOLLOWERS, hosts: Hosts = HOSTS
) -> DataFrame:
    """Return each response's profile results that have at least ``min_followers``."""
    return (
        extract_profile_blocks(pages, hosts)
        .filter(F.col("followers") >= min_followers)
        .select(*_PAGE_COLUMNS, "pos", "handle", "followers")
    )


def serp_result_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per search result, with its link and follower label."""
    blocks = extract_result_blocks(SERP_PAGES.read(spark, data_dir))
    return blocks.select(
        "seq", "pos", "keyword", "place", "fetched_at", "href", "label"
    ).distinct()


def follower_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each follower label with its parsed value (null if unparseable) and frequency."""
    labels = _count_blocks_by(SERP_PAGES.read(spark, data_dir), "label")
    return labels.select(
        "label", counts.label_count("label").alias("followers"), "blocks"
    )


def profile_link_handles(
    spark: SparkSession, data_dir: str, hosts: Hosts = HOSTS
) -> DataFrame:
    """Return each result link with the handle used by discovery and a strictly parsed version."""
    hrefs = _count_blocks_by(SERP_PAGES.read(spark, data_dir), "href").filter(
        "href IS NOT NULL"
    )
    return hrefs.select(
        "href",
        links.instagram_handle("href", hosts.instagram).alias("handle"),
        links.strict_instagram_handle("href", hosts.instagram).alias("clean_handle"),
        "blocks",
    )


def discover_creators(
    spark: SparkSession,
    data_dir: str,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Return the distinct handles that appear in search results with at least ``min_followers``."""
    return (
        extract_profile_hits(SERP_PAGES.read(spark, data_dir), min_followers, hosts)
        .drop("place", "page_offset")
        .distinct()
        .groupBy("handle")
        .agg(
            F.count("*").alias("sightings"),
            F.count_distinct("keyword").alias("keywords"),
            F.max("followers").alias("max_followers"),
            F.min("fetched_at").alias("first_seen_at"),
        )
    )


def keyword_top_creators(
    spark: SparkSession,
    data_dir: str,
    top: int = 10,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Return the top creators per keyword and place, by latest follower count in that group."""
    creators = (
        extract_profile_hits(SERP_PAGES.read(spark, data_dir), min_followers, hosts)
        .groupBy("keyword", "place", "handle")
        .agg(
            F.max_by("followers", F.struct(*ENTRY_ORDER)).alias("followers"),
            F.expr("min(page_offset + pos)").alias("best_position"),
        )
    )
    rank_order = [F.desc("followers"), "handle"]
    return top_per_key(
        creators, ["keyword", "place"], rank_order, top, "creator_rank"
    ).select("keyword", "place", "handle", "creator_rank", "followers", "best_position")


def _count_blocks_by(pages: DataFrame, column: str) -> DataFrame:
    blocks = extract_result_blocks(pages).select("seq", "pos", column).distinct()
    return blocks.groupBy(column).agg(F.count("*").alias("blocks"))
