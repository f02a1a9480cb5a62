"""Coverage metrics for early detection of API schema drift and page layout changes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import html, links, text, times
from creatorloom.functions.expressions import evaluate_once
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.json_paths import extract_leaf_paths
from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import staged
from creatorloom.plans.discovery import matching, search
from creatorloom.plans.platforms import tiktok
from creatorloom.settings import HOSTS, Hosts
from creatorloom.sources import inputs

API_RESPONSES = (
    inputs.INSTAGRAM_RESPONSES,
    inputs.YOUTUBE_CHANNEL_RESPONSES,
    inputs.YOUTUBE_PLAYLIST_RESPONSES,
    inputs.YOUTUBE_STATS_RESPONSES,
    inputs.X_RESPONSES,
)

# Takes the name of an HTML fragment column and checks whether the page contains an element.
PageCheck = Callable[[str], Column]


def compute_field_coverage(responses: DataFrame) -> DataFrame:
    """Compute field coverage per ``source`` and JSON path.

    Reports the count and share of parseable responses with a value at the path, and when the path
    was first and last seen.
    """
    # Count distinct responses with a bitmap: each seq maps to one bit of a 64-bit word, so
    # duplicate responses and repeated paths are counted once.
    with_bitmap = responses.selectExpr(
        "source",
        "shiftright(seq, 6) AS word",
        "shiftleft(1L, int(seq & 63)) AS bits",
        "fetched_at AS first_seen_at",
        "fetched_at AS last_seen_at",
        "body",
    )
    agg_functions = {"bits": "bit_or", "first_seen_at": "min", "last_seen_at": "max"}
    path_stats = staged(
        extract_leaf_paths(with_bitmap, "body", agg_functions)
        .groupBy("source", "path")
        .agg(
            F.sum(F.bit_count("bits")).alias("responses"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    fields = path_stats.filter("path IS NOT NULL")
    totals = path_stats.filter("path IS NULL").selectExpr(
        "source", "responses AS readable"
    )
    return skew_safe_join(fields, totals, ["source"]).selectExpr(
        "source",
        "path",
        "responses",
        "responses / readable AS share",
        "first_seen_at",
        "last_seen_at",
    )


def payload_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field coverage across all successful API responses to monitor schema drift."""
    return compute_field_coverage(
        union_all(
            table.read(spark, data_dir)
            .filter(inputs.IS_HTTP_OK)
            .selectExpr(f"'{table.name}' AS source", "seq", "fetched_at", "body")
            for table in API_RESPONSES
        )
    )


def build_page_checks(
    hosts: Hosts = HOSTS,
) -> dict[inputs.InputTable, dict[str, PageCheck]]:
    """Build presence checks for the HTML elements that the jobs depend on.

    The jobs silently fall back to a default when an element is missing. Each lookup page check
    applies to one ``kind`` and returns null for the others.
    """

    def has_element(selector: html.Selector) -> PageCheck:
        return lambda page: html.has_element(page, selector)

    def has_profile_link(extract_handle: Callable[[Column], Column]) -> PageCheck:
        return lambda page: F.exists(
            html.links(page), lambda href: F.length(extract_handle(href)) > 0
        )

    def has_handle_span(page: str) -> Column:
        return F.exists(
            html.extract_single_text_nodes(page, "span"),
            lambda node: node.startswith("@"),
        )

    def for_kind(kind: str, check: PageCheck) -> PageCheck:
        return lambda page: F.when(F.col("kind") == kind, check(page).eqNullSafe(True))

    has_youtube_link = has_profile_link(
        lambda href: links.youtube_search_handle(href, hosts.youtube)
    )
    has_tiktok_link = has_profile_link(
        lambda href: links.tiktok_handle(href, hosts.tiktok)
    )
    return {
        inputs.SERP_PAGES: {
            "result": has_element(search.RESULT_BLOCK),
            "follower_label": has_element(search.FOLLOWER_LABEL),
        },
        inputs.LOOKUP_PAGES: {
            "youtube_link": for_kind(matching.YOUTUBE_SEARCH, has_youtube_link),
            "channel_link": for_kind(
                matching.YOUTUBE_FALLBACK, has_element(matching.CHANNEL_LINK)
            ),
            "channel_path": for_kind(
                matching.YOUTUBE_FALLBACK,
                has_profile_link(links.youtube_relative_handle),
            ),
            "tiktok_link": for_kind(matching.TIKTOK_SEARCH, has_tiktok_link),
            "handle_span": for_kind(matching.X_PROFILE, has_handle_span),
        },
        inputs.TIKTOK_PAGES: {
            "followers": has_element(tiktok.FOLLOWERS),
            "likes": has_element(tiktok.LIKES),
            "bio": has_element(tiktok.BIO),
            "post": has_element(tiktok.POST_BLOCK),
            "views": has_element(tiktok.VIDEO_VIEWS),
        },
    }


def compute_element_coverage(
    pages: DataFrame, checks: dict[str, PageCheck]
) -> DataFrame:
    """Compute coverage per UTC day and ``element``.

    Counts the successfully fetched pages expected to contain the element, and how many do.
    """
    page = evaluate_once(html.to_fragment(text.empty_if_null("html")))
    return (
        pages.filter(inputs.IS_HTTP_OK)
        .withColumn("page", page)
        .select(
            "seq",
            times.utc_day("fetched_at").alias("fetch_day"),
            *(check("page").alias(name) for name, check in checks.items()),
        )
        .distinct()
        .unpivot("fetch_day", list(checks), "element", "is_present")
        .filter("is_present IS NOT NULL")
        .groupBy("fetch_day", "element")
        .agg(
            F.count("*").alias("pages"),
            F.count_if("is_present").alias("pages_with_element"),
        )
        .selectExpr("*", "pages_with_element / pages AS share")
    )


def page_element_coverage(
    spark: SparkSession, data_dir: str, hosts: Hosts = HOSTS
) -> DataFrame:
    """Report the daily share of pages containing each expected element to monitor layout drift."""
    return union_all(
        compute_element_coverage(table.read(spark, data_dir), checks).selectExpr(
            f"'{table.name}' AS source", "*"
        )
        for table, checks in build_page_checks(hosts).items()
    )
