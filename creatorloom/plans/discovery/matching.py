"""Match Instagram handles to YouTube, TikTok and X accounts using raw lookup pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import html, links, text
from creatorloom.functions.expressions import first_where
from creatorloom.operators.bloom import reduce_selected_rows
from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import staged_with
from creatorloom.settings import HOSTS, Hosts
from creatorloom.sources.inputs import IS_HTTP_OK, LOOKUP_PAGES, SERP_PAGES

YOUTUBE_SEARCH = "yt_search"
YOUTUBE_FALLBACK = "yt_fallback"
TIKTOK_SEARCH = "tt_search"
X_PROFILE = "x_profile"
LOOKUP_KINDS = (YOUTUBE_SEARCH, YOUTUBE_FALLBACK, TIKTOK_SEARCH, X_PROFILE)

# Selects only the channel links in YouTube's own search results.
CHANNEL_LINK = html.Selector("a", css_class="channel-link")

# SQL expressions for each platform's match, over the output of ``extract_lookup_names``.
YOUTUBE_USERNAME = f"coalesce({YOUTUBE_SEARCH}, {YOUTUBE_FALLBACK}) AS youtube_username"
MATCH_KIND = f"""CASE
    WHEN lower({YOUTUBE_SEARCH}) = handle THEN 'exact'
    WHEN {YOUTUBE_SEARCH} IS NOT NULL THEN 'partial'
    WHEN {YOUTUBE_FALLBACK} IS NOT NULL THEN 'fallback'
END AS match_kind"""
TIKTOK_USERNAME = f"{TIKTOK_SEARCH} AS tiktok_username"
X_USERNAME = f"CASE WHEN lower({X_PROFILE}) = handle THEN {X_PROFILE} END AS x_username"


def extract_lookup_names(
    pages: DataFrame, kinds: Sequence[str], hosts: Hosts = HOSTS
) -> DataFrame:
    """Extract the username from the latest successful response per ``handle`` and lookup kind.

    Returns one row per requested handle and one column per kind. The latest responses are selected
    using metadata columns only. Only those responses and a few Bloom filter false positives are
    parsed, and each is reduced to a single username before the shuffle.
    """
    pages = pages.filter(F.col("kind").isin(*kinds))
    page = html.to_fragment("html")
    handle = text.normalised("requested_handle").alias("handle")
    latest_ok_seq = F.expr(
        f"max_by(seq, IF({IS_HTTP_OK}, struct(fetched_at, seq), NULL)) AS seq"
    )
    lookups, metrics = staged_with(
        pages.groupBy(handle, "kind").agg(latest_ok_seq), answered=F.count("seq")
    )

    def parse_names(responses: DataFrame) -> DataFrame:
        handle_col = F.col("handle")
        kind_col = F.col("kind")
        name_exprs = (
            F.when(kind_col == kind, _READERS[kind](page, handle_col, hosts))
            for kind in kinds
        )
        parsed = responses.select("*", handle).withColumn(
            "name", F.coalesce(*name_exprs)
        )
        return parsed.select("handle", "kind", "fetched_at", "seq", "name")

    latest_seqs = lookups.select("seq").dropna()
    names = reduce_selected_rows(
        pages.filter(IS_HTTP_OK), latest_seqs, metrics["answered"], parse_names
    )
    latest_name_sql = (
        "max_by(name, struct(fetched_at, seq)) FILTER (WHERE kind = '{0}') AS {0}"
    )
    results = union_all([names, lookups.filter("seq IS NULL").select("handle")])
    return results.groupBy("handle").agg(
        *(F.expr(latest_name_sql.format(kind)) for kind in kinds)
    )


def find_platform_matches(pages: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Return each requested ``handle`` with its YouTube, TikTok and X matches (null if none)."""
    return extract_lookup_names(pages, LOOKUP_KINDS, hosts).selectExpr(
        "handle", YOUTUBE_USERNAME, TIKTOK_USERNAME, X_USERNAME, MATCH_KIND
    )


def match_youtube_handles(
    spark: SparkSession, data_dir: str, hosts: Hosts = HOSTS
) -> DataFrame:
    """Match each handle to the first search result containing it, or else YouTube's suggestion.

    ``match_kind`` indicates match quality; a 'fallback' match is not checked against the handle.
    """
    pages = LOOKUP_PAGES.read(spark, data_dir)
    lookup_names = extract_lookup_names(
        pages, [YOUTUBE_SEARCH, YOUTUBE_FALLBACK], hosts
    )
    return lookup_names.selectExpr("handle", YOUTUBE_USERNAME, MATCH_KIND)


def match_tiktok_handles(
    spark: SparkSession, data_dir: str, hosts: Hosts = HOSTS
) -> DataFrame:
    """Match each handle to the TikTok account of the same name in its search results, if any."""
    lookup_names = extract_lookup_names(
        LOOKUP_PAGES.read(spark, data_dir), [TIKTOK_SEARCH], hosts
    )
    return lookup_names.selectExpr("handle", TIKTOK_USERNAME)


def match_x_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first handle on each X profile page and compare it with the requested handle."""
    lookup_names = extract_lookup_names(LOOKUP_PAGES.read(spark, data_dir), [X_PROFILE])
    return lookup_names.selectExpr("handle", f"{X_PROFILE} AS shown_handle", X_USERNAME)


def x_link_handles(
    spark: SparkSession, data_dir: str, hosts: Hosts = HOSTS
) -> DataFrame:
    """Count links and linking pages per X account across all search and lookup pages."""
    pages = union_all(
        table.read(spark, data_dir).selectExpr("*", f"'{table.name}' AS source")
        for table in (SERP_PAGES, LOOKUP_PAGES)
    ).filter(IS_HTTP_OK)
    names = F.transform(
        html.links(html.to_fragment("html")), lambda href: links.x_handle(href, hosts.x)
    )
    anchors = pages.select(
        "source", "seq", F.posexplode(names).alias("anchor", "x_username")
    )
    return (
        anchors.filter("x_username IS NOT NULL")
        .distinct()
        .groupBy("x_username")
        .agg(
            F.count("*").alias("links"),
            F.count_distinct("source", "seq").alias("pages"),
        )
    )


def _extract_youtube_search_match(page: Column, handle: Column, hosts: Hosts) -> Column:
    names = F.transform(
        html.links(page), lambda href: links.youtube_search_handle(href, hosts.youtube)
    )
    return first_where(names, lambda name: F.contains(F.lower(name), handle))


def _extract_youtube_suggestion(page: Column, _handle: Column, _hosts: Hosts) -> Column:
    channel_links_first = F.concat(html.links(page, CHANNEL_LINK), html.links(page))
    names = F.transform(channel_links_first, links.youtube_relative_handle)
    return text.null_if_empty(first_where(names, F.isnotnull))


def _extract_tiktok_search_match(page: Column, handle: Column, hosts: Hosts) -> Column:
    names = F.transform(
        html.links(page), lambda href: links.tiktok_handle(href, hosts.tiktok)
    )
    return first_where(names, lambda name: F.lower(name) == handle)


def _extract_x_handle(page: Column, _handle: Column, _hosts: Hosts) -> Column:
    handle_text = first_where(
        html.extract_single_text_nodes(page, "span"), lambda node: node.startswith("@")
    )
    return text.without_leading_at(text.trimmed(handle_text))


_READERS = {
    YOUTUBE_SEARCH: _extract_youtube_search_match,
    YOUTUBE_FALLBACK: _extract_youtube_suggestion,
    TIKTOK_SEARCH: _extract_tiktok_search_match,
    X_PROFILE: _extract_x_handle,
}
