"""Discovery from configured keyword and place lists. Works even before any page has landed."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.ordered import OrderedGroups
from creatorloom.operators.staging import staged, staging_scope
from creatorloom.plans.discovery import search
from creatorloom.plans.operations.requests import (
    SEARCH_REQUEST_KEY,
    create_indexed_df,
    build_search_requests,
)
from creatorloom.session import JobPool
from creatorloom.settings import (
    HOSTS,
    MIN_FOLLOWERS,
    SEARCH_KEYWORDS,
    SEARCH_OFFSETS,
    SEARCH_PLACES,
    Hosts,
)
from creatorloom.sources.inputs import SERP_PAGES
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AREA = "keyword_discovery"
_REQUEST_SCHEMA = (
    "keyword string, place string, page_offset int, request_no bigint, url string"
)
REQUEST_YIELDS = Table(
    AREA,
    "request_yields",
    f"{_REQUEST_SCHEMA}, pending boolean, creators bigint, new_creators bigint",
)
PENDING_REQUESTS = Table(AREA, "pending_requests", _REQUEST_SCHEMA)
FOUND_HANDLES = Table(AREA, "found_handles", "handle string, first_request_no bigint")


def numbered_values(
    pages: DataFrame, column: str, given: Sequence[str] | None, default: Sequence[str]
) -> DataFrame:
    """Assign a zero-based ``<column>_no`` index to each distinct value in ``given``.

    If ``given`` is None, use ``default``, then the other values in ``pages`` in ascending order.
    """
    configured = list(dict.fromkeys(default if given is None else given))
    indexed = create_indexed_df(pages.sparkSession, column, configured)
    if given is not None:
        return indexed
    extra_values = (
        pages.filter(~F.col(column).isin(configured))
        .selectExpr(column, "0 AS list")
        .distinct()
    )
    ranked = (
        OrderedGroups.of(extra_values, ["list"], [column])
        .with_running_sum("rank", F.lit(1))
        .rows
    )
    return staged(
        indexed.union(ranked.select(column, F.col("rank") + len(configured) - 1))
    )


@staging_scope()
def discover_from_lists(
    warehouse: Warehouse,
    pages: DataFrame,
    keywords: Sequence[str] | None = None,
    places: Sequence[str] | None = None,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> int:
    """Replace the three discovery tables in one commit, and return the number of handles found."""
    with JobPool(warehouse.spark) as pool:
        keywords_future = pool.submit(
            numbered_values, pages, "keyword", keywords, SEARCH_KEYWORDS
        )
        indexed_places = numbered_values(pages, "place", places, SEARCH_PLACES)
    search_index = F.col("keyword_no") * indexed_places.count() + F.col("place_no")
    page_no = F.array_position(F.lit(list(SEARCH_OFFSETS)), F.col("page_offset"))
    requests = build_search_requests(
        keywords_future.result(), indexed_places, pages, hosts=hosts
    )
    requests = staged(
        requests.withColumn("request_no", search_index * len(SEARCH_OFFSETS) + page_no)
    )

    hits = search.extract_profile_hits(pages, min_followers, hosts).select(
        *SEARCH_REQUEST_KEY, "handle"
    )
    request_hits = skew_safe_join(hits.distinct(), requests, SEARCH_REQUEST_KEY)
    request_hits = staged(request_hits.select("handle", "request_no"))
    handles = request_hits.groupBy("handle").agg(
        F.min("request_no").alias("first_request_no")
    )
    creator_counts = (
        request_hits.selectExpr("request_no", "false AS is_first")
        .union(handles.selectExpr("first_request_no", "true"))
        .groupBy("request_no")
        .agg(
            F.expr("count_if(NOT is_first) AS creators"),
            F.expr("count_if(is_first) AS new_creators"),
        )
    )
    with warehouse.transaction(AREA) as transaction:
        transaction.replace(PENDING_REQUESTS, requests.filter("pending"))
        transaction.replace(FOUND_HANDLES, handles)
        transaction.replace(
            REQUEST_YIELDS,
            requests.join(creator_counts, "request_no", "left").fillna(0),
        )
    handle_count = transaction.rows_written[FOUND_HANDLES.name]
    log.info("The listed requests found %d handles", handle_count)
    return handle_count


def keyword_list_discovery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    keywords: Sequence[str] | None = None,
    places: Sequence[str] | None = None,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Build search requests for the keywords and places, and return creator counts per request."""
    warehouse = Warehouse(spark, warehouse_dir)
    pages = SERP_PAGES.read_optional(spark, data_dir)
    discover_from_lists(warehouse, pages, keywords, places, min_followers, hosts)
    return warehouse.read(REQUEST_YIELDS)
