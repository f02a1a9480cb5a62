"""Build the handle map, which links each discovered creator to their other platform accounts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import earliest_per_key, union_all
from creatorloom.operators.staging import staged, staging_scope
from creatorloom.plans.discovery import matching, roster, search
from creatorloom.session import JobPool
from creatorloom.settings import HOSTS, MIN_FOLLOWERS, Hosts
from creatorloom.sources import quality
from creatorloom.sources.inputs import ENTRY_ORDER, LOOKUP_PAGES, ROSTER, SERP_PAGES
from creatorloom.sources.tables import HANDLE_MAP, quarantine_table
from creatorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def with_matches(creators: DataFrame, matches: DataFrame) -> DataFrame:
    """Left-join creators to their platform matches and set ``rule`` to any violated constraint."""
    keyed_creators = creators.withColumn(
        "handle", text.normalised("instagram_username")
    )
    enriched_creators = skew_safe_join(
        keyed_creators, matches, ["handle"], "left"
    ).drop("handle")
    return quality.check_constraints(enriched_creators, HANDLE_MAP)


@staging_scope()
def rebuild(
    warehouse: Warehouse,
    data_dir: str,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> dict[str, int]:
    """Rebuild the handle map from the landed pages and return the row counts written per table.

    Profile results with an unparseable follower count and creators with a name that exceeds the
    length limit are quarantined.
    """
    spark = warehouse.spark
    blocks = (
        search.extract_profile_blocks(SERP_PAGES.read(spark, data_dir), hosts)
        .filter(F.coalesce("followers", F.lit(min_followers)) >= min_followers)
        .selectExpr(*ENTRY_ORDER, "handle AS instagram_username", "label", "followers")
    )
    matches = matching.find_platform_matches(LOOKUP_PAGES.read(spark, data_dir), hosts)
    with JobPool(spark) as pool:
        blocks, matches = pool.map(staged, (blocks, matches))

    profile_hits = blocks.filter("followers IS NOT NULL").drop("label", "followers")
    creators = with_matches(
        earliest_per_key(profile_hits, HANDLE_MAP.key, ENTRY_ORDER), matches
    )
    invalid_blocks = (
        blocks.filter("followers IS NULL")
        .distinct()
        .withColumn("rule", F.lit("bad_count"))
    )
    quarantine_records = union_all(
        quality.build_quarantine_records(df, HANDLE_MAP)
        for df in (invalid_blocks, creators)
    )

    with warehouse.transaction(HANDLE_MAP.area) as transaction:
        valid_creators = creators.filter("rule IS NULL").withColumn(
            "created_at", F.current_timestamp()
        )
        transaction.replace(HANDLE_MAP, valid_creators)
        transaction.replace(quarantine_table(HANDLE_MAP.area), quarantine_records)
    row_counts = transaction.rows_written
    log.info(
        "Found %d handles; quarantined %d rows",
        row_counts[HANDLE_MAP.name],
        row_counts["rejects"],
    )
    return row_counts


def discover_and_match_handles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Run the full discovery job and return the resulting handle map."""
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild(warehouse, data_dir, min_followers, hosts)
    return warehouse.read(HANDLE_MAP)


def diff_links(old_map: DataFrame, new_map: DataFrame) -> DataFrame:
    """Classify each creator-to-account link in either map as 'added', 'removed' or 'kept'."""
    combined_maps = union_all(
        [
            old_map.selectExpr("*", "false AS is_new"),
            new_map.selectExpr("*", "true AS is_new"),
        ]
    )
    creators = combined_maps.withColumn(
        "instagram_handle", roster.roster_handle("instagram")
    )
    change_kind_expr = "IF(every(is_new), 'added', IF(any(is_new), 'kept', 'removed'))"
    return (
        roster.unpivot_accounts(creators, "instagram_handle", "is_new")
        .filter("instagram_handle IS NOT NULL")
        .groupBy("instagram_handle", "platform", "handle")
        .agg(F.expr(change_kind_expr).alias("change_kind"))
    )


def handle_map_changes(
    spark: SparkSession,
    data_dir: str,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Preview the links added, removed and kept if a newly discovered map replaced the roster."""
    profile_hits = search.extract_profile_hits(
        SERP_PAGES.read(spark, data_dir), min_followers, hosts
    )
    creators = profile_hits.selectExpr("handle AS instagram_username").distinct()
    matches = matching.find_platform_matches(LOOKUP_PAGES.read(spark, data_dir), hosts)
    new_map = with_matches(creators, matches).filter("rule IS NULL")
    return diff_links(ROSTER.read(spark, data_dir), new_map)


def keyword_match_coverage(
    spark: SparkSession,
    data_dir: str,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Count each keyword's creators, those exclusive to it, and their cross-platform matches."""
    profile_hits = search.extract_profile_hits(
        SERP_PAGES.read(spark, data_dir), min_followers, hosts
    )
    creator_keywords = staged(
        profile_hits.selectExpr("handle AS instagram_username", "keyword").distinct()
    )
    creators = creator_keywords.groupBy("instagram_username").agg(
        F.count("keyword").alias("keywords")
    )
    matches = matching.find_platform_matches(LOOKUP_PAGES.read(spark, data_dir), hosts)
    valid_creators = with_matches(creators, matches).filter("rule IS NULL")
    metric_conditions = {
        "only_here": "keywords = 1",
        "youtube_exact": "match_kind = 'exact'",
        "youtube_partial": "match_kind = 'partial'",
        "youtube_fallback": "match_kind = 'fallback'",
        "on_tiktok": "tiktok_username IS NOT NULL",
        "on_x": "x_username IS NOT NULL",
        "on_all": "concat(youtube_username, tiktok_username, x_username) IS NOT NULL",
        "on_none": "coalesce(youtube_username, tiktok_username, x_username) IS NULL",
    }
    return (
        skew_safe_join(creator_keywords, valid_creators, ["instagram_username"])
        .groupBy("keyword")
        .agg(
            F.count("*").alias("creators"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            ),
        )
    )
