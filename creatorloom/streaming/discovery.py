"""Streaming job that registers creators from incoming search result pages."""

from pyspark.sql import DataFrame, SparkSession

from creatorloom.operators.rows import earliest_per_key
from creatorloom.plans.discovery import search
from creatorloom.settings import HOSTS, MIN_FOLLOWERS, Hosts
from creatorloom.sources.inputs import ENTRY_ORDER, SERP_PAGES
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Transaction, Warehouse
from creatorloom.streaming.runner import DEFAULT_BATCHES, StreamJob

KNOWN_CREATORS = Table(
    "known_creators",
    "known_creators",
    "handle string, first_seen_at timestamp, keyword string, place string, followers bigint",
    key=("handle",),
    bucket_by=("handle",),
)


def creator_registry(
    min_followers: int = MIN_FOLLOWERS, hosts: Hosts = HOSTS
) -> StreamJob:
    """Build a job that keeps each handle's earliest search hit. State is one row per handle."""

    def get_earliest_hits(pages_df: DataFrame) -> DataFrame:
        hits_df = search.extract_profile_hits(pages_df, min_followers, hosts)
        earliest_df = earliest_per_key(hits_df, ["handle"], ENTRY_ORDER)
        return earliest_df.withColumnRenamed("fetched_at", "first_seen_at")

    def upsert_creators(transaction: Transaction, creators_df: DataFrame) -> None:
        transaction.upsert(KNOWN_CREATORS, creators_df)

    return StreamJob(
        KNOWN_CREATORS.area, [SERP_PAGES], get_earliest_hits, upsert_creators
    )


def stream_discover_creators(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Stream the available search pages and return each creator with its first search hit."""
    warehouse = Warehouse(spark, warehouse_dir)
    creator_registry(min_followers, hosts).catch_up(warehouse, data_dir, batches)
    return warehouse.read(KNOWN_CREATORS)
