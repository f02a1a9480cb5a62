"""Approximate distinct counts of the accounts returned by keyword searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import times
from creatorloom.plans.discovery import search
from creatorloom.settings import HOSTS, Hosts
from creatorloom.sources.inputs import SERP_PAGES
from creatorloom.sources.warehouse import Warehouse

# HyperLogLog with 2^14 buckets has a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def build_weekly_summaries(profile_blocks: DataFrame) -> DataFrame:
    """Count profile results and build a mergeable HLL handle sketch per keyword and UTC week."""
    return (
        profile_blocks.select("seq", "pos", "keyword", "fetched_at", "handle")
        .distinct()
        .groupBy("keyword", times.utc_week("fetched_at").alias("week_start"))
        .agg(
            F.count("*").alias("blocks"),
            F.hll_sketch_agg(F.lower("handle"), SKETCH_PRECISION).alias("handles"),
        )
    )


def estimate_reach_totals(summaries: DataFrame) -> DataFrame:
    """Merge weekly sketches to estimate reach per keyword-week, keyword, week and overall."""
    reach_cube = summaries.cube("keyword", "week_start").agg(
        F.grouping_id().alias("level"),
        F.sum("blocks").alias("blocks"),
        F.hll_sketch_estimate(F.hll_union_agg("handles")).alias("approx_handles"),
    )
    return reach_cube.filter("blocks > 0").selectExpr(
        "array('keyword_week', 'keyword', 'week', 'all')[level] AS grain",
        "coalesce(keyword, 'all') AS keyword",
        "coalesce(string(week_start), 'all') AS week_start",
        "blocks",
        "approx_handles",
    )


def approx_keyword_reach(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Publish the weekly summaries and use them to estimate distinct accounts at every grain."""
    summaries = build_weekly_summaries(
        search.extract_profile_blocks(SERP_PAGES.read(spark, data_dir), hosts)
    )
    published_summaries = Warehouse(spark, warehouse_dir).publish(
        "keyword_reach_summaries", summaries
    )
    return estimate_reach_totals(published_summaries)
