"""Scheduled refresh: rebuild the handle map, then load every platform from it."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from creatorloom.operators.rows import union_all
from creatorloom.plans.discovery import handle_map
from creatorloom.plans.discovery.roster import PLATFORMS
from creatorloom.plans.platforms import instagram_load, tiktok, x, youtube
from creatorloom.plans.platforms.loading import DEFAULTS, LoadOptions
from creatorloom.session import JobPool
from creatorloom.settings import MIN_FOLLOWERS
from creatorloom.sources import tables
from creatorloom.sources.inputs import ROSTER
from creatorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PLATFORM_LOADS: dict[str, Callable[..., dict[str, int]]] = {
    "instagram": instagram_load.load,
    "youtube": youtube.load,
    "tiktok": tiktok.load,
    "x": x.load,
}

# The expression summed for each table's control total, which is used to compare runs.
CONTROL_TOTALS = (
    (tables.HANDLE_MAP, "length(instagram_username)"),
    (tables.INSTAGRAM_USERS, "follower_count"),
    (tables.INSTAGRAM_POSTS, "like_count"),
    (tables.TIKTOK_USERS, "followers"),
    (tables.TIKTOK_POSTS, "video_views"),
    (tables.YOUTUBE_CHANNELS, "subscriber_count"),
    (tables.YOUTUBE_VIDEOS, "video_views"),
    (tables.X_ACCOUNTS, "followers"),
    (tables.X_TWEETS, "likes"),
)


def load_platforms(
    warehouse: Warehouse,
    data_dir: str,
    roster: DataFrame,
    platforms: Sequence[str] = PLATFORMS,
    options: LoadOptions = DEFAULTS,
) -> dict[str, dict[str, int]]:
    """Run the platform loads concurrently and return their reports.

    Each platform commits independently, so failures are raised only after all loads have finished.
    """
    with JobPool(warehouse.spark) as pool:
        futures = {
            platform: pool.submit(
                PLATFORM_LOADS[platform], warehouse, data_dir, roster, options
            )
            for platform in dict.fromkeys(platforms)
        }
    failures = {
        platform: future.exception()
        for platform, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(
            f"Loads failed: {', '.join(failures)}", list(failures.values())
        )
    return {platform: future.result() for platform, future in futures.items()}


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count and control total of each stored core table."""
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.written_by}' AS target",
            "count(*) AS row_count",
            f"IF(count({measure}) = 0, 0, try_sum({measure})) AS control_total",
        )
        for table, measure in CONTROL_TOTALS
    )


def refresh_all_platforms(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    platforms: Sequence[str] = PLATFORMS,
    run_id: str | None = None,
    min_followers: int = MIN_FOLLOWERS,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Publish a new handle map, load ``platforms`` from it and return the control totals.

    Every stage is idempotent. Given a ``run_id``, such as the scheduler's date, a restart also
    skips the stages that have already committed under that ID.
    """
    warehouse = Warehouse(spark, warehouse_dir, run_id)
    if not warehouse.has_committed(tables.HANDLE_MAP.area):
        handle_map.rebuild(warehouse, data_dir, min_followers, options.hosts)
    pending = [
        platform for platform in platforms if not warehouse.has_committed(platform)
    ]
    log.info("Loading %s", pending)
    load_platforms(
        warehouse, data_dir, warehouse.read(tables.HANDLE_MAP), pending, options
    )
    return compute_control_totals(warehouse)


def load_rejects(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run all platform loads from the roster and return the quarantined rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_platforms(warehouse, data_dir, ROSTER.read(spark, data_dir), options=options)
    return union_all(
        warehouse.read(tables.quarantine_table(platform)) for platform in PLATFORMS
    )
