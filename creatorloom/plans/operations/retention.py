"""Archive Instagram rows that fall outside the retention policy, since upserts never delete."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text, times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import staged, staging_scope
from creatorloom.plans.discovery.roster import prefilter_by_roster, filter_to_roster
from creatorloom.plans.platforms import instagram, instagram_load
from creatorloom.plans.platforms.arrivals import reset_absent_handles
from creatorloom.settings import RECENT_DAYS
from creatorloom.sources import inputs
from creatorloom.sources.tables import INSTAGRAM_POSTS, INSTAGRAM_USERS, Table
from creatorloom.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

AREA = INSTAGRAM_USERS.area
RETIRED_USERS, RETIRED_POSTS = (
    Table(AREA, name, f"{live.schema}, reason string", key=live.key, bucket_by=live.key)
    for name, live in (
        ("retired_users", INSTAGRAM_USERS),
        ("retired_posts", INSTAGRAM_POSTS),
    )
)


def flag_retained_users(
    users: DataFrame, profiles: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return each ``user_id`` with a ``stays`` flag indicating whether to retain the user.

    A user is retained if the roster contains their username or any handle under which their
    profile was ever fetched.
    """
    usernames = users.select("user_id", text.normalised("username").alias("handle"))
    aliases = usernames.union(profiles.select("user_id", "handle")).distinct()
    roster_users = filter_to_roster(aliases, roster, "instagram").selectExpr(
        "user_id", "true AS is_listed"
    )
    return usernames.join(roster_users.distinct(), "user_id", "left").selectExpr(
        "user_id", "is_listed IS TRUE AS stays"
    )


@staging_scope()
def retire(
    warehouse: Warehouse, data_dir: str, as_of: Column, max_age_days: int
) -> None:
    """Archive off-roster users, their posts, and expired or orphaned posts in one commit.

    An archived row is removed from the archive if it has been reloaded and now meets the
    retention policy.
    """
    spark = warehouse.spark
    roster = inputs.ROSTER.read(spark, data_dir)
    responses = inputs.INSTAGRAM_RESPONSES.read(spark, data_dir).filter(
        inputs.IS_HTTP_OK
    )
    profiles = instagram.profiles(
        instagram.parse(prefilter_by_roster(responses, roster, "instagram"))
    )
    user_reason = F.when(~F.col("stays"), "left_roster")
    post_reason = (
        F.when(F.isnull("stays"), "no_user")
        .when(~F.col("stays"), "user_left_roster")
        .when(~times.is_recent("posted_at", as_of, max_age_days), "too_old")
    )
    with warehouse.transaction(AREA) as transaction:
        instagram_load.create_tables(transaction, data_dir)
        retention_flags = staged(
            flag_retained_users(transaction.read(INSTAGRAM_USERS), profiles, roster)
        )

        def archive_rows(live: Table, archive: Table, reason: Column) -> None:
            def add_reason(df: DataFrame) -> DataFrame:
                joined = skew_safe_join(df, retention_flags, ["user_id"], "left")
                return joined.withColumn("reason", reason)

            live_rows = transaction.read(live)
            to_archive = add_reason(live_rows).filter("reason IS NOT NULL")
            reloaded = live_rows.join(
                transaction.read(archive), list(live.key), "left_semi"
            )
            to_unarchive = add_reason(reloaded).filter("reason IS NULL")
            transaction.upsert(
                archive, to_archive.unionByName(to_unarchive), F.isnull("reason")
            )
            transaction.compact(
                live, lambda df: add_reason(df).filter("reason IS NULL")
            )

        archive_rows(INSTAGRAM_USERS, RETIRED_USERS, user_reason)
        archive_rows(INSTAGRAM_POSTS, RETIRED_POSTS, post_reason)
        reset_absent_handles(transaction, roster)
        authors = transaction.read(INSTAGRAM_POSTS).select("user_id").distinct()
        if not authors.join(
            transaction.read(INSTAGRAM_USERS), "user_id", "left_anti"
        ).isEmpty():
            raise RuntimeError("A kept post would lack its user; nothing was retired")
    log.info("Rows retired: %s", transaction.rows_written)


def build_retention_report(snapshot: Snapshot) -> DataFrame:
    """Summarise retained and archived data for each user ID in the live or archive tables."""
    users = (
        snapshot.read(table).selectExpr("user_id", f"'{state}' AS state")
        for table, state in ((INSTAGRAM_USERS, "kept"), (RETIRED_USERS, "archived"))
    )
    posts = (
        snapshot.read(table).selectExpr(
            "user_id", "like_count", "posted_at", f"{is_retained} AS is_kept"
        )
        for table, is_retained in ((INSTAGRAM_POSTS, True), (RETIRED_POSTS, False))
    )
    agg_exprs = (
        "coalesce(max(state), 'absent') AS user_state",
        "count_if(is_kept) AS posts_kept",
        "count_if(NOT is_kept) AS posts_archived",
        "try_sum(IF(is_kept, zeroifnull(like_count), 0)) AS likes_kept",
        "try_sum(IF(is_kept, 0, zeroifnull(like_count))) AS likes_archived",
        "min(posted_at) FILTER (WHERE is_kept) AS oldest_kept_at",
    )
    return union_all([*users, *posts]).groupBy("user_id").agg(*map(F.expr, agg_exprs))


def retire_stored_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Archive off-roster accounts and expired or orphaned posts, and return a per-user report.

    The post retention cutoff is ``recent_days`` before ``as_of``, which defaults to the timestamp
    of the latest exported post.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    max_posted_at = inputs.STORED_POSTS.read_optional(spark, data_dir).agg(
        F.max("posted_at")
    )
    retire(
        warehouse,
        data_dir,
        F.lit(as_of) if as_of else max_posted_at.scalar(),
        recent_days,
    )
    return build_retention_report(warehouse.snapshot(AREA))
