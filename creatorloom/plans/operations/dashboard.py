"""Creator dashboard tables: the creator-to-account mapping and monthly post metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import latest_per_key, union_all
from creatorloom.plans.discovery.roster import unpivot_accounts, roster_handle
from creatorloom.plans.operations.feeds import read_all_posts
from creatorloom.plans.operations.refresh import load_platforms
from creatorloom.plans.platforms.loading import DEFAULTS, LoadOptions
from creatorloom.sources.inputs import ROSTER
from creatorloom.sources.tables import ACCOUNT_TABLES, Table
from creatorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AREA = "dashboard"
CREATOR_ACCOUNTS = Table(
    AREA,
    "creator_accounts",
    "instagram_handle string, platform string, handle string, account_id string",
)
MONTHLY_RESULTS = Table(
    AREA,
    "monthly_results",
    "instagram_handle string, platform string, post_month string, posts bigint, views bigint, "
    "likes bigint, comments bigint, top_post_id string",
)
UNOWNED_POSTS = Table(
    AREA, "unowned_posts", "platform string, post_id string, account_id string"
)

_ACCOUNT_KEY = ["platform", "account_id"]
_MEASURES = ("views", "likes", "comments")


def read_stored_accounts(warehouse: Warehouse) -> DataFrame:
    """Read every stored account's ``platform``, ``account_id`` and normalised ``handle``."""
    return union_all(
        warehouse.read(table)
        .withColumn(f"{table.area}_username", F.col("username"))
        .select(
            F.lit(table.area).alias("platform"),
            F.col(table.key[0]).alias("account_id"),
            roster_handle(table.area).alias("handle"),
        )
        for table in ACCOUNT_TABLES
    )


def link_creator_accounts(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join creators to their stored accounts, using each creator's last added roster row."""
    keyed_roster = roster.withColumn("instagram_handle", roster_handle("instagram"))
    creators = latest_per_key(
        keyed_roster.dropna(subset="instagram_handle"), ["instagram_handle"], ["id"]
    )
    return skew_safe_join(
        unpivot_accounts(creators, "instagram_handle"), accounts, ["platform", "handle"]
    )


def aggregate_monthly_results(
    creator_accounts: DataFrame, posts: DataFrame
) -> DataFrame:
    """Compute the post count, measure totals and top post per creator, platform and UTC month.

    Posts are pre-aggregated per account to limit join fan-out when many creators share an account.
    """
    month = F.coalesce(
        F.date_format(times.utc_day("published_at"), "yyyy-MM"), F.lit("undated")
    )
    ranking_key = F.expr(
        "struct(views IS NULL, ~views, likes IS NULL, ~likes, post_id)"
    )
    account_totals = posts.groupBy(*_ACCOUNT_KEY, month.alias("post_month")).agg(
        F.count("*").alias("posts"),
        *(F.sum(F.col(name).cast("decimal(19)")).alias(name) for name in _MEASURES),
        F.min(ranking_key).alias("best"),
    )
    return (
        skew_safe_join(creator_accounts, account_totals, _ACCOUNT_KEY)
        .groupBy("instagram_handle", "platform", "post_month")
        .agg(
            *(
                F.sum(name).try_cast("bigint").alias(name)
                for name in ("posts", *_MEASURES)
            ),
            F.min("best")["post_id"].alias("top_post_id"),
        )
    )


def publish_dashboard(
    warehouse: Warehouse, roster: DataFrame, output: Warehouse
) -> dict[str, int]:
    """Replace the dashboard tables in ``output`` in one commit, and return their row counts."""
    posts = read_all_posts(warehouse)
    with output.transaction(AREA) as transaction:
        transaction.replace(
            CREATOR_ACCOUNTS,
            link_creator_accounts(roster, read_stored_accounts(warehouse)),
        )
        creator_accounts = transaction.read(CREATOR_ACCOUNTS)
        owned_keys = creator_accounts.select(_ACCOUNT_KEY).distinct()
        transaction.replace(
            MONTHLY_RESULTS, aggregate_monthly_results(creator_accounts, posts)
        )
        transaction.replace(
            UNOWNED_POSTS, skew_safe_join(posts, owned_keys, _ACCOUNT_KEY, "left_anti")
        )
    log.info(
        "%d loaded posts belong to no creator",
        transaction.rows_written[UNOWNED_POSTS.name],
    )
    return transaction.rows_written


def creator_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run all platform loads, publish the dashboard tables and return the monthly results."""
    warehouse = Warehouse(spark, warehouse_dir)
    roster = ROSTER.read(spark, data_dir)
    load_platforms(warehouse, data_dir, roster, options=options)
    publish_dashboard(warehouse, roster, warehouse)
    return warehouse.read(MONTHLY_RESULTS)
