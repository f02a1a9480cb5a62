"""Data quality checks on load inputs, skipped records and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text, times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import latest_per_key
from creatorloom.plans.discovery import roster
from creatorloom.plans.platforms import instagram
from creatorloom.plans.platforms.loading import DEFAULTS, LoadOptions
from creatorloom.sources import inputs
from creatorloom.sources.inputs import FETCH_ORDER
from creatorloom.sources.warehouse import Warehouse


def audit_integrity(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row per user and finding: 'orphan_posts', 'no_posts' or 'shared_username'."""
    users = users.select(
        "user_id", "username", text.normalised("username").alias("name")
    )
    post_counts = posts.groupBy("user_id").agg(F.count("*").alias("posts"))
    unmatched = (
        users.withColumn("is_stored", F.lit(True))
        .join(post_counts, "user_id", "full")
        .filter("is_stored IS NULL OR posts IS NULL")
        .selectExpr(
            "IF(posts IS NULL, 'no_posts', 'orphan_posts') AS finding",
            "user_id",
            "username",
            "coalesce(posts, 1) AS affected_rows",
        )
    )
    duplicate_names = users.groupBy("name").count().filter("count > 1")
    username_conflicts = skew_safe_join(users, duplicate_names, ["name"]).selectExpr(
        "'shared_username' AS finding", "user_id", "username", "count AS affected_rows"
    )
    return unmatched.unionByName(username_conflicts)


def stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned posts, users without posts and usernames shared by multiple user IDs."""
    users = inputs.STORED_USERS.read(spark, data_dir)
    return audit_integrity(users, inputs.STORED_POSTS.read(spark, data_dir))


def compute_load_funnel(
    responses: DataFrame, roster_df: DataFrame, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Count the Instagram responses and posts that pass each load stage, per UTC day."""
    fetches = (
        instagram.parse(responses, ["timestamp"])
        .select(
            "seq",
            "handle",
            "status",
            times.utc_day("fetched_at").alias("fetch_day"),
            instagram.listed_post_count().alias("listed"),
            instagram.recent_post_count(options).alias("recent"),
        )
        .groupBy("seq", "handle", "status", "fetch_day", "listed", "recent")
        .agg(F.count("*").alias("deliveries"))
    )
    roster_handles = roster.get_distinct_handles(roster_df, "instagram").selectExpr(
        "*", "true AS is_wanted"
    )
    is_usable = "is_wanted AND status = 'OK'"
    stage_metrics = {
        "landed_rows": "sum(deliveries)",
        "fetches": "count(*)",
        "on_roster": "count_if(is_wanted)",
        "usable": f"count_if({is_usable})",
        "with_recent_posts": f"count_if({is_usable} AND recent > 0)",
        "posts_listed": f"sum(IF({is_usable}, listed, 0))",
        "posts_in_limit": f"sum(IF({is_usable}, least(listed, {options.posts_per_response}), 0))",
        "posts_recent": f"sum(IF({is_usable}, recent, 0))",
    }
    return (
        skew_safe_join(fetches, roster_handles, ["handle"], "left")
        .groupBy("fetch_day")
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in stage_metrics.items()
            )
        )
    )


def instagram_load_funnel(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Write the daily run metrics of the Instagram load."""
    responses = inputs.INSTAGRAM_RESPONSES.read(spark, data_dir)
    funnel = compute_load_funnel(
        responses, inputs.ROSTER.read(spark, data_dir), options
    )
    return Warehouse(spark, warehouse_dir).publish("instagram_run_metrics", funnel)


def find_dormant_accounts(
    responses: DataFrame, users: DataFrame, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Find Instagram accounts whose latest usable response has no recent posts."""
    parsed = instagram.filter_usable(
        instagram.parse(responses.filter(inputs.IS_HTTP_OK), ["timestamp"])
    )
    post_times = F.transform(
        instagram.LISTED_POSTS, lambda post: times.iso_instant(post["timestamp"])
    )
    accounts = parsed.filter("account.id IS NOT NULL").select(
        F.expr("account.id AS user_id"),
        "account.username",
        F.zeroifnull("account.followers_count").alias("follower_count"),
        *FETCH_ORDER,
        instagram.listed_post_count().alias("posts_listed"),
        F.array_max(post_times).alias("newest_post_at"),
        instagram.recent_post_count(options).alias("recent"),
    )
    dormant = latest_per_key(accounts, ["user_id"], FETCH_ORDER).filter("recent = 0")
    return (
        dormant.drop("seq", "recent")
        .join(users.selectExpr("user_id", "true AS is_stored"), "user_id", "left")
        .fillna({"is_stored": False})
    )


def dormant_creators(
    spark: SparkSession, data_dir: str, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Report dormant accounts the Instagram load silently skips, and whether they are stored."""
    responses = inputs.INSTAGRAM_RESPONSES.read(spark, data_dir)
    return find_dormant_accounts(
        responses, inputs.STORED_USERS.read(spark, data_dir), options
    )
