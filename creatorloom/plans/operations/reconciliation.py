"""Source-to-target reconciliation of roster accounts, from landed fetches to the warehouse.

The loads' own rules are reapplied to the landed data, and the result is compared with the stored
tables without modifying them. This also detects accounts that a load should have stored but
didn't.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import staged, staging_scope
from creatorloom.plans.discovery.roster import (
    unpivot_accounts,
    prefilter_by_roster,
    filter_to_roster,
)
from creatorloom.plans.operations.feeds import read_all_posts
from creatorloom.plans.operations.refresh import load_platforms
from creatorloom.plans.platforms import instagram, instagram_load, tiktok, x, youtube
from creatorloom.plans.platforms.loading import DEFAULTS, LoadOptions
from creatorloom.session import JobPool
from creatorloom.sources import inputs, quality
from creatorloom.sources.tables import ACCOUNT_TABLES, Table
from creatorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Pipeline stages in order, each mapped to the outcome for an account with no rows at that stage.
STAGES = {
    "fetches": "never_fetched",
    "answered": "never_answered",
    "incoming": "skipped",
    "accepted": "quarantined",
    "accounts": "superseded",
}
_COUNT_COLUMNS = (*STAGES, "posts")

AREA = "reconciliation"
TRACES = Table(
    AREA,
    "traces",
    f"platform string, handle string, {' bigint, '.join(_COUNT_COLUMNS)} bigint, outcome string",
)
OUTCOMES = Table(
    AREA, "outcomes", "platform string, outcome string, roster_accounts bigint"
)
MISSING_ACCOUNTS = Table(
    AREA, "missing_accounts", "platform string, handle string, account_id string"
)


def read_incoming_accounts(
    table: Table, data_dir: str, roster: DataFrame, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Read fetches with rows for an account table, setting ``is_accepted`` if any row is valid."""
    platform = table.area
    landed = inputs.PROFILE_SOURCES[platform].read(roster.sparkSession, data_dir)
    accounts = _ACCOUNT_EXTRACTORS[platform](
        prefilter_by_roster(landed, roster, platform), data_dir, options
    )
    fetches = (
        quality.check_constraints(accounts, table)
        .groupBy("handle", "seq", F.col(table.key[0]).alias("account_id"))
        .agg(F.expr("any(rule IS NULL) AS is_accepted"))
    )
    return filter_to_roster(fetches, roster, platform).withColumn(
        "platform", F.lit(platform)
    )


def trace_accounts(
    roster: DataFrame,
    fetches: DataFrame,
    incoming: DataFrame,
    stored: DataFrame,
    posts: DataFrame,
) -> DataFrame:
    """Compute per-stage row counts and the ``outcome`` for each roster account.

    ``stored`` holds each stored account with the ``seq`` of its source fetch.
    """
    account_key = ["platform", "account_id"]
    post_counts = posts.groupBy(account_key).agg(F.count("*").alias("posts"))
    loaded = stored.join(post_counts, account_key, "left").join(
        incoming, [*account_key, "seq"]
    )
    stage_dfs = (
        unpivot_accounts(roster).selectExpr("*", "true AS is_listed"),
        fetches.selectExpr("*", "1 AS fetches", "int(is_answered) AS answered"),
        incoming.selectExpr("*", "1 AS incoming", "int(is_accepted) AS accepted"),
        loaded.selectExpr("*", "1 AS accounts"),
    )
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    when_clauses = " ".join(
        f"WHEN {stage} = 0 THEN '{outcome}'" for stage, outcome in STAGES.items()
    )
    return (
        union_all(stage_dfs)
        .groupBy("platform", "handle")
        .agg(F.max("is_listed").alias("is_listed"), *sums)
        .filter("is_listed")
        .selectExpr(
            "platform",
            "handle",
            *_COUNT_COLUMNS,
            f"CASE {when_clauses} ELSE 'loaded' END AS outcome",
        )
    )


@staging_scope()
def reconcile(
    warehouse: Warehouse,
    data_dir: str,
    roster: DataFrame,
    output: Warehouse,
    options: LoadOptions = DEFAULTS,
) -> dict[str, int]:
    """Replace the reconciliation tables in ``output`` in one commit and return their row counts."""

    def stage_incoming_accounts(table: Table) -> DataFrame:
        return staged(read_incoming_accounts(table, data_dir, roster, options))

    with JobPool(warehouse.spark) as pool:
        incoming = union_all(pool.map(stage_incoming_accounts, ACCOUNT_TABLES))
    fetches = union_all(
        source.read(warehouse.spark, data_dir).select(
            F.lit(platform).alias("platform"),
            text.normalised("requested_handle").alias("handle"),
            "seq",
            F.expr(f"{inputs.IS_HTTP_OK} AS is_answered"),
        )
        for platform, source in inputs.PROFILE_SOURCES.items()
    ).distinct()
    stored = union_all(
        warehouse.snapshot(table.area)
        .origins(table)
        .selectExpr(
            f"'{table.area}' AS platform", f"{table.key[0]} AS account_id", "seq"
        )
        for table in ACCOUNT_TABLES
    )
    accepted = (
        incoming.filter("is_accepted").select(*MISSING_ACCOUNTS.columns).distinct()
    )
    missing = accepted.join(stored, ["platform", "account_id"], "left_anti")

    with output.transaction(AREA) as transaction:
        transaction.replace(MISSING_ACCOUNTS, missing)
        transaction.replace(
            TRACES,
            trace_accounts(
                roster, fetches, incoming, stored, read_all_posts(warehouse)
            ),
        )
        outcomes = transaction.read(TRACES).groupBy("platform", "outcome")
        transaction.replace(
            OUTCOMES, outcomes.agg(F.count("*").alias("roster_accounts"))
        )
    for row in sorted(transaction.read(OUTCOMES).collect()):
        log.info("%s, %s: %d roster accounts", *row)
    if missing_count := transaction.rows_written[MISSING_ACCOUNTS.name]:
        log.error(
            "%d accepted accounts aren't in the warehouse; see missing_accounts",
            missing_count,
        )
    return transaction.rows_written


def reconcile_roster_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run all platform loads, then report which stage, if any, dropped each roster account."""
    warehouse = Warehouse(spark, warehouse_dir)
    roster = inputs.ROSTER.read(spark, data_dir)
    load_platforms(warehouse, data_dir, roster, options=options)
    output = Warehouse(spark, output_dir or warehouse.root)
    reconcile(warehouse, data_dir, roster, output, options)
    return output.read(TRACES)


def _extract_instagram_users(
    landed: DataFrame, data_dir: str, options: LoadOptions
) -> DataFrame:
    is_linked = instagram_load.has_business_account(landed.sparkSession, data_dir)
    return instagram.offered_profiles(landed.filter(F.lit(is_linked)), options)


def _extract_youtube_channels(
    landed: DataFrame, data_dir: str, options: LoadOptions
) -> DataFrame:
    channels = youtube.parse_channels(landed).withColumn("handle", F.col("username"))
    if options.keep_profiles_without_posts:
        return channels
    playlists = inputs.YOUTUBE_PLAYLIST_RESPONSES.read(landed.sparkSession, data_dir)
    active_playlists = (
        youtube.parse_recent_uploads(playlists, options)
        .select("uploads_playlist_id")
        .distinct()
    )
    return skew_safe_join(channels, active_playlists, active_playlists.columns)


def _extract_tiktok_users(
    landed: DataFrame, _data_dir: str, options: LoadOptions
) -> DataFrame:
    pages = tiktok.parse(landed, options.posts_per_response)
    return tiktok.select_profiles_to_upsert(pages, options).withColumn(
        "handle", F.col("username")
    )


def _extract_x_accounts(
    landed: DataFrame, _data_dir: str, options: LoadOptions
) -> DataFrame:
    return x.parse_tweets(landed, options.tweets_per_response)


_ACCOUNT_EXTRACTORS: dict[str, Callable[[DataFrame, str, LoadOptions], DataFrame]] = {
    "instagram": _extract_instagram_users,
    "youtube": _extract_youtube_channels,
    "tiktok": _extract_tiktok_users,
    "x": _extract_x_accounts,
}
