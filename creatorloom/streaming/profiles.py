"""Streaming jobs for Instagram profiles: user table upserts and follower change alerts."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.ordered import OrderedGroups
from creatorloom.operators.rows import latest_per_key, create_empty_df, union_all
from creatorloom.operators.staging import staged_with
from creatorloom.plans.discovery.roster import filter_to_roster, roster_handle
from creatorloom.plans.platforms import instagram, instagram_load
from creatorloom.plans.platforms.loading import DEFAULTS, TableLoader, LoadOptions
from creatorloom.sources import inputs, quality
from creatorloom.sources.buckets import Keys
from creatorloom.sources.inputs import IS_HTTP_OK, FETCH_ORDER, INSTAGRAM_RESPONSES
from creatorloom.sources.tables import INSTAGRAM_USERS, Table
from creatorloom.sources.warehouse import Snapshot, Transaction, Warehouse
from creatorloom.streaming.history import (
    FunnelCounts,
    batch_history_table,
    count_by_outcome,
)
from creatorloom.streaming.runner import DEFAULT_BATCHES, StreamJob

# The stream writes to its own area so it can run concurrently with the batch load.
LIVE_USERS = replace(INSTAGRAM_USERS, area="instagram_live")

# Buffers profiles that arrive while no page is linked to a business account.
PENDING_USERS = Table(
    LIVE_USERS.area,
    "pending_users",
    "seq bigint, handle string, fetched_at timestamp, "
    + LIVE_USERS.schema.replace("media_count int", "media_count bigint"),
    key=("seq",),
)

_OBSERVATION_SCHEMA = (
    "seq bigint, user_id string, fetched_at timestamp, followers bigint"
)
_STEP_SCHEMA = (
    f"{_OBSERVATION_SCHEMA}, previous_at timestamp, previous_followers bigint"
)
ALERTS = Table("follower_alerts", "alerts", _STEP_SCHEMA, key=("seq",))
STEPS = Table(
    ALERTS.area,
    "steps",
    f"{_STEP_SCHEMA}, previous_seq bigint",
    key=("seq",),
    sort_by="fetched_at",
)
LAST_OBSERVATIONS = Table(
    ALERTS.area,
    "last_observations",
    _OBSERVATION_SCHEMA,
    key=("user_id",),
    bucket_by=("user_id",),
    versioned_by=FETCH_ORDER,
)


def user_upserts(data_dir: str, options: LoadOptions = DEFAULTS) -> StreamJob:
    """Build a job that applies the Instagram load's user upsert to each batch.

    The roster and linked accounts are reloaded from ``data_dir`` for every batch. While no page is
    linked, profiles are buffered in a table and applied on the first batch or startup with a link.
    User rows are versioned by their source fetch, so a late response never overwrites a newer one.
    """

    def initialize(transaction: Transaction) -> None:
        transaction.create_if_absent(
            LIVE_USERS,
            lambda: inputs.STORED_USERS.read_optional(transaction.spark, data_dir),
        )
        if transaction.marks.get("has_pending"):
            upsert_users(
                transaction, create_empty_df(transaction.spark, PENDING_USERS.schema)
            )

    def upsert_users(transaction: Transaction, users_df: DataFrame) -> FunnelCounts:
        spark = transaction.spark
        if not instagram_load.has_business_account(spark, data_dir):
            transaction.upsert(PENDING_USERS, users_df.distinct())
            transaction.marks["has_pending"] = True
            return {"waiting": 0}
        users_df = users_df.withColumn("is_new", F.lit(True))
        if transaction.marks.pop("has_pending", False):
            users_df = union_all([users_df, transaction.read(PENDING_USERS)])
            transaction.replace(PENDING_USERS, users_df.limit(0))
        # Semi-join the roster to the batch's handles first, so it is scanned but not shuffled.
        handle_matches = roster_handle("instagram") == F.col("handle")
        roster_df = inputs.ROSTER.read(spark, data_dir)
        roster_df = roster_df.join(
            users_df.select("handle").distinct(), handle_matches, "left_semi"
        )
        checked_df, funnel = staged_with(
            quality.check_constraints(
                filter_to_roster(users_df, roster_df, "instagram"), LIVE_USERS
            ),
            off_roster=F.count("is_new"),
            quarantined=F.expr("count_if(is_new AND rule IS NULL)"),
        )
        loader = TableLoader(transaction)
        loader.upsert(LIVE_USERS, checked_df.drop("is_new", "rule"))
        loader.write_quarantine()
        return funnel

    extract_profiles = partial(instagram.offered_profiles, options=options)
    return StreamJob(
        LIVE_USERS.area,
        [INSTAGRAM_RESPONSES],
        extract_profiles,
        upsert_users,
        initialize,
        row_per_delivery=True,
    )


def stream_instagram_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Stream the available Instagram responses into the user table and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    user_upserts(data_dir, options).catch_up(warehouse, data_dir, batches)
    return warehouse.read(LIVE_USERS)


def stream_delivery_outcomes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Process the user stream's backlog and return delivery counts by outcome for all batches."""
    warehouse = Warehouse(spark, warehouse_dir)
    user_upserts(data_dir, options).catch_up(warehouse, data_dir, batches)
    return count_by_outcome(warehouse.read(batch_history_table(LIVE_USERS.area)))


def follower_alerts(min_percent: int = 10) -> StreamJob:
    """Build a job that alerts when consecutive follower counts differ by at least ``min_percent``.

    A late-arriving observation becomes the predecessor of a stored one, whose alert may then be
    inserted, updated or deleted. All observations are therefore retained with their predecessors.
    A batch reads only those since its earliest fetch, plus the latest for each of its accounts.
    """
    meets_threshold = (
        "CAST(abs(followers - previous_followers) AS decimal(20)) * 100"
        f" >= CAST(previous_followers AS decimal(20)) * {min_percent}"
    )

    def extract_observations(responses_df: DataFrame) -> DataFrame:
        return instagram.extract_follower_observations(
            instagram.parse(responses_df.filter(IS_HTTP_OK))
        )

    def update_alerts(transaction: Transaction, batch_df: DataFrame) -> None:
        incoming_df = batch_df.distinct()
        timeline_df = _observations_from_batch_start(
            read_adjacent_observations(transaction, batch_df), incoming_df
        )
        steps_df = (
            OrderedGroups.of(timeline_df, ["user_id"], FETCH_ORDER)
            .with_previous("previous", F.struct("seq", "fetched_at", "followers"))
            .rows.filter("slot IS NOT NULL")
            .selectExpr(
                *incoming_df.columns,
                "previous.seq AS previous_seq",
                "previous.fetched_at AS previous_at",
                "previous.followers AS previous_followers",
            )
        )
        candidates_df = steps_df.filter("previous_at IS NOT NULL")
        transaction.upsert(ALERTS, candidates_df, delete_when=~F.expr(meets_threshold))
        transaction.upsert(STEPS, steps_df)
        transaction.upsert(LAST_OBSERVATIONS, incoming_df)

    return StreamJob(
        ALERTS.area, [INSTAGRAM_RESPONSES], extract_observations, update_alerts
    )


def stream_follower_jumps(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the available Instagram responses and return follower changes of 10% or more."""
    warehouse = Warehouse(spark, warehouse_dir)
    follower_alerts().catch_up(warehouse, data_dir, batches)
    return warehouse.read(ALERTS)


def read_adjacent_observations(snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
    """Read stored observations that may be adjacent to the batch's, without deduplicating."""
    batch_start = batch_df.agg(F.min("fetched_at")).scalar()
    recent_df = snapshot.read_history(STEPS).filter(F.col("fetched_at") >= batch_start)
    predecessors_df = recent_df.filter("previous_seq IS NOT NULL").selectExpr(
        "previous_seq AS seq",
        "user_id",
        "previous_at AS fetched_at",
        "previous_followers AS followers",
    )
    latest_df = snapshot.lookup(
        LAST_OBSERVATIONS, Keys(batch_df.select("user_id"), is_staged=True)
    )
    return union_all([latest_df, recent_df.select(*latest_df.columns), predecessors_df])


def _observations_from_batch_start(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return each account's observations since its earliest incoming fetch, plus the one before."""
    start_times_df = incoming_df.groupBy("user_id").agg(
        F.min("fetched_at").alias("since")
    )
    affected_df = skew_safe_join(
        stored_df.unionByName(incoming_df), start_times_df, ["user_id"]
    )
    # Earlier observations share a null slot, so deduplication keeps only the latest of them.
    keyed_df = affected_df.selectExpr(
        *stored_df.columns, "IF(fetched_at < since, NULL, seq) AS slot"
    )
    return latest_per_key(keyed_df, ["user_id", "slot"], FETCH_ORDER)
