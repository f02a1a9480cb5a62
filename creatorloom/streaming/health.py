"""Streaming health metrics for Instagram data collection."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorloom.functions import times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.staging import staged_with
from creatorloom.plans.platforms import instagram
from creatorloom.sources.inputs import INSTAGRAM_RESPONSES
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Transaction, Warehouse
from creatorloom.streaming.history import FunnelCounts
from creatorloom.streaming.runner import (
    DEFAULT_BATCHES,
    StreamJob,
    read_batch_time_range,
)

HOURLY_HEALTH = Table(
    "fetch_health",
    "hourly",
    "hour_start timestamp, fetches bigint, ok bigint, not_business bigint, rate_limit bigint, "
    "api_error bigint, network_fail bigint, alert boolean",
    key=("hour_start",),
)
SESSIONS = Table(
    "fetch_sessions",
    "sessions",
    "handle string, started_at timestamp, ended_at timestamp, attempts bigint, failures bigint, "
    "final_status string, final_seq bigint",
    key=("handle", "started_at"),
    sort_by="ended_at",
)

_IS_FAILURE = f"status IN {instagram.FAILED_STATUSES}"


def hourly_health() -> StreamJob:
    """Build a job that counts fetches by UTC hour and status, setting ``alert`` if most failed."""
    predicates = {
        status.lower(): f"status = '{status}'" for status in instagram.STATUSES
    }
    failures_expr = " + ".join(status.lower() for status in instagram.FAILED_STATUSES)

    def update_hourly_counts(transaction: Transaction, batch_df: DataFrame) -> None:
        fetches_df = batch_df.select(
            times.utc_hour("fetched_at").alias("hour_start"),
            *(
                F.expr(f"bigint({predicate}) AS {name}")
                for name, predicate in predicates.items()
            ),
        )
        stored_df = transaction.read(HOURLY_HEALTH)
        totals_df = (
            fetches_df.union(stored_df.select(*fetches_df.columns))
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in predicates))
            .withColumn("fetches", F.expr(" + ".join(predicates)))
            .withColumn("alert", F.expr(f"2 * ({failures_expr}) > fetches"))
        )
        # The table has one row per hour regardless of traffic, so a full overwrite is cheap.
        transaction.replace(HOURLY_HEALTH, totals_df)

    return _build_fetch_status_job(HOURLY_HEALTH.area, update_hourly_counts)


def stream_fetch_health_hourly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the available Instagram responses and return hourly counts by status."""
    warehouse = Warehouse(spark, warehouse_dir)
    hourly_health().catch_up(warehouse, data_dir, batches)
    return warehouse.read(HOURLY_HEALTH)


def retry_sessions(gap: timedelta = timedelta(minutes=30)) -> StreamJob:
    """Build a job that sessionizes fetches per handle, splitting on inactivity of ``gap`` or more.

    Sessions can be extended and merged from their aggregates alone. Each batch is pre-aggregated
    into tumbling windows of length ``gap``, since fetches in one window always share a session.
    This caps each handle at one row per window, however often it is fetched.
    """

    def merge_into_sessions(transaction: Transaction, batch_df: DataFrame) -> None:
        end_struct = (
            "struct(fetched_at AS ended_at, seq AS final_seq, status AS final_status)"
        )
        incoming_df = (
            batch_df.groupBy(
                "handle", times.period_number("fetched_at", gap).alias("period")
            )
            .agg(
                F.min("fetched_at").alias("started_at"),
                F.count("*").alias("attempts"),
                F.expr(f"count_if({_IS_FAILURE}) AS failures"),
                F.expr(f"max({end_struct}) AS ending"),
            )
            .selectExpr(
                "handle",
                "started_at",
                "attempts",
                "failures",
                "ending.*",
                "true AS is_new",
            )
        )
        cutoff = batch_df.agg(times.add_duration(F.min("fetched_at"), -gap)).scalar()
        handles_df = batch_df.select("handle").distinct()
        # Safe to push down: ended_at never decreases, so newer versions of a match also match.
        in_range = F.col("ended_at") >= cutoff
        stored_df = transaction.read(
            SESSIONS,
            lambda df: df.filter(in_range).join(handles_df, "handle", "left_semi"),
        )
        intervals_df = stored_df.selectExpr("*", "false AS is_new").unionByName(
            incoming_df
        )
        changes_df = _merge_changed_sessions(intervals_df, gap)
        transaction.upsert(SESSIONS, changes_df, delete_when=F.col("is_absorbed"))

    return _build_fetch_status_job(SESSIONS.area, merge_into_sessions)


def stream_retry_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the available Instagram responses and return sessions with at least one failure."""
    warehouse = Warehouse(spark, warehouse_dir)
    retry_sessions().catch_up(warehouse, data_dir, batches)
    return warehouse.read(SESSIONS).filter("failures > 0").drop("final_seq")


def _parse_statuses(responses: DataFrame) -> DataFrame:
    return instagram.parse(responses).select("seq", "handle", "fetched_at", "status")


def _build_fetch_status_job(
    area: str, batch_fn: Callable[[Transaction, DataFrame], None]
) -> StreamJob:
    """Build a job that passes each fetch's status to ``batch_fn`` once, including failed fetches.

    Deduplication relies on a duplicate having the original's timestamp, however late it arrives.
    """
    schema = "seq bigint, fetched_at timestamp"
    seen_table = Table(area, "seen_fetches", schema, key=("seq",), sort_by="fetched_at")

    def deduplicate_and_apply(
        transaction: Transaction, batch_df: DataFrame
    ) -> FunnelCounts:
        new_df = skew_safe_join(
            batch_df,
            read_batch_time_range(transaction, seen_table, batch_df),
            ["seq"],
            "left_anti",
        )
        fetches_df, funnel = staged_with(new_df.distinct(), repeated=F.count("*"))
        transaction.upsert(seen_table, fetches_df)
        batch_fn(transaction, fetches_df)
        return funnel

    return StreamJob(
        area,
        [INSTAGRAM_RESPONSES],
        _parse_statuses,
        deduplicate_and_apply,
        takes="true",
    )


def _merge_changed_sessions(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge intervals less than ``gap`` apart and return the sessions containing a new interval.

    If a stored session now starts earlier, its old key is also returned, flagged ``is_absorbed``.
    """
    window = Window.partitionBy("handle").orderBy("started_at", "is_new")
    covered_until = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("started_at") < times.add_duration("covered_until", gap)
    session_start = F.max(
        F.when(is_within_gap, None).otherwise(F.col("started_at"))
    ).over(window)
    sessions_df = (
        intervals_df.withColumn("covered_until", covered_until)
        .withColumn("session_start", session_start)
        .groupBy("handle", "session_start")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            F.expr("max(struct(ended_at, final_seq, final_status)) AS ending"),
            F.expr("collect_set(IF(is_new, session_start, started_at)) AS starts"),
            F.expr("any(is_new) AS has_changed"),
        )
    )
    return (
        sessions_df.filter("has_changed")
        .selectExpr("*", "ending.*", "explode(starts) AS started_at")
        .selectExpr("*", "started_at != session_start AS is_absorbed")
    )
