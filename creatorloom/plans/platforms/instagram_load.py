"""Load the Instagram profiles and recent posts of roster accounts into the user and post tables."""

import logging
from datetime import UTC, date, datetime, time, timedelta
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorloom.functions import times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import conform_to_schema, union_all
from creatorloom.operators.staging import staged, staging_scope
from creatorloom.plans.discovery.roster import prefilter_by_roster, filter_to_roster
from creatorloom.plans.platforms import instagram
from creatorloom.plans.platforms.loading import DEFAULTS, LoadOptions, loading
from creatorloom.session import JobPool
from creatorloom.sources import inputs, quality
from creatorloom.sources.buckets import Keys
from creatorloom.sources.tables import (
    INSTAGRAM_POSTS,
    INSTAGRAM_USERS,
    Table,
    quarantine_table,
)
from creatorloom.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

AREA = INSTAGRAM_USERS.area

BACKFILL_LOG = Table(
    AREA,
    "backfill_log",
    "week_start date, users_inserted bigint, users_updated bigint, posts_inserted bigint, "
    "posts_updated bigint, user_rows bigint, post_rows bigint",
    key=("week_start",),
)
# Tracks the backfill week that inserted each user and post, so log rows can be recomputed.
BACKFILL_INSERTS = Table(
    AREA,
    "backfill_inserts",
    "is_user boolean, id string, week_start date",
    key=("is_user", "id"),
    bucket_by=("is_user", "id"),
)

# Maps each count column of the log to its (is_user, is_insert) group.
_LOGGED_OUTCOMES = {
    "users_inserted": (True, True),
    "users_updated": (True, False),
    "posts_inserted": (False, True),
    "posts_updated": (False, False),
}
# Log columns that sum to the number of rows written to each bucketed table in a week.
_ROW_COUNT_COLUMNS_BY_TABLE = {
    INSTAGRAM_USERS.name: ("users_inserted", "users_updated"),
    INSTAGRAM_POSTS.name: ("posts_inserted", "posts_updated"),
    BACKFILL_INSERTS.name: ("users_inserted", "posts_inserted"),
}


class WeeklyPlan(NamedTuple):
    """A backfill's staged rows for each table, partitioned by week, and its weekly log rows."""

    writes: list[tuple[Table, DataFrame]]
    log_rows: dict[str, dict]

    def apply(self, transaction: Transaction, week: str) -> None:
        log_row = self.log_rows[week]
        row_counts = {
            name: sum(log_row[column] for column in columns)
            for name, columns in _ROW_COUNT_COLUMNS_BY_TABLE.items()
        }
        for table, df in self.writes:
            week_df = df.filter(f"week_start = '{week}'")
            transaction.upsert(table, week_df, size=row_counts.get(table.name))
        literals = (F.lit(value).alias(name) for name, value in log_row.items())
        log_df = conform_to_schema(
            transaction.spark.range(0, 1, 1, 1).select(*literals), BACKFILL_LOG.columns
        )
        # The log has one row per week, so rewriting a single file is cheaper than keeping deltas.
        other_weeks = transaction.read(BACKFILL_LOG).filter(f"week_start != '{week}'")
        transaction.replace(BACKFILL_LOG, other_weeks.union(log_df).coalesce(1))


def has_business_account(spark: SparkSession, data_dir: str) -> bool:
    """Return whether any collector page has a linked business account, which loading requires."""
    pages = instagram.instagram_business_accounts(spark, data_dir)
    is_linked = not pages.filter("link_state = 'linked'").isEmpty()
    if not is_linked:
        log.error(
            "No page has a linked business account; no Instagram response is loaded"
        )
    return is_linked


def create_tables(transaction: Transaction, data_dir: str) -> None:
    """Create missing tables, seeding them from any exports of earlier loads in ``data_dir``."""
    spark = transaction.spark
    transaction.create_if_absent(
        INSTAGRAM_USERS, lambda: inputs.STORED_USERS.read_optional(spark, data_dir)
    )
    transaction.create_if_absent(
        INSTAGRAM_POSTS, lambda: inputs.STORED_POSTS.read_optional(spark, data_dir)
    )


def load(
    warehouse: Warehouse,
    data_dir: str,
    roster: DataFrame,
    options: LoadOptions = DEFAULTS,
) -> dict[str, int]:
    """Upsert users and posts in one commit.

    Returns upserted row counts per table, plus unusable response counts as ``skipped_<status>``.
    """
    skipped_counts = {}
    with loading(warehouse, AREA, data_dir, options) as loader:
        create_tables(loader.transaction, data_dir)
        if has_business_account(warehouse.spark, data_dir):
            responses = loader.landed(inputs.INSTAGRAM_RESPONSES, roster)
            flat = loader.stage(_flatten_roster_responses(responses, roster, options))
            skipped_future = loader.pool.submit(_count_skipped_by_status, flat)
            users = instagram.select_users(flat, options)
            loader.upsert_with_parents(
                INSTAGRAM_POSTS, instagram.post_rows(flat), users
            )
            skipped_counts = skipped_future.result()
            log.info(
                "Responses of roster accounts that were not usable: %s", skipped_counts
            )
    return loader.transaction.rows_written | skipped_counts


@staging_scope()
def backfill(
    warehouse: Warehouse,
    data_dir: str,
    roster: DataFrame,
    options: LoadOptions = DEFAULTS,
) -> None:
    """Load responses one UTC week at a time, starting from the first new or changed week.

    Each week's users, posts, rejected rows and ``BACKFILL_LOG`` row are committed atomically with a
    fingerprint of its input. Late-arriving data causes that week and all later ones to be reloaded
    and logged again. Body parsing and the lookup of existing keys run once for all weeks.
    """
    spark = warehouse.spark
    week_start = times.utc_week("fetched_at")
    responses = inputs.INSTAGRAM_RESPONSES.read(spark, data_dir)
    if options.fetched_since:
        start_date = options.fetched_since.astimezone(UTC).date()
        responses = _filter_fetched_since(
            responses, start_date - timedelta(days=start_date.weekday())
        )
    is_linked = has_business_account(spark, data_dir)
    weekly_metrics = (
        responses.groupBy(week_start).agg(F.count("*"), F.max("seq")).collect()
    )
    fingerprints = {
        week.isoformat(): [*metrics, is_linked]
        for week, *metrics in sorted(weekly_metrics)
    }
    loaded_fingerprints = warehouse.snapshot(AREA).marks.get("backfilled", {})
    weeks = list(
        dropwhile(
            lambda week: fingerprints[week] == loaded_fingerprints.get(week),
            fingerprints,
        )
    )
    if not weeks:
        return
    ok_responses = _filter_fetched_since(
        responses, date.fromisoformat(weeks[0])
    ).filter(inputs.IS_HTTP_OK)
    ok_responses = prefilter_by_roster(
        ok_responses.filter(F.lit(is_linked)), roster, "instagram"
    )

    loaded_fingerprints, plan = {
        week: loaded_fingerprints[week]
        for week in loaded_fingerprints
        if week < weeks[0]
    }, None
    for week in weeks:
        with warehouse.transaction(AREA) as transaction:
            if plan is None:
                create_tables(transaction, data_dir)
                flat = staged(_flatten_roster_responses(ok_responses, roster, options))
                plan = _plan_weeks(transaction, flat, weeks, options)
            plan.apply(transaction, week)
            loaded_fingerprints[week] = fingerprints[week]
            transaction.marks["backfilled"] = loaded_fingerprints
        log.info("Rows upserted for the week of %s: %s", week, transaction.rows_written)


def find_existing_keys(
    snapshot: Snapshot, lookup_keys: DataFrame, week: str
) -> DataFrame:
    """Return the ``lookup_keys`` (``is_user``, ``id``) that existed before ``week`` was loaded."""
    users = snapshot.lookup(
        INSTAGRAM_USERS, Keys(lookup_keys.filter("is_user").select("id"))
    )
    posts = snapshot.lookup(
        INSTAGRAM_POSTS, Keys(lookup_keys.filter("NOT is_user").select("id"))
    )
    return _user_and_post_keys(users, posts).join(
        _read_inserts_since(snapshot, week), ["is_user", "id"], "left_anti"
    )


def instagram_load_users(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run the Instagram load for roster accounts and return the user table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load(warehouse, data_dir, inputs.ROSTER.read(spark, data_dir), options)
    return warehouse.read(INSTAGRAM_USERS)


def instagram_load_posts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run the Instagram load for roster accounts and return the post table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load(warehouse, data_dir, inputs.ROSTER.read(spark, data_dir), options)
    return warehouse.read(INSTAGRAM_POSTS)


def instagram_weekly_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Replay the landed responses in weekly batches and return the backfill log."""
    warehouse = Warehouse(spark, warehouse_dir)
    backfill(warehouse, data_dir, inputs.ROSTER.read(spark, data_dir), options)
    return warehouse.read(BACKFILL_LOG)


def _flatten_roster_responses(
    responses: DataFrame, roster: DataFrame, options: LoadOptions
) -> DataFrame:
    parsed = instagram.parse(responses, instagram.ALL_POST_FIELDS)
    return instagram.flatten(filter_to_roster(parsed, roster, "instagram"), options)


def _count_skipped_by_status(flat: DataFrame) -> dict[str, int]:
    status_counts = (
        flat.filter("status != 'OK'").groupBy("status").agg(F.count_distinct("seq"))
    )
    return {
        f"skipped_{status.lower()}": count for status, count in status_counts.collect()
    }


def _filter_fetched_since(responses: DataFrame, start_date: date) -> DataFrame:
    return responses.filter(
        F.col("fetched_at") >= datetime.combine(start_date, time(), UTC)
    )


def _read_inserts_since(snapshot: Snapshot, week: str) -> DataFrame:
    return snapshot.read(BACKFILL_INSERTS).filter(f"week_start >= '{week}'")


def _count_rows_before(snapshot: Snapshot, week: str) -> list[int]:
    """Return the user and post counts, excluding rows inserted in ``week`` or later."""
    insert_counts = {}
    if snapshot.has_rows(BACKFILL_INSERTS):
        insert_counts = dict(
            _read_inserts_since(snapshot, week).groupBy("is_user").count().collect()
        )
    return [
        snapshot.count(table) - insert_counts.get(is_user, 0)
        for table, is_user in ((INSTAGRAM_USERS, True), (INSTAGRAM_POSTS, False))
    ]


def _plan_weeks(
    snapshot: Snapshot, flat: DataFrame, weeks: list[str], options: LoadOptions
) -> WeeklyPlan:
    """Compute the table writes and log rows for loading ``weeks`` in order."""
    users = instagram.select_users(flat, options)
    posts = instagram.post_rows(flat)
    with JobPool(snapshot.spark) as pool:
        row_counts_future = pool.submit(_count_rows_before, snapshot, weeks[0])
        existing_keys = staged(
            find_existing_keys(snapshot, _user_and_post_keys(users, posts), weeks[0])
        )
        users, posts = _validate_by_week(users, posts, existing_keys)
        validated = ((INSTAGRAM_USERS, users), (INSTAGRAM_POSTS, posts))
        rejected = union_all(
            quality.build_quarantine_records(df, table, "week_start")
            for table, df in validated
        )
        users, posts = users.filter("rule IS NULL"), posts.filter("rule IS NULL")
        outputs = (
            snapshot.newest_versions(INSTAGRAM_USERS, users, "week_start"),
            snapshot.newest_versions(INSTAGRAM_POSTS, posts, "week_start"),
            rejected.distinct(),
            _classify_upserts(
                _user_and_post_keys(users, posts, "week_start"), existing_keys
            ),
        )
        *staged_dfs, outcomes = pool.map(
            lambda df: staged(df, partition_by="week_start"), outputs
        )
    tables = INSTAGRAM_USERS, INSTAGRAM_POSTS, quarantine_table(AREA), BACKFILL_INSERTS
    writes = list(zip(tables, [*staged_dfs, outcomes.filter("is_insert")]))
    return WeeklyPlan(
        writes, _build_log_rows(outcomes, weeks, *row_counts_future.result())
    )


def _validate_by_week(
    users: DataFrame, posts: DataFrame, existing_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``rule`` and ``week_start``. A post's user must exist by the end of its fetch week."""
    users, posts = (
        quality.check_constraints(df, table).withColumn(
            "week_start", times.utc_week("fetched_at")
        )
        for df, table in ((users, INSTAGRAM_USERS), (posts, INSTAGRAM_POSTS))
    )
    existing_users = existing_keys.filter("is_user").selectExpr(
        "id", "DATE '0001-01-01'"
    )
    user_weeks = (
        users.filter("rule IS NULL")
        .select("user_id", "week_start")
        .union(existing_users)
    )
    first_seen = user_weeks.groupBy("user_id").agg(
        F.min("week_start").alias("known_since")
    )
    rule = F.expr("coalesce(rule, IF(known_since <= week_start, NULL, 'no_parent'))")
    posts = skew_safe_join(posts, first_seen, ["user_id"], "left").withColumn(
        "rule", rule
    )
    return users, staged(posts.drop("known_since"))


def _classify_upserts(valid_keys: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return one row per valid key and week, classified as an insert or update by ``is_insert``."""
    key_columns = ["is_user", "id"]
    key_weeks = union_all([valid_keys, existing_keys]).distinct()
    # Existing keys have a null week, which sorts first, so they are never counted as inserts.
    is_first = (
        F.row_number().over(Window.partitionBy(key_columns).orderBy("week_start")) == 1
    )
    return key_weeks.withColumn("is_insert", is_first).filter("week_start IS NOT NULL")


def _build_log_rows(
    outcomes: DataFrame, weeks: list[str], user_count: int, post_count: int
) -> dict[str, dict]:
    """Build the ``BACKFILL_LOG`` rows, with running totals starting from the given counts."""
    counts_df = outcomes.groupBy(
        F.expr("string(week_start)"), "is_user", "is_insert"
    ).count()
    counts = {row[:3]: row[3] for row in counts_df.collect()}
    log_rows = {}
    for week in weeks:
        row = {
            name: counts.get((week, *outcome), 0)
            for name, outcome in _LOGGED_OUTCOMES.items()
        }
        user_count = user_count + row["users_inserted"]
        post_count = post_count + row["posts_inserted"]
        log_rows[week] = row | {
            "week_start": week,
            "user_rows": user_count,
            "post_rows": post_count,
        }
    return log_rows


def _user_and_post_keys(
    users: DataFrame, posts: DataFrame, *extra_columns: str
) -> DataFrame:
    user_keys = users.selectExpr("true AS is_user", "user_id AS id", *extra_columns)
    return user_keys.union(posts.selectExpr("false", "post_id", *extra_columns))
