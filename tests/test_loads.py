"""Tests for reruns, restarts and failure recovery of the jobs that write tables."""

import json
from pathlib import Path

import pytest

from creatorloom.plans.discovery import handle_map
from creatorloom.plans.platforms import instagram_load, x, youtube
from creatorloom.plans.platforms.loading import LoadOptions
from creatorloom.sources import inputs, tables
from creatorloom.sources.warehouse import Warehouse
from tests.support.faults import SimulatedCrash, stop_at_commit
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    sql_rows,
    write_tables,
)
from tests.support.work import work_done


def test_handle_map_is_overwritten_atomically(spark, awkward_dir, tmp_path):
    def run_discovery(**options):
        return handle_map.discover_and_match_handles(
            spark, awkward_dir, str(tmp_path), **options
        )

    warehouse = Warehouse(spark, str(tmp_path))
    initial_rows = collect_rows(run_discovery())
    assert all(row["created_at"] for row in initial_rows)
    rejected_rows = collect_rows(warehouse.read(tables.quarantine_table("discovery")))
    assert {row["rule"] for row in rejected_rows} == {"bad_count", "too_long"}

    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        run_discovery(min_followers=2_500_000_000)
    assert_same_rows(collect_rows(warehouse.read(tables.HANDLE_MAP)), initial_rows)
    assert 0 < run_discovery(min_followers=2_500_000_000).count() < len(initial_rows)


@pytest.mark.parametrize("newer_first", [False, True])
def test_incremental_loads_match_full_load(
    spark, awkward_tables, awkward_dir, tmp_path, newer_first
):
    responses = sorted(
        awkward_tables[inputs.X_RESPONSES],
        key=lambda row: row["fetched_at"],
        reverse=newer_first,
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for name, batch in {"first": responses[:35], "second": responses[35:]}.items():
        data_dir = write_tables(tmp_path / name, {inputs.X_RESPONSES: batch})
        x.load(warehouse, data_dir, inputs.ROSTER.read(spark, awkward_dir))
    for table in (tables.X_ACCOUNTS, tables.X_TWEETS):
        assert_same_rows(
            collect_rows(warehouse.read(table)), sql_rows(table.written_by, awkward_dir)
        )


def test_nothing_is_loaded_without_a_linked_business_account(
    spark, awkward_tables, tmp_path
):
    data_dir = write_tables(
        tmp_path, awkward_tables | {inputs.INSTAGRAM_ACCOUNT_RESPONSES: []}
    )
    users = instagram_load.instagram_load_users(spark, data_dir)
    assert_same_rows(collect_rows(users), read_rows(data_dir, inputs.STORED_USERS))


def test_instagram_load_reports_skipped_responses(spark, awkward_dir):
    report = instagram_load.load(
        Warehouse(spark), awkward_dir, inputs.ROSTER.read(spark, awkward_dir)
    )
    accounts = sql_rows("roster_handles", awkward_dir)
    roster_handles = {
        row["handle"] for row in accounts if row["platform"] == "instagram"
    }
    responses = sql_rows("instagram_response_status", awkward_dir)
    statuses = [row["status"] for row in responses if row["handle"] in roster_handles]
    for status in set(statuses) - {"OK"}:
        assert report[f"skipped_{status.lower()}"] == statuses.count(status)
    incoming = sql_rows("instagram_incoming_users", awkward_dir)
    assert report["instagram_users"] == len(
        {row["user_id"] for row in incoming if not row["rule"]}
    )


def test_load_options_filter_youtube_uploads_and_channels(spark, awkward_dir):
    def run_load(**options):
        roster = inputs.ROSTER.read(spark, awkward_dir)
        return youtube.load(
            Warehouse(spark), awkward_dir, roster, LoadOptions(**options)
        )

    strict = run_load(posts_per_response=1, recent_days=0)
    lenient = run_load(
        posts_per_response=1, recent_days=0, keep_profiles_without_posts=True
    )
    assert strict["youtube_videos"] < len(sql_rows("youtube_load_videos", awkward_dir))
    assert strict["youtube_channels"] < lenient["youtube_channels"]


def test_backfill_resumes_from_first_uncommitted_week(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    expected = sql_rows("instagram_weekly_backfill", awkward_dir)
    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        instagram_load.instagram_weekly_backfill(spark, awkward_dir, warehouse.root)
    first_week = min(expected, key=lambda row: row["week_start"])
    assert collect_rows(warehouse.read(instagram_load.BACKFILL_LOG)) == [first_week]
    assert warehouse.read(tables.INSTAGRAM_POSTS).count() == first_week["post_rows"]

    for _ in range(2):
        weeks = instagram_load.instagram_weekly_backfill(
            spark, awkward_dir, warehouse.root
        )
        assert_same_rows(collect_rows(weeks), expected)
    assert warehouse.snapshot("instagram").number == len(expected)
    users = warehouse.read(tables.INSTAGRAM_USERS)
    assert_same_rows(collect_rows(users), sql_rows("instagram_load_users", awkward_dir))


def test_backfill_spark_job_count_is_bounded_per_week(spark, sample_dir):
    with work_done(spark) as metrics:
        weeks = instagram_load.instagram_weekly_backfill(spark, sample_dir)
    assert metrics.jobs <= 43 + 8 * weeks.count()
