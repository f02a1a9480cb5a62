"""Test that streaming results match batch results regardless of arrival order or restarts."""

import os
import shutil
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from creatorloom.catalog import JOBS
from creatorloom.sources import inputs
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Warehouse
from creatorloom.streaming import health
from creatorloom.streaming.history import REJECT_REASONS, batch_history_table
from creatorloom.streaming.runner import StreamJob, read_batch_time_range
from tests.support import brute_force
from tests.support.faults import stop_at_commit
from tests.support.tables import (
    INPUT_TABLES,
    assert_same_rows,
    final_plan,
    land_file,
    collect_rows,
    sql_rows,
    write_tables,
)

STREAMED_TABLES = {
    "stream_discover_creators": [inputs.SERP_PAGES],
    "stream_instagram_upsert": [inputs.INSTAGRAM_RESPONSES],
    "stream_follower_jumps": [inputs.INSTAGRAM_RESPONSES],
    "stream_fetch_health_hourly": [inputs.INSTAGRAM_RESPONSES],
    "stream_retry_sessions": [inputs.INSTAGRAM_RESPONSES],
    "stream_youtube_stats_join": [
        inputs.YOUTUBE_PLAYLIST_RESPONSES,
        inputs.YOUTUBE_STATS_RESPONSES,
    ],
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_recovers_from_replayed_batch_and_processes_late_data(
    spark, awkward_tables, awkward_dir, tmp_path, job
):
    data_dir = tmp_path / "data"
    warehouse_dir = str(tmp_path / "warehouse")
    rows_by_table = {
        table: sorted(
            awkward_tables[table], key=lambda row: row["fetched_at"], reverse=True
        )
        for table in STREAMED_TABLES[job]
    }
    for table, rows in rows_by_table.items():
        land_file(data_dir, table, rows[: len(rows) // 2 : 2])
    for table in set(INPUT_TABLES) - set(rows_by_table):
        shutil.copy(table.path(awkward_dir), data_dir)

    # The tables are committed but the stream's offsets aren't, so Spark will replay this batch.
    first_batch_commit = 2 if job == "stream_instagram_upsert" else 1
    with stop_at_commit(first_batch_commit, after=True), pytest.raises(
        StreamingQueryException
    ):
        JOBS[job](spark, str(data_dir), warehouse_dir)

    # Backfill files moved into the source directory keep their original modification times.
    for table, rows in rows_by_table.items():
        land_file(data_dir, table, rows[1::2] + rows[len(rows) // 4 :], days_old=30)
    expected = brute_force.expected_rows(job, awkward_dir)
    assert_same_rows(
        collect_rows(JOBS[job](spark, str(data_dir), warehouse_dir)), expected
    )

    (area,) = os.listdir(warehouse_dir)
    batches = sorted(
        Warehouse(spark, warehouse_dir).read(batch_history_table(area)).collect()
    )
    total_count = sum(
        table.read(spark, str(data_dir)).count() for table in rows_by_table
    )
    initial_count = sum(
        len(rows[: len(rows) // 2 : 2]) for rows in rows_by_table.values()
    )
    assert [(row.batch_id, row.rows_read) for row in batches] == [
        (0, initial_count),
        (1, total_count - initial_count),
    ]
    for row in batches:
        assert row.rows_refused == sum(row[reason] for reason in REJECT_REASONS)
        assert (
            row.rows_loaded == row.rows_read - row.rows_refused > 0 < row.rows_written
        )


def test_archived_table_is_processed_exactly_once_across_micro_batches(
    spark, awkward_dir, tmp_path
):
    with stop_at_commit(3), pytest.raises(StreamingQueryException):
        health.stream_retry_sessions(spark, awkward_dir, str(tmp_path), batches=4)
    sessions_df = health.stream_retry_sessions(
        spark, awkward_dir, str(tmp_path), batches=4
    )
    assert_same_rows(
        collect_rows(sessions_df), sql_rows("stream_retry_sessions", awkward_dir)
    )
    marks = Warehouse(spark, str(tmp_path)).snapshot(health.SESSIONS.area).marks
    assert marks["last_batch"]["batch_id"] == 3


def test_small_directory_is_split_into_micro_batches_with_duplicate_counts(
    spark, awkward_tables, tmp_path
):
    responses = awkward_tables[inputs.INSTAGRAM_RESPONSES]
    warehouse = Warehouse(spark)
    for start in (0, 40, 80):
        land_file(
            tmp_path,
            inputs.INSTAGRAM_RESPONSES,
            responses[start : start + 60],
            100 - start,
        )
    health.hourly_health().catch_up(warehouse, str(tmp_path), batches=3)
    batches = sorted(
        warehouse.read(batch_history_table(health.HOURLY_HEALTH.area)).collect()
    )
    distinct_counts = [
        len({row["seq"] for row in responses[:stop]}) for stop in (0, 60, 100, 140)
    ]
    new_counts = [after - before for before, after in pairwise(distinct_counts)]
    assert [(row.rows_loaded, row.repeated) for row in batches] == [
        (n, 60 - n) for n in new_counts
    ]


def test_replaced_archive_and_lost_checkpoint_do_not_drop_or_duplicate_fetches(
    spark, awkward_tables, tmp_path
):
    responses = awkward_tables[inputs.INSTAGRAM_RESPONSES]
    root = tmp_path / "warehouse"
    for size in (40, 90):
        data_dir = write_tables(
            tmp_path / "data", {inputs.INSTAGRAM_RESPONSES: responses[:size]}
        )
        hourly_df = health.stream_fetch_health_hourly(
            spark, data_dir, str(root), batches=1
        )
        assert_same_rows(
            collect_rows(hourly_df), sql_rows("stream_fetch_health_hourly", data_dir)
        )
        shutil.rmtree(root / health.HOURLY_HEALTH.area / "_stream")


def test_batch_time_range_filter_is_pushed_down_to_table_scan(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    fetches_df = inputs.X_RESPONSES.read(session, awkward_dir)
    seen_table = Table("probe", "seen", "seq bigint, fetched_at timestamp")
    with Warehouse(session).transaction(seen_table.area) as transaction:
        transaction.replace(seen_table, fetches_df)
        plan = final_plan(read_batch_time_range(transaction, seen_table, fetches_df))
    assert (
        "GreaterThanOrEqual(fetched_at," in plan
        and "LessThanOrEqual(fetched_at," in plan
    )


@pytest.mark.parametrize(
    "transform", [lambda df: df, lambda df: df.groupBy("seq").count()]
)
def test_batches_are_written_with_adaptive_execution(spark, awkward_dir, transform):
    plans = []

    def capture_plan(_transaction, batch_df):
        plans.append(final_plan(batch_df.groupBy("seq").count()))

    job = StreamJob("probe", [inputs.X_RESPONSES], transform, capture_plan)
    job.catch_up(Warehouse(spark), awkward_dir, batches=1)
    assert len(plans) == 1 and "AdaptiveSparkPlan" in plans[0]


def test_running_stream_updates_table_as_files_arrive(spark, awkward_tables, tmp_path):
    responses = awkward_tables[inputs.INSTAGRAM_RESPONSES]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    land_file(tmp_path, inputs.INSTAGRAM_RESPONSES, [])
    query = health.hourly_health().follow(warehouse, str(tmp_path), "100 milliseconds")
    try:
        for size in (20, 60):
            land_file(tmp_path, inputs.INSTAGRAM_RESPONSES, responses[:size])
            query.processAllAvailable()
            hourly_rows = collect_rows(warehouse.read(health.HOURLY_HEALTH))
            fetch_ids = {row["seq"] for row in responses[:size]}
            assert sum(row["fetches"] for row in hourly_rows) == len(fetch_ids)
    finally:
        query.stop()
