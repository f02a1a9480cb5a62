"""Check that incremental runs on an existing warehouse match a single run over all data."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creatorloom.cli import main
from creatorloom.plans.operations import archive, feeds, keyword_lists, retention
from creatorloom.plans.platforms import instagram_load, youtube
from creatorloom.plans.platforms.loading import LoadOptions
from creatorloom.sources import buckets, inputs, tables
from creatorloom.sources.warehouse import Warehouse
from creatorloom.streaming import health, profiles
from tests.support import brute_force
from tests.support.faults import SimulatedCrash, stop_at_commit
from tests.support.tables import (
    to_arrow_table,
    assert_same_rows,
    read_rows,
    collect_rows,
    sum_operator_metric,
    sql_rows,
    write_tables,
)
from tests.support.work import work_done

YOUTUBE_SOURCES = (
    inputs.YOUTUBE_CHANNEL_RESPONSES,
    inputs.YOUTUBE_PLAYLIST_RESPONSES,
    inputs.YOUTUBE_STATS_RESPONSES,
)


def assert_tables_match_full_load(
    warehouse: Warehouse, area: str, data_dir: str
) -> None:
    for table in tables.CORE_TABLES:
        if table.area == area:
            assert_same_rows(
                collect_rows(warehouse.read(table)),
                sql_rows(table.written_by, data_dir),
            )


def test_incremental_youtube_load_after_full_load_changes_nothing(
    spark, large_sample_dir
):
    warehouse = Warehouse(spark)
    roster = inputs.ROSTER.read(spark, large_sample_dir)
    for since in (None, datetime(2025, 6, 20, tzinfo=UTC)):
        youtube.load(
            warehouse, large_sample_dir, roster, LoadOptions(fetched_since=since)
        )
    assert_tables_match_full_load(warehouse, "youtube", large_sample_dir)


@pytest.mark.parametrize("late", YOUTUBE_SOURCES, ids=lambda table: table.name)
def test_youtube_load_merges_late_arriving_source_with_earlier_runs(
    spark, awkward_tables, awkward_dir, tmp_path, late
):
    warehouse = Warehouse(spark)
    roster = inputs.ROSTER.read(spark, awkward_dir)
    youtube.load(
        warehouse, write_tables(tmp_path / "first", awkward_tables | {late: []}), roster
    )
    youtube.load(
        warehouse,
        write_tables(tmp_path / "second", {late: awkward_tables[late]}),
        roster,
    )
    assert_tables_match_full_load(warehouse, "youtube", awkward_dir)


def test_small_youtube_batch_finds_videos_across_many_row_groups(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_GROUP", 2)
    fetches = {table: read_rows(sample_dir, table) for table in YOUTUBE_SOURCES}
    warehouse = Warehouse(spark)
    roster = inputs.ROSTER.read(spark, sample_dir)
    for name, row_slice in (("most", slice(-2)), ("rest", slice(-2, None))):
        batch = {table: rows[row_slice] for table, rows in fetches.items()}
        report = youtube.load(warehouse, write_tables(tmp_path / name, batch), roster)
    assert 0 < report[tables.YOUTUBE_VIDEOS.name] < 100
    assert_tables_match_full_load(warehouse, "youtube", sample_dir)


@pytest.fixture(scope="module")
def backfilled_once(spark, awkward_dir) -> Warehouse:
    warehouse = Warehouse(spark)
    instagram_load.backfill(
        warehouse, awkward_dir, inputs.ROSTER.read(spark, awkward_dir)
    )
    return warehouse


@pytest.mark.parametrize(
    "missing", ["from mid-week on", "late rows of all weeks", "the link"]
)
def test_backfill_rerun_loads_late_arriving_data_for_committed_weeks(
    spark, awkward_tables, awkward_dir, tmp_path, backfilled_once, missing
):
    responses = sorted(
        awkward_tables[inputs.INSTAGRAM_RESPONSES], key=lambda r: r["fetched_at"]
    )
    partial_inputs = {
        "from mid-week on": {
            inputs.INSTAGRAM_RESPONSES: responses[: len(responses) // 2]
        },
        "late rows of all weeks": {inputs.INSTAGRAM_RESPONSES: responses[1::3]},
        "the link": {inputs.INSTAGRAM_ACCOUNT_RESPONSES: []},
    }[missing]
    warehouse = Warehouse(spark)
    for data_dir in (
        write_tables(tmp_path, awkward_tables | partial_inputs),
        awkward_dir,
    ):
        instagram_load.backfill(
            warehouse, data_dir, inputs.ROSTER.read(spark, awkward_dir)
        )
    for table in (
        instagram_load.BACKFILL_LOG,
        tables.INSTAGRAM_USERS,
        tables.INSTAGRAM_POSTS,
    ):
        assert_same_rows(
            collect_rows(warehouse.read(table)),
            collect_rows(backfilled_once.read(table)),
        )


def test_unchanged_posts_are_not_shuffled_for_change_feed_or_backfill_log(spark):
    warehouse = Warehouse(spark)
    table = tables.INSTAGRAM_POSTS
    existing = spark.range(50_000).selectExpr("string(id) AS post_id", "'u' AS user_id")
    updates = existing.filter("post_id IN ('1', '2')").selectExpr(
        "*",
        "7 AS like_count",
        "current_timestamp() AS fetched_at",
        "1 AS seq",
        "1 AS pos",
    )
    with warehouse.transaction(table.area) as previous:
        previous.create_if_absent(table, lambda: existing)
    with warehouse.transaction(table.area) as current:
        current.upsert(table, updates)
    lookup_keys = spark.range(1, 3).selectExpr("false AS is_user", "string(id) AS id")
    for result in (
        feeds.diff_post_snapshots(previous, current, existing),
        instagram_load.find_existing_keys(current, lookup_keys, "2025-06-02"),
    ):
        assert sum_operator_metric(result, "Exchange", "shuffleRecordsWritten") < 20
        assert result.count() == 2


def test_stream_upserts_pending_users_once_business_account_is_linked(
    spark, awkward_tables, awkward_dir, tmp_path
):
    accounts = inputs.INSTAGRAM_ACCOUNT_RESPONSES
    root = str(tmp_path / "warehouse")
    data_dir = write_tables(tmp_path / "data", awkward_tables | {accounts: []})
    users = profiles.stream_instagram_upsert(spark, data_dir, root)
    assert_same_rows(collect_rows(users), read_rows(data_dir, inputs.STORED_USERS))
    pq.write_table(
        to_arrow_table(accounts, awkward_tables[accounts]), accounts.path(data_dir)
    )
    users = profiles.stream_instagram_upsert(spark, data_dir, root)
    assert_same_rows(collect_rows(users), sql_rows("instagram_load_users", awkward_dir))
    assert Warehouse(spark, root).read(profiles.PENDING_USERS).isEmpty()


@pytest.mark.parametrize("layout", ["day=2025-03-0{}", "2025/03/0{}"])
def test_date_partitioned_input_is_streamed_in_bounded_batches(
    spark, awkward_tables, awkward_dir, tmp_path, layout
):
    table = inputs.INSTAGRAM_RESPONSES
    root = str(tmp_path / "warehouse")
    for day in range(4):
        day_dir = Path(table.path(str(tmp_path)), layout.format(day + 1))
        day_dir.mkdir(parents=True)
        pq.write_table(
            to_arrow_table(table, awkward_tables[table][day::4]),
            day_dir / "part.parquet",
        )
    assert table.read(spark, str(tmp_path)).count() == len(awkward_tables[table])
    command = ["stream", "health", "--data", str(tmp_path), "--warehouse", root]
    main([*command, "--batch-bytes", "1000"], spark)
    snapshot = Warehouse(spark, root).snapshot(health.HOURLY_HEALTH.area)
    assert snapshot.marks["last_batch"]["batch_id"] == 3
    expected = sql_rows("stream_fetch_health_hourly", awkward_dir)
    assert_same_rows(collect_rows(snapshot.read(health.HOURLY_HEALTH)), expected)


def test_rows_scanned_for_in_order_batch_do_not_grow_with_history(spark):
    def make_observations(start: int, count: int):
        return spark.range(start, start + count).selectExpr(
            "id AS seq",
            "string(id % 5) AS user_id",
            "timestamp_seconds(id) AS fetched_at",
            "id + 1 AS followers",
        )

    rows_scanned = []
    for num_rows in (100, 20_000):
        with Warehouse(spark).transaction(profiles.ALERTS.area) as transaction:
            profiles.follower_alerts().apply(
                transaction, make_observations(0, num_rows)
            )
        adjacent = profiles.read_adjacent_observations(
            transaction, make_observations(num_rows, 5)
        )
        rows_scanned.append(
            sum_operator_metric(adjacent, "Scan parquet", "numOutputRows")
        )
    assert rows_scanned == [5, 5]


def test_follower_alerts_do_not_shuffle_accounts_outside_batch(spread_spark):
    def make_observations(start: int, count: int, followers: int):
        return spread_spark.range(start, start + count).selectExpr(
            "id AS seq",
            "string(id % 20000) AS user_id",
            "timestamp_seconds(id) AS fetched_at",
            f"{followers}L AS followers",
        )

    warehouse = Warehouse(spread_spark)
    job = profiles.follower_alerts()
    with warehouse.transaction(job.area) as transaction:
        job.apply(transaction, make_observations(0, 20_000, followers=100))
    with work_done(spread_spark) as metrics, warehouse.transaction(
        job.area
    ) as transaction:
        job.apply(transaction, make_observations(20_000, 5, followers=200))
    assert metrics.rows_shuffled < 500
    alerts = warehouse.read(profiles.ALERTS).select("user_id", "previous_followers")
    assert dict(alerts.collect()) == dict.fromkeys("01234", 100)


def test_archive_matches_full_run_after_partial_interrupted_and_overlapping_runs(
    spark, awkward_tables, awkward_dir, tmp_path
):
    def run_archive(name: str, row_slice: slice):
        batch = {table: rows[row_slice] for table, rows in awkward_tables.items()}
        data_dir = write_tables(tmp_path / name, batch)
        return archive.archive_landed_fetches(
            spark, data_dir, str(tmp_path / "archive")
        )

    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        run_archive("odd", slice(1, None, 2))
    run_archive("overlap", slice(5))
    manifest = run_archive("even", slice(0, None, 2))
    assert_same_rows(
        collect_rows(manifest), brute_force.archive_landed_fetches(awkward_dir)
    )
    archived = spark.read.parquet(str(tmp_path / "archive" / "fetches"))
    for table in inputs.LANDED_TABLES:
        expected = brute_force.fetches(awkward_dir, table, answered_only=False)
        actual = archived.filter(F.col("source") == table.name).select(*expected[0])
        assert_same_rows(collect_rows(actual), expected)


@pytest.mark.parametrize("filed_count", [0, 1_900])
def test_archive_shuffles_only_unarchived_payloads_once(spread_spark, filed_count):
    body = F.expr(
        "concat_ws('', transform(sequence(1, 16), n -> sha2(concat(seq, ':', n), 512)))"
    )
    columns = "'x' AS source", "DATE '2025-06-01' AS fetch_day", "id % 2000 AS seq"
    fetches = spread_spark.range(2_010).selectExpr(*columns).withColumn("body", body)
    with work_done(spread_spark) as metrics:
        missing = archive.find_unarchived_fetches(
            fetches, fetches.filter(f"seq < {filed_count}")
        ).collect()
    assert sorted(row.seq for row in missing) == list(range(filed_count, 2_000))
    assert (
        metrics.bytes_shuffled < 1.2 * sum(len(row.body) for row in missing) + 100_000
    )


def test_archive_raises_when_fetch_differs_from_archived_copy(spark, tmp_path):
    def run_archive(body: str):
        fetch = {"seq": 1, "fetched_at": datetime(2025, 6, 1), "body": body}
        data_dir = write_tables(tmp_path / body, {inputs.X_RESPONSES: [fetch]})
        archive.archive_landed_fetches(spark, data_dir, str(tmp_path / "archive"))

    run_archive("first")
    with pytest.raises(archive.ArchiveMismatch, match="x_responses"):
        run_archive("altered")


def test_retention_moves_rows_unchanged_and_is_idempotent(spark, sample_dir, tmp_path):
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        retention.retire_stored_rows(spark, sample_dir, str(tmp_path))
    for _ in range(2):
        report = retention.retire_stored_rows(spark, sample_dir, str(tmp_path))
        assert_same_rows(
            collect_rows(report), sql_rows("retire_stored_rows", sample_dir)
        )
    snapshot = Warehouse(spark, str(tmp_path)).snapshot(retention.AREA)
    retired = snapshot.read(retention.RETIRED_POSTS)
    assert {row.reason for row in retired.collect()} == {
        "no_user",
        "user_left_roster",
        "too_old",
    }
    posts = snapshot.read(tables.INSTAGRAM_POSTS).union(retired.drop("reason"))
    assert_same_rows(collect_rows(posts), read_rows(sample_dir, inputs.STORED_POSTS))

    far_future = datetime.now(UTC) + timedelta(days=9_999)
    report = retention.retire_stored_rows(
        spark, sample_dir, str(tmp_path), as_of=far_future
    )
    assert report.filter("oldest_kept_at IS NOT NULL").isEmpty()


@pytest.mark.parametrize("job", ["search_request_frontier", "keyword_list_discovery"])
def test_initial_requests_are_generated_from_seeds_without_input_data(
    spark, tmp_path, job
):
    output = str(tmp_path / "out")
    seeds = "--keyword chef --keyword dj --place Accra".split()
    main(["run", job, "--data", str(tmp_path), "--output", output, *seeds], spark)
    requests = (
        spark.read.parquet(output).select("keyword", "place", "pending").collect()
    )
    assert (
        sorted(requests) == [("chef", "Accra", True)] * 4 + [("dj", "Accra", True)] * 4
    )


def test_keyword_and_place_lists_control_discovery_order_and_scope(
    spark, sample_dir, tmp_path
):
    hit = brute_force.sightings(sample_dir)[0]
    options = {
        "keywords": ["new", hit["keyword"], "new"],
        "places": ["Nowhere", hit["place"]],
    }
    result = keyword_lists.keyword_list_discovery(
        spark, sample_dir, str(tmp_path), **options
    )
    expected = brute_force.keyword_list_discovery(sample_dir, **options)
    assert_same_rows(collect_rows(result), expected)
    snapshot = Warehouse(spark, str(tmp_path)).snapshot(keyword_lists.AREA)
    for table, metric in (
        (keyword_lists.PENDING_REQUESTS, "pending"),
        (keyword_lists.FOUND_HANDLES, "new_creators"),
    ):
        assert snapshot.read(table).count() == sum(row[metric] for row in expected) > 0
