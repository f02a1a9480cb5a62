"""Bucketed tables match unbucketed ones, and their cost scales with the batch or lookup size."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from creatorloom.sources import buckets
from creatorloom.sources import warehouse as warehouse_module
from creatorloom.sources.buckets import Keys
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Warehouse
from tests.support.tables import sum_operator_metric
from tests.support.work import work_done

NOTES = Table(
    "area",
    "notes",
    "id bigint, note string",
    key=("id",),
    bucket_by=("id",),
    versioned_by=("fetched_at", "seq"),
)


def upsert(
    warehouse: Warehouse, ids: range, note: str, second: int, table: Table = NOTES
) -> None:
    batch_df = warehouse.spark.range(ids.start, ids.stop, ids.step, 2).selectExpr(
        "id",
        f"'{note}' AS note",
        f"timestamp_seconds({second}) AS fetched_at",
        "id AS seq",
    )
    with warehouse.transaction(table.area) as transaction:
        transaction.upsert(table, batch_df)


def keys(warehouse: Warehouse, *ids: int) -> Keys:
    return Keys(
        warehouse.spark.range(1).select(F.explode(F.lit(list(ids)).cast("array<long>")))
    )


def bucket_counts(warehouse: Warehouse) -> list[int]:
    return [part.buckets for part in warehouse.snapshot(NOTES.area)._parts_of(NOTES)]


@pytest.mark.parametrize("shuffle_partitions", [5, 19])
def test_upsert_and_read_do_not_shuffle_base_when_broadcast_is_disabled(
    spark, shuffle_partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    warehouse = Warehouse(session)
    upsert(warehouse, range(100_000), "base", second=5)
    with work_done(session) as metrics:
        upsert(warehouse, range(0, 100_000, 100), "new", second=9)
        upsert(warehouse, range(99_500, 100_500), "late", second=1)
    assert metrics.rows_shuffled < 10_000
    assert (
        sum_operator_metric(warehouse.read(NOTES), "Exchange", "shuffleRecordsWritten")
        <= 2 * 1_500
    )
    note_counts = dict(warehouse.read(NOTES).groupBy("note").count().collect())
    assert note_counts == {"base": 99_000, "new": 1_000, "late": 500}


def test_lookup_prunes_buckets_by_key(spread_spark, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    warehouse = Warehouse(spread_spark)
    upsert(warehouse, range(3_000), "base", second=1)
    upsert(warehouse, range(0, 3_000, 10), "new", second=2)
    assert bucket_counts(warehouse) == [32, 8]
    snapshot = warehouse.snapshot(NOTES.area)
    result_df = snapshot.lookup(NOTES, keys(warehouse, 20, 20, 21, -1))
    assert sum_operator_metric(result_df, "Scan parquet spark_catalog", "numFiles") == 3
    # Expect one scan of 3 of the 32 base buckets and two scans of 3 of the 8 change buckets.
    assert sum_operator_metric(result_df, "Scan parquet", "numOutputRows") < 1.2 * (
        281 + 2 * 113
    )
    assert dict(result_df.collect()) == {20: "new", 21: "base"}
    assert snapshot.lookup(NOTES, keys(warehouse)).collect() == []
    with pytest.raises(TypeError, match="hash"):
        snapshot.lookup(NOTES, Keys(spread_spark.range(3).selectExpr("int(id)")))


def test_bucket_count_grows_with_table_and_compaction_preserves_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 10)
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 2)
    warehouse = Warehouse(spark)
    rng = random.Random(3)
    expected = {}
    for second, batch_size in zip([3, 6, 1, 5, 2], [40, 200, 30, 20, 20]):
        start = rng.randrange(60)
        upsert(warehouse, range(start, start + batch_size), f"at{second}", second)
        for key in range(start, start + batch_size):
            expected[key] = max(expected.get(key, ""), f"at{second}")
    assert bucket_counts(warehouse)[0] == 32 and len(bucket_counts(warehouse)) <= 2
    assert sorted(warehouse.read(NOTES).collect()) == sorted(expected.items())
    result_df = warehouse.snapshot(NOTES.area).lookup(
        NOTES, keys(warehouse, *range(0, 300, 29))
    )
    assert dict(result_df.collect()) == {
        key: note for key, note in expected.items() if key % 29 == 0
    }


def test_unbucketed_table_is_bucketed_on_next_upsert(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the owner's tables"))
    upsert(warehouse, range(50), "plain", second=2, table=replace(NOTES, bucket_by=()))
    assert warehouse.snapshot(NOTES.area).lookup(NOTES, keys(warehouse, 7)).count() == 1
    upsert(warehouse, range(49, 51), "late", second=1)
    assert bucket_counts(warehouse) == [8]
    assert dict(warehouse.read(NOTES).groupBy("note").count().collect()) == {
        "plain": 50,
        "late": 1,
    }
    assert spark.catalog.listTables("default", "creatorloom*") == []


def test_skewed_bucket_key_is_written_by_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    table = Table(
        "area", "uses", "tag string, id bigint", key=("tag", "id"), bucket_by=("tag",)
    )
    skewed_df = session.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 'hot', hex(id)) AS tag", "id"
    )
    with Warehouse(session).transaction(table.area) as transaction:
        transaction.upsert(table, skewed_df)
    hot_key_df = transaction.lookup(table, Keys(session.sql("SELECT 'hot'")))
    assert sum_operator_metric(hot_key_df, "Scan parquet spark_catalog", "numFiles") > 2
    assert hot_key_df.count() == 20_000


def compact(warehouse: Warehouse) -> None:
    with warehouse.transaction(NOTES.area) as transaction:
        transaction.compact(NOTES)


@pytest.mark.parametrize("rows_per_bucket, count", [(10_000, 8), (2_000, 32)])
def test_compaction_shuffles_only_changes_even_when_splitting_buckets(
    spark, monkeypatch, rows_per_bucket, count
):
    warehouse = Warehouse(spark)
    upsert(warehouse, range(50_000), "base", second=5)
    upsert(warehouse, range(0, 50_000, 100), "new", second=9)
    upsert(warehouse, range(49_500, 50_500), "late", second=1)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", rows_per_bucket)
    with work_done(spark) as metrics:
        compact(warehouse)
    assert bucket_counts(warehouse) == [count] and metrics.rows_shuffled <= 2 * 1_000
    note_counts = dict(warehouse.read(NOTES).groupBy("note").count().collect())
    assert note_counts == {"base": 49_500, "new": 500, "late": 500}
    upsert(warehouse, range(100, 102), "between", second=7)
    result_df = warehouse.snapshot(NOTES.area).lookup(
        NOTES, keys(warehouse, 99, 100, 101, 50_001)
    )
    assert dict(result_df.collect()) == {
        99: "base",
        100: "new",
        101: "between",
        50_001: "late",
    }


def test_repeated_compaction_leaves_at_most_two_files_per_bucket(spark):
    warehouse = Warehouse(spark)
    upsert(warehouse, range(400), "base", second=1)
    for start in (400, 500, 600):
        upsert(warehouse, range(start, start + 100), "new", second=2)
        compact(warehouse)
    files_per_bucket = Counter(
        file.rpartition("_")[2][:5] for file in warehouse.read(NOTES).inputFiles()
    )
    assert len(files_per_bucket) == 8 and max(files_per_bucket.values()) <= 2
    assert warehouse.read(NOTES).count() == 700


def test_count_excludes_deleted_rows_and_runs_no_job_after_compaction(spark):
    warehouse = Warehouse(spark)
    upsert(warehouse, range(100), "base", second=1)
    with warehouse.transaction(NOTES.area) as transaction:
        changes_df = spark.range(90, 105).selectExpr(
            "id", "now() AS fetched_at", "id AS seq"
        )
        transaction.upsert(NOTES, changes_df, delete_when=F.col("id") < 97)
    assert warehouse.snapshot(NOTES.area).count(NOTES) == 98
    compact(warehouse)
    with work_done(spark) as metrics:
        assert warehouse.snapshot(NOTES.area).count(NOTES) == 98
    assert metrics.jobs == 0 and warehouse.read(NOTES).count() == 98


def test_lookup_of_recent_ids_skips_older_parquet_pages_in_every_bucket(spark):
    table = Table("area", "posts", "id string", key=("id",), bucket_by=("id",))
    ids_df = spark.range(1_000_000, 1_800_000)
    with Warehouse(spark).transaction(table.area) as transaction:
        transaction.upsert(table, ids_df.selectExpr("string(id)"))
    recent_keys = Keys(ids_df.filter("id >= 1795000").selectExpr("string(id)"))
    result_df = transaction.lookup(table, recent_keys)
    assert sum_operator_metric(result_df, "Scan parquet spark_catalog", "numFiles") == 8
    assert (
        sum_operator_metric(result_df, "Scan parquet spark_catalog", "numOutputRows")
        < 800_000 / 4
    )
    assert len(result_df.collect()) == 5_000


@pytest.mark.parametrize("groups", [0, 100], ids=["by range", "by value"])
def test_lookup_matches_keys_with_arbitrary_bytes_and_ignores_nulls(
    spark, monkeypatch, groups
):
    monkeypatch.setattr(warehouse_module, "filtered_groups", lambda *_: groups)
    table = Table("area", "posts", "id string", key=("id",), bucket_by=("id",))
    # Synthetic hex-encoded keys: empty, a quote, two non-ASCII letters, an emoji and invalid UTF-8.
    hex_keys = ["", "27", "C3A9", "EFBD9A", "F09F9880", "FF"]

    def make_ids_df(values: list):
        return (
            spark.range(1)
            .select(F.explode(F.lit(values)))
            .selectExpr("string(unhex(col)) id")
        )

    with Warehouse(spark).transaction(table.area) as transaction:
        transaction.upsert(table, make_ids_df(hex_keys))
    for lookup_keys in (hex_keys, hex_keys[:2], [*hex_keys[3:5], None], [None]):
        result_df = transaction.lookup(
            table, Keys(make_ids_df(lookup_keys))
        ).selectExpr("hex(id)")
        assert {row[0] for row in result_df.collect()} == set(lookup_keys) - {None}


@pytest.mark.parametrize(
    "kind, id_of", [("string", "md5(string(id))"), ("bigint", "xxhash64(id)")]
)
def test_lookup_of_random_ids_reads_one_row_group_per_key(
    spark, monkeypatch, kind, id_of
):
    monkeypatch.setattr(buckets, "ROWS_PER_GROUP", 200)
    table = Table(
        "area", "videos", f"id {kind}, views bigint", key=("id",), bucket_by=("id",)
    )

    def make_videos_df(*range_args: int, views: str = "id"):
        return spark.range(*range_args).selectExpr(
            f"{views} AS views", f"{id_of} AS id"
        )

    with Warehouse(spark).transaction(table.area) as transaction:
        transaction.upsert(table, make_videos_df(200_000))
        transaction.upsert(
            table, make_videos_df(0, 10_000, 5_000, views="-id"), F.col("views") == 0
        )
    result_df = transaction.lookup(
        table, Keys(make_videos_df(0, 2_000_000, 5_000).select("id"))
    )
    assert sum_operator_metric(result_df, "Scan parquet spark_catalog", "numFiles") == 8
    assert (
        sum_operator_metric(result_df, "Scan parquet spark_catalog", "numOutputRows")
        <= (40 + 3) * 200
    )
    assert sorted(row.views for row in result_df.collect()) == [
        -5_000,
        *range(10_000, 200_000, 5_000),
    ]


@pytest.mark.parametrize(
    "bound, is_named", [("", True), ("KEYS", False), ("BYTES", False)]
)
def test_keys_over_pushdown_limit_are_not_collected_but_still_match(
    spark, monkeypatch, bound, is_named
):
    monkeypatch.setattr(buckets, "ROWS_PER_GROUP", 100)
    if bound:
        monkeypatch.setattr(buckets, f"MAX_NAMED_{bound}", 3)
    warehouse = Warehouse(spark)
    upsert(warehouse, range(-2_000, 2_000), "base", second=1)
    snapshot = warehouse.snapshot(NOTES.area)
    result_df = snapshot.lookup(
        NOTES, keys(warehouse, -(2**63), -2_000, 7, 1_999, None)
    )
    assert (
        sum_operator_metric(result_df, "Scan parquet spark_catalog", "numOutputRows")
        <= 300
    ) == is_named
    assert sorted(row.id for row in result_df.collect()) == [-2_000, 7, 1_999]
    assert snapshot.lookup(NOTES, keys(warehouse, None)).collect() == []


@pytest.mark.parametrize(
    "order", [{"sort_by": "day"}, {"bucket_by": ("day",)}], ids=str
)
def test_read_avoids_full_shuffle_when_base_is_not_bucketed_by_key(spread_spark, order):
    table = Table(
        "area", "days", "day bigint, pos int, note string", key=("day", "pos"), **order
    )

    def make_batch_df(note: str, *range_args: int):
        columns = "id DIV 10 AS day", "id % 10 AS pos", f"'{note}' AS note"
        return spread_spark.range(*range_args).selectExpr(*columns)

    with Warehouse(spread_spark).transaction(table.area) as transaction:
        transaction.upsert(table, make_batch_df("base", 100_000))
        transaction.upsert(table, make_batch_df("new", 0, 110_000, 100))
        transaction.upsert(
            table, make_batch_df("gone", 0, 200), delete_when=F.lit(True)
        )
    current_df = transaction.read(table)
    assert sum_operator_metric(current_df, "Exchange", "shuffleRecordsWritten") < 5_000
    assert dict(current_df.groupBy("note").count().collect()) == {
        "base": 98_802,
        "new": 1_098,
    }


def test_small_late_upsert_compares_versions_only_in_matching_row_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_GROUP", 100)
    warehouse = Warehouse(spark)
    upsert(warehouse, range(100_000), "base", second=5)
    upsert(warehouse, range(100_000, 120_000), "new", second=6)
    with work_done(spark) as metrics:
        upsert(warehouse, range(0, 150_000, 5_000), "late", second=1)
    assert metrics.rows_read < 30 * 100
    note_counts = dict(warehouse.read(NOTES).groupBy("note").count().collect())
    assert note_counts == {"base": 100_000, "new": 20_000, "late": 6}
