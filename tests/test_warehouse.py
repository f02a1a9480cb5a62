"""Test warehouse upserts, commits and failure recovery."""

import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from creatorloom.files import HadoopPath
from creatorloom.operators.staging import staged, staging_scope
from creatorloom.session import JobPool, checkpoint_root
from creatorloom.sources import warehouse as warehouse_module
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Warehouse

NOTES = Table("area", "notes", "id int, note string", key=("id",))
TAGS = Table("area", "tags", "id int, note string", key=("id",))
VERSIONED = Table(
    "area", "versioned", NOTES.schema, key=("id",), versioned_by=("fetched_at", "seq")
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def make_notes_df(warehouse, notes_by_id: dict):
    return warehouse.spark.createDataFrame(
        list(notes_by_id.items()), NOTES.schema
    ).coalesce(1)


def upsert(warehouse, notes_by_id: dict):
    with warehouse.transaction("area") as transaction:
        transaction.upsert(
            NOTES,
            make_notes_df(warehouse, notes_by_id),
            delete_when=F.col("note") == "gone",
        )


def content(source, table=NOTES) -> dict:
    rows = source.read(table).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(NOTES).dtypes == [("id", "int"), ("note", "string")]
    assert content(warehouse) == {}


def test_upsert_replaces_matched_rows_and_preserves_unmatched_rows(warehouse):
    upsert(warehouse, {1: "a", 2: "b", 3: "c", 9: "gone"})
    upsert(warehouse, {2: None, 3: "gone", 4: "d"})
    assert content(warehouse) == {1: "a", 2: None, 4: "d"}
    assert content(warehouse.snapshot("area", commit=1)) == {1: "a", 2: "b", 3: "c"}


def test_versioned_upsert_ignores_stale_records(warehouse):
    schema = f"{VERSIONED.schema}, fetched_at timestamp, seq bigint"
    may = datetime(2025, 5, 1)
    june = datetime(2025, 6, 1)
    with warehouse.transaction("area") as transaction:
        transaction.create_if_absent(
            VERSIONED, lambda: make_notes_df(warehouse, {1: "seed", 2: "seed"})
        )
    for batch in ([(1, "new", june, 1)], [(1, "late", may, 9), (2, "late", may, 8)]):
        with warehouse.transaction("area") as transaction:
            transaction.upsert(
                VERSIONED, warehouse.spark.createDataFrame(batch, schema)
            )
    assert content(warehouse, VERSIONED) == {1: "new", 2: "late"}


def test_empty_upsert_does_not_create_commit(warehouse):
    upsert(warehouse, {1: "a"})
    upsert(warehouse, {})
    assert warehouse.snapshot("area").number == 1


def test_failed_write_rolls_back_entire_transaction(warehouse):
    upsert(warehouse, {1: "a"})
    failing_df = make_notes_df(warehouse, {1: "x"}).withColumn(
        "note", F.raise_error("disk on fire")
    )
    with pytest.raises(Exception, match="disk on fire"):
        with warehouse.transaction("area") as transaction:
            transaction.upsert(NOTES, make_notes_df(warehouse, {1: "b"}))
            assert content(transaction) == {1: "b"}
            assert content(warehouse) == {1: "a"}
            transaction.upsert(TAGS, failing_df)
    assert content(warehouse) == {1: "a"}
    assert not warehouse.snapshot("area").exists(TAGS)


def test_task_retry_does_not_duplicate_or_double_count_rows(warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    notes_df = warehouse.spark.range(0, 50_000, 1, 2).selectExpr(
        "int(id) AS id", "'a' AS note"
    )
    with warehouse.transaction("area") as transaction:
        transaction.upsert(
            NOTES, notes_df.mapInArrow(fail_on_first_attempt, NOTES.schema)
        )
    assert (
        transaction.rows_written[NOTES.name] == warehouse.read(NOTES).count() == 50_000
    )


def test_concurrent_write_conflict_fails_second_commit(warehouse):
    with pytest.raises(FileExistsError):
        with warehouse.transaction("area") as slower_transaction:
            slower_transaction.replace(NOTES, make_notes_df(warehouse, {1: "slower"}))
            upsert(warehouse, {1: "faster"})
    assert content(warehouse) == {1: "faster"}


def test_auto_compaction_preserves_rows_across_upserts(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 2)
    rng, expected = random.Random(7), {}
    for step, size in enumerate([40, 4, 4, 4, 30, 4]):
        batch = {
            key: rng.choice([f"v{step}"] * 2 + ["gone"])
            for key in rng.sample(range(40), size)
        }
        upsert(warehouse, batch)
        expected = {
            key: note for key, note in (expected | batch).items() if note != "gone"
        }
        assert content(warehouse) == expected
        assert len(warehouse.snapshot("area").live_folders()) <= 2


def test_compaction_produces_single_plain_parquet_directory(warehouse):
    upsert(warehouse, {1: "a", 2: "b"})
    upsert(warehouse, {1: "gone", 2: "c"})
    with warehouse.transaction("area") as transaction:
        transaction.compact(NOTES)
    (folder,) = warehouse.snapshot("area").live_folders()
    assert warehouse.spark.read.parquet(folder).select("id", "note").collect() == [
        (2, "c")
    ]


def test_published_table_is_fully_overwritten_and_readable_by_name(warehouse):
    with pytest.raises(LookupError):
        warehouse.read_published("report")
    for notes_by_id in ({1: "a", 2: "b"}, {}, {3: "c"}):
        warehouse.publish(
            "report", make_notes_df(warehouse, notes_by_id), partition_by="id"
        )
        assert dict(warehouse.read_published("report").collect()) == notes_by_id


def test_default_warehouse_root_is_under_checkpoint_directory(spark):
    assert Warehouse(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_staging_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = staged(spark.range(3))
    with staging_scope(), JobPool(spark) as pool:
        scoped_df = pool.submit(staged, spark.range(5)).result()
        assert scoped_df.count() == 5
    assert not any(HadoopPath(spark, file).exists() for file in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


def test_checkpoint_directory_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
