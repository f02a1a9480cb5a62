"""Deduplicated archive of all landed fetches, partitioned by source and day.

``<archive>/fetches`` is a plain append-only Parquet table. The table itself tracks what has been
archived, so an interrupted or repeated run appends only the fetches that are still missing.
"""

import logging
import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorloom.files import HadoopPath
from creatorloom.functions import times
from creatorloom.operators.bloom import apply_bloom_filter
from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import staged_with, staging_scope
from creatorloom.sources.inputs import IS_HTTP_OK, LANDED_TABLES
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MANIFEST = Table(
    "manifest",
    "days",
    "source string, fetch_day date, fetches bigint, answered bigint, min_seq bigint, "
    "max_seq bigint, null_payloads bigint, payload_bytes bigint, payload_checksum bigint",
    key=("source", "fetch_day"),
)

# Fetches are shuffled in seq ranges of this size, to split a skewed day without many small files.
_FETCHES_PER_RUN = 10_000


class ArchiveMismatch(Exception):
    """A landed fetch is missing from the archive or differs from the archived row with its seq."""


def read_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all landed tables, adding ``source`` and ``fetch_day``. Missing columns are null."""
    return union_all(
        table.read_optional(spark, data_dir).withColumn("source", F.lit(table.name))
        for table in LANDED_TABLES
    ).withColumn("fetch_day", times.utc_day("fetched_at"))


def build_manifest(fetches: DataFrame) -> DataFrame:
    """Compute counts and control totals per source and day."""
    payload = F.coalesce("html", "body").cast("binary")
    return fetches.groupBy(*MANIFEST.key).agg(
        F.count("*").alias("fetches"),
        F.expr(f"count_if({IS_HTTP_OK}) AS answered"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.count_if(payload.isNull()).alias("null_payloads"),
        F.sum(F.zeroifnull(F.length(payload))).alias("payload_bytes"),
        F.sum(F.zeroifnull(F.crc32(payload))).alias("payload_checksum"),
    )


def find_unarchived_fetches(landed: DataFrame, archived: DataFrame) -> DataFrame:
    """Return one row per unarchived fetch, partitioned by source, day and seq range.

    Missing fetches are found with an anti join on the keys alone. Only their payloads, plus a few
    Bloom filter false positives, are shuffled, and only once: the missing keys are unioned in as
    marker rows, and only the row directly after each marker is kept.
    """
    key = [*MANIFEST.key, "seq"]
    missing_keys = landed.select(key).join(archived, key, "left_anti")
    staged_keys, metrics = staged_with(missing_keys, count=F.count("*"))
    key_hash = F.xxhash64(*key).alias("whole_key")
    candidates = apply_bloom_filter(
        landed, key_hash, staged_keys.select(key_hash), metrics["count"]
    )
    markers_first = Window.partitionBy(*key, "run").orderBy(F.desc("is_key"))
    return (
        union_all([candidates, staged_keys.withColumn("is_key", F.lit(True))])
        .withColumn("run", F.expr(f"seq div {_FETCHES_PER_RUN}"))
        .repartition(*MANIFEST.key, "run")
        .withColumn("follows_key", F.lag("is_key").over(markers_first))
        .filter("follows_key AND is_key IS NULL")
        .select(landed.columns)
    )


@staging_scope()
def file_fetches(archive: Warehouse, landed: DataFrame) -> None:
    """Append unarchived fetches, verify all landed rows, and upsert the manifest for their days.

    Only the archive partitions for those days are read. The days are checkpointed before the
    append, so the next run updates their manifest rows even if this run is interrupted.
    """
    path = f"{archive.root}/fetches"
    key = [*MANIFEST.key, "seq"]
    days = {
        day.isoformat() for (day,) in landed.select("fetch_day").distinct().collect()
    }
    with archive.transaction(MANIFEST.area) as transaction:
        days.update(transaction.marks.get("open_days", ()))
        transaction.marks["open_days"] = sorted(days)

    def read_archived() -> DataFrame:
        if not HadoopPath(archive.spark, path).exists():
            return landed.limit(0)
        stored = archive.spark.read.schema(landed.schema).parquet(path)
        return stored.filter(
            F.col("fetch_day").isin([date.fromisoformat(day) for day in days])
        )

    missing = find_unarchived_fetches(landed, read_archived())
    # A unique attempt ID stops this write from committing the partial output of a killed job.
    writer = missing.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )
    writer.parquet(path, mode="append", partitionBy=list(MANIFEST.key))

    digest = F.xxhash64(*landed.columns).alias("digest")
    expected, actual = (df.select(*key, digest) for df in (landed, read_archived()))
    if mismatch := expected.join(actual, [*key, "digest"], "left_anti").first():
        raise ArchiveMismatch(
            f"Fetch {mismatch.seq} of {mismatch.source} is not archived as it landed"
        )
    with archive.transaction(MANIFEST.area) as transaction:
        transaction.upsert(MANIFEST, build_manifest(read_archived()))
        transaction.marks["open_days"] = []
    log.info("Archived and verified the fetches of %d days", len(days))


def archive_landed_fetches(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive every landed page and response exactly once, and return the manifest."""
    archive = Warehouse(spark, archive_dir)
    file_fetches(archive, read_all_deliveries(spark, data_dir))
    return archive.read(MANIFEST)
