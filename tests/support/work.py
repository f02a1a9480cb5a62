"""Collect Spark's job, input and shuffle metrics for a block of code."""

import uuid
from collections.abc import Iterator, Set
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Track the Spark jobs run in the block. The metrics are populated when it exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = WorkMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    metrics.jobs = len(jobs)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # In a long session the status store soon evicts skipped stages, which did no work.
            if "No stage with id" in str(error):
                continue
            raise
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()


def shuffle_files(spark: SparkSession) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file
        for root in local_dirs
        for file in Path(root.getPath()).glob("*/shuffle_*.data")
    }


def shuffle_bytes_on_disk(spark: SparkSession, exclude: Set[Path] = frozenset()) -> int:
    """Return the total size of a local session's shuffle files, skipping any deleted mid-scan."""
    total = 0
    for file in shuffle_files(spark) - exclude:
        with suppress(FileNotFoundError):
            total += file.stat().st_size
    return total
