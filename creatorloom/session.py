"""SparkSession setup for the CLI, and helpers that work with any session."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect results. Microsecond timestamps enable data skipping on time
# filters. Loops and streaming queries rerun the same plans, so the codegen cache is enlarged and
# shared with the sessions that streaming queries clone.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings for local mode. On a local filesystem, the default streaming checkpoint file manager
# spawns several processes for every file it writes.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("creatorloom").config(
        map=RECOMMENDED_SETTINGS
    )
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=settings or {}).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate data: ``spark.checkpoint.dir``.

    Only a local session may leave that unset and gets a temporary folder instead, because
    executors on other machines could not read one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="creatorloom-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


class JobPool(ThreadPoolExecutor):
    """Runs independent Spark actions concurrently in the caller's job group and context."""

    def __init__(self, spark: SparkSession):
        super().__init__(thread_name_prefix="creatorloom")
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        thread_target = inheritable_thread_target(self._spark)(action)
        return super().submit(copy_context().run, thread_target, *args, **kwargs)
