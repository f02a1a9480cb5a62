"""Helpers to materialize DataFrames on shared storage, where they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from creatorloom.files import HadoopPath
from creatorloom.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# All threads of a session share one stack, so the last block to exit restores the original value.
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_lock = Lock()

_staged_in_scope: ContextVar[list[HadoopPath] | None] = ContextVar(
    "staged_in_scope", default=None
)


def staged(
    rows: DataFrame,
    partition_by: str | None = None,
    session: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a new scratch table under ``spark.checkpoint.dir``, and read that.

    This cuts the lineage like a checkpoint, but later steps read only the columns that they need,
    and Spark chooses joins by the table's measured size instead of an estimate. The table is
    removed at the end of the enclosing ``staging_scope``, or else of the application. It is read
    in ``session``, by default that of ``rows``.
    """
    return _write(rows, partition_by, session or rows.sparkSession, compression)[0]


def staged_with(
    rows: DataFrame, session: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and also return ``metrics``, observed during the write without an extra job."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return staged(observed_df, session=session), observation.get


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the block's staged tables on exit, so that they don't accumulate in long runs."""
    staged_paths: list[HadoopPath] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for table_path in staged_paths:
            table_path.remove()


@contextmanager
def scratch_table(spark: SparkSession) -> Iterator[str]:
    """Yield a new directory path to write to, with the same lifetime as a staged table."""
    scratch_dir = new_scratch_path(spark, "staged")
    yield scratch_dir
    table_path = HadoopPath(spark, scratch_dir)
    staged_paths = _staged_in_scope.get()
    if staged_paths is None:
        table_path.remove_at_exit()
    else:
        staged_paths.append(table_path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Otherwise the files remain until the driver's next garbage collection and accumulate in loops.
    """
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                _SHUFFLE_CLEANUP_CONF, _previous_cleanup_settings[spark].pop()
            )


class IterationStager:
    """Stages the successive states of a loop, and removes all but the last ``keep`` of them."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._tables: list[HadoopPath] = []

    def staged(self, rows: DataFrame) -> DataFrame:
        staged_df, table_path = _write(rows, None, rows.sparkSession)
        self._tables.append(table_path)
        if len(self._tables) > self._keep:
            self._tables.pop(0).remove()
        return staged_df


class RowCounter:
    """Counts rows as an action writes them, without triggering an extra job."""

    def __init__(self, rows: DataFrame, condition: Column | None = None):
        self._observation = Observation()
        count_expr = F.count_if(F.lit(True) if condition is None else condition)
        self.rows = rows.observe(self._observation, count_expr.alias("rows"))

    @property
    def total(self) -> int:
        """The row count. Blocks until an action on ``rows`` has finished."""
        return self._observation.get["rows"]


def _write(
    rows: DataFrame,
    partition_by: str | None,
    spark: SparkSession,
    compression: str | None = None,
) -> tuple[DataFrame, HadoopPath]:
    with scratch_table(spark) as scratch_dir:
        rows.write.parquet(
            scratch_dir, partitionBy=partition_by, compression=compression
        )
    return spark.read.schema(rows.schema).parquet(scratch_dir), HadoopPath(
        spark, scratch_dir
    )
