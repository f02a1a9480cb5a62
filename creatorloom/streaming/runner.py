"""Run streaming jobs into the warehouse, continuously or over the currently available files.

No stream uses a watermark, because fetches arrive days late and none may be dropped. Per-fetch
state therefore never expires, and is kept in warehouse tables rather than in the executors' state
stores. Each micro-batch is committed atomically with its batch ID and metrics, so writes are
idempotent when Spark replays a batch after a restart.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creatorloom.files import HadoopPath
from creatorloom.functions import times
from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import staged_with, staging_scope
from creatorloom.settings import STREAM_BATCH_BYTES
from creatorloom.sources.inputs import IS_HTTP_OK, InputTable
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Transaction, Warehouse
from creatorloom.streaming.history import FunnelCounts, record_batch

DEFAULT_BATCHES = 3


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that loads landing tables into one warehouse area.

    ``transform`` combines the ``sources`` streams into one change stream, and ``apply`` writes each
    micro-batch of changes. ``prepare`` initializes the area's tables before the first batch.

    The remaining fields control the batch history metrics. ``takes`` is the SQL predicate for
    accepted input records. With ``row_per_delivery``, a record that produces no output row counts
    as unusable; otherwise every accepted record counts as loaded, regardless of how many entries
    it contains. ``apply`` may return additional funnel counts for its own rejection steps.
    """

    area: str
    sources: Sequence[InputTable]
    transform: Callable[..., DataFrame]
    apply: Callable[[Transaction, DataFrame], FunnelCounts | None]
    prepare: Callable[[Transaction], None] | None = None
    takes: str = IS_HTTP_OK
    row_per_delivery: bool = False

    def start(
        self, warehouse: Warehouse, streams: Sequence[DataFrame], **trigger
    ) -> StreamingQuery:
        """Start or resume the job with one stream per source; ``trigger`` is passed to Spark."""
        if self.prepare:
            with staging_scope(), warehouse.transaction(self.area) as transaction:
                self.prepare(transaction)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch IDs, but also assigns a new query ID.
            query_id = warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_key = {"query_id": query_id, "batch_id": batch_id}
            with staging_scope(), warehouse.transaction(self.area) as transaction:
                # Materialize the batch even on a replay, or stateful operators won't save state.
                # The stream's own session may have adaptive query execution disabled.
                changes_df, input_count, funnel = self._stage(batch_df, warehouse.spark)
                if transaction.marks.get("last_batch") != batch_key:
                    funnel |= self.apply(transaction, changes_df) or {}
                    record_batch(transaction, batch_key, input_count, funnel)
                    transaction.marks["last_batch"] = batch_key

        # Spark reports a stream's observed metrics only after the batch commits. Union in a
        # single-column marker row per input record so the counts are available inside the batch.
        markers = (
            stream.selectExpr(f"({self.takes}) IS TRUE AS _is_taken")
            for stream in streams
        )
        return (
            union_all([self.transform(*streams), *markers])
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/{self.area}/_stream")
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start()
        )

    def follow(
        self,
        warehouse: Warehouse,
        data_dir: str,
        interval: str,
        bytes_per_batch: int = STREAM_BATCH_BYTES,
    ) -> StreamingQuery:
        """Run continuously, polling the source directories for new files every ``interval``."""
        streams = [
            table.stream(warehouse.spark, data_dir, bytes_per_batch)
            for table in self.sources
        ]
        return self.start(warehouse, streams, processingTime=interval)

    def catch_up(
        self,
        warehouse: Warehouse,
        data_dir: str,
        batches: int = DEFAULT_BATCHES,
        bytes_per_batch: int = STREAM_BATCH_BYTES,
    ) -> None:
        """Process all available unprocessed files, then stop.

        Each source is split into about ``batches`` micro-batches, or more if they would exceed
        ``bytes_per_batch``. Directory sources are split only at file boundaries.
        """
        streams = [
            self._stream(warehouse, table, data_dir, batches, bytes_per_batch)
            for table in self.sources
        ]
        self.start(warehouse, streams, availableNow=True).awaitTermination()

    def _stage(
        self, batch_df: DataFrame, spark: SparkSession
    ) -> tuple[DataFrame, int, dict]:
        """Materialize a batch and return its changes, input record count and funnel counts."""
        batch_df, counts = staged_with(
            batch_df,
            spark,
            read=F.count("_is_taken"),
            taken=F.count_if("_is_taken"),
            changes=F.count_if(F.isnull("_is_taken")),
        )
        usable_count = counts["changes" if self.row_per_delivery else "taken"]
        funnel = {"unanswered": counts["taken"], "unusable": usable_count}
        return (
            batch_df.filter("_is_taken IS NULL").drop("_is_taken"),
            counts["read"],
            funnel,
        )

    def _stream(
        self,
        warehouse: Warehouse,
        table: InputTable,
        data_dir: str,
        batches: int,
        max_bytes: int,
    ) -> DataFrame:
        """Stream a directory directly, or split a single file into part files and stream those.

        The file is copied again whenever it is replaced. Rows copied twice are treated as
        duplicate deliveries.
        """
        spark = warehouse.spark
        source_path = HadoopPath(spark, table.path(data_dir))
        if (file_size := source_path.file_size()) is None:
            batch_bytes = math.ceil(source_path.total_size() / batches)
            return table.stream(
                spark, data_dir, min(batch_bytes or max_bytes, max_bytes)
            )
        batches = max(batches, math.ceil(file_size / max_bytes))
        with warehouse.transaction(self.area) as transaction:
            copy_dir = f"{transaction.folder}/archives"
            copy_state = transaction.marks.setdefault("archives", {}).setdefault(
                table.name, {}
            )
            if copy_state.get("fingerprint") != source_path.fingerprint():
                df = table.read(spark, data_dir)
                copy_path = HadoopPath(spark, table.path(copy_dir))
                bytes_before = copy_path.total_size()
                writer = df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / batches)
                )
                writer.parquet(table.path(copy_dir), mode="append")
                copy_state["part_bytes"] = math.ceil(
                    (copy_path.total_size() - bytes_before) / batches
                )
                copy_state["fingerprint"] = source_path.fingerprint()
        return table.stream(spark, copy_dir, min(copy_state["part_bytes"], max_bytes))


def read_batch_time_range(
    transaction: Transaction,
    table: Table,
    batch_df: DataFrame,
    margin: timedelta = timedelta(),
) -> DataFrame:
    """Read ``table`` rows, with duplicates, within ``margin`` of the batch's ``fetched_at`` range.

    The bounds are pushed down to the scan, so a batch reads the last few days rather than the
    full history.
    """
    # Collect the bounds: Spark would merge two subqueries into one and no longer push it down.
    micros = F.unix_micros("fetched_at")
    min_micros, max_micros = batch_df.agg(F.min(micros), F.max(micros)).first()
    start_time = times.add_duration(F.timestamp_micros(F.lit(min_micros)), -margin)
    end_time = times.add_duration(F.timestamp_micros(F.lit(max_micros)), margin)
    return transaction.read_history(table).filter(
        F.col("fetched_at").between(start_time, end_time)
    )
