"""Parquet tables with upserts and atomic multi-table commits.

Data files are immutable and never deleted. Every write goes to a new directory, and a commit is a
small manifest that lists the current directories of each table in an area::

    <root>/<area>/_commits/0000000003.json
    <root>/<area>/<table>/<random name>/part-*.parquet

Readers therefore see all of a transaction or none of it, and an interrupted run needs no recovery.
Upserts are merge-on-read: only the incoming rows are written, and they supersede older rows with
the same key at read time, so the cost scales with the batch rather than the table. These delta
directories are compacted once enough accumulate.

Large keyed tables are bucketed. Deltas are shuffled to match the buckets of the first directory,
the *base*. Reads and upserts never shuffle the base, and compaction does so only if the deltas
outgrow it. A lookup prunes to the buckets of its keys and skips row groups that cannot match.

Other tables are sorted by time or bucketed by a subset of their key. For these, only the base rows
that pass a Bloom filter of the changed keys are shuffled.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from copy import copy
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.files import HadoopPath
from creatorloom.operators.bloom import bloom_anti_join
from creatorloom.operators.rows import (
    conform_to_schema,
    latest_per_key,
    create_empty_df,
    union_all,
)
from creatorloom.operators.staging import RowCounter
from creatorloom.session import JobPool, new_scratch_path
from creatorloom.sources.buckets import (
    Keys,
    bucket_count,
    filtered_groups,
    prune_buckets,
    read_bucketed,
    collect_bucket_ids,
    write_bucketed,
)
from creatorloom.sources.tables import Table

MAX_FOLDERS = 8
# During compaction, one task splits a base bucket into at most this many buckets.
_MAX_SPLIT = 4
# At or above this ratio of base rows to delta rows, scan the base twice instead of shuffling it.
_PREFILTER_THRESHOLD = 8

ScanFilter = Callable[[DataFrame], DataFrame]

_VERSION_TYPES = {"fetched_at": "timestamp", "seq": "bigint", "pos": "int"}


class Part(NamedTuple):
    """One data directory. ``write`` is the table's write sequence number, also stored per row."""

    folder: str
    write: int
    rows: int
    has_versions: bool
    buckets: int = 0


class Warehouse:
    """The tables under ``root``, which defaults to a new directory on shared storage.

    Commits are tagged with ``run_id``, if given, so a restarted run can detect completed work.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, run_id: str | None = None
    ):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")
        self.run_id = run_id

    def snapshot(self, area: str, commit: int | None = None) -> "Snapshot":
        """Return a consistent snapshot of ``area`` as of a commit, by default the latest."""
        return Snapshot(self, area, commit)

    def has_committed(self, area: str) -> bool:
        """Return whether this run has already committed to ``area``."""
        return (
            self.run_id is not None
            and self.snapshot(area).marks.get("run_id") == self.run_id
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot(table.area).read(table)

    @contextmanager
    def transaction(self, area: str) -> Iterator["Transaction"]:
        """Commit the block's writes atomically; commit nothing if the block or any write fails."""
        with JobPool(self.spark) as pool:
            transaction = Transaction(self, area, pool)
            yield transaction
            if self.run_id is not None:
                transaction.marks["run_id"] = self.run_id
            transaction.commit()

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        marks: dict | None = None,
    ) -> DataFrame:
        """Overwrite the standalone table ``name`` with ``df`` and read it back."""
        schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        with self.transaction(name) as transaction:
            transaction.marks.update(
                marks or {}, schema=schema, partition_by=partition_by
            )
            transaction.replace(_published_table(transaction), df)
        return transaction.read(_published_table(transaction))

    def read_published(self, name: str) -> DataFrame:
        """Read the latest version of the table published under ``name``."""
        snapshot = self.snapshot(name)
        if "schema" not in snapshot.marks:
            raise LookupError(f"{name} has not been published to {self.root}")
        return snapshot.read(_published_table(snapshot))


class Snapshot:
    """An area's tables as of one commit, with that commit's progress metadata in ``marks``."""

    def __init__(self, warehouse: Warehouse, area: str, number: int | None = None):
        self.spark = warehouse.spark
        self.area = area
        self.folder = f"{warehouse.root}/{area}"
        if number is None:
            latest = HadoopPath(self.spark, f"{self.folder}/_commits").last_child(
                "*.json"
            )
            number = int(latest.removesuffix(".json")) if latest else 0
        self.number = number
        commit = json.loads(self._commit_file(number).read_text()) if number else {}
        self.marks: dict = commit.get("marks", {})
        table_entries = commit.get("tables", {}).items()
        self._parts = {
            name: [Part(*part) for part in parts] for name, parts in table_entries
        }

    def exists(self, table: Table) -> bool:
        return table.name in self._parts

    def has_rows(self, table: Table) -> bool:
        """Return whether any rows were written to the table, including rows since deleted."""
        return bool(self._parts_of(table))

    def read(self, table: Table, scan_filter: ScanFilter | None = None) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it doesn't exist.

        ``scan_filter`` is pushed down to each scan, before superseded rows are dropped. If it
        keeps a row, it must also keep every row that supersedes it.
        """
        return self._current_rows(table, self._parts_of(table), scan_filter).selectExpr(
            *table.columns
        )

    def count(self, table: Table) -> int:
        """Return the current row count, from commit metadata if the table has no deltas."""
        parts = self._parts_of(table)
        return (
            self.read(table).count()
            if len(parts) > 1
            else sum(part.rows for part in parts)
        )

    def lookup(self, table: Table, keys: Keys) -> DataFrame:
        """Return current rows whose ``bucket_by`` values are in ``keys``. Types must match."""
        parts = self._parts_of(table) if self.exists(table) and keys.count else []
        if not parts:
            return create_empty_df(self.spark, table.schema)
        key_cols = list(table.bucket_by)
        if [dtype for _, dtype in keys.rows.dtypes] != [
            table.columns[name] for name in key_cols
        ]:
            raise TypeError(
                f"Keys of types {keys.rows.dtypes} don't hash like {table.name}'s {key_cols}"
            )
        key_filter = partial(
            keys.pick, columns=key_cols, groups=_count_filtered_groups(parts)
        )
        return self._current_rows(table, parts, key_filter, keys.buckets).selectExpr(
            *table.columns
        )

    def newest_versions(
        self, table: Table, df: DataFrame, *batch_cols: str
    ) -> DataFrame:
        """Return the rows an upsert would write: the latest per key, unless a newer one is stored.

        ``batch_cols`` resolves several batches in one pass. They can then be upserted without
        rereading the table, provided they are applied in version order.
        """
        return self._newest_versions(table, self._parts_of(table), df, batch_cols)[0]

    def origins(self, table: Table) -> DataFrame:
        """Return each key of a versioned table with the ``seq`` of its row's source fetch."""
        return self._current_rows(table, self._parts_of(table)).select(
            *table.key, "_version.seq"
        )

    def keys_fetched_since(self, table: Table, previous: "Snapshot") -> DataFrame:
        """Return a versioned table's keys possibly changed since ``previous``, with duplicates."""
        added = [
            part
            for part in self._parts_of(table)
            if part not in previous._parts_of(table)
        ]
        df = self._scan(table, [part for part in added if part.has_versions])
        return df.filter("_version IS NOT NULL").select(*table.key)

    def read_history(self, table: Table) -> DataFrame:
        """Return a raw scan of the current rows and any superseded rows not yet compacted."""
        return self._scan(table, self._parts_of(table)).selectExpr(*table.columns)

    def live_folders(self) -> list[str]:
        """List the data directories in use. Older ones can be deleted once they have no readers."""
        parts = chain.from_iterable(self._parts.values())
        return [f"{self.folder}/{part.folder}" for part in parts]

    def _parts_of(self, table: Table) -> list[Part]:
        return self._parts.get(table.name, [])

    def _current_rows(
        self,
        table: Table,
        parts: list[Part],
        scan_filter: ScanFilter | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        apply_filter = scan_filter or (lambda df: df)
        base_df = apply_filter(self._scan_base(table, parts, buckets))
        if len(parts) <= 1:
            return base_df
        delta_df = apply_filter(self._scan(table, parts[1:], buckets))
        size = sum(part.rows for part in parts[1:])
        if (
            scan_filter
            or _is_bucketed_by_key(table, parts[0])
            or parts[0].rows < _PREFILTER_THRESHOLD * size
        ):
            unchanged_df = base_df.join(delta_df, list(table.key), "left_anti")
        else:
            unchanged_df = bloom_anti_join(base_df, delta_df.select(*table.key), size)
        return unchanged_df.unionByName(
            _resolve_latest_rows(delta_df, table, len(parts) - 1)
        )

    def _newest_versions(
        self,
        table: Table,
        parts: list[Part],
        df: DataFrame,
        batch_cols: tuple[str, ...] = (),
    ) -> tuple[DataFrame, int | None]:
        """Return the rows to write with ``_version``, and an upper bound on the count if known."""
        latest_df = latest_per_key(df, table.key + batch_cols, table.versioned_by)
        latest_df = latest_df.withColumn("_version", F.struct(*table.versioned_by))
        if not any(part.has_versions for part in parts):
            return latest_df, None
        size, min_micros, buckets = df.agg(
            F.count("*"),
            F.min(F.unix_micros("fetched_at")),
            collect_bucket_ids(table.bucket_by or table.key),
        ).first()
        comparisons = dict.fromkeys(table.key, "=") | {"_version": "<"}
        is_stale = " AND ".join(
            f"{name} {op} _rival_{name}" for name, op in comparisons.items()
        )
        leading_col = (table.bucket_by or table.key)[0]
        row_groups = _count_filtered_groups(parts)
        keys = Keys(conform_to_schema(df, {leading_col: table.columns[leading_col]}))

        def drop_stale_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
            if 0 < size <= row_groups:
                stored_df = keys.prune(stored_df, leading_col, row_groups)
            # Rows fetched before the batch's earliest fetch can't be newer, so the scan skips them.
            recent_df = stored_df.filter(
                F.col("_version.fetched_at") >= F.timestamp_micros(F.lit(min_micros))
            )
            recent_df = recent_df.selectExpr(
                *(f"{name} AS _rival_{name}" for name in comparisons)
            )
            return incoming_df.join(recent_df, F.expr(is_stale), "left_anti")

        base, *deltas = parts
        if base.has_versions:
            if _is_bucketed_by_key(table, base):
                latest_df = latest_df.repartition(base.buckets, *table.key)
            latest_df = drop_stale_rows(
                latest_df, self._scan_base(table, parts, buckets)
            )
        return drop_stale_rows(latest_df, self._scan(table, deltas, buckets)), size

    def _scan_base(
        self, table: Table, parts: list[Part], buckets: Collection[int] | None
    ) -> DataFrame:
        """Scan the base (the first of ``parts``), exposing its bucketing to Spark."""
        if not parts or not parts[0].buckets:
            return self._scan(table, parts[:1])
        path = f"{self.folder}/{parts[0].folder}"
        num_buckets = parts[0].buckets
        scan = read_bucketed(
            self.spark, path, _stored_schema(table), table.bucket_by, num_buckets
        )
        return prune_buckets(scan, buckets, num_buckets)

    def _scan(
        self, table: Table, parts: list[Part], buckets: Collection[int] | None = None
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, _stored_schema(table))
        reader = self.spark.read.schema(_stored_schema(table))
        scans = []
        for num_buckets in sorted({part.buckets for part in parts}):
            paths = (
                f"{self.folder}/{part.folder}"
                for part in parts
                if part.buckets == num_buckets
            )
            scans.append(prune_buckets(reader.parquet(*paths), buckets, num_buckets))
        return union_all(scans)

    def _commit_file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/_commits/{number:010d}.json")


class Transaction(Snapshot):
    """A set of writes to one area's tables. Assumes a single writer per area at a time.

    Writes to different tables run concurrently; reading a table blocks on its pending writes. After
    the commit, ``rows_written`` holds the number of rows replaced or upserted per table.
    """

    def __init__(self, warehouse: Warehouse, area: str, pool: JobPool):
        super().__init__(warehouse, area)
        self.rows_written: dict[str, int] = {}
        self._pool = pool
        self._writes: dict[str, Future] = {}
        self._initial_state = self._state()

    def so_far(self) -> Snapshot:
        """Return a snapshot that includes the writes submitted so far, but no later ones."""
        view = copy(self)
        view._parts, view._writes = dict(self._parts), dict(self._writes)
        return view

    def create_if_absent(
        self, table: Table, get_initial_df: Callable[[], DataFrame]
    ) -> None:
        if not self.exists(table):
            self._start(table, lambda _: self._write(table, get_initial_df()))

    def replace(self, table: Table, df: DataFrame, size: int | None = None) -> None:
        self._start(table, lambda _: self._counted(table, self._write(table, df, size)))

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        delete_when: Column | None = None,
        size: int | None = None,
    ) -> None:
        """Upsert ``df``, replacing the entire stored row for each matching key.

        Versioned tables keep the latest version of each key, whether incoming or stored. Other
        tables require at most one input row per key, and a row matching ``delete_when`` deletes it.
        Pass ``size``, a rough upper bound on the row count, to skip a count job on bucketed tables.
        """
        df = df.withColumn(
            "_deleted", F.lit(False) if delete_when is None else delete_when
        )
        self._start(table, lambda parts: self._upserted(table, parts, df, size))

    def compact(self, table: Table, keep: ScanFilter | None = None) -> None:
        """Compact the table into one plain Parquet directory, optionally filtered by ``keep``."""
        self._start(table, lambda parts: self._rewritten(table, parts, keep))

    def wait(self) -> None:
        """Block until all submitted writes finish."""
        self._parts.update(
            {name: future.result() for name, future in self._writes.items()}
        )

    def commit(self) -> None:
        self.wait()
        if self._state() != self._initial_state:
            self._commit_file(self.number + 1).create(self._state())

    def _upserted(
        self, table: Table, parts: list[Part], df: DataFrame, size: int | None
    ) -> list[Part]:
        input_df = df
        if table.versioned_by and "_version" not in df.columns:
            df, upper_bound = self._newest_versions(table, parts, df)
            size = size if upper_bound is None else upper_bound
        if table.bucket_by and size is None:
            size = input_df.count()
        if size == 0:
            return parts + self._counted(table, [])
        if not parts:
            initial_parts = self._write(table, df.filter("_deleted IS NOT TRUE"), size)
            return self._counted(table, initial_parts)
        parts = parts + self._counted(
            table, self._write(table, df, size, parts[-1].write + 1)
        )
        # Deltas are joined using the base's bucketing, so rebucket before buckets grow too large.
        target_buckets = bucket_count(sum(part.rows for part in parts))
        if table.bucket_by and target_buckets > 2 * parts[0].buckets:
            return self._rewritten(table, parts)
        return parts if len(parts) <= MAX_FOLDERS else self._merged(table, parts)

    def _merged(self, table: Table, parts: list[Part]) -> list[Part]:
        """Compact the deltas into one, or into the base once they reach half its size."""
        base, *deltas = parts
        size = sum(part.rows for part in deltas)
        if 2 * size >= base.rows:
            return self._rewritten(table, parts)
        merged_df = latest_per_key(self._scan(table, deltas), table.key, ["_write"])
        return [base, *self._write(table, merged_df, size, deltas[-1].write)]

    def _rewritten(
        self, table: Table, parts: list[Part], keep: ScanFilter | None = None
    ) -> list[Part]:
        """Write the current rows as a new base, optionally filtered by ``keep``."""
        size = sum(part.rows for part in parts)
        num_buckets = bucket_count(size)
        if parts and num_buckets > _MAX_SPLIT * parts[0].buckets:
            # Deltas this large would overload the base's few bucket tasks, so shuffle the base.
            parts = [parts[0]._replace(buckets=0), *parts[1:]]
        if keep or len(parts) < 2 or not _is_bucketed_by_key(table, parts[0]):
            df = self._current_rows(table, parts)
            return self._write(table, keep(df) if keep else df, size)
        # Each new bucket is a subset of an old one, so that bucket's task can write it. A broadcast
        # join would disable the bucketed scan, and a bucket's files would never be coalesced.
        base_df = self._scan_base(table, parts, None)
        delta_df = self._scan(table, parts[1:])
        unchanged_df = base_df.join(
            delta_df.hint("merge"), list(table.key), "left_anti"
        )
        changed_df = _resolve_latest_rows(
            _repartition_by_bucket(delta_df, table, num_buckets), table, len(parts) - 1
        )
        return self._write(
            table, unchanged_df.unionByName(changed_df), size, is_by_bucket=True
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        size: int | None = None,
        write_seq: int = 0,
        is_by_bucket: bool = False,
    ) -> list[Part]:
        """Write a new part sized for up to roughly ``size`` rows. Return ``[]`` if it is empty."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        buckets = 0
        path = f"{self.folder}/{folder}"
        output_df = conform_to_schema(
            df.withColumn("_write", F.lit(write_seq)), _stored_columns(table)
        )
        if table.bucket_by:
            size = df.count() if size is None else size
            buckets = bucket_count(size)
            counter = RowCounter(
                output_df
                if is_by_bucket
                else _repartition_by_bucket(output_df, table, buckets)
            )
            write_bucketed(counter.rows, path, table.bucket_by, buckets, size)
        else:
            sorted_df = (
                output_df.sortWithinPartitions(table.sort_by)
                if table.sort_by
                else output_df
            )
            counter = RowCounter(sorted_df)
            counter.rows.write.parquet(path, partitionBy=table.partition_by)
        part = Part(folder, write_seq, counter.total, "_version" in df.columns, buckets)
        return [part] if part.rows else []

    def _counted(self, table: Table, parts: list[Part]) -> list[Part]:
        row_count = sum(part.rows for part in parts)
        self.rows_written[table.name] = self.rows_written.get(table.name, 0) + row_count
        return parts

    def _start(
        self, table: Table, write_fn: Callable[[list[Part]], list[Part]]
    ) -> None:
        self._parts[table.name] = self._parts_of(table)
        self._writes[table.name] = self._pool.submit(write_fn, self._parts[table.name])

    def _parts_of(self, table: Table) -> list[Part]:
        future = self._writes.get(table.name)
        return future.result() if future else super()._parts_of(table)

    def _state(self) -> str:
        return json.dumps({"tables": self._parts, "marks": self.marks}, sort_keys=True)


def _published_table(snapshot: Snapshot) -> Table:
    marks = snapshot.marks
    return Table(
        snapshot.area, "rows", marks["schema"], partition_by=marks["partition_by"]
    )


def _is_bucketed_by_key(table: Table, part: Part) -> bool:
    """Return whether ``part`` can be joined on the table's key without being shuffled."""
    return part.buckets > 0 and table.bucket_by == table.key


def _count_filtered_groups(parts: list[Part]) -> int:
    return sum(filtered_groups(part.rows, part.buckets) for part in parts)


def _resolve_latest_rows(changes: DataFrame, table: Table, num_parts: int) -> DataFrame:
    """Return the latest change per key, dropping tombstones. Keys are unique within one part."""
    latest_df = (
        latest_per_key(changes, table.key, ["_write"]) if num_parts > 1 else changes
    )
    return latest_df.filter("_deleted IS NOT TRUE")


def _repartition_by_bucket(df: DataFrame, table: Table, count: int) -> DataFrame:
    """Repartition to one task per bucket. For a partial key, let Spark split skewed buckets."""
    if table.bucket_by == table.key:
        return df.repartition(count, *table.key)
    return df.hint("rebalance", count, *map(F.col, table.bucket_by))


def _stored_schema(table: Table) -> str:
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in _stored_columns(table).items()
    )


def _stored_columns(table: Table) -> dict[str, str]:
    columns = table.columns
    if table.key:
        columns |= {"_write": "int", "_deleted": "boolean"}
    if table.versioned_by:
        fields = ", ".join(
            f"{name}: {_VERSION_TYPES[name]}" for name in table.versioned_by
        )
        columns["_version"] = f"struct<{fields}>"
    return columns
