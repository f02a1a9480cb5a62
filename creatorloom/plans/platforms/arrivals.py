"""Select the landed rows that an incremental load has not yet processed.

``seq`` increases in arrival order. Each load stores the maximum ``seq`` per source as a cursor
(high-water mark) in the same commit as its tables, and the next load resumes after it. The cursor
is independent of fetch time, and predicate pushdown lets the scan skip files read by earlier runs.

Files can arrive out of order, for example when several collectors upload concurrently or a backlog
is restored. The cursor therefore also references a manifest of the files present at the time.
Late-arriving rows (in new files, but at or below the cursor) are loaded unless they are duplicates.

Earlier runs skipped accounts that were not on their roster. The handles covered by the cursor are
therefore stored too, so that a handle's earlier fetches are backfilled when it joins the roster.
"""

import hashlib
import re
import uuid
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorloom.files import HadoopPath
from creatorloom.functions import text
from creatorloom.operators.staging import staged_with
from creatorloom.plans.discovery.roster import (
    prefilter_by_handles,
    get_distinct_handles,
    select_roster_handles,
    compute_roster_digest,
)
from creatorloom.session import JobPool
from creatorloom.sources.inputs import InputTable
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Transaction

# Spark can report the same path with different numbers of slashes after the URI scheme.
_URI_SCHEME_PATTERN = "^[^:/]+:/+"
_FILE_ID_CHARS = 16


def get_covered_handles_table(platform: str) -> Table:
    """Return the table of handles whose fetches have been loaded up to the platform's cursor."""
    return Table(platform, "covered_handles", "handle string")


def reset_absent_handles(transaction: Transaction, roster: DataFrame) -> None:
    """Reset the load state of handles not on ``roster`` so they are backfilled if re-added."""
    covered_table = get_covered_handles_table(transaction.area)
    if transaction.exists(covered_table):
        handles = get_distinct_handles(roster, transaction.area)
        transaction.replace(
            covered_table,
            transaction.read(covered_table).join(handles, "handle", "left_semi"),
        )
        transaction.marks.pop("roster", None)


class IncrementalReader:
    """Read a platform's sources from their saved cursors. Call ``advance`` to update the cursors.

    A cursor is valid for one source path and one set of ``rules``. If either changes, or if
    ``from_start`` is set, the source is read in full.
    """

    def __init__(
        self,
        transaction: Transaction,
        pool: JobPool,
        data_dir: str,
        rules: str,
        from_start: bool,
    ):
        self._transaction, self._pool = transaction, pool
        self._data_dir = data_dir.rstrip("/")
        self._rules = rules
        self._cursors = {} if from_start else transaction.marks.get("cursors", {})
        self._reached: dict[str, Future] = {}

    def unread(self, source: InputTable, source_df: DataFrame) -> DataFrame:
        """Return the unprocessed rows of ``source_df``, which must be a scan of ``source``."""
        cursor = self._cursor(source)
        file_ids = set(map(_compute_file_id, source_df.inputFiles()))
        rows, late_arrivals = source_df, None
        if cursor["seq"] is not None:
            rows = source_df.filter(f"seq > {cursor['seq']}")
        if cursor["files"] is not None:
            new_file_ids = file_ids - set(
                self._file_list(cursor["files"]).read_text().split()
            )
            late_arrivals = _find_late_arrivals(
                source_df.filter(f"seq <= {cursor['seq']}"), new_file_ids
            )

        def prepare_next_cursor() -> dict:
            # The scan's file listing is fixed, so this sees the same data as the load.
            max_seq = rows.agg(F.max("seq")).first()[0]
            manifest_name = uuid.uuid4().hex
            if max_seq is None and late_arrivals is None:
                return cursor
            self._file_list(manifest_name).create("\n".join(sorted(file_ids)))
            return cursor | {
                "seq": cursor["seq"] if max_seq is None else max_seq,
                "files": manifest_name,
            }

        self._reached[source.name] = self._pool.submit(prepare_next_cursor)
        return rows if late_arrivals is None else rows.unionByName(late_arrivals)

    def unread_of_roster(
        self, source: InputTable, source_df: DataFrame, roster: DataFrame
    ) -> DataFrame:
        """Return the unprocessed rows for roster handles, backfilling newly added handles.

        The filter is approximate, so the result may include a few extra rows.
        """
        transaction = self._transaction
        platform = self._transaction.area
        cursor_seq = self._cursor(source)["seq"]
        rows = self.unread(source, source_df)
        handle_count, digest = compute_roster_digest(roster, platform)
        rows = prefilter_by_handles(
            rows, select_roster_handles(roster, platform), handle_count
        )
        if transaction.marks.get("roster") == digest:
            return rows
        handles = get_distinct_handles(roster, platform)
        covered_table = get_covered_handles_table(platform)
        if cursor_seq is not None:
            new_handles = handles.join(
                transaction.read(covered_table), "handle", "left_anti"
            )
            rows = rows.unionByName(
                _get_fetches_for_handles(
                    source_df.filter(f"seq <= {cursor_seq}"), new_handles
                )
            )
        transaction.replace(covered_table, handles)
        transaction.marks["roster"] = digest
        return rows

    def advance(self) -> None:
        for source_name, future in self._reached.items():
            self._transaction.marks.setdefault("cursors", {})[
                source_name
            ] = future.result()

    def _cursor(self, source: InputTable) -> dict:
        initial = {"path": source.path(self._data_dir), "rules": self._rules}
        saved = self._cursors.get(source.name, initial)
        return {"seq": None, "files": None} | (
            saved if saved | initial == saved else initial
        )

    def _file_list(self, name: str) -> HadoopPath:
        return HadoopPath(
            self._transaction.spark, f"{self._transaction.folder}/_files/{name}"
        )


def _compute_file_id(path: str) -> str:
    return hashlib.sha256(re.sub(_URI_SCHEME_PATTERN, "", path).encode()).hexdigest()[
        :_FILE_ID_CHARS
    ]


def _is_in_files(file_ids: set[str]) -> Column:
    path = f"regexp_replace(_metadata.file_path, '{_URI_SCHEME_PATTERN}', '')"
    return F.expr(
        f"left(sha2({path}, 256), {_FILE_ID_CHARS}) IN ({str(sorted(file_ids))[1:-1]})"
    )


def _find_late_arrivals(
    rows_up_to_cursor: DataFrame, new_file_ids: set[str]
) -> DataFrame | None:
    """Return rows whose ``seq`` appears only in new files, or None if there are no candidates.

    The duplicate check scans old files only from the lowest ``seq`` found in the new files.
    """
    if not new_file_ids:
        return None
    is_new_file = _is_in_files(new_file_ids)
    min_seq = rows_up_to_cursor.filter(is_new_file).agg(F.min("seq")).first()[0]
    if min_seq is None:
        return None
    processed_seqs = (
        rows_up_to_cursor.filter(~is_new_file).filter(f"seq >= {min_seq}").select("seq")
    )
    return rows_up_to_cursor.filter(is_new_file).join(
        processed_seqs, "seq", "left_anti"
    )


def _get_fetches_for_handles(source_df: DataFrame, handles: DataFrame) -> DataFrame:
    """Return the fetches for a few handles, reading payloads only within their ``seq`` range."""
    handles, metrics = staged_with(handles, count=F.count("*"))
    if not metrics["count"]:
        return source_df.limit(0)
    candidates = prefilter_by_handles(source_df, handles, metrics["count"])
    fetch_keys = candidates.select(
        "seq", text.normalised("requested_handle").alias("handle")
    )
    seq_ranges = fetch_keys.groupBy("handle").agg(
        F.min("seq").alias("first"), F.max("seq").alias("last")
    )
    min_seq, max_seq = (
        seq_ranges.join(handles, "handle").agg(F.min("first"), F.max("last")).first()
    )
    return candidates.filter(F.col("seq").between(min_seq, max_seq))
