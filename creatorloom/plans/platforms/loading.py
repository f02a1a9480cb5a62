"""Steps shared by all platform loads: incremental read, validation, quarantine and upsert."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorloom.functions.expressions import evaluate_once
from creatorloom.functions.payloads import parse_json_object
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import staged_with, staging_scope
from creatorloom.plans.discovery.roster import prefilter_by_roster
from creatorloom.plans.platforms.arrivals import IncrementalReader
from creatorloom.session import JobPool
from creatorloom.settings import (
    HOSTS,
    POSTS_PER_RESPONSE,
    RECENT_DAYS,
    TWEETS_PER_RESPONSE,
    Hosts,
)
from creatorloom.sources import quality
from creatorloom.sources.inputs import IS_HTTP_OK, InputTable
from creatorloom.sources.tables import Table, quarantine_table
from creatorloom.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Options controlling which responses a platform load reads and what it extracts from them.

    By default, a load reads everything that landed since the last run, regardless of fetch time.
    ``from_start`` forces a full reload, which is needed after files are corrected in place.
    ``fetched_since`` instead reads all responses fetched since then, without advancing the cursors.
    """

    recent_days: int = RECENT_DAYS
    posts_per_response: int = POSTS_PER_RESPONSE
    tweets_per_response: int = TWEETS_PER_RESPONSE
    keep_profiles_without_posts: bool = False
    fetched_since: datetime | None = None
    hosts: Hosts = HOSTS
    from_start: bool = False

    @property
    def rules(self) -> str:
        """A fingerprint of the options that determine which rows a response produces."""
        return repr(replace(self, fetched_since=None, from_start=False))


DEFAULTS = LoadOptions()


def parse_valid_responses(responses: DataFrame, fields: str) -> DataFrame:
    """Keep successful responses whose body is a single JSON object, parsed into ``reply``."""
    parsed_body = evaluate_once(parse_json_object("body", fields)).alias("reply")
    return (
        responses.filter(IS_HTTP_OK)
        .select("*", parsed_body)
        .filter("reply IS NOT NULL")
    )


class TableLoader:
    """Upserts incoming rows within one transaction and accumulates rejected rows for quarantine."""

    def __init__(self, transaction: Transaction):
        self.transaction = transaction
        self._sizes: list[int] = []
        self._rejects: list[DataFrame] = []

    def stage(self, df: DataFrame, entries: int = 1) -> DataFrame:
        """Stage ``df`` and size later writes for up to ``entries`` output rows per input row."""
        df, metrics = staged_with(df, count=F.count("*"))
        self._sizes.append(metrics["count"] * max(entries, 1))
        return df

    def remember(self, table: Table, df: DataFrame) -> None:
        """Upsert rows without validation."""
        self.transaction.upsert(
            table, df, size=sum(self._sizes) if self._sizes else None
        )

    def upsert(self, table: Table, incoming: DataFrame, **checks) -> DataFrame:
        """Upsert the latest valid row for each key and return the accepted keys.

        ``incoming`` must have the table's ``versioned_by`` columns and may contain duplicates. It
        is read more than once, so stage it first. ``checks`` are passed to ``check_constraints``.
        """
        validated = quality.check_constraints(incoming, table, **checks)
        accepted = validated.filter("rule IS NULL")
        self.remember(table, accepted)
        self._rejects.append(quality.build_quarantine_records(validated, table))
        return accepted.select(*table.key).distinct()

    def upsert_with_parents(
        self, table: Table, child_df: DataFrame, parent_df: DataFrame
    ) -> None:
        """Upsert into the parent table and then into ``table``, enforcing referential integrity.

        Orphan rows quarantined by earlier runs are reprocessed once their parent arrives.
        """
        foreign_key, parent_table = table.parent
        snapshot = self.transaction.so_far()
        quarantine = quarantine_table(table.area)
        parent_keys = self.upsert(parent_table, parent_df)
        if snapshot.has_rows(quarantine):
            orphans = quality.restore_orphans(
                snapshot.read(quarantine), table, child_df.schema
            )
            orphans = orphans.withColumn(foreign_key, F.col("row")[foreign_key])
            resolved_orphans = self.stage(
                skew_safe_join(orphans, parent_keys.toDF(foreign_key), [foreign_key])
            )
            self._rejects.append(resolved_orphans.select(*quarantine.key))
            child_df = child_df.unionByName(resolved_orphans.select("row.*"))
        self.upsert(
            table,
            child_df,
            parents=parent_keys,
            stored_parents=partial(snapshot.lookup, parent_table),
        )

    def write_quarantine(self) -> None:
        """Quarantine the rejected rows. They are keyed by source, so reruns add no duplicates."""
        if self._rejects:
            rejected = union_all(self._rejects).distinct()
            self.transaction.upsert(
                quarantine_table(self.transaction.area), rejected, F.isnull("rule")
            )


class PlatformLoad(TableLoader):
    """A loader that incrementally reads the landing tables in a data directory."""

    def __init__(
        self,
        transaction: Transaction,
        pool: JobPool,
        data_dir: str,
        options: LoadOptions,
    ):
        super().__init__(transaction)
        self.pool = pool
        self.arrivals = IncrementalReader(
            transaction, pool, data_dir, options.rules, options.from_start
        )
        self._data_dir = data_dir
        self._since = options.fetched_since

    def landed(
        self,
        source: InputTable,
        roster: DataFrame | None = None,
        is_optional: bool = False,
    ) -> DataFrame:
        """Read the responses to load. The roster prefilter may keep a few non-roster handles."""
        read = source.read_optional if is_optional else source.read
        df = read(self.transaction.spark, self._data_dir)
        if self._since is not None:
            df = df.filter(F.col("fetched_at") >= self._since)
            return (
                df
                if roster is None
                else prefilter_by_roster(df, roster, self.transaction.area)
            )
        if roster is None:
            return self.arrivals.unread(source, df)
        return self.arrivals.unread_of_roster(source, df, roster)


@contextmanager
def loading(
    warehouse: Warehouse, platform: str, data_dir: str, options: LoadOptions
) -> Iterator[PlatformLoad]:
    """Yield a loader, then commit its tables, quarantine and cursors atomically on exit."""
    with (
        staging_scope(),
        warehouse.transaction(platform) as transaction,
        JobPool(warehouse.spark) as pool,
    ):
        loader = PlatformLoad(transaction, pool, data_dir, options)
        yield loader
        loader.write_quarantine()
        loader.arrivals.advance()
    log.info("Rows upserted for %s: %s", platform, transaction.rows_written)
