"""Read, write and prune bucketed Parquet directories.

A bucketed directory is already partitioned for a join on the bucket columns, so only the other side
is shuffled. Key lookups read only the files of the matching buckets. Bucket counts are powers of
two, so a key's bucket in any directory can be derived from its hash modulo ``MAX_BUCKETS``.

A large batch touches every bucket. However, files are sorted and most platforms assign IDs that
increase over time, so a filter on the batch's key range still skips the pages of all older rows.

Random IDs, such as YouTube's, span the whole range. Large files are therefore split into small row
groups, each with a Parquet Bloom filter. A scan with an IN filter on the batch's keys then reads
about one row group per key, regardless of table size.

Spark gets bucketing metadata only from its catalog. A directory is registered as an external table
just long enough to write it or to plan a scan; dropping the table does not delete its files.
"""

import math
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.files import HadoopPath
from creatorloom.operators.staging import staged_with

ROWS_PER_BUCKET = 2**19
MIN_BUCKETS, MAX_BUCKETS = 8, 2**16

ROWS_PER_GROUP = 2**14
# Limits on the number and total size of keys collected to the driver for an IN filter.
MAX_NAMED_KEYS, MAX_NAMED_BYTES = 2**13, 2**18
# Each IN-list key probes every row group's Bloom filter, so the false positive rate must be tiny.
_BLOOM_FILTER_FPP = 1e-6

_INTEGER_TYPES = ("int", "bigint")


class Keys:
    """A set of lookup keys: the distinct rows of a DataFrame and their bucket IDs.

    The keys are staged once, on first use, unless ``is_staged`` marks the input as already staged.
    """

    def __init__(self, df: DataFrame, is_staged: bool = False):
        self._wanted, self._is_staged = df, is_staged

    @property
    def rows(self) -> DataFrame:
        return self._staged[0]

    @property
    def count(self) -> int:
        return self._staged[1]["count"]

    @property
    def buckets(self) -> list[int]:
        return self._staged[1]["buckets"]

    def pick(self, df: DataFrame, columns: list[str], groups: int) -> DataFrame:
        """Return the rows of ``df`` whose ``columns`` match one of the keys."""
        pruned_df = self.prune(df, columns[0], groups)
        return pruned_df.join(self.rows.toDF(*columns), columns, "left_semi")

    def prune(self, df: DataFrame, leading_col: str, groups: int) -> DataFrame:
        """Add pushdown filters on the leading key column without dropping any matching rows.

        An IN filter is only worthwhile if the key count does not exceed ``groups``, the number of
        row groups in the table that have a Bloom filter.
        """
        keys_df, stats = self._staged
        if not stats["are_literals"]:
            return df
        if (
            self.count <= min(groups, MAX_NAMED_KEYS)
            and stats["bytes"] <= MAX_NAMED_BYTES
        ):
            df = df.filter(f"{leading_col} IN ({self._literals})")
        bounds = (
            F.lit(stats[name]).cast(keys_df.schema[0].dataType)
            for name in ("first", "last")
        )
        return df.filter(F.col(leading_col).between(*bounds))

    @cached_property
    def _literals(self) -> str:
        """The leading column's values as SQL literals, with hex strings to avoid escaping."""
        values = {row[0] for row in self.rows.select(self.rows[0]).collect()} - {None}
        return ", ".join(
            (
                f"string(X'{value.encode().hex()}')"
                if isinstance(value, str)
                else str(value)
            )
            for value in sorted(values)
        )

    @cached_property
    def _staged(self) -> tuple[DataFrame, dict]:
        key = self._wanted[0]
        dtype = self._wanted.dtypes[0][1]
        # Keys are passed to the scan filter as strings, so the conversion must be lossless.
        is_literal = (
            F.is_valid_utf8(key)
            if dtype == "string"
            else F.lit(dtype in _INTEGER_TYPES)
        )
        aggregates = {
            "count": F.count("*"),
            "buckets": F.concat_ws(" ", collect_bucket_ids(self._wanted.columns)),
            "first": F.min(key).cast("string"),
            "last": F.max(key).cast("string"),
            "bytes": F.sum(F.octet_length(key.cast("string"))),
            "are_literals": F.every(F.when(key.isNotNull(), is_literal)),
        }
        keys_df = self._wanted.distinct()
        if self._is_staged:
            agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
            stats = keys_df.agg(*agg_exprs).first().asDict()
        else:
            keys_df, stats = staged_with(keys_df, **aggregates)
        return keys_df, stats | {"buckets": list(map(int, stats["buckets"].split()))}


def bucket_count(num_rows: int) -> int:
    """Return the number of buckets to use for ``num_rows`` rows."""
    needed = max(math.ceil(num_rows / ROWS_PER_BUCKET), MIN_BUCKETS)
    return min(1 << (needed - 1).bit_length(), MAX_BUCKETS)


def filtered_groups(num_rows: int, count: int) -> int:
    """Estimate the Bloom-filtered row groups; 0 unless they outnumber the ``count`` buckets."""
    num_row_groups = math.ceil(num_rows / ROWS_PER_GROUP)
    return num_row_groups if num_row_groups > count > 0 else 0


def collect_bucket_ids(columns: Sequence[str]) -> Column:
    """Return an aggregate that collects the rows' distinct bucket IDs, out of ``MAX_BUCKETS``."""
    return F.collect_set(F.pmod(F.hash(*columns), MAX_BUCKETS))


def prune_buckets(
    df: DataFrame, bucket_ids: Collection[int] | None, count: int
) -> DataFrame:
    """Restrict a scan of directories with ``count`` buckets to the files for ``bucket_ids``."""
    if bucket_ids is None or not count:
        return df
    buckets = {bucket_id % count for bucket_id in bucket_ids}
    if len(buckets) == count:
        return df
    bucket_expr = (
        r"try_cast(regexp_extract(_metadata.file_name, r'_(\d+)\.c\d+\.') AS int)"
    )
    return df.filter(
        f"{bucket_expr} IN ({', '.join(map(str, sorted(buckets))) or 'NULL'})"
    )


def write_bucketed(
    df: DataFrame, folder: str, columns: Sequence[str], count: int, size: int = 0
) -> None:
    """Write a new bucketed directory. Each task writes one file per bucket it has rows for.

    If the directory will serve key lookups, pass its approximate row count as ``size``.
    """
    writer = df.write.bucketBy(count, *columns).sortBy(*columns)
    if filtered_groups(size, count):
        writer = (
            writer.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
            .option(f"parquet.bloom.filter.enabled#{columns[0]}", True)
            .option(f"parquet.bloom.filter.expected.ndv#{columns[0]}", ROWS_PER_GROUP)
            .option(f"parquet.bloom.filter.fpp#{columns[0]}", _BLOOM_FILTER_FPP)
        )
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(
            name, "parquet", path=HadoopPath(df.sparkSession, folder).qualified()
        )


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, columns: Sequence[str], count: int
) -> DataFrame:
    location = (
        HadoopPath(spark, folder).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet"
            f" CLUSTERED BY ({', '.join(columns)}) INTO {count} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.creatorloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
