"""Read handle lists from CSV files.

Quoted fields may contain line breaks, which forces Spark's CSV reader to use one task per file.
This module reads files as lines instead, so parallelism scales with file size. A given line's quote
state at its end depends only on the state at its start, so the transitions can be chained
afterwards. This is only needed for files with a line that ends inside quotes.

All files are read once, ignoring errors. A file is accepted only if all its bytes were read.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.ordered import OrderedGroups
from creatorloom.operators.rows import create_empty_df, union_all
from creatorloom.operators.staging import staged, staged_with

log = logging.getLogger(__name__)

# A multiline record larger than this is treated as having an unclosed quote.
MAX_RECORD_BYTES = 2**20

# Compression codec by file extension.
CODECS = {"gz": "gzip", "deflate": "gzip", "bz2": "bz2", "zst": "zstd"}

_MAX_LOGGED_FILES = 100
_BYTE_ORDER_MARK_BYTES = 3

# A quote opens a quoted field only as its first character. Embedded quotes are escaped by doubling.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_FIRST_FIELD_PATTERN = f'^(?:"({_QUOTED_CONTENT_PATTERN})")?([^,]*+)'


def read_handles(spark: SparkSession, path: str) -> DataFrame:
    """Read the trimmed first field of each record in headerless UTF-8 CSV files as ``handle``.

    ``path`` is a file, directory or glob. Blank lines are skipped, and an empty first field yields
    ''. A file that is missing, corrupt or not UTF-8, or has an unclosed quote, is logged and
    skipped entirely.
    """
    try:
        lines_df, sizes_df = read_lines(spark, path), _file_sizes(spark, path)
    except AnalysisException as error:
        log.error("Cannot read handles from %s: %s", path, error)
        return create_empty_df(spark, "handle string")
    lines_df = staged(lines_df)
    files_df, stats = staged_with(
        _validate_files(lines_df, sizes_df),
        faulty=F.count("fault"),
        with_breaks=F.count_if(F.isnull("fault") & F.col("has_breaks")),
    )
    if stats["faulty"]:
        _log_file_errors(files_df)

    def get_valid_lines(condition: str) -> DataFrame:
        valid_files_df = files_df.filter(f"fault IS NULL AND {condition}").select(
            "file"
        )
        return skew_safe_join(lines_df, valid_files_df, ["file"])

    df = get_valid_lines("NOT has_breaks").select("value")
    if stats["with_breaks"]:
        df = df.union(_merge_multiline_records(get_valid_lines("has_breaks")))
    quoted, unquoted = (
        F.regexp_extract("value", _FIRST_FIELD_PATTERN, group) for group in (1, 2)
    )
    field = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted)
    return df.filter(~F.col("value").isin("", "\r")).select(
        text.trimmed(field).alias("handle")
    )


def count_handles(spark: SparkSession, path: str) -> DataFrame:
    """Count the ``records`` for each distinct handle, as spelled in the files."""
    return (
        read_handles(spark, path).groupBy("handle").agg(F.count("*").alias("records"))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the readable lines of each ``file``; ``split`` and ``line`` define their order."""
    return (
        _tolerant_reader(spark)
        .text(path, lineSep="\n")
        .select(
            F.expr("_metadata.file_path AS file"),
            F.expr("_metadata.file_block_start AS split"),
            F.monotonically_increasing_id().alias("line"),
            "value",
            F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"),
        )
    )


def _tolerant_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(ignoreMissingFiles="true", ignoreCorruptFiles="true")


def _file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's uncompressed size in bytes, or null for a corrupt compressed file."""
    codecs = CODECS

    # Nested so that it is serialised by value and shipped to the executors.
    @F.arrow_udf("bigint")
    def get_uncompressed_size(extensions: pa.Array, contents: pa.Array) -> pa.Array:
        def iter_sizes() -> Iterator[int | None]:
            for ext, content in zip(extensions.to_pylist(), contents):
                try:
                    with pa.input_stream(content.as_buffer(), codecs[ext]) as stream:
                        yield sum(map(len, iter(lambda: stream.read(2**20), b"")))
                except OSError:
                    yield None

        return pa.array(list(iter_sizes()), pa.int64())

    df = _tolerant_reader(spark).format("binaryFile").load(path)
    ext = F.substring_index("_metadata.file_name", ".", -1)
    file = F.expr("_metadata.file_path AS file")
    compressed = ext.isin(*CODECS)
    plain_df = df.filter(~compressed).select(file, F.col("length").alias("size"))
    return plain_df.union(
        df.filter(compressed).select(file, get_uncompressed_size(ext, "content"))
    )


def _validate_files(lines_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Return each file's error, if any (``fault``), and a multiline field flag (``has_breaks``)."""
    error_expr = f"""CASE
        WHEN max(size) IS NULL THEN 'damaged'
        WHEN zeroifnull(sum(octet_length(value) + 1)) + {_BYTE_ORDER_MARK_BYTES} < max(size)
            THEN 'damaged'
        WHEN NOT every(is_valid_utf8(value)) THEN 'not UTF-8'
    END AS fault"""
    agg_exprs = F.expr(error_expr), F.expr("any(opens) AS has_breaks")
    return union_all([lines_df, sizes_df]).groupBy("file").agg(*agg_exprs)


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into records (``value``), skipping files with an unclosed quote."""
    tagged_df = _with_record_boundaries(lines_df)
    is_single_line = "NOT starts_inside AND NOT ends_inside"
    fragments = tagged_df.filter(f"NOT ({is_single_line})")
    is_unclosed = (
        f"every(ends_inside) OR sum(octet_length(value) + 1) > {MAX_RECORD_BYTES}"
    )
    errors = fragments.groupBy("file", "record").agg(
        F.expr(f"{is_unclosed} AS is_unclosed")
    )
    errors = (
        errors.filter("is_unclosed")
        .selectExpr("file", "'unclosed quote' AS fault")
        .distinct()
    )
    errors, stats = staged_with(errors, count=F.count("*"))
    if stats["count"]:
        _log_file_errors(errors)
        tagged_df = skew_safe_join(tagged_df, errors, ["file"], "left_anti")
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "value")))[
        "value"
    ]
    fragments = tagged_df.filter(f"NOT ({is_single_line})").groupBy("file", "record")
    merged_df = fragments.agg(F.array_join(sorted_lines, "\n").alias("value"))
    return (
        tagged_df.filter(is_single_line)
        .select("value")
        .union(merged_df.select("value"))
    )


def _with_record_boundaries(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote state (``starts_inside``, ``ends_inside``) and its ``record`` ID.

    A line preserves the state, toggles it, or sets it unconditionally. The state before a line can
    therefore be derived from the last line that set it and the number of toggles since then.
    """
    stays_open = F.concat(F.lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN)
    transitions_df = lines_df.withColumn("stays_open", stays_open)
    transitions_df = transitions_df.selectExpr(
        "*", "bigint(opens AND NOT stays_open) AS flip"
    )
    quote_states = (
        OrderedGroups.of(transitions_df, ["file"], ["split", "line"])
        .with_running_sum("flips", "flip")
        .with_previous(
            "last_set", F.expr("IF(opens = stays_open, flips + int(opens), NULL)")
        )
        .with_columns(
            starts_inside=F.expr("(zeroifnull(last_set) + flips - flip) % 2 = 1")
        )
        .staged()
    )
    record_start = F.expr("IF(starts_inside, NULL, struct(split, line))")
    tagged_df = quote_states.with_previous("record", record_start).rows
    return staged(
        tagged_df.select(
            *("file", "split", "line", "value", "starts_inside"),
            F.expr("IF(starts_inside, stays_open, opens) AS ends_inside"),
            F.coalesce(record_start, "record").alias("record"),
        )
    )


def _log_file_errors(files_df: DataFrame) -> None:
    for row in files_df.filter("fault IS NOT NULL").take(_MAX_LOGGED_FILES):
        log.error("Cannot read handles from %s: %s", row.file, row.fault)
