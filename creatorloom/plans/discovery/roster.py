"""Read per-platform account lists from the roster, a handle mapping from any source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text
from creatorloom.operators.bloom import apply_bloom_filter
from creatorloom.operators.joins import skew_safe_join
from creatorloom.sources.inputs import ROSTER

PLATFORMS = ("instagram", "youtube", "tiktok", "x")


def roster_handle(platform: str) -> Column:
    """Return a roster row's normalised ``platform`` handle, or null if it is null or blank.

    X handles are often entered with a leading ``@``, which is not part of the handle.
    """
    handle = text.normalised(f"{platform}_username")
    return text.null_if_empty(
        text.without_leading_at(handle) if platform == "x" else handle
    )


def unpivot_accounts(roster: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the roster to ``id_columns``, ``platform`` and ``handle``, keeping duplicates."""
    handles = (roster_handle(platform).alias(platform) for platform in PLATFORMS)
    return (
        roster.select(*id_columns, *handles)
        .unpivot(list(id_columns), list(PLATFORMS), "platform", "handle")
        .filter("handle IS NOT NULL")
    )


def select_roster_handles(roster: DataFrame, platform: str) -> DataFrame:
    """Return the non-null ``handle`` values for a platform, including duplicates."""
    return roster.select(roster_handle(platform).alias("handle")).filter(
        "handle IS NOT NULL"
    )


def get_distinct_handles(roster: DataFrame, platform: str) -> DataFrame:
    """Return the distinct ``handle`` values for a platform."""
    return select_roster_handles(roster, platform).distinct()


def compute_roster_digest(roster: DataFrame, platform: str) -> tuple[int, str]:
    """Return the row count of ``select_roster_handles`` and a digest for change detection."""
    agg_exprs = "count(*)", "sum(CAST(xxhash64(handle) AS decimal(19)))"
    count, checksum = (
        select_roster_handles(roster, platform).selectExpr(*agg_exprs).first()
    )
    return count, f"{count}:{checksum}"


def filter_to_roster(
    df: DataFrame, roster: DataFrame, platform: str, handle_column: str = "handle"
) -> DataFrame:
    """Keep the rows whose ``handle_column`` matches a roster handle for ``platform``."""
    # A semi join would be pushed below the parsing of ``df`` and shuffle raw payloads.
    handles = get_distinct_handles(roster, platform).toDF(handle_column)
    return skew_safe_join(df, handles, [handle_column])


def prefilter_by_handles(
    responses: DataFrame, handles: DataFrame, max_handles: int
) -> DataFrame:
    """Keep the responses for ``handles``, plus a few Bloom filter false positives.

    ``max_handles`` is an upper bound on the number of handles.
    """
    return apply_bloom_filter(
        responses, text.normalised("requested_handle"), handles, max_handles
    )


def prefilter_by_roster(
    responses: DataFrame, roster: DataFrame, platform: str
) -> DataFrame:
    """Drop nearly all responses for handles not in the roster before parsing.

    The Bloom filter allows false positives, so ``filter_to_roster`` must still be applied.
    """
    handles = select_roster_handles(roster, platform)
    return prefilter_by_handles(responses, handles, handles.count())


def roster_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts processed by the platform loads, with roster row counts."""
    accounts = unpivot_accounts(ROSTER.read(spark, data_dir))
    return accounts.groupBy("platform", "handle").agg(F.count("*").alias("roster_rows"))
