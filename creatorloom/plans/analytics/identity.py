"""Entity resolution: link roster rows and handles that belong to the same creator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.operators.graph import connected_components
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.similarity import fuzzy_join_names
from creatorloom.plans.discovery import roster
from creatorloom.sources.inputs import ROSTER


def build_identity_clusters(roster_rows: DataFrame) -> DataFrame:
    """Cluster roster rows that are linked by shared accounts, directly or transitively.

    YouTube channels confirmed not to belong to the creator are excluded from linking.
    """
    accounts = roster.unpivot_accounts(roster_rows, "id", "youtube_confirmed")
    accounts = accounts.filter(
        "platform != 'youtube' OR youtube_confirmed IS NOT FALSE"
    )
    # Link each row to the minimum id for its account to avoid generating all pairs.
    min_ids = accounts.groupBy("platform", "handle").agg(F.min("id").alias("target"))
    edges = skew_safe_join(accounts, min_ids, ["platform", "handle"])
    components = connected_components(edges.selectExpr("id AS source", "target"))
    non_root_counts = components.groupBy(F.expr("component AS cluster_id")).agg(
        F.count("*").alias("others")
    )
    cluster_assignments = (
        roster_rows.select("id")
        .join(components.toDF("id", "component"), "id", "left")
        .selectExpr("id", "coalesce(component, id) AS cluster_id")
    )
    return skew_safe_join(
        cluster_assignments, non_root_counts, ["cluster_id"], "left"
    ).selectExpr("id", "cluster_id", "1 + zeroifnull(others) AS cluster_size")


def creator_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roster rows by creator, using each cluster's minimum ``id`` as its identifier."""
    return build_identity_clusters(ROSTER.read(spark, data_dir))


def find_handle_candidates(roster_rows: DataFrame, min_length: int = 5) -> DataFrame:
    """Find exact, substring and fuzzy matches for Instagram handles on other platforms.

    Instagram handles shorter than ``min_length`` are skipped: they cause too many false positives.
    """
    instagram_handles = roster.get_distinct_handles(roster_rows, "instagram").toDF(
        "instagram_handle"
    )
    instagram_handles = instagram_handles.filter(
        F.length("instagram_handle") >= min_length
    )
    other_accounts = (
        roster.unpivot_accounts(roster_rows)
        .filter("platform != 'instagram'")
        .distinct()
    )
    return fuzzy_join_names(
        instagram_handles, "instagram_handle", other_accounts, "handle"
    )


def similar_handle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate cross-platform matches for the entire roster."""
    return find_handle_candidates(ROSTER.read(spark, data_dir))
