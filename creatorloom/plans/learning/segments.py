"""Cluster creators into segments by follower count, average likes and post count."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.operators.staging import staged
from creatorloom.plans.learning.models import (
    build_feature_vector,
    load_model,
    save_model,
)
from creatorloom.sources.inputs import STORED_POSTS, STORED_USERS
from creatorloom.sources.warehouse import Warehouse

AREA = "segment_model"
FEATURES = ("log_followers", "log_likes", "log_posts")

# Floating-point error alone can give a constant feature a standard deviation this small.
_SPREAD_EPSILON = 1e-12


def build_creator_features(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each user who has followers and a post with a like count."""
    post_stats = (
        posts.filter("like_count >= 0")
        .groupBy("user_id")
        .agg(
            F.expr("ln(1 + avg(like_count)) AS log_likes"),
            F.expr("ln(count(*)) AS log_posts"),
        )
    )
    user_features = users.filter("follower_count > 0").selectExpr(
        "user_id", "ln(follower_count) AS log_followers"
    )
    return user_features.join(post_stats, "user_id")


def train(
    warehouse: Warehouse, creators: DataFrame, segments: int = 5, seed: int = 1
) -> None:
    """Fit and save k-means, along with each non-constant feature's mean and standard deviation.

    If all features are constant, no model is fitted and all creators share one segment.
    """
    feature_stats = creators.select(
        *(F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES)
    )
    scaling = {
        name: (mean, stddev)
        for name, (mean, stddev) in feature_stats.first().asDict().items()
        if stddev is not None and stddev > _SPREAD_EPSILON
    }
    with warehouse.transaction(AREA) as transaction:
        transaction.marks.update(scaling=scaling, model=None)
        if scaling:
            kmeans = KMeans(k=segments, seed=seed, maxIter=100, tol=0.02)
            save_model(transaction, kmeans.fit(_scale_features(creators, scaling)))


def with_segments(warehouse: Warehouse, creators: DataFrame) -> DataFrame:
    """Add the nearest saved centroid's 1-based ``segment`` to ``build_creator_features`` rows."""
    snapshot = warehouse.snapshot(AREA)
    if not snapshot.marks["model"]:
        return creators.withColumn("segment", F.lit(1))
    predictions = load_model(snapshot, KMeansModel).transform(
        _scale_features(creators, snapshot.marks["scaling"])
    )
    return predictions.selectExpr(*creators.columns, "prediction + 1 AS segment")


def learned_creator_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Fit and save the clustering model, then assign every stored creator to a segment."""
    users = STORED_USERS.read(spark, data_dir)
    posts = STORED_POSTS.read(spark, data_dir)
    creators = staged(build_creator_features(users, posts))
    warehouse = Warehouse(spark, warehouse_dir)
    train(warehouse, creators, segments)
    return with_segments(warehouse, creators)


def _scale_features(
    creators: DataFrame, scaling: dict[str, Sequence[float]]
) -> DataFrame:
    scaled = (
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in sorted(scaling.items())
    )
    return creators.withColumn("features", build_feature_vector(scaled))
