"""Predict a post's likes from features available before it is published.

The target is ``ln(1 + likes)``. The model has two parts: a table of each account's historical log
likes per follower, and a linear regression on that rate, the follower count, the caption and the
posting time.
"""

import logging
from datetime import timedelta

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text, times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.staging import staged
from creatorloom.plans.learning.models import (
    build_feature_vector,
    load_model,
    save_model,
)
from creatorloom.sources.inputs import STORED_POSTS, STORED_USERS
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ACCOUNT_RECORDS = Table(
    "post_likes_model",
    "account_records",
    "user_id string, posts bigint, log_rate_sum double",
)

# The like rate of an account with few posts is shrunk towards the global rate.
FEATURES = (
    "log_followers",
    "zeroifnull(log_rate_sum) / (1 + zeroifnull(posts))",
    "1d / (1 + zeroifnull(posts))",
    "sin(hour * pi() / 12)",
    "cos(hour * pi() / 12)",
    "double(weekday >= 5)",
    "ln(1 + caption_length)",
    "ln(1 + hashtags)",
)

_LOG_RATE = "ln(1d + like_count) - log_followers"


def build_post_features(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Build pre-publication features for timestamped posts from accounts with followers."""
    user_features = users.filter("follower_count > 0").selectExpr(
        "user_id", "ln(follower_count) AS log_followers"
    )
    post_features = posts.filter("posted_at IS NOT NULL").select(
        "post_id",
        "user_id",
        "posted_at",
        "like_count",
        times.utc_hour_of_day("posted_at").alias("hour"),
        F.weekday(times.utc_day("posted_at")).alias("weekday"),
        F.zeroifnull(F.length("post_caption")).alias("caption_length"),
        F.zeroifnull(F.regexp_count("post_caption", F.lit(text.HASHTAG))).alias(
            "hashtags"
        ),
    )
    return skew_safe_join(post_features, user_features, ["user_id"])


def train(warehouse: Warehouse, examples: DataFrame) -> None:
    """Fit and save the model on rows from ``build_post_features`` that have a like count."""
    examples = examples.filter("like_count >= 0")
    with warehouse.transaction(ACCOUNT_RECORDS.area) as transaction:
        transaction.replace(
            ACCOUNT_RECORDS,
            examples.groupBy("user_id").agg(
                F.count("*").alias("posts"), F.expr(f"sum({_LOG_RATE}) AS log_rate_sum")
            ),
        )
        # Exclude each post's own likes from its account statistics to avoid target leakage.
        account_stats = transaction.read(ACCOUNT_RECORDS)
        leave_one_out = skew_safe_join(
            examples, account_stats, ["user_id"]
        ).withColumns(
            {
                "posts": F.expr("posts - 1"),
                "log_rate_sum": F.expr(f"log_rate_sum - ({_LOG_RATE})"),
            }
        )
        transaction.marks["model"] = None
        if transaction.rows_written[ACCOUNT_RECORDS.name]:
            train_df = leave_one_out.select(
                build_feature_vector(map(F.expr, FEATURES)).alias("features"),
                F.expr("ln(1d + like_count) AS label"),
            )
            save_model(transaction, LinearRegression(solver="normal").fit(train_df))


def with_predictions(warehouse: Warehouse, posts: DataFrame) -> DataFrame:
    """Add the saved model's ``predicted_likes`` to the output of ``build_post_features``."""
    snapshot = warehouse.snapshot(ACCOUNT_RECORDS.area)
    if not snapshot.marks["model"]:
        return posts.withColumn("predicted_likes", F.lit(0.0))
    posts_with_stats = skew_safe_join(
        posts, snapshot.read(ACCOUNT_RECORDS), ["user_id"], "left"
    )
    model = load_model(snapshot, LinearRegressionModel)
    terms = (
        F.expr(feature) * float(weight)
        for feature, weight in zip(FEATURES, model.coefficients)
    )
    predictions = posts_with_stats.withColumn(
        "prediction", sum(terms, F.lit(model.intercept))
    )
    likes_sql = f"expm1(least(greatest(nanvl(prediction, 0d), 0d), ln({2**63}d)))"
    return predictions.selectExpr(
        *posts.columns, f"round({likes_sql}, 2) AS predicted_likes"
    )


def learned_post_likes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    held_out_period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Train on all but the newest posts, predict likes for every post and log the holdout RMSLE."""
    warehouse = Warehouse(spark, warehouse_dir)
    stored_posts = STORED_POSTS.read(spark, data_dir)
    cutoff = times.add_duration(
        stored_posts.agg(F.max("posted_at")).scalar(), -held_out_period
    )
    posts = build_post_features(STORED_USERS.read(spark, data_dir), stored_posts)
    posts = staged(posts.withColumn("held_out", F.col("posted_at") > cutoff))
    train(warehouse, posts.filter("NOT held_out"))

    metrics = Observation()
    eval_filter = "held_out AND like_count > 0"
    residual = "ln(1d + predicted_likes) - ln(1d + like_count)"
    predictions = with_predictions(warehouse, posts).observe(
        metrics,
        F.expr(f"sqrt(avg(IF({eval_filter}, pow({residual}, 2), NULL))) AS model"),
        F.expr(f"stddev_pop(IF({eval_filter}, ln(1d + like_count), NULL)) AS constant"),
    )
    predictions = staged(
        predictions.select("post_id", "like_count", "held_out", "predicted_likes")
    )
    log.info(
        "Post likes: held-out log error %(model)s; of a constant %(constant)s",
        metrics.get,
    )
    return predictions
