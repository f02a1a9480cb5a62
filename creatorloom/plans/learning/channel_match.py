"""Predict whether a matched YouTube channel belongs to the creator.

The classifier is trained on manually labelled roster rows.
"""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import latest_per_key
from creatorloom.operators.staging import staged
from creatorloom.plans.learning.models import (
    build_feature_vector,
    load_model,
    save_model,
)
from creatorloom.plans.platforms import instagram, youtube
from creatorloom.sources.inputs import FETCH_ORDER, ROSTER, YOUTUBE_CHANNEL_RESPONSES
from creatorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AREA = "channel_match_model"


def _overlap_coefficient_sql(left: str, right: str) -> str:
    intersection_size = f"array_size(array_intersect({left}, {right}))"
    return f"try_divide({intersection_size}, least(array_size({left}), array_size({right})))"


# Signals that two accounts share an owner. A feature is 0 if an account it needs was never fetched.
FEATURES = {
    "same_handle": "channel = creator",
    "contains_handle": "contains(channel, creator)",
    "handle_distance": "try_divide(levenshtein(channel, creator), length(channel || creator))",
    "claims_on_channel": "ln(claims)",
    "has_profile": "name_words IS NOT NULL",
    "has_channel": "title_words IS NOT NULL",
    "has_both": "name_words IS NOT NULL AND title_words IS NOT NULL",
    "name_in_title": _overlap_coefficient_sql("name_words", "title_words"),
    "title_in_handle": (
        "try_divide(array_size(filter(title_words, word -> contains(creator, word))),"
        " array_size(title_words))"
    ),
    "bio_in_description": _overlap_coefficient_sql("bio_words", "description_words"),
    "handle_in_description": "contains(description, creator)",
    "audience_gap": "abs(ln(nullif(followers, 0)) - ln(nullif(subscribers, 0)))",
}


def build_match_features(
    roster: DataFrame, profiles: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return ``id``, ``youtube_confirmed`` and ``features`` for roster rows with both usernames."""
    pairs = roster.dropna(subset=["instagram_username", "youtube_username"]).select(
        "id",
        "youtube_confirmed",
        text.normalised("instagram_username").alias("creator"),
        text.normalised("youtube_username").alias("channel"),
    )
    creators = profiles.select(
        F.expr("handle AS creator"),
        text.words("name").alias("name_words"),
        text.words("bio").alias("bio_words"),
        F.expr("follower_count AS followers"),
        *FETCH_ORDER,
    )
    candidates = channels.select(
        F.expr("username AS channel"),
        text.words("channel_title").alias("title_words"),
        text.words("channel_description").alias("description_words"),
        F.expr("lower(channel_description) AS description"),
        F.expr("subscriber_count AS subscribers"),
        *FETCH_ORDER,
    )
    channel_stats = pairs.groupBy("channel").agg(
        F.count_distinct("creator").alias("claims")
    )
    channel_stats = channel_stats.join(
        latest_per_key(candidates, ["channel"], FETCH_ORDER), "channel", "left"
    )
    creators = latest_per_key(creators, ["creator"], FETCH_ORDER)
    pairs = skew_safe_join(pairs, creators.drop(*FETCH_ORDER), ["creator"], "left")
    pairs = skew_safe_join(pairs, channel_stats.drop(*FETCH_ORDER), ["channel"])
    features = build_feature_vector(
        F.expr(f"zeroifnull(double({sql}))") for sql in FEATURES.values()
    )
    return pairs.select("id", "youtube_confirmed", features.alias("features"))


def train(warehouse: Warehouse, labelled: DataFrame) -> None:
    """Fit and save a logistic regression, or only the smoothed base rate if a class is missing."""
    positives, total = labelled.selectExpr(
        "count_if(youtube_confirmed)", "count(*)"
    ).first()
    with warehouse.transaction(AREA) as transaction:
        transaction.marks.update(model=None, base_rate=(positives + 1) / (total + 2))
        if 0 < positives < total:
            train_df = labelled.selectExpr(
                "features", "double(youtube_confirmed) AS label"
            )
            save_model(
                transaction, LogisticRegression(regParam=0.01, tol=1e-3).fit(train_df)
            )


def with_scores(warehouse: Warehouse, pairs: DataFrame) -> DataFrame:
    """Add the saved model's ``score`` (0 to 1) to the output of ``build_match_features``."""
    snapshot = warehouse.snapshot(AREA)
    if not snapshot.marks["model"]:
        return pairs.withColumn("score", F.lit(snapshot.marks["base_rate"]))
    scored = load_model(snapshot, LogisticRegressionModel).transform(pairs)
    score = F.round(vector_to_array("probability")[1], 6)
    return scored.select(*pairs.columns, score.alias("score"))


def learned_youtube_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on 80% of the labelled rows, score every roster match and log the holdout ROC AUC."""
    warehouse = Warehouse(spark, warehouse_dir)
    pairs = build_match_features(
        ROSTER.read(spark, data_dir),
        instagram.profiles(instagram.read_usable(spark, data_dir)),
        youtube.parse_channels(YOUTUBE_CHANNEL_RESPONSES.read(spark, data_dir)),
    )
    pairs = staged(pairs.selectExpr("*", "id % 5 = 0 AS held_out"))
    train(warehouse, pairs.filter("NOT held_out AND youtube_confirmed IS NOT NULL"))
    scored = with_scores(warehouse, pairs).select(
        "id", "youtube_confirmed", "held_out", "score"
    )

    holdout = scored.filter("held_out AND youtube_confirmed IS NOT NULL")
    test_df = holdout.selectExpr("score", "double(youtube_confirmed) AS label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
    log.info("Channel match: held-out area under the ROC curve %.3f", auc)
    return scored
