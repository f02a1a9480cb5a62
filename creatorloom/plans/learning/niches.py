"""Predict the search keyword that best fits a creator's bio.

The model is multinomial naive Bayes. Word and keyword weights are stored in tables rather than an
in-memory matrix, so the vocabulary size does not need to be capped.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.staging import staged
from creatorloom.plans.discovery import search
from creatorloom.settings import HOSTS, MIN_FOLLOWERS, Hosts
from creatorloom.sources.inputs import SERP_PAGES, STORED_USERS
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Weights are logarithms scaled by 1e6 and stored as integers. Integer sums are order-independent,
# so identical bios always get identical scores.
WORD_WEIGHTS = Table(
    "niche_model", "word_weights", "word string, keyword string, weight bigint"
)
KEYWORD_WEIGHTS = Table(
    "niche_model", "keyword_weights", "keyword string, prior bigint, word_cost bigint"
)

_CODE_POINT_SUM = """aggregate(
    regexp_extract_all(user_id, '(?s).', 0), 0L, (total, letter) -> total + ascii(letter))"""


def with_known_keywords(users: DataFrame, search_hits: DataFrame) -> DataFrame:
    """Return ``user_id``, ``bio`` and ``known_keyword``, the user's most common search keyword."""
    top_keywords = (
        search_hits.selectExpr("seq", "pos", "lower(handle) AS account", "keyword")
        .distinct()
        .groupBy("account", "keyword")
        .count()
        .groupBy("account")
        .agg(F.expr("min_by(keyword, struct(-count, keyword)) AS known_keyword"))
    )
    accounts = users.selectExpr("user_id", "bio", "lower(username) AS account")
    return skew_safe_join(accounts, top_keywords, ["account"], "left").drop("account")


def train(warehouse: Warehouse, labelled: DataFrame, smoothing: float = 0.5) -> None:
    """Fit and save the model on rows with a ``bio`` and a ``known_keyword``."""
    bios = labelled.select(
        F.expr("known_keyword AS keyword"), text.words("bio").alias("words")
    )
    tokens = bios.selectExpr("keyword", "explode(words) AS word")
    word_weights = tokens.groupBy("word", "keyword").agg(
        (F.log1p(F.count("*") / smoothing) * 1e6).alias("weight")
    )
    vocab_size = tokens.agg(F.greatest(F.count_distinct("word"), F.lit(1))).scalar()
    keyword_weights = (
        bios.groupBy("keyword")
        .agg(F.expr("ln(count(*)) * 1e6 AS prior"), F.expr("sum(size(words)) AS uses"))
        .withColumn("word_cost", F.log(vocab_size * smoothing + F.col("uses")) * 1e6)
    )
    with warehouse.transaction(WORD_WEIGHTS.area) as transaction:
        transaction.replace(WORD_WEIGHTS, word_weights)
        transaction.replace(KEYWORD_WEIGHTS, keyword_weights)


def with_predictions(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Add the saved model's ``predicted_keyword`` to rows with a ``user_id`` and a ``bio``.

    Only keywords whose training vocabulary overlaps the bio are scored. If there are none, fall
    back to the keyword with the highest prior.
    """
    snapshot = warehouse.snapshot(WORD_WEIGHTS.area)
    keyword_weights = snapshot.read(KEYWORD_WEIGHTS)
    tokens = users.select("user_id", text.words("bio").alias("words"))
    tokens = tokens.selectExpr(
        "user_id", "size(words) AS length", "explode(words) AS word"
    )
    candidates = (
        skew_safe_join(tokens, snapshot.read(WORD_WEIGHTS), ["word"])
        .groupBy("user_id", "length", "keyword")
        .agg(F.sum("weight").alias("weight"))
    )
    cost_sql = "length * word_cost - prior - weight"
    best_keywords = (
        skew_safe_join(candidates, keyword_weights, ["keyword"])
        .groupBy("user_id")
        .agg(
            F.expr(f"min_by(keyword, struct({cost_sql}, keyword)) AS predicted_keyword")
        )
    )
    fallback = keyword_weights.agg(
        F.expr("min_by(keyword, struct(-prior, keyword))")
    ).scalar()
    predictions = users.join(best_keywords, "user_id", "left")
    return predictions.withColumn(
        "predicted_keyword", F.coalesce("predicted_keyword", fallback)
    )


def learned_creator_keyword(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_followers: int = MIN_FOLLOWERS,
    hosts: Hosts = HOSTS,
) -> DataFrame:
    """Train on 80% of the labelled users, predict every user's niche and log holdout accuracy."""
    warehouse = Warehouse(spark, warehouse_dir)
    search_hits = search.extract_profile_hits(
        SERP_PAGES.read(spark, data_dir), min_followers, hosts
    )
    users = with_known_keywords(STORED_USERS.read(spark, data_dir), search_hits)
    users = staged(users.selectExpr("*", f"{_CODE_POINT_SUM} % 5 = 0 AS held_out"))
    train(warehouse, users.filter("NOT held_out AND known_keyword IS NOT NULL"))
    predictions = staged(with_predictions(warehouse, users).drop("bio"))

    accuracy = predictions.filter("held_out").selectExpr(
        "avg(int(predicted_keyword = known_keyword))"
    )
    log.info("Creator keyword: held-out accuracy %s", *accuracy.first())
    return predictions
