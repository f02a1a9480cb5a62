"""Graph analytics on caption mentions between Instagram accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorloom.functions import text
from creatorloom.operators import graph
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import explode_entries, latest_per_key
from creatorloom.operators.staging import staged
from creatorloom.plans.platforms import instagram
from creatorloom.sources.inputs import ENTRY_ORDER, FETCH_ORDER


def read_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``account``, ``followers`` and ``posts`` with raw mentions from each usable response."""
    responses = instagram.read_usable(spark, data_dir, ["id", "caption"])
    post_mentions = F.transform(
        instagram.LISTED_POSTS,
        lambda post: F.struct(
            post["id"].alias("post_id"),
            text.mentioned_accounts(post["caption"]).alias("mentions"),
        ),
    )
    return staged(
        responses.filter("account.username IS NOT NULL").select(
            *FETCH_ORDER,
            F.lower("account.username").alias("account"),
            F.zeroifnull("account.followers_count").alias("followers"),
            post_mentions.alias("posts"),
        )
    )


def build_mention_edges(mentions: DataFrame) -> DataFrame:
    """Build directed mention edges between known accounts, weighted by number of ``posts``.

    Uses the latest version of each post and excludes self-mentions.
    """
    exploded_posts = explode_entries(mentions, "posts", [*FETCH_ORDER, "account"])
    exploded_posts = exploded_posts.selectExpr(
        "entry.*", "account AS source", *ENTRY_ORDER
    )
    edges = (
        latest_per_key(
            exploded_posts.filter("post_id IS NOT NULL"), ["post_id"], ENTRY_ORDER
        )
        .selectExpr("source", "explode(mentions) AS target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("posts"))
    )
    known_accounts = mentions.selectExpr("account AS target").distinct()
    return skew_safe_join(edges, known_accounts, ["target"]).select(
        "source", "target", "posts"
    )


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention graph's edges, flagging reciprocal ones as ``mutual``."""
    pair_window = Window.partitionBy(
        F.least("source", "target"), F.greatest("source", "target")
    )
    is_mutual = F.count("*").over(pair_window) > 1
    return build_mention_edges(read_mentions(spark, data_dir)).withColumn(
        "mutual", is_mutual
    )


def mention_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank for accounts in the mention graph; scores sum to 1."""
    edges = staged(build_mention_edges(read_mentions(spark, data_dir)))
    scores = graph.page_rank(edges, "posts", iterations, damping)
    in_degrees = edges.groupBy(F.expr("target AS node")).count()
    return scores.join(in_degrees, "node", "left").selectExpr(
        "node AS account", "score", "zeroifnull(count) AS mentioned_by"
    )


def mention_hops(
    spark: SparkSession, data_dir: str, origin_followers: int = 1_000_000
) -> DataFrame:
    """Compute each account's shortest-path distance from any origin, or null if unreachable.

    Origins are accounts with at least ``origin_followers`` followers.
    """
    mentions = read_mentions(spark, data_dir)
    profiles = mentions.selectExpr("account AS node", "followers", *FETCH_ORDER)
    accounts = staged(latest_per_key(profiles, ["node"], FETCH_ORDER))
    origins = accounts.filter(F.col("followers") >= origin_followers)
    return accounts.join(
        graph.shortest_hops(build_mention_edges(mentions), origins), "node", "left"
    ).selectExpr("node AS account", "hops", "origin AS nearest_origin")


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the mention graph, identifying each by its minimum account name."""
    members = graph.detect_communities(
        build_mention_edges(read_mentions(spark, data_dir))
    )
    communities = members.groupBy("label").agg(
        F.min("node").alias("community"), F.count("*").alias("community_size")
    )
    return skew_safe_join(members, communities, ["label"]).selectExpr(
        "node AS account", "community", "community_size", "degree AS neighbours"
    )
