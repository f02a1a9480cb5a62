"""Parse X responses and load them into the account and tweet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import text, times
from creatorloom.operators.rows import explode_entries
from creatorloom.plans.discovery.roster import filter_to_roster
from creatorloom.plans.platforms.loading import (
    DEFAULTS,
    LoadOptions,
    loading,
    parse_valid_responses,
)
from creatorloom.settings import TWEETS_PER_RESPONSE
from creatorloom.sources.inputs import ROSTER, X_RESPONSES
from creatorloom.sources.tables import X_ACCOUNTS, X_TWEETS
from creatorloom.sources.warehouse import Warehouse

# Characters replaced with spaces in bios and tweets.
CHARS_TO_BLANK = '@#"/|'

_RESPONSE_FIELDS = """id: string, username: string, description: string, created_at: string,
    verified: boolean, location: string, public_metrics: struct<followers_count: bigint>,
    tweets: array<struct<id: string, text: string, created_at: string,
        public_metrics: struct<retweet_count: bigint, reply_count: bigint, like_count: bigint>>>"""


def parse_tweets(
    responses: DataFrame, tweets_per_response: int = TWEETS_PER_RESPONSE
) -> DataFrame:
    """Explode the first tweets of each response into rows with the cleaned account fields."""
    accounts = parse_valid_responses(responses, _RESPONSE_FIELDS).select(
        "seq",
        text.normalised("requested_handle").alias("handle"),
        "fetched_at",
        "reply.id",
        text.delete("reply.username", text.EMOJI).alias("username"),
        _clean_text("reply.description").alias("bio"),
        "reply.location",
        times.iso_instant("reply.created_at").alias("created_at"),
        F.zeroifnull("reply.public_metrics.followers_count").alias("followers"),
        F.expr("reply.verified IS TRUE AS is_verified"),
        "reply.tweets",
    )
    profile_columns = [
        name for name in accounts.columns if name not in ("seq", "tweets")
    ]
    tweets = explode_entries(
        accounts, F.slice("tweets", 1, tweets_per_response), ["seq", *profile_columns]
    )
    return tweets.select(
        "seq",
        "pos",
        *profile_columns,
        F.expr("entry.id AS tweet_id"),
        _clean_text("entry.text").alias("text"),
        times.iso_instant("entry.created_at").alias("published_at"),
        F.expr("entry.public_metrics.like_count AS likes"),
        F.expr("entry.public_metrics.retweet_count AS retweets"),
        F.expr("entry.public_metrics.reply_count AS comments_count"),
    )


def load(
    warehouse: Warehouse,
    data_dir: str,
    roster: DataFrame,
    options: LoadOptions = DEFAULTS,
) -> dict[str, int]:
    """Upsert accounts and tweets in one commit and return upserted row counts per table.

    Each account row holds the last tweet listed. A tweet is loaded only if its row also passes the
    account table's constraints, so its account always exists.
    """
    with loading(warehouse, X_ACCOUNTS.area, data_dir, options) as loader:
        tweets = parse_tweets(
            loader.landed(X_RESPONSES, roster), options.tweets_per_response
        )
        tweets = loader.stage(filter_to_roster(tweets, roster, "x"))
        loader.upsert(X_ACCOUNTS, tweets)
        loader.upsert(
            X_TWEETS, tweets.selectExpr("*", "id AS user_id"), also=[X_ACCOUNTS]
        )
    return loader.transaction.rows_written


def x_tweet_rows(
    spark: SparkSession, data_dir: str, tweets_per_response: int = TWEETS_PER_RESPONSE
) -> DataFrame:
    """Return the first tweets of each response, one row per tweet, with the account's profile."""
    return parse_tweets(
        X_RESPONSES.read(spark, data_dir), tweets_per_response
    ).distinct()


def x_load_accounts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run the X load for roster accounts and return the account table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load(warehouse, data_dir, ROSTER.read(spark, data_dir), options)
    return warehouse.read(X_ACCOUNTS)


def x_load_tweets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULTS,
) -> DataFrame:
    """Run the X load for roster accounts and return the tweet table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load(warehouse, data_dir, ROSTER.read(spark, data_dir), options)
    return warehouse.read(X_TWEETS)


def _clean_text(column: str) -> Column:
    return text.replace_with_space(
        text.delete(column, text.EMOJI), text.any_char_pattern(CHARS_TO_BLANK)
    )
