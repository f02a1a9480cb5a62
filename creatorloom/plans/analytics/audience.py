"""Profile history and audience growth metrics, derived from successive fetches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorloom.functions import times
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.ordered import OrderedGroups, as_of_join
from creatorloom.operators.rows import latest_per_key, union_all
from creatorloom.operators.staging import staged
from creatorloom.plans.discovery import roster
from creatorloom.plans.platforms import instagram, tiktok, x, youtube
from creatorloom.plans.platforms.loading import DEFAULTS, LoadOptions
from creatorloom.sources import inputs
from creatorloom.sources.inputs import ENTRY_ORDER, FETCH_ORDER
from creatorloom.sources.warehouse import Warehouse

TRACKED_PROFILE_COLUMNS = ("username", "name", "bio")

AUDIENCE_COLUMNS = {
    "instagram": "instagram_followers",
    "youtube": "youtube_subscribers",
    "tiktok": "tiktok_followers",
    "x": "x_followers",
}


def build_profile_history(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's username, name and bio."""
    profile_expr = f"struct({', '.join(TRACKED_PROFILE_COLUMNS)}) AS profile"
    fetches = profiles.filter("user_id IS NOT NULL").selectExpr(
        "user_id", *FETCH_ORDER, profile_expr
    )
    versioned_fetches = (
        OrderedGroups.of(fetches.distinct(), ["user_id"], FETCH_ORDER)
        .with_previous("previous", "profile")
        .with_running_sum("version_no", F.expr("IF(profile <=> previous, 0, 1)"))
        .rows
    )
    # A fetch with a changed profile is emitted twice, as it also sets the prior version's valid_to.
    close_flags_expr = (
        "IF(previous IS NULL OR profile <=> previous, array(0), array(0, 1))"
    )
    version_events = versioned_fetches.selectExpr(
        "*", f"explode({close_flags_expr}) AS closes"
    )
    versions = version_events.groupBy(
        "user_id", F.expr("int(version_no - closes) AS version_no")
    ).agg(
        F.expr("min(profile) FILTER (WHERE closes = 0) AS profile"),
        F.expr("min(fetched_at) AS valid_from"),
        F.expr("min(fetched_at) FILTER (WHERE closes = 1) AS valid_to"),
        F.expr("count_if(closes = 0) AS observations"),
    )
    return versions.select(
        "user_id", "version_no", "profile.*", "valid_from", "valid_to", "observations"
    )


def profile_change_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the Instagram profile history, preserving the versions that upserts overwrite."""
    versions = build_profile_history(
        instagram.profiles(instagram.read_usable(spark, data_dir))
    )
    return Warehouse(spark, warehouse_dir).publish("profile_history", versions)


def build_daily_follower_series(observations: DataFrame) -> DataFrame:
    """Build a forward-filled daily series per account, from its first to its last observation.

    Observations are first reduced to one per day, which bounds the size of each window partition.
    """
    daily_followers = observations.groupBy(
        "user_id", times.utc_day("fetched_at").alias("day")
    ).agg(F.max_by("followers", F.struct(*FETCH_ORDER)).alias("followers"))
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    forward_filled = daily_followers.withColumn("next_day", next_day).selectExpr(
        "*", "explode(sequence(day, coalesce(next_day - 1, day))) AS series_day"
    )
    series_window = Window.partitionBy("user_id").orderBy("series_day")
    return forward_filled.select(
        "user_id",
        "series_day",
        "followers",
        F.expr("series_day = day AS observed"),
        (F.col("followers") - F.lag("followers", 1).over(series_window)).alias(
            "change_1d"
        ),
        (F.col("followers") - F.lag("followers", 7).over(series_window)).alias(
            "change_7d"
        ),
    )


def follower_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily Instagram follower counts per account, with one-day and seven-day changes."""
    return build_daily_follower_series(
        instagram.extract_follower_observations(instagram.read_usable(spark, data_dir))
    )


def with_previous_observation(observations: DataFrame) -> DataFrame:
    """Add ``previous_at`` and ``previous_followers`` to deduplicated follower observations."""
    groups = OrderedGroups.of(observations, ["user_id"], FETCH_ORDER)
    return groups.with_previous(
        "previous", F.struct("fetched_at", "followers")
    ).rows.selectExpr(
        *observations.columns,
        "previous.fetched_at AS previous_at",
        "previous.followers AS previous_followers",
    )


def with_followers_at_post_time(posts: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the follower count as of each post, falling back to the earliest later observation."""
    posts_with_observation = as_of_join(
        posts, observations, "user_id", "posted_at", FETCH_ORDER
    )
    earliest_observations = observations.groupBy("user_id").agg(
        F.min_by(F.struct(*observations.columns), F.struct(*FETCH_ORDER)).alias(
            "earliest"
        )
    )
    basis_expr = """CASE
        WHEN observation IS NOT NULL THEN 'before'
        WHEN earliest IS NOT NULL THEN 'after'
        ELSE 'none'
    END AS basis"""
    return skew_safe_join(
        posts_with_observation, earliest_observations, ["user_id"], "left"
    ).selectExpr(
        *posts.columns,
        basis_expr,
        "coalesce(observation, earliest).followers AS followers",
        "coalesce(observation, earliest).fetched_at AS observed_at",
    )


def followers_at_post_time(
    spark: SparkSession, data_dir: str, options: LoadOptions = DEFAULTS
) -> DataFrame:
    """Compute each fetched Instagram post's like rate using the follower count at posting time."""
    responses = instagram.read_usable(
        spark, data_dir, ["id", "like_count", "timestamp"]
    )
    fetches = staged(
        responses.filter("account.id IS NOT NULL").select(
            *FETCH_ORDER,
            F.expr("account.id AS user_id"),
            F.expr("account.followers_count AS followers"),
            instagram.recent_entries(options).alias("recent"),
        )
    )
    exploded_posts = fetches.selectExpr("*", "inline(recent)").selectExpr(
        "post.id AS post_id",
        "user_id",
        "posted_at",
        "zeroifnull(post.like_count) AS like_count",
        *ENTRY_ORDER,
    )
    posts = latest_per_key(
        exploded_posts.filter("post_id IS NOT NULL"), ["post_id"], ENTRY_ORDER
    )
    observations = fetches.filter("followers > 0").drop("recent").distinct()
    posts_with_followers = with_followers_at_post_time(
        posts.drop(*ENTRY_ORDER), observations
    )
    return posts_with_followers.selectExpr("*", "like_count / followers AS like_rate")


def compute_view_velocity(stats: DataFrame) -> DataFrame:
    """Compute average and peak views per day for videos with views at two or more fetch times."""
    observations = (
        stats.filter("video_views > 0")
        .groupBy("video_id", "fetched_at")
        .agg(F.expr("max_by(video_views, struct(seq, pos)) AS views"))
    )
    groups = OrderedGroups.of(observations, ["video_id"], ["fetched_at"])
    intervals = groups.with_previous("previous", F.struct("fetched_at", "views")).rows
    interval_days = times.elapsed("previous.fetched_at", "fetched_at", times.DAY)
    video_metrics = intervals.groupBy("video_id").agg(
        F.count("*").alias("observations"),
        F.min_by("views", "fetched_at").alias("first_views"),
        F.max_by("views", "fetched_at").alias("last_views"),
        times.elapsed(F.min("fetched_at"), F.max("fetched_at"), times.DAY).alias(
            "days"
        ),
        F.max(F.expr("views - previous.views") / interval_days).alias(
            "peak_views_per_day"
        ),
        F.expr("count_if(views < previous.views) AS drops"),
    )
    return video_metrics.filter("observations >= 2").selectExpr(
        "video_id",
        "observations",
        "first_views",
        "last_views",
        "(last_views - first_views) / days AS views_per_day",
        "peak_views_per_day",
        "drops",
    )


def video_view_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each YouTube video's view growth rate and number of view count decreases."""
    return compute_view_velocity(
        youtube.parse_video_stats(inputs.YOUTUBE_STATS_RESPONSES.read(spark, data_dir))
    )


def read_latest_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest positive ``audience`` size for each ``platform`` and requested ``handle``."""
    channels = youtube.parse_channels(
        inputs.YOUTUBE_CHANNEL_RESPONSES.read(spark, data_dir)
    )
    tiktok_pages = tiktok.parse(inputs.TIKTOK_PAGES.read(spark, data_dir))
    sources = {
        "instagram": (
            instagram.read_usable(spark, data_dir),
            "handle",
            "account.followers_count",
        ),
        "youtube": (channels, "username", "subscriber_count"),
        "tiktok": (tiktok.profiles(tiktok_pages), "username", "followers"),
        "x": (
            x.parse_tweets(inputs.X_RESPONSES.read(spark, data_dir)),
            "handle",
            "followers",
        ),
    }
    audience_sizes = union_all(
        df.selectExpr(
            f"'{platform}' AS platform",
            f"{handle_col} AS handle",
            f"{size_col} AS size",
            *FETCH_ORDER,
        )
        for platform, (df, handle_col, size_col) in sources.items()
    )
    latest_audience_expr = (
        "max_by(size, IF(size > 0, struct(fetched_at, seq), NULL)) AS audience"
    )
    return audience_sizes.groupBy("platform", "handle").agg(
        F.expr(latest_audience_expr)
    )


def compute_cross_platform_reach(
    roster_rows: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Pivot audience sizes to one row per creator, using their latest roster row's accounts."""
    keyed_roster = roster_rows.select(
        roster.roster_handle("instagram").alias("instagram_handle"),
        "id",
        *(f"{platform}_username" for platform in roster.PLATFORMS),
    )
    creators = latest_per_key(
        keyed_roster.dropna(subset="instagram_handle"), ["instagram_handle"], ["id"]
    )
    accounts = roster.unpivot_accounts(creators, "instagram_handle")
    return (
        skew_safe_join(accounts, audiences, ["platform", "handle"], "left")
        .groupBy("instagram_handle")
        .agg(
            *(
                F.expr(
                    f"max(audience) FILTER (WHERE platform = '{platform}') AS {column}"
                )
                for platform, column in AUDIENCE_COLUMNS.items()
            ),
            F.expr("int(count(audience)) AS platforms"),
            F.expr("try_sum(zeroifnull(audience)) AS total_reach"),
        )
    )


def creator_cross_platform_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster creator's latest audience size per platform and in total."""
    roster_rows = inputs.ROSTER.read(spark, data_dir)
    return compute_cross_platform_reach(
        roster_rows, read_latest_audiences(spark, data_dir)
    )
