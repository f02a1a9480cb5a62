"""Detect Instagram accounts that may have bought followers or likes.

Each account is compared with its peers. There are three risk signals: a spike in followers, far
fewer likes per follower than accounts of a similar size, and far more likes per follower or per
comment. A high score flags an account for review; it is not proof.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import times
from creatorloom.operators.rows import explode_entries, latest_per_key, union_all
from creatorloom.operators.staging import staged
from creatorloom.plans.analytics.audience import with_previous_observation
from creatorloom.plans.platforms import instagram
from creatorloom.sources.inputs import (
    AUDIENCE_AUDITS,
    ENTRY_ORDER,
    FETCH_ORDER,
    STORED_POSTS,
    STORED_USERS,
)

# Default score for accounts with no evidence: roughly the base rate among audited accounts.
UNKNOWN_SCORE = 0.15

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the spread, so low variance among peers doesn't exaggerate small differences.
_MIN_LOG_SPREAD = 0.25


def compute_follower_spikes(
    observations: DataFrame, organic_daily_growth: float = 0.01
) -> DataFrame:
    """Return each account's latest ``followers`` and largest relative gain above organic growth.

    The gain is null for accounts with only one observation.
    """
    days = times.elapsed("previous_at", "fetched_at", times.DAY)
    excess_growth = (
        F.expr("followers / previous_followers - 1") - days * organic_daily_growth
    )
    return (
        with_previous_observation(observations.distinct())
        .groupBy("user_id")
        .agg(
            F.expr("max_by(followers, struct(fetched_at, seq)) AS followers"),
            F.max(F.when(excess_growth < 0, 0.0).otherwise(excess_growth)).alias(
                "largest_jump"
            ),
        )
    )


def compute_engagement_z_scores(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute robust z-scores for size-adjusted likes per follower and for likes per comment.

    Larger accounts get fewer likes per follower, so that rate is detrended first. Z-scores are
    shrunk towards 0 for accounts with few posts, since small samples are less reliable.
    """
    post_stats = (
        posts.filter("like_count > 0")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("posts"),
            F.expr("avg(ln(like_count)) AS log_likes"),
            F.expr(
                "avg(ln(like_count) - ln(1d + comments_count)) AS likes_per_comment"
            ),
        )
    )
    accounts = staged(
        users.filter("follower_count > 0")
        .join(post_stats, "user_id")
        .selectExpr(
            "user_id",
            "posts",
            "ln(follower_count) AS size",
            "log_likes - ln(follower_count) AS like_rate",
            "likes_per_comment",
        )
    )
    slope_sql = (
        "covar_pop(like_rate, size) / (var_pop(size) + 1 / greatest(count(*), 1))"
    )
    slope = accounts.selectExpr(slope_sql).first()[0] or 0.0
    accounts = accounts.withColumn(
        "like_rate", F.col("like_rate") - slope * F.col("size")
    )
    metrics = ("like_rate", "likes_per_comment")
    quartiles_df = accounts.agg(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in metrics)
    )
    z_scores = []
    for name, quartiles in zip(metrics, quartiles_df.first()):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        robust_stddev = max((q3 - q1) / _NORMAL_IQR, _MIN_LOG_SPREAD)
        z_score = (F.col(name) - median) / robust_stddev * F.expr("posts / (posts + 1)")
        z_scores.append(z_score.alias(f"{name}_z"))
    return accounts.select("user_id", *z_scores)


def compute_inflation_scores(
    users: DataFrame, posts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return a ``score`` (0 to 1) and its underlying signals for each stored or observed account.

    Each signal maps to a risk from 0 to 1, and the score is the probability that at least one
    applies. Accounts with neither two follower counts nor a liked post are labelled 'no_evidence'.
    """
    risk_exprs = {
        "follower_jump": "zeroifnull(largest_jump) / 0.25",
        "idle_audience": "2 * greatest(-like_rate_z - 1, 0)",
        "unearned_likes": "greatest(2 * like_rate_z - 2.5, likes_per_comment_z / 4 - 1, 0)",
    }
    signals = (
        users.select("user_id", "username", "follower_count")
        .join(compute_follower_spikes(observations), "user_id", "full")
        .join(compute_engagement_z_scores(users, posts), "user_id", "left")
    )
    risk_structs = ", ".join(
        f"struct({weight} AS weight, '{name}' AS name)"
        for name, weight in risk_exprs.items()
    )
    is_unknown = "coalesce(largest_jump, like_rate_z) IS NULL"
    main_signal_sql = f"""CASE
        WHEN {is_unknown} THEN 'no_evidence'
        WHEN strongest.weight > 0 THEN strongest.name
    END AS main_sign"""
    return signals.selectExpr("*", f"greatest({risk_structs}) AS strongest").selectExpr(
        "user_id",
        "username",
        "coalesce(followers, follower_count) AS followers",
        "largest_jump",
        "like_rate_z",
        "likes_per_comment_z",
        f"IF({is_unknown}, {UNKNOWN_SCORE}d, 1 - exp(-({' + '.join(risk_exprs.values())}))) AS score",
        main_signal_sql,
    )


def build_scoring_inputs(
    users: DataFrame, posts: DataFrame, parsed_responses: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge stored users and posts with usable responses for ``compute_inflation_scores``.

    Stored follower counts are included as observations, timestamped with the earliest fetch time.
    """
    profile_fields = ("id AS user_id", "username", "followers_count AS follower_count")
    fetched_profiles = staged(
        parsed_responses.selectExpr(
            *FETCH_ORDER,
            *(f"account.{field}" for field in profile_fields),
            instagram.LISTED_POSTS,
        ).filter("user_id IS NOT NULL")
    )
    stored_profiles = users.select("user_id", "username", "follower_count").withColumns(
        {
            "fetched_at": fetched_profiles.agg(F.min("fetched_at")).scalar(),
            "seq": F.lit(-(2**63)),
        }
    )
    profiles = stored_profiles.unionByName(fetched_profiles.drop("data"))
    sort_key = F.struct(*FETCH_ORDER)
    latest_profiles = profiles.groupBy("user_id").agg(
        F.max_by("username", F.when(F.isnotnull("username"), sort_key)).alias(
            "username"
        ),
        F.max_by(
            "follower_count", F.struct(F.expr("follower_count > 0"), sort_key)
        ).alias("follower_count"),
    )
    fetched_posts = explode_entries(
        fetched_profiles, "data", ["user_id", *FETCH_ORDER]
    ).selectExpr(
        "user_id",
        *ENTRY_ORDER,
        "entry.id AS post_id",
        "entry.like_count",
        "entry.comments_count",
    )
    stored_posts = posts.select("post_id", "user_id", "like_count", "comments_count")
    valid_posts = union_all([stored_posts, fetched_posts]).dropna(
        subset=["post_id", "like_count"]
    )
    observations = profiles.filter("follower_count > 0").selectExpr(
        "seq", "user_id", "fetched_at", "follower_count AS followers"
    )
    return (
        latest_profiles,
        latest_per_key(valid_posts, ["post_id"], ENTRY_ORDER),
        observations,
    )


def inflated_audience_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each Instagram account is to have bought followers or likes."""
    parsed_responses = instagram.read_usable(
        spark, data_dir, ["id", "like_count", "comments_count"]
    )
    users = STORED_USERS.read(spark, data_dir)
    posts = STORED_POSTS.read(spark, data_dir)
    return compute_inflation_scores(
        *build_scoring_inputs(users, posts, parsed_responses)
    )


def compute_audit_agreement(scores: DataFrame, audits: DataFrame) -> DataFrame:
    """Count accounts flagged by their latest audit, per main signal and 0.2-wide score bucket."""
    conclusive_audits = audits.filter("inflated IS NOT NULL")
    latest_audits = latest_per_key(
        conclusive_audits, ["user_id"], ["audited_at", "audit_id"]
    )
    return (
        scores.join(latest_audits, "user_id", "left")
        .groupBy(
            F.expr("coalesce(main_sign, 'none') AS main_sign"),
            F.expr("least(floor(5 * score), 4) / 5d AS score_from"),
        )
        .agg(
            F.count("*").alias("accounts"),
            F.count("inflated").alias("audited"),
            F.count_if("inflated").alias("inflated"),
        )
        .selectExpr("*", "try_divide(inflated, audited) AS inflated_share")
    )


def inflation_audit_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inflation scores with audit results to show which signals and scores are reliable."""
    scores = inflated_audience_scores(spark, data_dir)
    return compute_audit_agreement(scores, AUDIENCE_AUDITS.read(spark, data_dir))
