"""Check approximate aggregations and community detection against exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from creatorloom.plans.analytics import engagement, hashtags, keywords, mentions
from creatorloom.sources import inputs
from tests.support import brute_force
from tests.support.brute_force import grouped
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    sql_rows,
    write_tables,
)


def test_keyword_reach_is_within_five_percent_at_every_grain(spark, large_sample_dir):
    handles_by_group = defaultdict(list)
    for block in brute_force.blocks(large_sample_dir):
        day = block["fetched_at"].date()
        keyword = block["keyword"]
        week = str(day - timedelta(days=day.weekday()))
        group_keys = [
            ("keyword_week", keyword, week),
            ("keyword", keyword, "all"),
            ("week", "all", week),
        ]
        for group_key in (
            [*group_keys, ("all", "all", "all")] if block["handle"] else []
        ):
            handles_by_group[group_key].append(block["handle"].lower())
    rows = keywords.approx_keyword_reach(spark, large_sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(handles_by_group)
    for row in rows:
        distinct_count = len(set(handles_by_group[row[:3]]))
        assert row.blocks == len(handles_by_group[row[:3]])
        assert abs(row.approx_handles - distinct_count) <= max(2, 0.05 * distinct_count)


def test_like_quantiles_are_within_half_a_percent_in_rank(spark, large_sample_dir):
    likes_by_month = defaultdict(list)
    for post in read_rows(large_sample_dir, inputs.STORED_POSTS):
        if post["posted_at"] and post["like_count"] is not None:
            likes_by_month[post["posted_at"].date().replace(day=1)].append(
                post["like_count"]
            )
    rows = engagement.approx_like_quantiles(spark, large_sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (m, pct) for m in sorted(likes_by_month) for pct in (50, 90, 99)
    ]
    for month, pct, post_count, estimate in rows:
        values = sorted(likes_by_month[month])
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert post_count == len(values)
        assert (
            min(abs(rank - post_count * pct / 100) for rank in ranks)
            <= 0.005 * post_count + 1
        )


def test_frequent_hashtags_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    total_uses = 400_000
    tag_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 198 = 1 THEN 'above'
        WHEN id % 255 = 2 THEN 'below' ELSE string(id) END"""
    posts_df = spark.range(total_uses).selectExpr(
        f"'#' || {tag_expr} post_caption", "'1' user_id", "NULL posted_at"
    )
    actual = {
        row.hashtag: row for row in hashtags.find_frequent_hashtags(posts_df).collect()
    }
    assert set(actual) == {"hot", "above"}
    for hashtag, period in {"hot": 3, "above": 198}.items():
        assert actual[hashtag].total_uses == total_uses
        assert (
            abs(actual[hashtag].approx_uses - total_uses / period) <= 0.001 * total_uses
        )


def test_frequent_hashtags_count_each_post_once(spark, awkward_dir):
    tag_counts = Counter(
        row["hashtag"] for row in sql_rows("hashtag_uses", awkward_dir)
    )
    estimates = dict(
        hashtags.approx_frequent_hashtags(spark, awkward_dir)
        .drop("total_uses")
        .collect()
    )
    assert {
        tag for tag, count in tag_counts.items() if count >= 0.005 * tag_counts.total()
    } <= set(estimates)
    assert all(
        0.004 * tag_counts.total() <= tag_counts[tag] == estimate
        for tag, estimate in estimates.items()
    )


def test_communities_have_high_modularity_and_are_independent_of_row_order(
    spark, spread_spark, sample_dir, tmp_path
):
    rows = collect_rows(mentions.mention_communities(spark, sample_dir))
    directed_edges = sql_rows("mention_edges", sample_dir)
    edges = {frozenset((edge["source"], edge["target"])) for edge in directed_edges}
    degrees = Counter(account for edge in edges for account in edge)
    assert {row["account"]: row["neighbours"] for row in rows} == degrees

    modularity = 0
    for community, members in grouped(rows, "community").items():
        accounts = {row["account"] for row in members}
        assert community == min(accounts)
        assert {row["community_size"] for row in members} == {len(accounts)}
        modularity += sum(edge <= accounts for edge in edges) / len(edges)
        modularity -= (
            sum(degrees[account] for account in accounts) / degrees.total()
        ) ** 2
    assert modularity >= 0.45

    responses = read_rows(sample_dir, inputs.INSTAGRAM_RESPONSES)
    reordered_dir = write_tables(
        tmp_path, {inputs.INSTAGRAM_RESPONSES: responses[::-1] * 2}
    )
    assert_same_rows(
        collect_rows(mentions.mention_communities(spread_spark, reordered_dir)), rows
    )
