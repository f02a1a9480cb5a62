"""Tests for physical plan properties that determine how jobs scale to large tables."""

import pytest

from creatorloom.catalog import JOBS
from tests.support.tables import final_plan

# Substrings that identify each full payload parse in a physical plan.
PAYLOAD_PARSE_MARKERS = ("(script|style)", '{"bodies":[')


@pytest.fixture
def plan_of(spread_spark, awkward_dir):
    spread_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda job: final_plan(JOBS[job](spread_spark, awkward_dir))


@pytest.mark.parametrize(
    "job",
    [
        "discover_creators",
        "instagram_recent_posts",
        "tiktok_post_blocks",
        "youtube_recent_uploads",
        "x_tweet_rows",
        "creator_cross_platform_reach",
    ],
)
def test_successful_responses_are_parsed_once_without_python_udfs(plan_of, job):
    plan = plan_of(job)
    payload_scans = [
        line
        for line in plan.splitlines()
        if line.endswith(("html:string>", "body:string>"))
    ]
    assert all("EqualTo(http_status,200)" in scan for scan in payload_scans)
    assert sum(map(plan.count, PAYLOAD_PARSE_MARKERS)) == len(payload_scans) > 0
    assert "Python" not in plan


@pytest.mark.parametrize("job", ["latest_posts_per_user", "keyword_top_creators"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, job):
    limits = [line for line in plan_of(job).splitlines() if "WindowGroupLimit" in line]
    assert any(line.endswith("Partial") for line in limits)


def test_recency_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(posted_at," in plan_of("latest_posts_per_user")


@pytest.mark.parametrize("job", ["latest_posts_per_user", "posting_time_performance"])
def test_unused_caption_column_is_pruned(plan_of, job):
    assert "post_caption" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    ["similar_handle_candidates", "engagement_rate_ranking", "followers_at_post_time"],
)
def test_plan_avoids_nested_loop_joins_and_single_partition_windows(plan_of, job):
    plan = plan_of(job)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert all("_slice" in line for line in plan.splitlines() if "- Window " in line)
