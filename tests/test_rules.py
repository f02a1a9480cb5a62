"""Tests for business rules on small handwritten inputs. All accounts and payloads are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from creatorloom.plans.analytics import audience, engagement, hashtags
from creatorloom.plans.discovery import matching
from creatorloom.plans.operations import collection, schema_drift
from creatorloom.plans.platforms import instagram, tiktok, x, youtube
from creatorloom.sources import inputs, quality, tables
from tests.support.tables import to_arrow_table, collect_rows, write_tables

NOW = datetime(2025, 6, 30, 12)
AT_CUTOFF = "2025-01-01T12:00:00Z"
TOO_OLD = "2025-01-01T11:59:59Z"
YESTERDAY = "2025-06-29T12:00:00Z"


@pytest.fixture
def landed(spark):
    """Return a landing table factory whose rows default to a successful fetch for 'foo'."""

    def build(table, *overrides):
        defaults = {"requested_handle": " Foo", "fetched_at": NOW, "http_status": 200}
        rows = [
            defaults | {"seq": seq} | override
            for seq, override in enumerate(overrides, 1)
        ]
        return spark.createDataFrame(to_arrow_table(table, rows))

    return build


def make_response(payload: dict, **columns) -> dict:
    return {"body": json.dumps(payload)} | columns


def make_profile_response(**account) -> dict:
    return make_response(
        {"business_discovery": {"id": "1", "username": "foo"} | account}
    )


def values(df, *columns) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_rows(df.select(*columns).orderBy(*columns))
    ]


def test_handle_matching_uses_platform_specific_rules(landed):
    listings = {
        "partial": ["partialbar", "Partial"],
        "exact": ["Exact", "exactbar"],
        "none": [],
    }
    templates = {
        "yt_search": '<a href="https://www.youtube.example/@{}/videos"></a>',
        "tt_search": '<a href="https://www.tiktok.example/@{}?lang=en"></a>',
        "x_profile": "<span>@{}</span>",
    }
    pages = [
        {
            "requested_handle": handle,
            "kind": kind,
            "html": "".join(map(template.format, names)),
        }
        for handle, names in listings.items()
        for kind, template in templates.items()
    ]
    suggestions = '<a href="/@owner"></a><a class="channel-link" href="/@zed"></a>'
    pages += [
        {"requested_handle": handle, "kind": "yt_fallback", "html": suggestions}
        for handle in ("exact", "suggested")
    ]
    matches = matching.find_platform_matches(landed(inputs.LOOKUP_PAGES, *pages))
    assert values(matches, *matches.columns) == [
        ("exact", "Exact", "Exact", "Exact", "exact"),
        ("none", None, None, None, None),
        ("partial", "partialbar", "Partial", None, "partial"),
        ("suggested", "zed", None, None, "fallback"),
    ]


def test_match_is_cleared_by_later_empty_page_but_not_by_failed_fetch(landed):
    pages = landed(
        inputs.LOOKUP_PAGES,
        {"kind": "x_profile", "requested_handle": "gone", "html": "<span>@gone</span>"},
        {"kind": "x_profile", "requested_handle": "gone", "html": None},
        {"kind": "x_profile", "requested_handle": "kept", "html": "<span>@kept</span>"},
        {
            "kind": "x_profile",
            "requested_handle": "kept",
            "html": "",
            "http_status": 429,
        },
    )
    matches = matching.find_platform_matches(pages)
    assert values(matches, "handle", "x_username") == [("gone", None), ("kept", "kept")]


def test_instagram_classifies_response_statuses(landed):
    cases = [
        (make_profile_response(), "OK"),
        (make_response({"business_discovery": {}, "error": None}), "OK"),
        (make_response({"id": "7"}), "NOT_BUSINESS"),
        (make_response({"error": {"code": 17}}), "RATE_LIMIT"),
        (
            make_response({"error": {"code": 1, "message": "Too Many calls"}}),
            "RATE_LIMIT",
        ),
        (make_response({"error": {}, "business_discovery": {}}), "API_ERROR"),
        (make_response({"error": {"code": 4}}, http_status=400), "NETWORK_FAIL"),
        (make_profile_response() | {"http_status": None}, "NETWORK_FAIL"),
        ({"body": make_profile_response()["body"][:-1]}, "NETWORK_FAIL"),
    ]
    parsed = instagram.parse(
        landed(inputs.INSTAGRAM_RESPONSES, *(row for row, _ in cases))
    )
    assert values(parsed, "seq", "status") == list(
        enumerate((status for _, status in cases), 1)
    )


def test_instagram_limits_to_ten_posts_before_recency_filter(landed):
    timestamps = [
        TOO_OLD,
        AT_CUTOFF,
        None,
        "soon",
        *[TOO_OLD] * 5,
        YESTERDAY,
        YESTERDAY,
        YESTERDAY,
    ]
    response = make_profile_response(
        media={"data": [{"timestamp": ts} for ts in timestamps]}
    )
    parsed = instagram.parse(
        landed(inputs.INSTAGRAM_RESPONSES, response), instagram.ALL_POST_FIELDS
    )
    posts = instagram.post_rows(instagram.flatten(parsed))
    assert values(posts, "pos", "like_count", "post_caption") == [
        (2, 0, None),
        (10, 0, None),
    ]


def test_instagram_applies_text_cleaning_steps_in_order(landed):
    post = {"timestamp": YESTERDAY, "caption": "hi @é_1! ww🔥w.x www@a.b awww #tag/&"}
    response = make_profile_response(
        biography="@a/b @🔥c d|e#f&g ", media={"data": [post]}
    )
    parsed = instagram.parse(
        landed(inputs.INSTAGRAM_RESPONSES, response), instagram.ALL_POST_FIELDS
    )
    cleaned = values(instagram.flatten(parsed), "name", "bio", "post_caption")
    assert cleaned == [("", "  @c d e f g ", "hi ! www.x  awww #tag/&")]


def test_tiktok_keeps_own_videos_among_the_first_ten_posts(landed):
    paths = [
        "@other/video/1",
        "@Foo/video/2",
        "@foo/photo/3",
        "@foo/video/x",
        *["@foo/video/5"] * 7,
    ]
    html = "".join(
        f'<div data-e2e="user-post-item"><a href="/{path}"></a></div>' for path in paths
    )
    videos = tiktok.filter_own_videos(
        tiktok.parse(landed(inputs.TIKTOK_PAGES, {"html": html}))
    )
    rows_with_id = [(pos, "5", 0) for pos in range(5, 11)]
    assert values(videos, "pos", "video_id", "video_views") == [
        (4, None, 0),
        *rows_with_id,
    ]


def test_youtube_requires_strict_timestamp_format_and_truncates_before_removing_emoji(
    landed,
):
    snippet = {"title": " a\xa0\n#b ", "description": "🔥" + "d" * 70_000}
    timestamps = [
        AT_CUTOFF,
        TOO_OLD,
        "2025-06-29T12:00:00.5Z",
        "2025-06-29T12:00:00+00:00",
    ]
    items = [
        {"snippet": snippet, "contentDetails": {"videoId": "v", "videoPublishedAt": ts}}
        for ts in timestamps
    ]
    responses = landed(
        inputs.YOUTUBE_PLAYLIST_RESPONSES, make_response({"items": items})
    )
    uploads = values(
        youtube.parse_recent_uploads(responses),
        "pos",
        "video_title",
        "video_description",
    )
    assert uploads == [(1, "a  b", "d" * 65_534)]


def test_youtube_defaults_missing_counts_to_zero_and_drops_videos_with_invalid_counts(
    landed,
):
    statistics = [{"viewCount": "5000000000"}, {"likeCount": "n/a"}, None, {}]
    items = [{"id": "v", "statistics": counts} for counts in statistics]
    stats = youtube.parse_video_stats(
        landed(inputs.YOUTUBE_STATS_RESPONSES, make_response({"items": items}))
    )
    assert values(stats, "pos", "video_views", "video_likes") == [
        (1, 5_000_000_000, 0),
        (4, 0, 0),
    ]


def test_x_explodes_first_five_tweets_into_rows(landed):
    response = make_response(
        {"id": "1", "tweets": [{"text": '@a #b "c" d/e|f&🔥'}] * 6}
    )
    tweets = x.parse_tweets(
        landed(inputs.X_RESPONSES, response, make_response({"id": "2", "tweets": []}))
    )
    expected = [(pos, "1", " a  b  c  d e f&", 0, False, None) for pos in range(1, 6)]
    assert (
        values(tweets, "pos", "id", "text", "followers", "is_verified", "likes")
        == expected
    )


def test_check_constraints_reports_first_violated_rule(spark):
    cases = [
        ("stranger", None, None, "null_key"),
        ("stranger", "1" * 101, None, "too_long"),
        ("stranger", "2", None, "bad_count"),
        ("stranger", "3", 2**31, "out_of_range"),
        ("stranger", "4", 0, "no_parent"),
        ("foo", "5" * 100, 2**31 - 1, None),
    ]
    schema = "username string, video_id string, video_views bigint, expected string"
    parents = spark.sql("SELECT 'foo' AS username")
    posts = spark.createDataFrame(cases, schema)
    checked = quality.check_constraints(posts, tables.TIKTOK_POSTS, parents).collect()
    assert [row.rule == row.expected for row in checked] == [True] * len(cases)


def test_reverting_to_previous_bio_creates_new_version(landed):
    days = [NOW + timedelta(days=day) for day in range(4)]
    fetches = [
        make_profile_response(biography=bio) | {"fetched_at": day}
        for day, bio in zip(days, "aaba")
    ]
    parsed = instagram.parse(landed(inputs.INSTAGRAM_RESPONSES, *reversed(fetches)))
    versions = audience.build_profile_history(instagram.profiles(parsed))
    assert values(
        versions, "version_no", "bio", "valid_from", "valid_to", "observations"
    ) == [
        (1, "a", days[0], days[2], 2),
        (2, "b", days[2], days[3], 1),
        (3, "a", days[3], None, 1),
    ]


def test_post_recency_is_relative_to_as_of_time(spark, tmp_path):
    posts = [
        {"post_id": str(days), "user_id": "1", "posted_at": NOW - timedelta(days=days)}
        for days in (100, 180, 181)
    ]
    data_dir = write_tables(tmp_path, {inputs.STORED_POSTS: posts})
    recent = engagement.latest_posts_per_user(
        spark, data_dir, as_of=NOW.replace(tzinfo=UTC)
    )
    assert values(recent, "recency_rank", "post_id") == [(1, "100"), (2, "180")]


def test_breakout_requires_five_times_median_likes_of_at_least_three_prior_posts(spark):
    posts = [
        {"post_id": str(i), "user_id": "1", "posted_at": NOW, "like_count": likes}
        for i, likes in enumerate([2, 4, 100, 20, 59])
    ]
    actual = engagement.find_breakout_posts(
        spark.createDataFrame(to_arrow_table(inputs.STORED_POSTS, posts))
    )
    assert values(actual, "post_id", "history_posts", "baseline_likes", "lift") == [
        ("3", 3, 4, 5)
    ]


def test_account_similarity_ignores_high_frequency_hashtags(spark):
    captions = {
        "1": "#all #each #a #b #own",
        "2": "#all #each #A #b",
        "3": "#all #each",
    }
    posts = [
        {"user_id": user, "post_caption": caption} for user, caption in captions.items()
    ]
    posts_df = spark.createDataFrame(to_arrow_table(inputs.STORED_POSTS, posts))
    pairs = values(
        hashtags.find_similar_accounts(posts_df, niche_users=2), "user_id", "similarity"
    )
    assert pairs == [("1", 2 / 3), ("2", 2 / 3)]


def test_discovery_lag_includes_eleventh_item_and_old_or_undated_videos(landed):
    dates = [YESTERDAY] * 11 + ["2020-01-01T00:00:00Z", "soon"]
    items = [
        {"contentDetails": {"videoId": f"v{i:02}", "videoPublishedAt": published_at}}
        for i, published_at in enumerate(dates, 1)
    ]
    listings = youtube.parse_playlist_videos(
        landed(inputs.YOUTUBE_PLAYLIST_RESPONSES, make_response({"items": items}))
    )
    old_video_lag_hours = (NOW - datetime(2020, 1, 1)) / timedelta(hours=1)
    assert values(
        collection.compute_upload_discovery_lag(listings), "video_id", "pickup_hours"
    )[-3:] == [
        ("v11", 24.0),
        ("v12", old_video_lag_hours),
        ("v13", None),
    ]


def test_lookup_page_layout_change_lowers_element_coverage(landed):
    before = {
        "kind": "x_profile",
        "html": "<span>@foo</span>",
        "fetched_at": NOW - timedelta(1),
    }
    after = {"kind": "x_profile", "html": "<div>@foo</div>"}
    pages = landed(inputs.LOOKUP_PAGES, before, after)
    coverage = schema_drift.compute_element_coverage(
        pages, schema_drift.build_page_checks()[inputs.LOOKUP_PAGES]
    )
    shares = [row[1:] for row in values(coverage, "fetch_day", "element", "share")]
    assert shares == [("handle_span", 1.0), ("handle_span", 0.0)]
