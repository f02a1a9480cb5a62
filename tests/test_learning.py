"""Tests for model quality on held-out data and for data leakage."""

import json
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from creatorloom.plans.learning import (
    channel_match,
    inflation,
    niches,
    post_likes,
    segments,
)
from creatorloom.sources import inputs
from creatorloom.sources.warehouse import Warehouse
from tests.support import brute_force
from tests.support.tables import INPUT_TABLES, read_rows, write_tables


def copy_with_changes(data_dir, output_dir, table, get_updates) -> str:
    """Copy a data directory, merging ``get_updates(row)`` into each row of ``table``."""
    rows_by_table = {
        input_table: read_rows(data_dir, input_table) for input_table in INPUT_TABLES
    }
    return write_tables(
        output_dir,
        rows_by_table
        | {table: [row | get_updates(row) for row in rows_by_table[table]]},
    )


def test_channel_match_has_high_auc_on_held_out_rows(spark, large_sample_dir):
    rows = channel_match.learned_youtube_match(spark, large_sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.held_out == (row.id % 5 == 0) for row in rows
    )
    positive_scores, negative_scores = (
        np.array(
            [
                row.score
                for row in rows
                if row.held_out and row.youtube_confirmed is label
            ]
        )
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.9


def test_channel_match_ignores_held_out_labels(spark, sample_dir, tmp_path):
    def compute_scores(data_dir):
        return dict(
            channel_match.learned_youtube_match(spark, data_dir)[
                "id", "score"
            ].collect()
        )

    def flip_held_out_label(row):
        return (
            {"youtube_confirmed": not row["youtube_confirmed"]}
            if row["id"] % 5 == 0
            else {}
        )

    assert compute_scores(
        copy_with_changes(sample_dir, tmp_path, inputs.ROSTER, flip_held_out_label)
    ) == compute_scores(sample_dir)


@pytest.mark.parametrize("label", [None, False])
def test_channel_match_scores_all_rows_without_usable_labels(
    spark, awkward_dir, tmp_path, label
):
    data_dir = copy_with_changes(
        awkward_dir, tmp_path, inputs.ROSTER, lambda _: {"youtube_confirmed": label}
    )
    rows = channel_match.learned_youtube_match(spark, data_dir).collect()
    roster = read_rows(data_dir, inputs.ROSTER)
    rows_with_usernames = [
        row
        for row in roster
        if None not in (row["instagram_username"], row["youtube_username"])
    ]
    assert len(rows) == len(rows_with_usernames)
    assert all(0 <= row.score <= 1 for row in rows)


def test_post_likes_model_beats_constant_baseline(spark, large_sample_dir):
    rows = post_likes.learned_post_likes(spark, large_sample_dir).collect()
    assert all(
        math.isfinite(row.predicted_likes) and row.predicted_likes >= 0 for row in rows
    )
    held_out_pairs = [
        (row.like_count, row.predicted_likes)
        for row in rows
        if row.held_out and row.like_count
    ]
    actual, predicted = np.log1p(held_out_pairs).T
    assert np.sqrt(np.mean((predicted - actual) ** 2)) <= 0.6 * actual.std()


def test_post_likes_model_ignores_held_out_counts(spark, sample_dir, tmp_path):
    before_df = post_likes.learned_post_likes(spark, sample_dir)
    posts = [
        row for row in read_rows(sample_dir, inputs.STORED_POSTS) if row["posted_at"]
    ]
    cutoff = max(row["posted_at"] for row in posts) - timedelta(days=30)
    held_out_ids = {row["post_id"] for row in posts if row["posted_at"] > cutoff}
    assert all(
        row.held_out == (row.post_id in held_out_ids) for row in before_df.collect()
    )

    def perturb_held_out_counts(row):
        return (
            {"like_count": 10**9, "comments_count": None}
            if row["post_id"] in held_out_ids
            else {}
        )

    changed_dir = copy_with_changes(
        sample_dir, tmp_path, inputs.STORED_POSTS, perturb_held_out_counts
    )
    after_df = post_likes.learned_post_likes(spark, changed_dir)
    assert sorted(after_df.drop("like_count").collect()) == sorted(
        before_df.drop("like_count").collect()
    )


def test_niche_predictions_are_accurate_for_held_out_users(spark, large_sample_dir):
    rows = niches.learned_creator_keyword(spark, large_sample_dir).collect()
    normalised_sightings = (
        row | {"handle": row["handle"].lower()}
        for row in brute_force.sightings(large_sample_dir)
    )
    sightings_by_handle = brute_force.grouped(normalised_sightings, "handle")
    users = {
        user["user_id"]: user
        for user in read_rows(large_sample_dir, inputs.STORED_USERS)
    }
    assert sorted(row.user_id for row in rows) == sorted(users)
    for row in rows:
        user_sightings = sightings_by_handle.get(
            users[row.user_id]["username"].lower(), []
        )
        keywords = sorted(sighting["keyword"] for sighting in user_sightings)
        assert row.known_keyword == max(keywords, key=keywords.count, default=None)
        assert row.held_out == (sum(map(ord, row.user_id)) % 5 == 0)
        assert row.predicted_keyword
    held_out_rows = [row for row in rows if row.held_out and row.known_keyword]
    assert (
        np.mean([row.predicted_keyword == row.known_keyword for row in held_out_rows])
        >= 0.65
    )


def test_niche_prediction_depends_only_on_bio(spark):
    warehouse = Warehouse(spark)
    examples = [
        ("clay and glaze", "potter"),
        ("clay", "potter"),
        ("rye and yeast", "baker"),
    ]
    niches.train(
        warehouse, spark.createDataFrame(examples, "bio string, known_keyword string")
    )
    bios = {
        "1": "Rye bread",
        "2": "RYE BREAD",
        "3": "glaze",
        "4": "unheard of",
        "5": "",
        "6": None,
    }
    users_df = spark.createDataFrame(list(bios.items()), "user_id string, bio string")
    predicted = dict(niches.with_predictions(warehouse, users_df).drop("bio").collect())
    assert predicted == dict.fromkeys("12", "baker") | dict.fromkeys("3456", "potter")


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_segments_have_low_inertia_and_new_creators_get_nearest_centroid(
    spark, request, tmp_path, data
):
    segments_df = segments.learned_creator_segments(
        spark, request.getfixturevalue(data), str(tmp_path)
    )
    rows = segments_df.collect()
    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(1, 6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) + 1 == labels) >= 0.95
    assert distances[np.arange(len(rows)), labels - 1].sum() <= 0.4 * (points**2).sum()

    new_creators_df = spark.createDataFrame(rows[:10]).drop("segment")
    assert (
        segments.with_segments(
            Warehouse(spark, str(tmp_path)), new_creators_df
        ).collect()
        == rows[:10]
    )


@pytest.mark.parametrize("creators", [1, 3])
def test_models_handle_creators_with_identical_features(spark, tmp_path, creators):
    users = [
        {"user_id": str(n), "username": "twin", "follower_count": 70}
        for n in range(creators)
    ]
    posts = [
        {
            "post_id": f"{month}-{n}",
            "user_id": str(n),
            "like_count": 9,
            "posted_at": posted_at,
        }
        for n in range(creators)
        for month, posted_at in {
            "old": datetime(2025, 1, 1),
            "new": datetime(2025, 5, 1),
        }.items()
    ]
    data_dir = write_tables(
        tmp_path, {inputs.STORED_USERS: users, inputs.STORED_POSTS: posts}
    )
    assignments = segments.learned_creator_segments(spark, data_dir).collect()
    assert [row.segment for row in assignments] == [1] * creators
    predicted = post_likes.learned_post_likes(spark, data_dir).collect()
    assert [row.predicted_likes for row in predicted] == [9] * len(posts)


def test_injected_anomalies_get_highest_inflation_scores(spark):
    # Synthetic accounts with 100,000 followers and organic engagement, apart from three anomalies.
    rng = random.Random(8)
    start = datetime(2025, 6, 1)
    organic_names = [f"honest{i}" for i in range(60)]
    anomalies = {
        "idle": "idle_audience",
        "liked": "unearned_likes",
        "jumped": "follower_jump",
    }
    users = [(name, name, 100_000) for name in [*organic_names, *anomalies, "silent"]]
    posts = [
        (name, int(2_000 * scale * {"liked": 15}.get(name, 1)), int(40 * scale))
        for name in [*organic_names, *anomalies]
        for _ in range(8)
        for scale in [rng.lognormvariate(0, 0.4) * {"idle": 0.05}.get(name, 1)]
    ]
    observations = [
        (
            day,
            name,
            start + timedelta(days=day),
            100_000 + 300 * day + 80_000 * has_jumped,
        )
        for name in [*organic_names, "jumped"]
        for day in range(5)
        for has_jumped in [name == "jumped" and day >= 3]
    ]
    scores = inflation.compute_inflation_scores(
        spark.createDataFrame(
            users, "user_id string, username string, follower_count bigint"
        ),
        spark.createDataFrame(
            posts, "user_id string, like_count bigint, comments_count bigint"
        ),
        spark.createDataFrame(
            observations, ["seq", "user_id", "fetched_at", "followers"]
        ),
    ).collect()
    assert len(scores) == len(users)
    assert all(0 <= row.score <= 1 for row in scores)
    assert {
        row.user_id: row.main_sign for row in scores if row.score > 0.5
    } == anomalies


def test_accounts_only_in_responses_are_scored_from_fetched_posts(spark, tmp_path):
    # Synthetic accounts with equal follower counts: one has 5% of the usual likes, one has no posts.
    likes = {f"honest{i}": 2_000 + 10 * i for i in range(30)} | {"idle": 100}
    responses = []
    for seq, name in enumerate([*likes, "silent"]):
        posts = [
            {"id": f"{name}-{n}", "like_count": likes.get(name)} for n in range(12)
        ]
        account = {
            "id": name,
            "username": name,
            "followers_count": 10**5,
            "media": {"data": posts},
        }
        fetch_metadata = {
            "seq": seq,
            "requested_handle": name,
            "fetched_at": datetime(2025, 6, 1),
        }
        body = json.dumps({"business_discovery": account})
        responses.append(fetch_metadata | {"http_status": 200, "body": body})
    data_dir = write_tables(tmp_path, {inputs.INSTAGRAM_RESPONSES: responses})
    scores = (
        inflation.inflated_audience_scores(spark, data_dir)
        .filter("score > 0")
        .collect()
    )
    assert {row.username: (row.main_sign, row.score > 0.9) for row in scores} == {
        "idle": ("idle_audience", True),
        "silent": ("no_evidence", False),
    }


def test_high_inflation_scores_agree_with_audits(spark, large_sample_dir):
    bands = inflation.inflation_audit_agreement(spark, large_sample_dir).collect()
    high_score_bands = [band for band in bands if band.score_from >= 0.4]
    true_positives = sum(band.inflated for band in high_score_bands)
    assert true_positives >= 0.6 * sum(band.audited for band in high_score_bands)
    assert true_positives >= 0.45 * sum(band.inflated for band in bands)
