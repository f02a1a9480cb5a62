"""Test grouping by embedding similarity against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from creatorloom.llm.embeddings import group_by_embedding
from creatorloom.operators.staging import staged_with
from tests.llm.prose import CLASHING_COLUMNS, sort_rows, connected_component_ids
from tests.support.work import shuffle_bytes_on_disk, shuffle_files, work_done


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(3)
    return df.selectExpr("*", *(f"0 AS {name}" for name in CLASHING_COLUMNS))


def vector_with_cosine(rng, vector: np.ndarray, cosine: float) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to the unit ``vector``."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= vector * (orthogonal @ vector)
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def random_unit_vectors(rng, count: int) -> list[np.ndarray]:
    return [
        vector / np.linalg.norm(vector) for vector in rng.standard_normal((count, 32))
    ]


@pytest.mark.parametrize("tile_rows", [2048, 25])
def test_links_and_components_match_brute_force(spread_spark, tile_rows):
    rng = np.random.default_rng(3)
    points = random_unit_vectors(rng, 80)
    for _ in range(30):
        points.append(vector_with_cosine(rng, points[-1], 0.93))
    points += [vector_with_cosine(rng, points[0], 0.95) for _ in range(90)] + [
        points[0]
    ] * 40
    points = rng.permutation(points)
    is_similar = points @ points.T >= 0.9
    ids = list(range(len(points)))
    component_ids = connected_component_ids(
        len(ids), lambda a, b: is_similar[a, b], ids
    )
    df = make_vectors_df(spread_spark, list(zip(ids, (3 * points).tolist())))
    result_df = group_by_embedding(df, recall=0.999999, tile_rows=tile_rows)
    assert sort_rows(result_df) == sort_rows(
        zip(ids, (is_similar.sum(axis=1) - 1).tolist(), component_ids)
    )


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(4)
    points = random_unit_vectors(rng, 600)
    points += [
        vector_with_cosine(rng, points[i], 0.9001 if i < 400 else 0.8999)
        for i in range(600)
    ]
    df = make_vectors_df(
        spark, [(id_, point.tolist()) for id_, point in enumerate(points)]
    )
    linked_ids = [
        row.vec_id % 600
        for row in group_by_embedding(df).filter("n_links > 0").collect()
    ]
    assert max(linked_ids) < 400
    assert len(linked_ids) >= 0.99 * 800


def test_hash_tables_sized_for_ten_million_vectors_meet_recall_and_disk_limits(
    spark, monkeypatch, record_property
):
    rng = np.random.default_rng(5)
    points = [
        vector / np.linalg.norm(vector) for vector in rng.standard_normal((1000, 128))
    ]
    points += [vector_with_cosine(rng, point, 0.901) for point in points]
    columns = {"vec_id": range(len(points)), "embedding": list(np.float32(points))}
    df = spark.createDataFrame(pa.table(columns))
    baseline_files = shuffle_files(spark)
    disk_usage = []

    def staged_with_spy(stage_df, **aggregates):
        with work_done(spark) as metrics:
            residual_bytes = shuffle_bytes_on_disk(spark, baseline_files)
            result = staged_with(stage_df, **aggregates)
        disk_usage.append(residual_bytes + metrics.bytes_shuffled)
        return result

    monkeypatch.setattr("creatorloom.llm.embeddings.staged_with", staged_with_spy)
    result_df = group_by_embedding(df, bucket_rows=1024 * len(points) / 10**7)
    recall = result_df.filter("n_links = 1").count() / len(points)
    input_bytes = np.float32(points).nbytes
    record_property(
        "recall, peak, all shuffles",
        (recall, max(disk_usage) / input_bytes, sum(disk_usage) / input_bytes),
    )
    assert recall >= 0.99 and max(disk_usage) < 2.5 * input_bytes < sum(disk_usage) / 3


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (None, None), (23, [1.0] * 20_000)]
    expected = [(id_, 0, id_) for id_ in [*range(12), 22, 23, None]]
    expected += [(id_, 3, 20) for id_ in (20, 20, None, 21)]
    assert sort_rows(group_by_embedding(make_vectors_df(spark, rows))) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert group_by_embedding(make_vectors_df(spark, [])).count() == 0
