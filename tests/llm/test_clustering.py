"""Test zone map clustering against reference k-means, plus its Hilbert curve and pruning bounds."""

import hashlib
from itertools import product

import numpy as np
import pytest

from creatorloom.llm.clustering import (
    find_candidate_centroids,
    cluster_inertias,
    cluster_vectors,
)
from creatorloom.llm.hilbert import hilbert_keys
from tests.llm.prose import sort_rows
from tests.llm.vectors import (
    make_blobs,
    embeddings,
    nearest_centroid,
    edge_case_vectors,
    reference_k_means,
    to_fixed_point,
    invalid_vectors,
)
from tests.support.work import work_done


def reference_clusters(
    rows: list[tuple], num_clusters: int, rounds: int = 3
) -> tuple[list, list]:
    """Return the reference centroids and each row's ``(id, cluster, distance)``."""

    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    rows = sorted(rows, key=sampling_key)
    points = [to_fixed_point(row[1], 64) for row in rows]
    centroids = reference_k_means(points, points[:num_clusters], rounds)
    return centroids, [
        (row[0], *nearest_centroid(point, centroids)[::-1])
        for row, point in zip(rows, points)
    ]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_bounding_box_pruning_keeps_nearest_centroids_including_ties():
    rng = np.random.default_rng(1)
    low = rng.integers(-6, 6, (300, 2))
    high = low + rng.integers(0, 4, low.shape)
    centroids = rng.integers(-4, 4, (12, 2))
    candidates = find_candidate_centroids(low, high, centroids)
    for box_min, box_max, mask in zip(low, high, candidates):
        box_points = product(*map(range, box_min, box_max + 1))
        assert all(
            mask[nearest_centroid(point, centroids.tolist())[1]] for point in box_points
        )
        min_sq_dist = ((np.clip(centroids, box_min, box_max) - centroids) ** 2).sum(
            axis=1
        )
        max_sq_dist = np.maximum(
            (box_min - centroids) ** 2, (box_max - centroids) ** 2
        ).sum(axis=1)
        assert not mask[min_sq_dist > max_sq_dist.min()].any()


@pytest.mark.parametrize(
    "dimensions, clusters, block_rows", [(2, 16, 4), (64, 7, 32), (3, 1, 1)]
)
def test_clusters_match_reference_k_means(
    spread_spark, dimensions, clusters, block_rows
):
    rows = make_blobs(2, 300, dimensions) + edge_case_vectors(dimensions)
    invalid_rows = [
        (1, [], 1),
        (2, [0.5] * (dimensions + 1), 1),
        (3, [1e30] * dimensions, 1),
    ]
    df = embeddings(spread_spark, invalid_vectors(dimensions) + invalid_rows + rows)
    result = cluster_vectors(df, dimensions, clusters=clusters, block_rows=block_rows)
    centroids, expected = reference_clusters(rows, clusters)
    assert result.centroids.tolist() == centroids
    assert sort_rows(result.assignments.drop("candidates")) == sort_rows(expected)
    inertias = [
        sum(row[2] for row in expected if row[1] == cluster)
        for cluster in range(clusters)
    ]
    assert cluster_inertias(result) == inertias


def test_hilbert_ordering_prunes_most_candidates(spark):
    df = embeddings(spark, make_blobs(3, 6000, 4))
    assignments = cluster_vectors(df, 4, clusters=16, block_rows=32).assignments
    assert assignments.selectExpr("avg(candidates)").first()[0] < 16 / 4
    assert assignments.filter("candidates = 1").count() > 0


def test_handles_fewer_vectors_than_clusters_and_empty_input(spark):
    result = cluster_vectors(
        embeddings(spark, [(1, [0.5], 1), (2, [0.5], 1), (3, [2.0], 1)]), 1
    )
    assert (
        sorted(result.centroids.ravel()) == [32, 32, 128]
        and cluster_inertias(result) == [0] * 3
    )
    assert result.assignments.select("cluster").distinct().count() == 2
    for rows in ([], invalid_vectors(4)):
        result = cluster_vectors(embeddings(spark, rows), 4)
        assert result.assignments.collect() == cluster_inertias(result) == []


def test_hilbert_ordering_is_robust_to_outliers(spark):
    outliers = [(-100, [1e6, 0.0, 0.0, 0.0], 1), (-101, [0.0, -1e6, 0.0, 0.0], 1)]
    rows = make_blobs(3, 6000, 4) + outliers
    assignments = cluster_vectors(
        embeddings(spark, rows), 4, rounds=0, block_rows=32
    ).assignments
    assert assignments.selectExpr("avg(candidates)").first()[0] < 16 / 4
    assert sort_rows(assignments.drop("candidates")) == sort_rows(
        reference_clusters(rows, 16, rounds=0)[1]
    )


def test_model_supports_warm_start_and_assigns_new_vectors(spark):
    rows = make_blobs(4, 200, 3)
    new_rows = make_blobs(5, 50, 3) + edge_case_vectors(3)
    initial_fit = cluster_vectors(embeddings(spark, rows), 3, clusters=5, rounds=1)
    model = cluster_vectors(
        embeddings(spark, rows), 3, rounds=2, start=initial_fit.model
    ).model
    centroids = reference_clusters(rows, 5)[0]
    assert model.points.tolist() == centroids
    assignments = cluster_vectors(
        embeddings(spark, new_rows), 3, rounds=0, start=model
    ).assignments
    expected = [
        (row[0], *nearest_centroid(to_fixed_point(row[1], 64), centroids)[::-1])
        for row in new_rows
    ]
    assert sort_rows(assignments.drop("candidates")) == sort_rows(expected)
    for invalid_model in (
        model._replace(scale=32),
        model._replace(points=model.points[:0]),
    ):
        with pytest.raises(ValueError, match="start"):
            cluster_vectors(embeddings(spark, new_rows), 3, start=invalid_model)


@pytest.mark.parametrize("far", [2**19, 2**23], ids=["within floats", "beyond floats"])
def test_distances_and_ties_are_exact_far_from_origin(spark, far):
    grid = enumerate(product(range(9), repeat=2))
    rows = [(id_, [far + x / 64, y / 64 - far], 1) for id_, (x, y) in grid]
    assignments = cluster_vectors(
        embeddings(spark, rows), 2, clusters=7, rounds=1
    ).assignments
    assert sort_rows(assignments.drop("candidates")) == sort_rows(
        reference_clusters(rows, 7, rounds=1)[1]
    )


def test_stops_early_after_convergence(spark):
    rows = make_blobs(6, 60, 4, spread=0.01)
    with work_done(spark) as metrics:
        result = cluster_vectors(embeddings(spark, rows), 4, clusters=3, rounds=50)
    assert result.centroids.tolist() == reference_clusters(rows, 3, rounds=50)[0]
    assert metrics.jobs < 25
