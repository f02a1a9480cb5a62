"""Synthetic test vectors and a pure Python reference implementation of k-means."""

import math
import random

from pyspark.sql import DataFrame, SparkSession

from tests.llm.prose import CLASHING_COLUMNS

_CLASHING_COLUMNS = (
    "id key point size code error cluster distance totals _group label_error".split()
)


def make_blobs(
    seed: int, count: int, dimensions: int, spread: float = 0.1
) -> list[tuple]:
    """Generate (id, vector, label) rows from six Gaussian clusters."""
    rng = random.Random(seed)
    centroids = [[rng.uniform(-1, 1) for _ in range(dimensions)] for _ in range(6)]
    return [
        (id_, [rng.gauss(mean, spread) for mean in centroids[id_ % 6]], id_ % 6 or None)
        for id_ in rng.sample(range(-20, 3 * count), count)
    ]


def edge_case_vectors(dimensions: int) -> list[tuple]:
    """Return valid edge-case rows: duplicates, ties, repeated and null ids, and large values."""
    vectors = [
        [value] * dimensions for value in (0.0, -0.0, -1e-9, 0.25, -0.25, 0.5, 1000.0)
    ]
    duplicate_row = (-50, vectors[3], 1)
    same_vector_rows = [(10_000 + i, vectors[4], 2) for i in range(150)]
    base_rows = [(-100 + i, vector, None) for i, vector in enumerate(vectors)]
    return [
        *base_rows,
        *same_vector_rows,
        duplicate_row,
        duplicate_row,
        (-50, vectors[4], 1),
        (None, vectors[5], 3),
    ]


def invalid_vectors(dimensions: int) -> list[tuple]:
    padding = [0.5] * (dimensions - 1)
    vectors = [
        None,
        *([value, *padding] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    return [(-200 + i, vector, 1) for i, vector in enumerate(vectors)]


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    extra_columns = [*CLASHING_COLUMNS, *_CLASHING_COLUMNS, "a.b"]
    return df.coalesce(3).selectExpr(
        "*", *(f"'own' AS `{name}`" for name in extra_columns)
    )


def to_fixed_point(vector: list[float], scale: int) -> list[int]:
    return [math.floor(scale * component) for component in vector]


def nearest_centroid(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    """Return the nearest centroid's (squared distance, index), breaking ties by lowest index."""
    distances = (
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    )
    return min((distance, index) for index, distance in enumerate(distances))


def reference_k_means(
    points: list[list[int]], centroids: list[list[int]], iterations: int
) -> list[list]:
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[nearest_centroid(point, centroids)[1]].append(point)
        centroids = [
            (
                [sum(column) // len(cluster) for column in zip(*cluster)]
                if cluster
                else centroid
            )
            for centroid, cluster in zip(centroids, clusters)
        ]
    return centroids
