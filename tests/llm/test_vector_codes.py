"""Test product quantisation against a brute-force reference implementation."""

from collections import Counter

import numpy as np
import pytest

from creatorloom.llm import vector_codes
from creatorloom.llm.vector_codes import (
    decode_vector,
    encode_vectors,
    fit_codebooks,
    with_group_errors,
)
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


def reference_codes(
    rows: list[tuple], parts: int, entries: int, rounds: int = 2
) -> tuple[list, list]:
    """Return the codebooks and each row's id, code, quantisation error and per-label total error."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = len(rows[0][1]) // parts
    codebooks = []
    assignments = []
    for start in range(0, parts * width, width):
        subvectors = [
            to_fixed_point(vector[start : start + width], 256) for _, vector, _ in rows
        ]
        codebooks.append(reference_k_means(subvectors, subvectors[:entries], rounds))
        assignments.append(
            [nearest_centroid(subvector, codebooks[-1]) for subvector in subvectors]
        )
    encoded_rows, error_by_label = [], Counter()
    for (id_, _, label), row_assignments in zip(rows, zip(*assignments)):
        distances, indices = zip(*row_assignments)
        encoded_rows.append((id_, bytes(indices), sum(distances), label))
        error_by_label[label] += sum(distances)
    return codebooks, [(*row, error_by_label[label]) for *row, label in encoded_rows]


@pytest.mark.parametrize(
    "dimensions, parts, entries", [(12, 4, 20), (5, 5, 3), (6, 1, 256)]
)
def test_codes_match_reference(spread_spark, dimensions, parts, entries):
    rows = make_blobs(1, 200, dimensions) + edge_case_vectors(dimensions)
    df = embeddings(spread_spark, invalid_vectors(dimensions) + rows)
    codebooks = fit_codebooks(df, parts=parts, entries=entries)
    encoded_df = with_group_errors(
        encode_vectors(df, codebooks), "label", "label_error"
    )
    expected_codebooks, expected = reference_codes(rows, parts, entries)
    assert codebooks.entries.tolist() == expected_codebooks
    assert sort_rows(
        encoded_df.select("vec_id", "code", "error", "label_error")
    ) == sort_rows(expected)
    assert sorted(encoded_df.columns) == sorted(df.columns)


def test_distances_are_exact_for_large_values_across_blocks():
    rng = np.random.default_rng(2)
    points, centroids = (
        rng.integers(-(10**8), 10**8, shape) for shape in ((5000, 6), (2, 9, 3))
    )
    distances = ((points.reshape(-1, 2, 1, 3) - centroids) ** 2).sum(axis=3)
    indices, errors = vector_codes.find_nearest_centroids(points, centroids)
    assert (indices == distances.argmin(axis=2)).all()
    assert (errors == distances.min(axis=2).sum(axis=1)).all()


def test_error_matches_reconstruction_and_unencodable_vectors_yield_nulls(spark):
    unencodable_rows = [
        (-1, [], 1),
        (-2, [0.5] * 4, 1),
        (-3, [0.5] * 9, 1),
        (-4, [1e30] * 8, 1),
    ]
    rows = [(id_ + 100, *rest) for id_, *rest in make_blobs(3, 100, 8)]
    df = embeddings(spark, unencodable_rows + rows)
    codebooks = fit_codebooks(df, parts=4, entries=8)
    decoded_df = encode_vectors(df, codebooks).withColumn(
        "restored", decode_vector("code", codebooks)
    )
    results = decoded_df.collect()
    assert len(results) == len(unencodable_rows + rows)
    for row in results:
        if row.vec_id < 0:
            assert row.code is row.error is row.restored is None
        else:
            assert (
                nearest_centroid(
                    to_fixed_point(row.embedding, 256),
                    [to_fixed_point(row.restored, 256)],
                )[0]
                == row.error
            )


def test_encoding_is_lossless_with_fewer_vectors_than_centroids(spark):
    df = embeddings(spark, make_blobs(4, 5, 32))
    codebooks = fit_codebooks(df)
    assert codebooks.entries.shape == (16, 5, 2)
    assert [row.error for row in encode_vectors(df, codebooks).collect()] == [0] * 5


@pytest.mark.parametrize("rows", [[], invalid_vectors(16)], ids=["empty", "unusable"])
def test_codebooks_and_output_are_empty_without_valid_vectors(spark, rows):
    df = embeddings(spark, rows)
    codebooks = fit_codebooks(df)
    assert codebooks.entries.size == 0 and encode_vectors(df, codebooks).collect() == []
    encoded_df = encode_vectors(embeddings(spark, make_blobs(5, 2, 16)), codebooks)
    assert [row.code for row in encoded_df.collect()] == [None, None]


@pytest.mark.parametrize("gap", [7, 8, 127, 128, 32_767, 32_768, -8, -128, -32_768])
def test_distances_do_not_overflow_at_integer_type_boundaries(gap):
    points = np.array([[gap, gap], [0, 1]])
    centroids = np.array([[[0, 0], [gap, 0]]])
    indices, errors = vector_codes.find_nearest_centroids(points, centroids)
    assert indices.tolist() == [[1], [0]] and errors.tolist() == [gap**2, 1]


def test_fit_stops_early_on_convergence(spark):
    rows = make_blobs(6, 60, 4, spread=0.01)
    with work_done(spark) as metrics:
        codebooks = fit_codebooks(
            embeddings(spark, rows), parts=2, entries=3, rounds=50
        )
    assert codebooks.entries.tolist() == reference_codes(rows, 2, 3, rounds=50)[0]
    assert metrics.jobs < 25
