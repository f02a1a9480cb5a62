"""Test the vector and quality jobs against their reference SQL queries."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creatorloom.llm import jobs
from creatorloom.plain_sql import load_sql
from tests.llm.prose import sort_rows, edge_case_rows
from tests.llm.vectors import make_blobs, edge_case_vectors, invalid_vectors

DEFINITIONS = [
    (jobs.compressed_embeddings, "compressed_embeddings", "embeddings"),
    (jobs.embedding_clusters, "embedding_clusters", "embeddings"),
    (jobs.document_quality, "basic_text_measures", "documents"),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    """Write synthetic vectors and texts with nulls, ties and duplicates, each with a unique ID."""
    data_dir = tmp_path_factory.mktemp("odd")
    below_boundary_row = (0, [math.nextafter(0.25, 0)] * 64, None)
    rows = [
        *invalid_vectors(64),
        *make_blobs(1, 40, 64),
        below_boundary_row,
        *edge_case_vectors(64),
    ]
    _, vectors, labels = zip(*rows, *make_blobs(2, 200, 64))
    texts = [text for _, text in edge_case_rows()] + [
        "a a a a",
        "a b c\na b c\n\n\na b c\r\n",
        "a b a b",
    ]
    tables = {
        "embeddings": {
            "vec_id": range(len(vectors)),
            "embedding": vectors,
            "label": labels,
        },
        "documents": {"doc_id": range(len(texts)), "text": texts},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("job, definition, table", DEFINITIONS)
def test_job_matches_reference_sql(request, spark, data, job, definition, table):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as conn:
        conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        expected = conn.sql(load_sql(definition))
        actual = sort_rows(job(spark, data_dir).select(expected.columns))
        assert actual and actual == sort_rows(expected.fetchall())
