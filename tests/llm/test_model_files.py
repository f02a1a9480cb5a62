"""Round-trip tests for model serialization."""

import numpy as np
import pytest

from creatorloom.llm.clustering import Centroids
from creatorloom.llm.model_files import load_model, save_model
from creatorloom.llm.quality import RULES, QualityModel
from creatorloom.llm.vector_codes import (
    Codebooks,
    decode_vector,
    encode_vectors,
    fit_codebooks,
)
from tests.llm.vectors import make_blobs, embeddings, to_fixed_point


def test_saved_codebooks_decode_saved_codes(spark, tmp_path):
    rows = make_blobs(1, 40, 8)
    codes_path = str(tmp_path / "codes")
    model_path = str(tmp_path / "books.json")
    codebooks = fit_codebooks(embeddings(spark, rows), parts=4)
    encode_vectors(embeddings(spark, rows), codebooks).select(
        "vec_id", "code"
    ).write.parquet(codes_path)
    save_model(spark, codebooks, model_path)
    decoded_df = spark.read.parquet(codes_path).select(
        "vec_id", decode_vector("code", load_model(spark, model_path))
    )
    expected = {id_: to_fixed_point(vector, 256) for id_, vector, _ in rows}
    assert {
        id_: to_fixed_point(vector, 256) for id_, vector in decoded_df.collect()
    } == expected


@pytest.mark.parametrize(
    "model",
    [
        Centroids(np.array([[-(2**40), 0, 7], [1, 2, 3]]), 64),
        Codebooks(np.arange(24).reshape(3, 2, 4).transpose(1, 0, 2), 256),
        Codebooks(np.zeros((16, 0, 1), np.int64), 256),
    ],
)
def test_round_trip_preserves_array_shape_and_values(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path / "model.json"))
    loaded = load_model(spark, str(tmp_path / "model.json"))
    assert type(loaded) is type(model) and loaded.scale == model.scale
    assert np.array_equal(loaded[0], model[0])


def test_quality_model_round_trips_and_is_not_overwritten(spark, tmp_path):
    model = QualityModel.prior(RULES)
    path = str(tmp_path / "model.json")
    save_model(spark, model, path)
    with pytest.raises(FileExistsError):
        save_model(spark, QualityModel.prior(RULES[:3]), path)
    assert load_model(spark, path) == model


def test_load_rejects_unrecognized_model_file(spark, tmp_path):
    (tmp_path / "other.json").write_text('{"kind": "Centroids"}')
    with pytest.raises(ValueError, match="no known kind"):
        load_model(spark, str(tmp_path / "other.json"))
