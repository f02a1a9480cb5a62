"""Save and load fitted codebooks, centroids and quality models.

Codes can't be decoded without their codebooks, and a new crawl should be clustered and scored
consistently with the previous one. Model size depends on the parameters, not the corpus, so each
model is a single JSON file on any storage that Spark can access. Quality models store their rules
as SQL, so only load files that you trust.
"""

import json

import numpy as np
from pyspark.sql import SparkSession

from creatorloom.files import HadoopPath
from creatorloom.llm.clustering import Centroids
from creatorloom.llm.quality import QualityModel, Rule, TextClass
from creatorloom.llm.vector_codes import Codebooks

Model = Centroids | Codebooks | QualityModel


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write the model to a new file. Never overwrites, as stored codes may need the old model."""
    content = {"kind": type(model).__name__, **model._asdict()}
    HadoopPath(spark, path).create(json.dumps(content, default=_serialize_array))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model exactly as it was passed to ``save_model``."""
    match json.loads(HadoopPath(spark, path).read_text()):
        case {"kind": "Centroids", "points": points, "scale": scale}:
            return Centroids(_deserialize_array(**points), scale)
        case {"kind": "Codebooks", "entries": entries, "scale": scale}:
            return Codebooks(_deserialize_array(**entries), scale)
        case {"kind": "QualityModel", "rules": rules, "classes": classes}:
            return QualityModel(
                tuple(Rule(*rule) for rule in rules),
                tuple(
                    TextClass(prior, tuple(violation_rates))
                    for prior, violation_rates in classes
                ),
            )
    raise ValueError(f"{path} holds no known kind of model.")


def _serialize_array(integers: np.ndarray) -> dict:
    return {"shape": integers.shape, "values": integers.ravel().tolist()}


def _deserialize_array(shape: list[int], values: list[int]) -> np.ndarray:
    return np.array(values, np.int64).reshape(shape)
