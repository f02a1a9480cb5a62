"""Save and load fitted Spark ML models in the warehouse."""

import uuid
from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorloom.functions.expressions import ColumnOrName
from creatorloom.sources.warehouse import Snapshot, Transaction


def save_model(transaction: Transaction, model: MLWritable) -> None:
    """Save ``model`` to a new directory; it becomes the area's active model on commit."""
    model_dir = f"model/{uuid.uuid4().hex}"
    model.save(f"{transaction.folder}/{model_dir}")
    transaction.marks["model"] = model_dir


def load_model(snapshot: Snapshot, model_class: type[MLReadable]):
    return model_class.load(f"{snapshot.folder}/{snapshot.marks['model']}")


def build_feature_vector(features: Iterable[ColumnOrName]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>"))
