"""Persist classifiers as JSON on any Spark-supported file system to avoid retraining them."""

import json
from dataclasses import is_dataclass

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stockpot.llm.byte_network import ByteNetwork
from stockpot.llm.language import LanguageModel
from stockpot.llm.toxicity import ToxicityModel
from stockpot.llm.urls import UrlModel, UrlSettings

Classifier = LanguageModel | ToxicityModel | UrlModel

_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (ByteNetwork, LanguageModel, ToxicityModel, UrlModel, UrlSettings)
}


def save_classifier(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save ``model`` to the directory ``path``, which must not already exist."""
    spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(_serialize(model)))
    ).write.text(path)


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the model saved in the directory ``path``."""
    return json.loads(spark.read.text(path).first().value, object_hook=_restored)


def _serialize(value: object) -> object:
    if isinstance(value, np.ndarray):
        return {"dtype": value.dtype.name, "values": value.tolist()}
    if type(value) not in _MODEL_CLASSES.values():
        return value
    fields = vars(value) if is_dataclass(value) else value._asdict()
    return {"kind": type(value).__name__} | {
        name: _serialize(field) for name, field in fields.items()
    }


def _restored(fields: dict) -> object:
    if "dtype" in fields:
        return np.array(fields["values"], fields["dtype"])
    tuple_fields = {
        name: tuple(value) for name, value in fields.items() if isinstance(value, list)
    }
    return _MODEL_CLASSES[fields.pop("kind")](**fields | tuple_fields)
