"""Saving and loading token models.

A model is stored as a table of ``token`` and ``vector``, so it can be of any size. Its settings
are stored in the schema metadata, so they are replaced atomically with the vectors.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from stockpot.operators.embedding import TokenModel
from stockpot.sources.folders import exists, new_scratch_path
from stockpot.sources.store import StoredTable, read_table

logger = logging.getLogger(__name__)


def resolve_model_folder(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder`` if given; otherwise log and return a new shared scratch path."""
    if folder is None:
        folder = new_scratch_path(spark, "model")
        logger.info("saving the model in %s", folder)
    return folder


def save_model(model: TokenModel, folder: str) -> TokenModel:
    """Save ``model`` to ``folder``, replacing any existing one, and return the reloaded model."""
    spark = model.vectors.sparkSession
    vectors_with_metadata = model.vectors.withMetadata(
        "vector", {"settings": model.settings}
    )
    StoredTable(spark, folder).replace(vectors_with_metadata)
    return load_model(spark, folder)


def load_model(spark: SparkSession, path: str) -> TokenModel:
    """Load a saved model, a Parquet table of vectors, or an MLlib pipeline ending in Word2Vec."""
    if exists(spark, f"{path}/stages") and not StoredTable(spark, path).exists():
        return TokenModel.from_pipeline(PipelineModel.load(path))
    vectors = read_table(spark, path)
    return TokenModel(vectors, vectors.schema["vector"].metadata.get("settings"))


def require_same_model(expected: TokenModel, loaded: TokenModel) -> None:
    """Raise ``ValueError`` unless both models have the same settings, tokens and vectors."""
    if (expected.settings, expected.fingerprint) != (
        loaded.settings,
        loaded.fingerprint,
    ):
        raise ValueError("the loaded model differs from the one that was saved")
