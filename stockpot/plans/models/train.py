"""Train a model or extend the saved model's vocabulary. Each job saves to ``model_folder``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.vectors import cosine
from stockpot.operators.edits import ingredient_changes
from stockpot.operators.embedding import TokenModel
from stockpot.operators.inference import infer_vectors
from stockpot.operators.joins import shuffled_join
from stockpot.operators.sizing import checkpoint
from stockpot.operators.training import (
    TrainingSettings,
    token_occurrences,
    train_further,
    train_on_whole_lists,
    train_word2vec,
)
from stockpot.plans.vocabulary.frequencies import count_recipes_per_token
from stockpot.sources.catalogs import read_recipes
from stockpot.sources.models import resolve_model_folder, require_same_model, save_model
from stockpot.sources.tables import Tables


def train_model(
    spark: SparkSession,
    corpus_path: str,
    model_folder: str,
    settings: TrainingSettings = TrainingSettings(),
    trainer: Callable[[DataFrame, TrainingSettings], TokenModel] = train_word2vec,
) -> TokenModel:
    """Train on a stored corpus, overwrite any existing model, and return the reloaded model.

    Verifies that the reloaded model has the same settings and vectors as the trained one.
    """
    trained_model = trainer(read_recipes(spark, corpus_path), settings)
    reloaded_model = save_model(trained_model, model_folder)
    require_same_model(trained_model, reloaded_model)
    return reloaded_model


def train_ingredient_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train Word2Vec on the catalog and return each token's vector and occurrence count."""
    tables = Tables(spark, data_dir)
    occurrences = checkpoint(token_occurrences(tables.catalog()))
    trainer = partial(train_word2vec, occurrences=occurrences)
    folder = resolve_model_folder(spark, model_folder)
    model = train_model(spark, tables.catalog_path(), folder, trainer=trainer)
    return occurrences.join(model.vectors, "token")


def train_whole_list_model(
    spark: SparkSession,
    data_dir: str,
    model_folder: str | None = None,
    min_recipes: int = 5,
) -> DataFrame:
    """Train vectors with the whole recipe as context, excluding rare tokens such as misspellings.

    No context window is used, since over sorted lists it would cover only alphabetical neighbors.
    """
    catalog = Tables(spark, data_dir).catalog()
    vocabulary = checkpoint(
        count_recipes_per_token(catalog).filter(F.col("recipes") >= min_recipes)
    )
    trained_model = train_on_whole_lists(catalog, vocabulary)
    model = save_model(trained_model, resolve_model_folder(spark, model_folder))
    return vocabulary.join(model.vectors, "token")


def continue_model_training(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Fine-tune the saved model on the recipes added or updated by pending edits.

    Returns each token's ``is_new`` flag, the number of those ``recipes`` containing it, its
    ``vector`` and, for existing tokens, the cosine similarity to its old vector (``agreement``).
    """
    tables = Tables(spark, data_dir)
    base_model = tables.model()
    edited = checkpoint(ingredient_changes(tables.catalog(), tables.edit_log()))
    model = save_model(
        train_further(base_model, edited), resolve_model_folder(spark, model_folder)
    )
    return (
        model.vectors.join(base_model.vectors.toDF("token", "before"), "token", "left")
        .join(count_recipes_per_token(edited), "token", "left")
        .select(
            "token",
            F.col("before").isNull().alias("is_new"),
            F.zeroifnull("recipes").alias("recipes"),
            "vector",
            cosine("vector", "before").alias("agreement"),
        )
    )


def infer_unknown_token_vectors(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Infer vectors for out-of-vocabulary catalog tokens using only the recipes they appear in.

    Existing and inferred vectors are saved together as one model. A token with no co-occurrence
    path to a known token gets no vector.
    """
    tables = Tables(spark, data_dir)
    catalog, model = tables.catalog(), tables.model()
    inferred = infer_vectors(catalog, model)
    extended = TokenModel(
        model.vectors.union(inferred.select("token", "vector")), model.settings
    )
    save_model(extended, resolve_model_folder(spark, model_folder))
    unknown_tokens = token_occurrences(catalog).join(
        tables.known_tokens(), "token", "left_anti"
    )
    return shuffled_join(unknown_tokens, inferred, "token", "left").select(
        "token",
        F.col("wave").alias("placed_round"),
        F.zeroifnull("contexts").alias("contexts"),
        "vector",
    )
