"""Stored tables with one row per recipe: catalogs and their vector indexes.

Every stored index entry has a ``stamp``, a hash of the recipe and the model it was built from.
The hash is used to detect stale entries and to validate an index before use.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.operators.embedding import TokenModel
from stockpot.operators.recommender import Recommender
from stockpot.sources.models import load_model
from stockpot.sources.store import PlainTable, StoredTable, read_table

STAMP = "stamp"

_KEY = ["rec_id"]


def recipe_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the stored catalog or index table in ``folder``."""
    return StoredTable(spark, folder, _KEY)


def corpus_table(spark: SparkSession, folder: str) -> PlainTable:
    """Return the corpus table in ``folder``, which external tools can read as plain Parquet."""
    return PlainTable(spark, folder, _KEY)


def read_recipes(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a catalog or index from a stored table or plain Parquet."""
    return read_table(spark, path, _KEY)


def stamp(model: TokenModel) -> Column:
    """Hash the model fingerprint, ``rec_id`` and ``ingredients`` for an index entry."""
    return F.xxhash64(
        F.lit(model.fingerprint), F.col("rec_id").cast("long"), "ingredients"
    )


def index_matches(index: DataFrame, catalog: DataFrame, model: TokenModel) -> bool:
    """Return whether ``index`` has exactly the entries expected for ``catalog`` and ``model``."""
    if STAMP not in index.columns:
        return False
    hashes = index.select(STAMP).union(catalog.select(stamp(model)))
    return not hashes.agg(F.bit_xor(STAMP)).first()[0]


def open_recommender(
    spark: SparkSession,
    corpus_path: str,
    model_path: str,
    index_path: str | None = None,
) -> Recommender:
    """Load a recommender from a corpus, a model and an optional index that must match both."""
    catalog = read_recipes(spark, corpus_path)
    model = load_model(spark, model_path)
    index = read_recipes(spark, index_path) if index_path else None
    if index is not None and not index_matches(index, catalog, model):
        raise ValueError(
            f"{index_path} was not made from {corpus_path} and {model_path}"
        )
    return Recommender(catalog, model, index)
