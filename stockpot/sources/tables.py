"""Readers for the input tables in a data directory."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockpot.operators.embedding import TokenModel
from stockpot.operators.recommender import Recommender
from stockpot.operators.sizing import ensure_parallelism
from stockpot.sources import schemas
from stockpot.sources.catalogs import index_matches, read_recipes, recipe_table
from stockpot.sources.folders import exists
from stockpot.sources.models import load_model

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tables:
    """Reads input tables from a directory containing one ``<table>.parquet`` per table.

    If present, the ``corpus`` and ``model`` subdirectories override the ``recipe_catalog`` and
    ``token_vectors`` tables, respectively. A precomputed index in ``index`` avoids re-embedding
    the recipes for every search.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the Parquet path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the table ``name``, applying ``schema`` if provided."""
        reader = self.spark.read
        return (reader.schema(schema) if schema else reader).parquet(self.path(name))

    def scrape(self) -> DataFrame:
        """Read the raw recipes scraped from multiple sites."""
        return ensure_parallelism(self.read("recipes_raw"))

    def files(self) -> DataFrame:
        """Read the source CSV files, one file per row."""
        return ensure_parallelism(
            self.read("recipe_files", schemas.RECIPE_FILES_SCHEMA)
        )

    def catalog_path(self) -> str:
        """Return the path of the active recipe catalog."""
        corpus_path = f"{self.folder}/corpus"
        return (
            corpus_path
            if exists(self.spark, corpus_path)
            else self.path("recipe_catalog")
        )

    def catalog(self) -> DataFrame:
        """Read the active recipe catalog."""
        if self.catalog_path() == self.path("recipe_catalog"):
            return self.read("recipe_catalog", schemas.CATALOG_SCHEMA)
        return read_recipes(self.spark, self.catalog_path()).select(
            *schemas.CATALOG_COLUMNS
        )

    def edit_log(self) -> DataFrame:
        """Read the raw log of upserts and deletes not yet applied to the catalog."""
        return self.read("recipe_edits", schemas.EDITS_SCHEMA)

    def request_log(self) -> DataFrame:
        """Read the raw search request log, which may contain duplicates."""
        return self.read("keyword_requests", schemas.REQUESTS_SCHEMA)

    def requests(self, *columns: str) -> DataFrame:
        """Return deduplicated requests with ``request_id``, ``keywords`` and extra ``columns``."""
        return self.request_log().select("request_id", "keywords", *columns).distinct()

    def selection_log(self) -> DataFrame:
        """Read the raw log of recipes opened after a search, which may contain duplicates."""
        return self.read("recipe_selections", schemas.SELECTIONS_SCHEMA)

    def selections(self) -> DataFrame:
        """Return deduplicated recipe selection events."""
        return self.selection_log().drop("received_at").distinct()

    def model(self) -> TokenModel:
        """Load the saved embedding model used for search."""
        if exists(self.spark, f"{self.folder}/model"):
            return load_model(self.spark, f"{self.folder}/model")
        return TokenModel(self.read("token_vectors", schemas.TOKEN_VECTORS_SCHEMA))

    def known_tokens(self) -> DataFrame:
        """Return the saved model's vocabulary, without vectors."""
        return self.model().vectors.select("token")

    def candidate_vectors(self) -> DataFrame:
        """Read the unvalidated token vectors proposed to replace the saved model."""
        return self.read("candidate_vectors", schemas.TOKEN_VECTORS_SCHEMA)

    def recommender(self) -> Recommender:
        """Build a recommender from the catalog and model, reusing the stored index if current."""
        catalog, model = self.catalog(), self.model()
        if (index_table := recipe_table(self.spark, f"{self.folder}/index")).exists():
            if index_matches(index := index_table.read(), catalog, model):
                return Recommender(catalog, model, index)
            logger.warning(
                "%s is out of date, so the recipes are embedded anew",
                index_table.folder,
            )
        return Recommender(catalog, model)
