"""Updates to the stored catalog. Each update is a single atomic, idempotent write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.tokens import digest
from stockpot.operators.cleaning import clean, indexed
from stockpot.operators.edits import is_ignored, newer_than_stored, winning_edits
from stockpot.operators.sizing import checkpoint, measure
from stockpot.sources.catalogs import recipe_table
from stockpot.sources.folders import new_scratch_path
from stockpot.sources.schemas import CATALOG_COLUMNS
from stockpot.sources.store import StoredTable
from stockpot.sources.tables import Tables


def merge_scrape(catalog: StoredTable, scrape: DataFrame) -> DataFrame:
    """Clean ``scrape`` and insert recipes whose ingredients and steps are both new to the catalog.

    New IDs continue from the highest ``rec_id`` ever used, including deleted rows. Return the merged
    catalog with the inserted rows flagged ``is_new``.
    """
    max_id = catalog.read(with_deleted=True).agg(F.max("rec_id")).first()[0]
    next_id = 0 if max_id is None else max_id + 1
    catalog.merge(
        indexed(_filter_new_recipes(checkpoint(clean(scrape)), catalog.read()), next_id)
    )
    return catalog.read().select(
        *CATALOG_COLUMNS, (F.col("rec_id") >= next_id).alias("is_new")
    )


def merge_edits(
    catalog: StoredTable, edits: DataFrame, quarantine: StoredTable
) -> DataFrame:
    """Apply a log of upserts and deletes, and return the catalog with each ``last_edit_id``.

    The catalog tracks each recipe's latest edit, including deletes, so logs can be merged in any
    order. Incomplete upserts are skipped and written to ``quarantine``.
    """
    quarantine.merge(edits.filter(is_ignored()).distinct())
    catalog.merge(
        newer_than_stored(winning_edits(edits), catalog.read(with_deleted=True))
    )
    return catalog.read().select(*CATALOG_COLUMNS, "last_edit_id")


def edit_quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of quarantined edits at ``path``."""
    return StoredTable(spark, path, ["edit_id"])


def append_new_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new scraped recipes to a stored copy of the catalog and return the result."""
    tables = Tables(spark, data_dir)
    return merge_scrape(_create_stored_copy(tables), tables.scrape())


def apply_recipe_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending edits to a stored copy of the catalog and return the result."""
    tables = Tables(spark, data_dir)
    quarantine = edit_quarantine_table(spark, new_scratch_path(spark, "ignored-edits"))
    return merge_edits(_create_stored_copy(tables), tables.edit_log(), quarantine)


def _filter_new_recipes(recipes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop ``recipes`` whose ingredients or steps are already in ``catalog``, scanning it once."""
    digests = [digest("ingredients"), digest("steps")]
    exploded_digest = F.explode(F.array(*digests)).alias("served")
    existing = catalog.select(exploded_digest)
    incoming = measure(recipes.select(exploded_digest))
    if incoming.is_small:
        existing = existing.join(F.broadcast(incoming.frame), "served", "left_semi")
    existing = checkpoint(existing.distinct())
    for join_key in digests:
        recipes = recipes.join(existing, join_key == F.col("served"), "left_anti")
    return recipes


def _create_stored_copy(tables: Tables) -> StoredTable:
    catalog_copy = recipe_table(tables.spark, new_scratch_path(tables.spark, "catalog"))
    catalog_copy.replace(tables.catalog())
    return catalog_copy
